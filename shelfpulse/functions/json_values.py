"""Typed accessors for semi-structured JSON stored in VARIANT columns.

Unlike a struct from `from_json`, a variant distinguishes a missing key from an explicit null and a number
from a quoted number. The feed's validation rules need both distinctions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    forall,
    is_variant_null,
    lit,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

from shelfpulse.schemas import MONEY_TYPE


def get_variant(value: Column, path: str) -> Column:
    """Return the variant at `path`. A missing key gives SQL null; an explicit JSON null gives a variant null."""
    return try_variant_get(value, path, "variant")


def get_array(value: Column, path: str) -> Column:
    """Return the array at `path`, or null if the value is not an array."""
    return try_variant_get(value, path, "array<variant>")


def is_object(value: Column, path: str = "$") -> Column:
    return try_variant_get(value, path, "struct<>").isNotNull()


def is_object_array(value: Column, path: str) -> Column:
    """Check whether `path` holds an array containing only objects. An empty array qualifies."""
    elements = try_variant_get(value, path, "array<struct<>>")
    return coalesce(forall(elements, lambda element: element.isNotNull()), lit(False))


def is_string(value: Column, path: str) -> Column:
    return _get_variant_type(value, path) == "STRING"


def text_at(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "string")


def get_string(value: Column, path: str) -> Column:
    """Return the JSON string at `path`, or null for any other type, including numbers."""
    return when(is_string(value, path), text_at(value, path))


def texts_at(value: Column, path: str) -> Column:
    return try_variant_get(value, path, "array<string>")


def flag_at(value: Column, path: str) -> Column:
    return when(
        _get_variant_type(value, path) == "BOOLEAN",
        try_variant_get(value, path, "boolean"),
    )


def number_at(value: Column, path: str, data_type: str = "double") -> Column:
    """Return the number at `path`, or null on overflow or for any other type, including quoted numbers."""
    return when(
        ~_get_variant_type(value, path).isin("STRING", "BOOLEAN"),
        try_variant_get(value, path, data_type),
    )


def count_at(value: Column, path: str) -> Column:
    return number_at(value, path, "bigint")


def money_at(value: Column, path: str) -> Column:
    """Return the amount at `path`, rounded half up to four decimal places to remove floating-point noise."""
    return number_at(value, path, MONEY_TYPE)


def json_at(value: Column, path: str) -> Column:
    """Serialize the value at `path` to a JSON string. Returns null if it is missing or null."""
    variant = get_variant(value, path)
    return when(~is_variant_null(variant), to_json(variant))


def _get_variant_type(value: Column, path: str) -> Column:
    return schema_of_variant(get_variant(value, path))
