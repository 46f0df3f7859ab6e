"""Flatten the JSON specifications, properties and shop collections in snapshots into one attribute table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline_outer,
    lit,
    map_entries,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfpulse.functions import json_values as J
from shelfpulse.operators.joins import lookup_join
from shelfpulse.session import materialize

SOURCE_COLUMNS = [
    "properties",
    "specification_groups",
    "product_clusters",
    "cluster_highlights",
]
FACET_KEY = ["run_ts", "source", "group_name", "attribute", "value"]


def extract_product_attributes(documents: DataFrame) -> DataFrame:
    """Return one row per snapshot, product and attribute value, with that value's `product_count` in the snapshot.

    `source` names the column that a row comes from. Properties list `values` under a `name`. Specification groups nest
    such lists under their own name, the `group_name`. Clusters and highlights are either arrays of objects with an `id`
    and a `name`, or maps from id to name.

    Only JSON strings are accepted as attributes and values. Invalid JSON produces no rows, an element with an
    unexpected shape is skipped without affecting its siblings, and duplicate keys resolve to the last value.
    """
    # The parser stops after the first value. Append a random sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    raw_json = documents.unpivot(
        ["run_ts", "product_id"], SOURCE_COLUMNS, "source", "json"
    )
    wrapped = try_parse_json(concat(lit("["), "json", lit(f',"{sentinel}"]')))
    parsed, source = col("parsed"), col("source")
    elements = J.get_array(parsed, "$[0]")
    entries = (
        when(~J.text_at(parsed, "$[1]").eqNullSafe(sentinel), None)
        .when(source == "properties", _specification_entries(elements, lit(None)))
        .when(
            source == "specification_groups",
            _flatten_non_null(transform(elements, _specification_group_entries)),
        )
        .otherwise(
            _cluster_entries(
                elements, try_variant_get(parsed, "$[0]", "map<string,variant>")
            )
        )
    )
    exploded = raw_json.withColumn("parsed", wrapped).select(
        "run_ts", "product_id", "source", inline_outer(entries)
    )
    attributes = materialize(exploded.dropna(subset=["attribute", "value"]).distinct())
    return lookup_join(
        attributes,
        attributes.groupBy(FACET_KEY).agg(count("*").alias("product_count")),
        FACET_KEY,
    )


def _attribute_struct(group_name: Column, attribute: Column, value: Column) -> Column:
    return struct(
        group_name.cast("string").alias("group_name"),
        attribute.alias("attribute"),
        value.alias("value"),
    )


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _specification_entries(specifications: Column, group_name: Column) -> Column:
    def to_entries(specification: Column) -> Column:
        name = J.get_string(specification, "$.name")
        values = J.get_array(specification, "$.values")
        return transform(
            values,
            lambda value: _attribute_struct(group_name, name, J.get_string(value, "$")),
        )

    return _flatten_non_null(transform(specifications, to_entries))


def _specification_group_entries(group: Column) -> Column:
    return _specification_entries(
        J.get_array(group, "$.specifications"), J.get_string(group, "$.name")
    )


def _cluster_entries(cluster_array: Column, cluster_map: Column) -> Column:
    def from_object(cluster: Column) -> Column:
        return _attribute_struct(
            lit(None), J.get_string(cluster, "$.id"), J.get_string(cluster, "$.name")
        )

    def from_map_entry(entry: Column) -> Column:
        return _attribute_struct(
            lit(None), entry["key"], J.get_string(entry["value"], "$")
        )

    return coalesce(
        transform(cluster_array, from_object),
        transform(map_entries(cluster_map), from_map_entry),
    )
