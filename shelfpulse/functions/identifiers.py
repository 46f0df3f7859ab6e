"""Column expressions for item keys, barcodes and category paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, get, isnull, lit, split, when

CATEGORY_LEVEL_COLUMNS = ["level1", "level2", "level3"]


def item_key_error() -> Column:
    """Return the validation error for the (`sku`, `ean`) item key, or null if it is valid. An empty ean is valid."""
    return when(coalesce("sku", lit("")) == "", "no_sku").when(isnull("ean"), "no_ean")


def is_valid_barcode(ean_col: str = "ean") -> Column:
    """Check for 8 to 14 digits, not all zeros. Placeholders such as 'SEM GTIN' are shared by unrelated items."""
    return col(ean_col).rlike(r"\A(?!0+\z)[0-9]{8,14}\z")


def split_category_path(path: Column | str = "category_path") -> Column:
    """Split a category path into segments after trimming its outer slashes. Empty segments are kept."""
    return split(btrim(path, lit("/")), "/")


def category_level_columns(segments: Column) -> list[Column]:
    """Return the first three segments as `CATEGORY_LEVEL_COLUMNS`, with null for missing levels."""
    return [
        get(segments, depth).alias(level)
        for depth, level in enumerate(CATEGORY_LEVEL_COLUMNS)
    ]
