"""Column expressions for comparing prices and offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def price_changed(old_col: str, new_col: str) -> Column:
    """Return true if both prices are non-null and differ by any amount, otherwise false."""
    return coalesce(col(old_col) != col(new_col), lit(False))


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return try_divide(part.cast("double"), total.cast("double")) * 100


def change_percent(old_col: str, new_col: str) -> Column:
    return percent_of(col(new_col) - col(old_col), col(old_col))


def in_stock() -> Column:
    """Check whether the offer is in stock, treating null availability as out of stock."""
    return coalesce("available", lit(False))


def is_purchasable() -> Column:
    """Check whether the offer is in stock at a positive price."""
    return col("available") & (col("price") > 0)


def is_discounted() -> Column:
    return coalesce(col("list_price") > col("price"), lit(False))


def shown_list_price() -> Column:
    """Return the list ("was") price to display, or null if it is 0 or equal to the current price."""
    list_price = col("list_price")
    return when((list_price != 0) & ~list_price.eqNullSafe(col("price")), list_price)
