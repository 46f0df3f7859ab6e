"""Conform rows from the legacy store, which kept timestamps as strings and money as floats, to the current schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from shelfpulse.functions.clock import parse_iso_time
from shelfpulse.functions.identifiers import item_key_error
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import ITEM_KEY, LEGACY_PRODUCTS, MONEY_TYPE

SEEN_DATE_COLUMNS = ["first_seen", "last_seen"]


def price_reject_reason() -> Column:
    """Return the reason for rejecting a legacy observation ('no_sku', 'no_ean' or 'bad_time'), or null if it is valid."""
    return coalesce(
        item_key_error(), when(parse_iso_time("observed_at").isNull(), "bad_time")
    )


def conform_prices(legacy_prices: DataFrame) -> DataFrame:
    """Cast all legacy observations to the current schema, setting `reject_reason` on invalid rows.

    Amounts that are not finite or that overflow become null. `run_id` is null if the table lacks that column.
    """
    run_id = col("run_id") if "run_id" in legacy_prices.columns else lit(None)
    return legacy_prices.select(
        "id",
        *ITEM_KEY,
        col("price").try_cast(MONEY_TYPE).alias("price"),
        col("list_price").try_cast(MONEY_TYPE).alias("list_price"),
        (col("available") != 0).alias("available"),
        parse_iso_time("observed_at").alias("observed_at"),
        run_id.cast("bigint").alias("run_id"),
        price_reject_reason().alias("reject_reason"),
    )


def get_accepted_prices(legacy_prices: DataFrame) -> DataFrame:
    return (
        conform_prices(legacy_prices)
        .where(isnull("reject_reason"))
        .drop("reject_reason")
    )


def classify_product_outcomes(
    legacy_products: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate legacy product rows and label each with an `outcome`, leaving values unparsed.

    The outcome is 'no_key', 'known' (already in `products`), 'conflict' (legacy rows with the same key differ) or 'new'.
    Tables that predate the `first_seen` and `last_seen` columns are supported.
    """
    missing_columns = {
        name: lit(None).cast("string")
        for name in SEEN_DATE_COLUMNS
        if name not in legacy_products.columns
    }
    distinct_rows = (
        legacy_products.withColumns(missing_columns)
        .select(LEGACY_PRODUCTS.columns)
        .distinct()
    )
    key_stats = (
        distinct_rows.groupBy(*ITEM_KEY)
        .agg(count("*").alias("versions"))
        .join(products.select(*ITEM_KEY, lit(True).alias("known")), ITEM_KEY, "left")
    )
    outcome = (
        when(item_key_error().isNotNull(), "no_key")
        .when(col("known"), "known")
        .when(col("versions") > 1, "conflict")
        .otherwise("new")
    )
    return lookup_join(distinct_rows, key_stats, ITEM_KEY).select(
        *distinct_rows.columns, outcome.alias("outcome")
    )


def with_parsed_dates(legacy_products: DataFrame) -> DataFrame:
    """Parse `first_seen` and `last_seen` as timestamps. Unparseable values become null, and the row is kept."""
    return legacy_products.withColumns(
        {name: parse_iso_time(name) for name in SEEN_DATE_COLUMNS}
    )
