"""Migrate the legacy store to the current schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfpulse.operators import legacy
from shelfpulse.operators.categories import LINK_KEY, with_levels
from shelfpulse.schemas import (
    CATEGORIES,
    ITEM_KEY,
    LEGACY_ORPHANS,
    LEGACY_PRICES,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REJECTED_LEGACY_PRICES,
    REJECTED_LEGACY_PRODUCTS,
    REJECTED_LINKS,
)
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store, append

log = logging.getLogger(__name__)

_MIGRATED_KEY = "migrated"


def migrate_legacy_store(
    store: Store,
    prices_df: DataFrame,
    products_df: DataFrame,
    links_df: DataFrame,
    categories_df: DataFrame | None = None,
) -> Store:
    """Populate a new store from the legacy observations, items and category links in one commit.

    Rows without a valid key or date, and conflicting item rows, are quarantined with their original values and a
    reject reason. The migration is idempotent. Observations keep their ids, so to add them to an existing store,
    which has its own ids, use `merge_late_observations` instead.

    Items that have migrated observations but are not migrated themselves are listed in `legacy_orphans`. If
    `categories_df` is omitted, the store rejects loads until the categories that the links reference are registered.
    """
    if store.marks.get(_MIGRATED_KEY):
        return store
    if store.version:
        raise FileExistsError(f"{store.root} already holds a store")

    rejected_prices_df = prices_df.select(
        *LEGACY_PRICES.columns, legacy.price_reject_reason().alias("reason")
    ).dropna(subset="reason")
    items_df = materialize(
        legacy.classify_product_outcomes(products_df, store.read(PRODUCTS))
    )
    null_key_links_df = links_df.select(*LINK_KEY).where(
        "sku IS NULL OR ean IS NULL OR category_id IS NULL"
    )
    staged = store.stage(
        append(PRICES, legacy.get_accepted_prices(prices_df)),
        append(REJECTED_LEGACY_PRICES, rejected_prices_df),
        append(
            PRODUCTS,
            legacy.with_parsed_dates(items_df.where("outcome = 'new'").drop("outcome")),
        ),
        append(
            REJECTED_LEGACY_PRODUCTS,
            items_df.where("outcome <> 'new'").withColumnRenamed("outcome", "reason"),
        ),
        append(
            LEGACY_ORPHANS,
            _find_orphan_items(legacy.get_accepted_prices(prices_df), items_df),
        ),
        append(PRODUCT_CATEGORIES, links_df.select(*LINK_KEY).dropna().distinct()),
        append(REJECTED_LINKS, null_key_links_df.withColumn("reason", lit("null_key"))),
        *(
            []
            if categories_df is None
            else [append(CATEGORIES, with_levels(categories_df))]
        ),
    )
    for reason, row_count in (
        staged.read(LEGACY_ORPHANS).groupBy("reason").sum("price_rows").collect()
    ):
        log.warning(
            "%d observations were migrated without their item: %s", row_count, reason
        )
    return staged.mark(_MIGRATED_KEY, True).commit()


def _find_orphan_items(prices_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return items that have observations but are not migrated, with the reason: 'conflict' or 'unknown_item'."""
    price_counts_df = prices_df.groupBy(*ITEM_KEY).agg(count("*").alias("price_rows"))
    outcomes_df = items_df.select(*ITEM_KEY, col("outcome").alias("reason")).distinct()
    return (
        price_counts_df.join(outcomes_df, ITEM_KEY, "left")
        .fillna({"reason": "unknown_item"})
        .where("reason <> 'new'")
    )
