"""Flatten catalog snapshots into item rows and merge them into the item dimension.

A snapshot can contain duplicates of an item, under several products or within one. Deduplication keeps the row
with the greatest product id (compared as a string, null lowest), breaking ties by the last position in the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from shelfpulse.functions.clock import instant
from shelfpulse.functions.identifiers import item_key_error
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import get_first_row_per_group
from shelfpulse.schemas import ITEM_KEY, REJECTED_ITEMS

OFFER_COLUMNS = ["price", "list_price", "available"]
ATTRIBUTE_COLUMNS = ["product_id", "name", "brand", "url", "image"]
SNAPSHOT_ITEM_KEY = ["run_ts", *ITEM_KEY]


def item_dedup_order() -> list[Column]:
    return [desc_nulls_last("product_id"), desc("item_pos")]


def select_load_columns(documents: DataFrame) -> DataFrame:
    """Prune documents to the columns a load needs; descriptions and raw JSON make up most of the dropped data."""
    item_fields = [*ITEM_KEY, *OFFER_COLUMNS, "images"]
    items = transform(
        "items", lambda item: struct(*(item[name].alias(name) for name in item_fields))
    )
    return documents.select(
        "run_ts",
        "product_id",
        "product_name",
        "brand",
        "url",
        "categories",
        items.alias("items"),
    )


def explode_items(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per element of `items`, with its product's name. `extra_cols` may refer to the element as `item`."""
    return documents.select("*", posexplode("items").alias("item_pos", "item")).select(
        "run_ts",
        "product_id",
        "item_pos",
        "item.sku",
        "item.ean",
        col("product_name").alias("name"),
        "brand",
        "url",
        get("item.images", 0).alias("image"),
        *(f"item.{name}" for name in OFFER_COLUMNS),
        *extra_cols,
    )


def filter_valid_items(items: DataFrame) -> DataFrame:
    return items.where(item_key_error().isNull())


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the distinct items with an invalid key, with the rejection `reason`."""
    invalid_items = items.withColumn("reason", item_key_error()).where(
        isnotnull("reason")
    )
    return invalid_items.select(REJECTED_ITEMS.columns).distinct()


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate valid items to one row per snapshot and item key."""
    return get_first_row_per_group(
        filter_valid_items(items), SNAPSHOT_ITEM_KEY, item_dedup_order()
    )


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return each valid item's deduplicated row from the latest snapshot that contains it."""
    return get_first_row_per_group(
        filter_valid_items(items), ITEM_KEY, [desc("run_ts"), *item_dedup_order()]
    )


def classify_item_outcomes(documents: DataFrame) -> DataFrame:
    """Label every item row with its load `outcome`: 'no_sku', 'no_ean', 'superseded' or 'kept'."""
    items = explode_items(documents)
    row_key = struct("product_id", "item_pos")
    retained_keys = deduplicate_items(items).select(
        *SNAPSHOT_ITEM_KEY, row_key.alias("winner")
    )
    outcome = coalesce(
        item_key_error(), when(row_key == col("winner"), "kept").otherwise("superseded")
    )
    return lookup_join(
        items.distinct(), retained_keys, SNAPSHOT_ITEM_KEY, "left"
    ).select(*items.columns, outcome.alias("outcome"))


def aggregate_first_last_seen(deduped_items: DataFrame) -> DataFrame:
    """Return each item's earliest timestamp and attributes (`first_sight`) and its latest timestamp (`last_sight`)."""
    return deduped_items.groupBy(*ITEM_KEY).agg(
        F.min(struct(col("run_ts").alias("first_seen"), *ATTRIBUTE_COLUMNS)).alias(
            "first_sight"
        ),
        F.max("run_ts").alias("last_sight"),
    )


def upsert_products(
    products: DataFrame, deduped_items: DataFrame, late: bool = False
) -> DataFrame:
    """Upsert the deduplicated items of new snapshots into the item dimension, flagging inserted rows with `is_new`.

    Attributes are set only on insert, nulls included; for existing items only `last_seen` is updated. Late-arriving
    snapshots (`late`) can only widen the range from `first_seen` to `last_seen`, and leave a null `first_seen` null.
    """
    is_new = isnull("stored")
    attributes = [
        when(is_new, col("first_sight")[name]).otherwise(col(name)).alias(name)
        for name in ATTRIBUTE_COLUMNS
    ]
    merged = products.withColumn("stored", lit(True)).join(
        aggregate_first_last_seen(deduped_items), ITEM_KEY, "full"
    )
    with_dates = merged.withColumn("dates", _merge_seen_dates(is_new, late))
    return with_dates.select(*ITEM_KEY, *attributes, "dates.*", is_new.alias("is_new"))


def compute_item_changes(
    products: DataFrame, first_last_seen: DataFrame, late: bool = False
) -> DataFrame:
    """Return only the rows `upsert_products` would insert or update, given the output of `aggregate_first_last_seen`.

    Stored attributes are not read. Rows for existing items carry the incoming attributes, so use only their dates.
    """
    stored = products.select(
        *ITEM_KEY, struct("first_seen", "last_seen").alias("stored")
    )
    is_new = isnull("stored")
    with_dates = (
        first_last_seen.join(stored, ITEM_KEY, "left")
        .select("*", "stored.*")
        .withColumn("dates", _merge_seen_dates(is_new, late))
    )
    changed = with_dates.where(~col("dates").eqNullSafe(col("stored")))
    return changed.select(
        *ITEM_KEY,
        *(f"first_sight.{name}" for name in ATTRIBUTE_COLUMNS),
        "dates.*",
        is_new.alias("is_new"),
    )


def _merge_seen_dates(is_new: Column, late: bool) -> Column:
    first_seen = col("first_seen")
    last_seen = coalesce("last_sight", "last_seen")
    if late:
        first_seen = when(
            first_seen.isNotNull(), least(first_seen, "first_sight.first_seen")
        )
        last_seen = greatest("last_sight", "last_seen")
    first_seen = when(is_new, col("first_sight.first_seen")).otherwise(first_seen)
    return struct(first_seen.alias("first_seen"), last_seen.alias("last_seen"))


def detect_catalog_drift(products: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per stored attribute that differs from the item's latest published value."""
    published = get_latest_items(explode_items(documents)).select(
        *ITEM_KEY, "run_ts", struct(*ATTRIBUTE_COLUMNS).alias("now")
    )
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col(name).alias("stored_value"),
            col("now")[name].alias("current_value"),
        )
        for name in ATTRIBUTE_COLUMNS
    ]
    return (
        products.join(published, ITEM_KEY)
        .select(*ITEM_KEY, inline(array(*comparisons)), "run_ts")
        .where("stored_value IS DISTINCT FROM current_value")
    )


def diff_snapshots(documents: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return items 'added', 'removed' or 'changed' between consecutive snapshots. `run_times` must be in order."""
    timestamps = array(*map(instant, run_times)).cast("array<timestamp>")
    snapshot_index = (array_position(timestamps, col("run_ts")) - 1).cast("int")
    offers = deduplicate_items(explode_items(documents)).select(
        *ITEM_KEY, snapshot_index.alias("number"), struct(*OFFER_COLUMNS).alias("offer")
    )
    previous_offers = offers.select(
        *ITEM_KEY, (col("number") + 1).alias("number"), col("offer").alias("old")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        offers.withColumnRenamed("offer", "new")
        .join(previous_offers, [*ITEM_KEY, "number"], "full")
        .where(
            col("number").between(1, len(run_times) - 1)
            & ~col("old").eqNullSafe(col("new"))
        )
        .select(
            get(timestamps, "number").alias("run_ts"),
            get(timestamps, col("number") - 1).alias("previous_ts"),
            *ITEM_KEY,
            change_type.alias("kind"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in OFFER_COLUMNS
                for side in ("old", "new")
            ),
        )
    )
