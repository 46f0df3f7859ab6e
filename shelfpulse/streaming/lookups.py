"""Streaming jobs that update tables from product lookups, which may arrive out of order or duplicated.

A fetcher delivers thousands of small batches per collection run, for years. Each batch therefore writes in
proportion to its input and skips data from other days, and the queries keep no state in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.clock import get_collection_times, is_in_timestamps
from shelfpulse.functions.offers import price_changed
from shelfpulse.operators import catalog, feed
from shelfpulse.plans.history import latest_prices_before
from shelfpulse.schemas import MONEY_TYPE, REJECTED_ITEMS, REJECTED_LOOKUPS, Table
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.store import Store, append, replace, replace_days
from shelfpulse.streaming.runner import start

LOOKUP_HEALTH = Table(
    "lookup_health", "run_ts timestamp, outcome string, lookups bigint"
)

COUNTED_LOOKUPS = Table(
    "counted_lookups",
    "run_ts timestamp, product_id string, outcome string",
    bucketed_by=("run_ts", "product_id"),
    keyed=True,
)

PENDING_OFFERS = Table(
    "pending_offers",
    f"run_ts timestamp, sku string, ean string, product_id string, item_pos int, price {MONEY_TYPE}, available boolean",
    dated_by="run_ts",
)

COLLECTED_OFFERS = Table(
    "collected_offers",
    f"{PENDING_OFFERS.ddl}, old_price {MONEY_TYPE}, changed boolean",
    dated_by="run_ts",
)

PRICES_BEFORE = Table(
    "prices_before",
    f"run_ts timestamp, sku string, ean string, old_price {MONEY_TYPE}",
    dated_by="run_ts",
)

_PREPARED_RUNS_KEY = "collections_with_prices_before"
_BATCHES_PER_DAY_KEY = "lookup_batches_per_day"


def start_lookup_health(
    lookups: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain lookup counts per collection run and outcome. Duplicates count once, however late they arrive."""
    return start(lookups, store_root, "lookup_health", _stage_health, every=every)


def _stage_health(store: Store, batch: DataFrame) -> Store:
    incoming_df = materialize(
        feed.validate_lookups(batch)
        .select(COUNTED_LOOKUPS.columns)
        .dropDuplicates(feed.DOCUMENT_KEY)
    )
    counted_df = store.read_keys(COUNTED_LOOKUPS, incoming_df, by="product_id")
    duplicates_df = counted_df.where(
        is_in_timestamps("run_ts", get_collection_times(incoming_df))
    )
    new_df = materialize(
        incoming_df.join(duplicates_df, feed.DOCUMENT_KEY, "left_anti")
    )
    counts_df = store.read(LOOKUP_HEALTH).unionByName(
        new_df.selectExpr("run_ts", "outcome", "1L AS lookups")
    )
    totals_df = counts_df.groupBy("run_ts", "outcome").agg(
        F.sum("lookups").alias("lookups")
    )
    return store.stage(
        store.merging(COUNTED_LOOKUPS, new_df), replace(LOOKUP_HEALTH, totals_df)
    )


def start_lookup_load(
    lookups: DataFrame, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one offer per collection run and item, compared with the latest stored price before that run.

    Deduplication does not depend on arrival order. Malformed products go to `rejected_lookups`, and items
    without a valid key to `rejected_items`. Read the result with `read_collected_offers`.
    """
    return start(lookups, store_root, "lookup_load", _stage_offers, every=every)


def read_collected_offers(
    store: Store, days: Callable[[date], bool] | None = None
) -> DataFrame:
    """Return one deduplicated offer per collection run and item, including batches that are not yet compacted."""
    pending_df = store.read(PENDING_OFFERS, days).join(
        store.read(PRICES_BEFORE, days), catalog.SNAPSHOT_ITEM_KEY, "left"
    )
    flagged_df = pending_df.withColumn("changed", price_changed("old_price", "price"))
    return catalog.deduplicate_items(
        store.read(COLLECTED_OFFERS, days).unionByName(flagged_df)
    )


def _stage_offers(store: Store, batch: DataFrame) -> Store:
    """Append deduplicated offers. Compact each day on its 1st, 2nd, 4th, 8th, ... batch to keep rewrite cost linear."""
    run_times = get_collection_times(batch)
    results_df, store = run_concurrently(
        store.spark,
        lambda: materialize(feed.parse_lookup_results(batch)),
        lambda: _stage_prices_before(store, run_times),
    )
    days = {run_ts.date() for run_ts in run_times}
    items_df = catalog.explode_items(feed.get_found_documents(results_df))
    store = store.stage(
        append(
            PENDING_OFFERS,
            catalog.deduplicate_items(items_df).select(PENDING_OFFERS.columns),
        ),
        append(
            REJECTED_LOOKUPS,
            feed.get_malformed_lookups(results_df).subtract(
                store.read_days(REJECTED_LOOKUPS, days)
            ),
        ),
        append(
            REJECTED_ITEMS,
            catalog.get_rejected_items(items_df).subtract(
                store.read_days(REJECTED_ITEMS, days)
            ),
        ),
    )
    batch_counts = store.marks.get(_BATCHES_PER_DAY_KEY, {})
    batch_counts = batch_counts | {
        str(day): batch_counts.get(str(day), 0) + 1 for day in days
    }
    if days_to_compact := {
        day for day in days if batch_counts[str(day)].bit_count() == 1
    }:
        store = store.stage(
            replace_days(
                COLLECTED_OFFERS,
                read_collected_offers(store, lambda day: day in days_to_compact),
                days_to_compact,
            ),
            replace_days(
                PENDING_OFFERS, store.read_days(PENDING_OFFERS, ()), days_to_compact
            ),
        )
    return store.mark(_BATCHES_PER_DAY_KEY, batch_counts)


def _stage_prices_before(store: Store, run_times: list[datetime]) -> Store:
    """Stage the previous prices when a run's first lookup arrives, so later batches need not scan the history."""
    prepared_runs = store.marks.get(_PREPARED_RUNS_KEY, [])
    new_runs = [
        run_ts for run_ts in run_times if run_ts.isoformat() not in prepared_runs
    ]
    if not new_runs:
        return store
    previous_prices_df = latest_prices_before(store, new_runs).withColumnRenamed(
        "price", "old_price"
    )
    staged_store = store.stage(
        append(PRICES_BEFORE, previous_prices_df.select(PRICES_BEFORE.columns))
    )
    return staged_store.mark(
        _PREPARED_RUNS_KEY, [*prepared_runs, *map(datetime.isoformat, new_runs)]
    )
