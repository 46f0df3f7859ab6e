"""Backfill late-arriving snapshots into the price history.

The regular load rejects snapshots older than the latest run, because it compares each item only with its latest price.
A late observation falls between two stored ones, so it can also add, remove or alter the change logged for the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.functions.clock import get_collection_times, is_in_timestamps
from shelfpulse.operators import catalog
from shelfpulse.operators.changes import with_previous_price
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.timeline import adjacent_row
from shelfpulse.plans.dimensions import plan_category_writes, plan_item_writes
from shelfpulse.plans.history import LateMergePlan, plan_late_merge, stage_observations
from shelfpulse.plans.index import stage_index_update_if_exists
from shelfpulse.plans.load import Run, find_backlog
from shelfpulse.schemas import MONEY_TYPE, PRICES, REJECTED_ITEMS, RUNS
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.store import Store, append
from shelfpulse.sources.tables import create_local_relation

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LateLoadResult:
    """The store after a late load, its new runs, and their price rows with `old_price` and `next_price`."""

    store: Store
    runs: list[Run]
    observations: DataFrame


def load_late_snapshots(
    store: Store, documents_df: DataFrame, run_times: Sequence[datetime] | None = None
) -> LateLoadResult:
    """Load the unregistered snapshots that are older than the latest run in one commit, ignoring all others.

    Snapshots, including empty ones, get the next available run ids in chronological order. An item is skipped if the
    history already has it at the snapshot's timestamp. A rerun is a no-op.
    """
    spark = store.spark
    late_times = find_backlog(
        store, get_collection_times(documents_df) if run_times is None else run_times
    ).refused
    if not late_times:
        return LateLoadResult(
            store,
            [],
            create_local_relation(
                spark,
                [],
                f"{PRICES.ddl}, old_price {MONEY_TYPE}, next_price {MONEY_TYPE}",
            ),
        )
    runs = [
        Run(*run)
        for run in enumerate(
            late_times, store.read(RUNS).agg(F.max("id")).first()[0] + 1
        )
    ]
    new_runs_df = create_local_relation(spark, runs, RUNS.ddl)

    documents_df = materialize(
        catalog.select_load_columns(
            documents_df.where(is_in_timestamps("run_ts", late_times))
        )
    )
    items_df = catalog.explode_items(documents_df)
    deduplicated_df = materialize(
        lookup_join(catalog.deduplicate_items(items_df), new_runs_df, ["run_ts"])
    )
    late_df = deduplicated_df.withColumns(
        {"run_id": col("id"), "observed_at": col("run_ts")}
    ).select(PRICES.columns)
    merge_plan, category_writes = run_concurrently(
        spark,
        lambda: plan_late_merge(store, late_df),
        lambda: plan_category_writes(store, documents_df),
    )
    appended_df = deduplicated_df.join(
        merge_plan.added.withColumnRenamed("observed_at", "run_ts"),
        catalog.SNAPSHOT_ITEM_KEY,
        "left_semi",
    )
    writes = [
        merge_plan.log_write,
        append(RUNS, new_runs_df),
        append(REJECTED_ITEMS, catalog.get_rejected_items(items_df)),
        *plan_item_writes(store, appended_df, late=True),
        *category_writes,
    ]
    store = stage_index_update_if_exists(
        stage_observations(store, merge_plan.added, *writes)
    ).commit()
    for run in runs:
        log.info("run %d of %s was loaded late", *run)
    return LateLoadResult(store, runs, _with_adjacent_prices(merge_plan))


def _with_adjacent_prices(merge_plan: LateMergePlan) -> DataFrame:
    history_df = merge_plan.timeline.look_ahead(
        with_previous_price(merge_plan.history, merge_plan.timeline),
        next=adjacent_row("price"),
    )
    added_df = history_df.join(merge_plan.added, "id", "left_semi")
    return added_df.select(
        *PRICES.columns, "old_price", col("next.price").alias("next_price")
    )
