"""Load catalog snapshots into a store.

All pending snapshots are loaded in one pass and one commit, with the same result as loading them one at a
time in chronological order. A run is registered in the same commit that publishes its rows, so loads are
atomic and idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    create_map,
    lit,
    unix_micros,
    when,
)

from shelfpulse.functions.clock import (
    get_collection_times,
    from_micros,
    instant,
    is_in_timestamps,
)
from shelfpulse.functions.offers import price_changed
from shelfpulse.operators import catalog
from shelfpulse.operators.changes import to_change_log_rows, with_old_prices
from shelfpulse.operators.ranking import assign_surrogate_ids
from shelfpulse.plans.dimensions import plan_category_writes, plan_item_writes
from shelfpulse.plans.history import (
    get_max_price_id,
    latest_prices_before,
    stage_latest_prices,
    stage_observations,
)
from shelfpulse.plans.index import stage_index_update_if_exists
from shelfpulse.schemas import MONEY_TYPE, PRICE_CHANGES, PRICES, REJECTED_ITEMS, RUNS
from shelfpulse.session import run_concurrently, materialize
from shelfpulse.sources.snapshots import Snapshot, read_snapshots
from shelfpulse.sources.store import Store, append
from shelfpulse.sources.tables import create_local_relation

log = logging.getLogger(__name__)


class Run(NamedTuple):
    id: int
    run_ts: datetime


@dataclass(frozen=True)
class Backlog:
    """The runs a load would register, and the timestamps of unloaded collections rejected as too old."""

    runs: list[Run]
    refused: list[datetime]

    @property
    def run_times(self) -> list[datetime]:
        return [run.run_ts for run in self.runs]


class RunReport(NamedTuple):
    """Row counts for a loaded run. Each item produces exactly one price row."""

    run_id: int
    run_ts: datetime
    items: int
    changes: int


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. `observations` holds the new price rows with `product_id` and `old_price`."""

    store: Store
    runs: list[RunReport]
    refused: list[datetime]
    observations: DataFrame

    def commit(self, store: Store | None = None) -> LoadResult:
        """Commit the staged runs. If given, `store` must be `self.store` with additional changes staged on top."""
        for run_ts in self.refused:
            log.warning(
                "refused the snapshot of %s: it is older than the latest run", run_ts
            )
        if not self.runs:
            return self
        store = (store or self.store).commit()
        for run in self.runs:
            log.info("run %d of %s: %d items and price rows, %d price changes", *run)
        return LoadResult(store, self.runs, self.refused, self.observations)


def find_backlog(store: Store, run_times: Sequence[datetime]) -> Backlog:
    """Find unloaded collections and assign the next available run ids to those newer than every registered run."""
    run_micros = unix_micros("run_ts")
    loaded_agg = collect_set(when(is_in_timestamps("run_ts", run_times), run_micros))
    last_id, last_micros, loaded_micros = (
        store.read(RUNS).agg(F.max("id"), F.max(run_micros), loaded_agg).first()
    )
    pending_times = sorted(set(run_times) - set(map(from_micros, loaded_micros)))
    late_times = [
        run_ts
        for run_ts in pending_times
        if last_micros is not None and run_ts <= from_micros(last_micros)
    ]
    return Backlog(
        [
            Run(*run)
            for run in enumerate(pending_times[len(late_times) :], (last_id or 0) + 1)
        ],
        late_times,
    )


def load_snapshots(
    store: Store, documents_df: DataFrame, run_times: Sequence[datetime] | None = None
) -> LoadResult:
    """Load the new snapshots in `documents_df`. Pass `run_times` to register empty snapshots as well."""
    backlog = find_backlog(
        store, get_collection_times(documents_df) if run_times is None else run_times
    )
    return stage_load(store, documents_df, backlog).commit()


def stage_published(store: Store, snapshots: Sequence[Snapshot]) -> LoadResult:
    """Stage a load of the given complete JSON snapshots. Only new snapshots are opened and staged."""
    backlog = find_backlog(store, [snapshot.run_ts for snapshot in snapshots])
    pending_snapshots = [
        snapshot for snapshot in snapshots if snapshot.run_ts in backlog.run_times
    ]
    return stage_load(store, read_snapshots(store.spark, pending_snapshots), backlog)


def stage_load(store: Store, documents_df: DataFrame, backlog: Backlog) -> LoadResult:
    """Stage all writes for the backlog. They are not visible to readers until `LoadResult.commit`."""
    spark = store.spark
    if not backlog.runs:
        empty_df = create_local_relation(
            spark, [], f"{PRICES.ddl}, product_id string, old_price {MONEY_TYPE}"
        )
        return LoadResult(store, [], backlog.refused, empty_df)

    pending_df = catalog.select_load_columns(
        documents_df.where(is_in_timestamps("run_ts", backlog.run_times))
    )
    documents_df, store = run_concurrently(
        spark, lambda: materialize(pending_df), lambda: stage_latest_prices(store)
    )
    items_df = catalog.explode_items(documents_df)
    observations_df, category_writes = run_concurrently(
        spark,
        lambda: _build_observations(
            store, catalog.deduplicate_items(items_df), backlog
        ),
        lambda: plan_category_writes(store, documents_df),
    )
    writes = [
        append(RUNS, create_local_relation(spark, backlog.runs, RUNS.ddl)),
        append(PRICE_CHANGES, to_change_log_rows(observations_df)),
        append(REJECTED_ITEMS, catalog.get_rejected_items(items_df)),
        *plan_item_writes(
            store, observations_df.withColumnRenamed("observed_at", "run_ts")
        ),
        *category_writes,
    ]
    staged, reports = run_concurrently(
        spark,
        lambda: stage_index_update_if_exists(
            stage_observations(store, observations_df.select(PRICES.columns), *writes)
        ),
        lambda: _build_run_reports(observations_df, backlog),
    )
    return LoadResult(
        staged,
        reports,
        backlog.refused,
        observations_df.select(*PRICES.columns, "product_id", "old_price"),
    )


def _build_observations(
    store: Store, items_df: DataFrame, backlog: Backlog
) -> DataFrame:
    """Convert deduplicated items to observations with a surrogate id, run id and previous price."""
    previous_prices_df = latest_prices_before(store, backlog.run_times)
    run_id_by_ts = create_map(
        *(value for run in backlog.runs for value in (instant(run.run_ts), lit(run.id)))
    )
    incoming_df = items_df.withColumn(
        "run_id", run_id_by_ts[col("run_ts")].cast("bigint")
    )
    observations_df = with_old_prices(
        incoming_df.withColumnRenamed("run_ts", "observed_at"), previous_prices_df
    )
    return assign_surrogate_ids(observations_df, after=get_max_price_id(store))


def _build_run_reports(observations_df: DataFrame, backlog: Backlog) -> list[RunReport]:
    counts_df = observations_df.groupBy("run_id").agg(
        count("*"), count_if(price_changed("old_price", "price"))
    )
    counts_by_run = {run_id: counts for run_id, *counts in counts_df.collect()}
    return [RunReport(*run, *counts_by_run.get(run.id, (0, 0))) for run in backlog.runs]
