"""The twice-daily job: collect the landed feed, load it, refresh volatility."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfpulse.functions.clock import get_collection_times, is_after, get_max_timestamp
from shelfpulse.plans.collect import CollectionResult, collect_catalog
from shelfpulse.plans.load import LoadResult, stage_published
from shelfpulse.plans.refresh import (
    RefreshResult,
    add_pending_refreshes,
    get_pending_refreshes,
    refresh_volatility,
)
from shelfpulse.schemas import RUNS
from shelfpulse.sources.snapshots import Snapshot, list_snapshots
from shelfpulse.sources.store import Store


@dataclass(frozen=True)
class ScheduledRunResult:
    """The result of each pipeline stage. The final store is `refresh.store`."""

    collections: list[CollectionResult]
    load: LoadResult
    refresh: RefreshResult


def run_scheduled_pipeline(
    store: Store, pages_df: DataFrame, snapshot_root: str, site: str
) -> ScheduledRunResult:
    """Run collect, load and refresh for every collection in `pages_df` that is newer than the store's latest run.

    A failing stage raises, so downstream stages do not start. Each stage derives its pending work from the previous
    stage's published output, so a restarted job resumes without repeating completed work.
    """
    last_run_ts = get_max_timestamp(store.read(RUNS), "run_ts")
    pending_times = get_collection_times(
        pages_df.where(is_after("run_ts", last_run_ts))
    )
    published_times = {
        snapshot.run_ts
        for snapshot in list_snapshots(store.spark, snapshot_root, after=last_run_ts)
    }
    collections = collect_catalog(
        pages_df,
        snapshot_root,
        site,
        [run_ts for run_ts in pending_times if run_ts not in published_times],
    )
    snapshots = list_snapshots(store.spark, snapshot_root, after=last_run_ts)
    return ScheduledRunResult(collections, *load_and_refresh(store, snapshots))


def load_and_refresh(
    store: Store, snapshots: Sequence[Snapshot]
) -> tuple[LoadResult, RefreshResult]:
    """Load any new `snapshots`, then refresh volatility as of each run with a pending refresh."""
    load_result = stage_published(store, snapshots)
    load_result = load_result.commit(
        add_pending_refreshes(
            load_result.store, [run.run_ts for run in load_result.runs]
        )
    )
    return load_result, refresh_volatility(
        load_result.store, *get_pending_refreshes(load_result.store)
    )
