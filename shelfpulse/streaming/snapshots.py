"""Ingest catalog snapshots as they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.plans.scheduled import load_and_refresh
from shelfpulse.sources.snapshots import (
    MARKER_DDL,
    Snapshot,
    get_latest_revisions,
    get_markers_path,
)
from shelfpulse.sources.store import Store
from shelfpulse.streaming.runner import start_foreach_batch


def start_ingest(
    spark: SparkSession, snapshot_root: str, store_root: str, every: str | None = None
) -> StreamingQuery:
    """Watch a snapshot directory, load each complete snapshot once, and then refresh the volatility metrics.

    The stream reads completion markers, one small row per snapshot, so it never loads a partially written
    snapshot. The store's run records track what was loaded, making loads idempotent across redeliveries and restarts.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        snapshots = get_latest_revisions(
            Snapshot.from_marker(marker.asDict()) for marker in batch_df.collect()
        )
        load_and_refresh(Store.open(spark, store_root), snapshots)

    markers_df = spark.readStream.schema(MARKER_DDL).json(
        f"{get_markers_path(snapshot_root)}/*.json", mode="FAILFAST"
    )
    return start_foreach_batch(
        markers_df, store_root, "ingest", load_batch, every=every
    )
