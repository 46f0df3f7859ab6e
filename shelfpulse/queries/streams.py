"""Queries that run the streaming jobs over a data directory.

Each query replays a whole table in several batches, restarting the job from its checkpoint for every
batch, and returns the table that the job maintains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfpulse.functions.clock import get_collection_times
from shelfpulse.operators.joins import lookup_join
from shelfpulse.queries.settings import create_working_store
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    LOOKUP_RESPONSES,
    PRICE_CHANGES,
    PRICES,
    RUNS,
    VOLATILITY_METRICS,
    Table,
)
from shelfpulse.session import new_work_path
from shelfpulse.sources.snapshots import write_snapshots
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table
from shelfpulse.streaming import lookups, observations
from shelfpulse.streaming.replay import StreamingJob, replay
from shelfpulse.streaming.snapshots import start_ingest


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    order: Column,
    job: StreamingJob,
    root: str = "",
) -> Store:
    return replay(
        read_table(spark, data_dir, table),
        table,
        order,
        job,
        root or new_work_path(spark, "store"),
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshots as they are published, refreshing volatility after each, and return the metrics.

    The job first processes all snapshots except the latest, which it picks up after a restart.
    """
    documents = read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    store_root = create_working_store(spark, data_dir).root
    snapshot_root = new_work_path(spark, "snapshots")
    run_times = get_collection_times(documents)
    for batch_run_times in filter(None, (run_times[:-1], run_times[-1:])):
        write_snapshots(documents, batch_run_times, snapshot_root)
        start_ingest(spark, snapshot_root, store_root).awaitTermination()
    store = Store.open(spark, store_root)
    runs = store.read(RUNS).selectExpr("run_ts AS computed_at", "id AS run_id")
    return lookup_join(store.read(VOLATILITY_METRICS), runs, ["computed_at"])


def price_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations in event-time order and return the resulting change log.

    The state holding each item's last price never expires, so the output matches the batch change log.
    """
    store = _replay_table(
        spark, data_dir, PRICES, col("observed_at"), observations.start_price_changes
    )
    return store.read(PRICE_CHANGES).drop("run_id")


def latest_offer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations in ingestion order, including late data, and return the current offers.

    One row per item. A late row can move `first_observed_at` earlier, but never overwrites a newer offer.
    """
    store = _replay_table(
        spark, data_dir, PRICES, col("id"), observations.start_current_offers
    )
    return store.read(observations.CURRENT_OFFERS)


def daily_price_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream observations in ingestion order and return each item's daily open, high, low and close (OHLC).

    A late row updates the bar for its day, no matter how late it arrives.
    """
    return observations.read_price_bars(
        _replay_table(spark, data_dir, PRICES, col("id"), observations.start_price_bars)
    )


def sliding_volatility_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility per item over 7-day windows that slide by one day.

    One row per item and window with at least ten prices. Windows start at every UTC midnight, and open windows are
    included.
    """
    store = _replay_table(
        spark,
        data_dir,
        PRICES,
        col("observed_at"),
        observations.start_sliding_volatility,
    )
    return observations.read_sliding_volatility(store)


def lookup_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load offers from lookup responses as they arrive and compare each with its last price before the collection.

    Looking up a whole catalog takes hours, so this exposes price changes while the collection is still running.
    One row per collection and item.
    """
    root = create_working_store(spark, data_dir, PRICES).root
    store = _replay_table(
        spark,
        data_dir,
        LOOKUP_RESPONSES,
        F.hash("product_id"),
        lookups.start_lookup_load,
        root,
    )
    return lookups.read_collected_offers(store).drop("item_pos")


def lookup_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups per collection and outcome, to help diagnose missing products.

    Throttling and errors mean the fetcher should slow down, while malformed products mean the feed has changed.
    """
    store = _replay_table(
        spark,
        data_dir,
        LOOKUP_RESPONSES,
        F.hash("product_id"),
        lookups.start_lookup_health,
    )
    return store.read(lookups.LOOKUP_HEALTH)
