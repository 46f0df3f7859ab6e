"""Deduplication and aggregation of the price history, shared by the other operators.

An item that is listed under many products is recorded many times per run and can heavily skew the
history. Each operation here reduces such a hot key before any shuffle, to one row per run, per day or
per item.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    unix_micros,
)

from shelfpulse.functions.clock import (
    EPOCH,
    instant,
    get_max_timestamp,
    to_micros,
    utc_day,
)
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.operators.ranking import get_first_row_per_group, compute_median_bounds
from shelfpulse.schemas import ITEM_KEY

MIN_SAMPLE_SIZE = 10

# Items with more rows than this are deduplicated to one row per run before being shuffled to a single task.
MAX_ROWS_PER_ITEM = 10_000


def latest_first_order() -> list[Column]:
    """Return a latest-first sort order. IDs only break ties: a late-arriving row has a higher ID but an older time."""
    return [desc("observed_at"), desc("id")]


def item_period_window(period: Column | str) -> WindowSpec:
    """Return a per-item window ordered by `period`. Use only on data reduced to one row per item and day or week."""
    return Window.partitionBy(*ITEM_KEY).orderBy(period)


def get_latest_observation_time(prices: DataFrame) -> datetime:
    """Return the latest observation timestamp, used as the as-of time in reports.

    Falls back to the epoch for an empty history, where the value does not matter.
    """
    return get_max_timestamp(prices, "observed_at") or EPOCH


def filter_to_items(items: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each table with the given items. A small item set is broadcast to filter without a shuffle."""
    item_keys = broadcast_if_small(items.select(*ITEM_KEY).distinct())
    return [lookup_join(table, item_keys, ITEM_KEY, "left_semi") for table in tables]


def get_latest_observations(prices: DataFrame) -> DataFrame:
    """Return the latest observation for each item, even if its price is null."""
    return get_first_row_per_group(prices, ITEM_KEY, latest_first_order())


def deduplicate_observations(prices: DataFrame) -> DataFrame:
    """Deduplicate to one row per item and run timestamp, keeping the row stored last (highest `id`)."""
    keys = [*ITEM_KEY, "observed_at"]
    # Separate fixed-width aggregates stay in a hash aggregation, and unused ones are pruned from the scan.
    value_aggs = [
        max_by(name, "id").alias(name)
        for name in prices.columns
        if name not in (*keys, "id")
    ]
    return prices.groupBy(*keys).agg(F.max("id").alias("id"), *value_aggs)


def deduplicate_partitioned_by_item(prices: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_observations`, leaving the output partitioned by item and sorted by time.

    Downstream per-item windows then need no further shuffle. Most items already have about one row per run,
    so only hot keys justify an extra shuffle to pre-aggregate them.
    """
    row_counts = prices.groupBy(*ITEM_KEY).count()
    hot_keys = broadcast_if_small(
        row_counts.where(col("count") > MAX_ROWS_PER_ITEM).select(*ITEM_KEY)
    )
    deduplicated_hot_rows = deduplicate_observations(
        lookup_join(prices, hot_keys, ITEM_KEY, "left_semi")
    )
    combined = lookup_join(prices, hot_keys, ITEM_KEY, "left_anti").unionByName(
        deduplicated_hot_rows
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("observed_at", "id")
    next_has_same_timestamp = (
        lead("observed_at").over(item_window).eqNullSafe(col("observed_at"))
    )
    is_superseded = (
        lead(lit(True), 1, False).over(item_window) & next_has_same_timestamp
    )
    return (
        combined.withColumn("_superseded", is_superseded)
        .where("NOT _superseded")
        .drop("_superseded")
    )


def deduplicate_around_period(
    prices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return deduplicated observations from `start` to `end`, plus each item's nearest one on either side."""
    micros = unix_micros("observed_at")
    clamped = greatest(
        lit(to_micros(start) - 1), least(lit(to_micros(end) + 1), micros)
    )
    nearest_first = [F.abs(micros - col("_clamped")), desc("id")]
    deduplicated = get_first_row_per_group(
        prices.withColumn("_clamped", clamped), [*ITEM_KEY, "_clamped"], nearest_first
    )
    return deduplicated.drop("_clamped")


def get_daily_prices(prices: DataFrame) -> DataFrame:
    """Return each item's last positive price per UTC day as `sku, ean, day, price`."""
    priced = prices.where("price > 0").withColumn("day", utc_day("observed_at"))
    return get_first_row_per_group(
        priced, [*ITEM_KEY, "day"], latest_first_order()
    ).select(*ITEM_KEY, "day", "price")


def compute_median_prices(
    prices: DataFrame, min_sample: int = MIN_SAMPLE_SIZE, weight: str | None = None
) -> DataFrame:
    """Return the exact lower median of each item's positive prices as `sku, ean, usual_price`.

    Items with fewer than `min_sample` positive prices are excluded. `weight` names an optional column of
    frequency weights.
    """
    median_bounds = compute_median_bounds(
        prices.where("price > 0"), ITEM_KEY, "price", weight
    )
    return median_bounds.where(col("n") >= min_sample).select(
        *ITEM_KEY, col("lower_middle").alias("usual_price")
    )


def get_latest_before(prices: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return each item's latest row strictly before each of `run_times` (added as `run_ts`), in a single scan."""
    later_runs = F.filter(
        array(*map(instant, run_times)), lambda run_ts: run_ts > col("observed_at")
    )
    interval_index = sum(
        (col("observed_at") >= instant(run_ts)).cast("int") for run_ts in run_times
    )
    earlier_rows = prices.where(
        col("observed_at") < instant(max(run_times))
    ).withColumn("_passed", interval_index)
    latest_per_interval = get_first_row_per_group(
        earlier_rows, [*ITEM_KEY, "_passed"], latest_first_order()
    ).drop("_passed")
    candidates = latest_per_interval.withColumn("run_ts", explode(later_runs))
    return get_first_row_per_group(
        candidates, [*ITEM_KEY, "run_ts"], latest_first_order()
    )
