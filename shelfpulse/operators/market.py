"""Store-wide metrics over time: assortment, price distributions and inflation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    exp,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lit,
    log,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfpulse.functions.clock import utc_day, utc_week
from shelfpulse.functions.offers import is_purchasable
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.observations import get_daily_prices, item_period_window
from shelfpulse.operators.ranking import (
    number_rows,
    percentile_position,
    compute_order_statistics,
)
from shelfpulse.operators.timeline import Timeline, nearest_non_null
from shelfpulse.operators.volatility import WINDOWS
from shelfpulse.schemas import ITEM_KEY

PERCENTILES = (10, 50, 90, 99)

# 2**14 HLL registers give a distinct count with a standard error of 0.8%, in 16 KB per day.
SKETCH_BITS = 14


def compute_assortment_churn(prices: DataFrame) -> DataFrame:
    """Count the items per run that are present, new, returning after an absence, or dropped since the previous run.

    Aggregating by run and last-seen run first yields a table whose size is independent of the catalog.
    Only that small table is needed to match each run to its predecessor.
    """
    item_runs = prices.select(*ITEM_KEY, "observed_at").distinct()
    with_last_seen = Timeline.of(prices).look_back(
        item_runs, seen_before=nearest_non_null(col("observed_at"))
    )
    transition_counts = with_last_seen.groupBy("observed_at", "seen_before").agg(
        count("*").alias("items")
    )
    runs = transition_counts.groupBy("observed_at").agg(
        F.sum("items").alias("item_count"),
        F.sum(when(isnull("seen_before"), col("items")).otherwise(0)).alias(
            "new_items"
        ),
        F.max(struct("seen_before", "items")).alias("closest"),
    )
    retained = when(
        col("closest.seen_before") == col("previous.observed_at"), col("closest.items")
    ).otherwise(0)
    return _with_previous_run(runs).select(
        "observed_at",
        "item_count",
        "new_items",
        (col("item_count") - col("new_items") - retained).alias("returned_items"),
        (coalesce("previous.item_count", lit(0)) - retained).alias("dropped_items"),
    )


def _with_previous_run(runs: DataFrame) -> DataFrame:
    """Add a `previous` struct with the timestamp and item count of the preceding run."""
    numbered = number_rows(runs, [], ["observed_at"])
    previous = numbered.selectExpr(
        "place + 1 AS place", "struct(observed_at, item_count) AS previous"
    )
    return numbered.join(previous, "place", "left")


def compute_daily_activity(prices: DataFrame) -> DataFrame:
    """Return the number of purchasable `observations` and a mergeable HLL sketch of their `items` per UTC day."""
    # Hash the SKU length too, so that ('1', '23') and ('12', '3') do not collide.
    item_hash = when(is_purchasable(), xxhash64(octet_length("sku"), *ITEM_KEY))
    return prices.groupBy(utc_day("observed_at").alias("day")).agg(
        count_if(is_purchasable()).alias("observations"),
        hll_sketch_agg(item_hash, SKETCH_BITS).alias("items"),
    )


def _activity_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("observations"), lit(0)).alias("observations"),
        hll_sketch_estimate(hll_union_agg("items")).alias("item_estimate"),
    ]


def estimate_active_items_between(
    activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the observation count and approximate distinct purchasable items for an inclusive date range.

    `activity` is the output of `compute_daily_activity`.
    """
    return activity.where(col("day").between(start_date, end_date)).agg(
        *_activity_aggregates()
    )


def estimate_trailing_active_items(
    activity: DataFrame, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return the observation count and approximate distinct purchasable items per day and trailing window.

    `activity` is the output of `compute_daily_activity`.
    """
    return (
        activity.withColumn("window_days", explode(lit(list(windows))))
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .withColumn("day", date_add("day", "age"))
        .join(activity.select("day"), "day", "left_semi")
        .groupBy("day", "window_days")
        .agg(*_activity_aggregates())
    )


def compute_weekly_price_quantiles(
    prices: DataFrame, departments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute price percentiles per department and UTC week.

    Prices are pre-aggregated per item and week before the join with departments. This reduces the data so
    much that exact percentiles are cheaper than a quantile sketch over all rows.
    """
    counts = (
        prices.where("price > 0")
        .groupBy(*ITEM_KEY, utc_week("observed_at").alias("week"), "price")
        .count()
    )
    positions = {
        f"p{percentile}": percentile_position(percentile) for percentile in percentiles
    }
    quantiles = compute_order_statistics(
        lookup_join(counts, departments, ITEM_KEY),
        ["department", "week"],
        "price",
        positions,
        weight="count",
    )
    return quantiles.withColumnRenamed("n", "observations")


def compute_department_price_index(
    prices: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute a chained price index per department and day, with base 100.

    Each link is the geometric mean of the price ratios of the items that were also priced on the
    department's previous day. Ratios are aggregated by the day on which their item was last priced, so the
    per-department window runs on aggregates rather than item-level rows.
    """
    item_window = item_period_window("day")
    price = col("price").cast("double")
    price_ratios = get_daily_prices(prices).select(
        *ITEM_KEY,
        "day",
        lag("day").over(item_window).alias("priced_before"),
        log(price / lag(price).over(item_window)).alias("log_ratio"),
    )
    daily = (
        price_ratios.join(departments, ITEM_KEY)
        .groupBy("department", "day", "priced_before")
        .agg(count("*").alias("items"), avg("log_ratio").alias("log_link"))
        .groupBy("department", "day")
        .agg(
            F.sum("items").alias("priced_items"),
            F.max(struct("priced_before", "items", "log_link")).alias("closest"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("day")
    has_matched_items = col("closest.priced_before") == lag("day").over(
        department_window
    )
    log_link = when(has_matched_items, col("closest.log_link")).otherwise(0.0)
    return daily.select(
        "department",
        "day",
        "priced_items",
        when(has_matched_items, col("closest.items"))
        .otherwise(0)
        .alias("matched_items"),
        exp(log_link).alias("link"),
        (100 * exp(F.sum(log_link).over(department_window))).alias("index_value"),
    )
