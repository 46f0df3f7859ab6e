"""Per-item price volatility over trailing windows, and the reports built on it.

All observations with a non-null price are weighted equally, including zero prices, unavailable offers and repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from shelfpulse.functions.clock import instant, utc_day
from shelfpulse.functions.display import format_money, format_percent
from shelfpulse.functions.identifiers import (
    CATEGORY_LEVEL_COLUMNS,
    category_level_columns,
    split_category_path,
)
from shelfpulse.functions.moments import (
    MOMENT_COLUMNS,
    STATISTIC_COLUMNS,
    price_to_moments,
    moments_to_statistics,
    sum_moments,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.observations import (
    MIN_SAMPLE_SIZE,
    item_period_window,
    filter_to_items,
)
from shelfpulse.operators.ranking import (
    get_first_row_per_group,
    get_top_rows,
    get_top_rows_per_group,
)
from shelfpulse.schemas import ITEM_KEY

WINDOWS = (7, 30, 90)
METRIC_KEY = [*ITEM_KEY, "window_days"]


def compute_window_moments(
    prices: DataFrame,
    window_ends: Sequence[datetime],
    windows: Sequence[int] = WINDOWS,
    previous_end: datetime | None = None,
) -> DataFrame:
    """Compute the price moments per item, window length and window end (`computed_at`).

    Window bounds are inclusive. A single scan counts the occurrences of each price in every window;
    prices rarely change, so this pre-aggregation leaves few rows for the exact arithmetic.

    If `previous_end` is given, return the incremental delta to add to the moments of the windows ending
    at that time: rows entering a window have weight +1, rows leaving it have weight -1, and no others are read.
    """

    def count_in_window(end: datetime, days: int) -> Column:
        return count_if(col("observed_at").between(instant(end, days), instant(end)))

    def build_weight(end: datetime, days: int) -> Column:
        count = (
            count_in_window(end, days) - count_in_window(previous_end, days)
            if previous_end
            else count_in_window(end, days)
        )
        return struct(
            instant(end).alias("computed_at"),
            lit(days).alias("window_days"),
            count.alias("weight"),
        )

    periods = get_required_periods(window_ends, windows, previous_end)
    in_required_period = reduce(
        or_,
        (
            col("observed_at").between(instant(start), instant(end))
            for start, end in periods
        ),
    )
    return (
        prices.where(isnotnull("price") & in_required_period)
        .groupBy(*ITEM_KEY, "price")
        .agg(
            array(
                *(build_weight(end, days) for end in window_ends for days in windows)
            ).alias("weights")
        )
        .select(*ITEM_KEY, "price", inline_outer("weights"))
        .where("weight <> 0")
        .select(*METRIC_KEY, "computed_at", *price_to_moments("weight"))
        .groupBy(*METRIC_KEY, "computed_at")
        .agg(*sum_moments())
    )


def get_required_periods(
    window_ends: Sequence[datetime],
    windows: Sequence[int],
    previous_end: datetime | None = None,
) -> list[tuple[datetime, datetime]]:
    """Return the inclusive time ranges that `compute_window_moments` needs to read."""
    timestamps = [ts.astimezone(UTC) for ts in (*window_ends, previous_end) if ts]
    earliest = min(timestamps)
    latest = max(timestamps)
    if previous_end is None:
        return [(earliest - timedelta(days=max(windows)), latest)]
    return [
        (earliest - timedelta(days=days), latest - timedelta(days=days))
        for days in (0, *windows)
    ]


def compute_volatility_metrics(
    moments: DataFrame, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute the standard deviation, mean and CV from window moments with at least `min_sample` prices."""
    return moments.where(col("sample_size") >= min_sample).select(
        *METRIC_KEY, *moments_to_statistics(), "computed_at"
    )


def volatility_metrics(
    prices: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = WINDOWS,
    min_sample: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Compute the standard deviation, mean and CV per item over the trailing windows ending at `as_of`."""
    return compute_volatility_metrics(
        compute_window_moments(prices, [as_of], windows), min_sample
    )


def upsert_metrics(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest row of `updates` per item and window, keeping existing rows that have no update."""
    combined = existing.withColumn("_fresh", lit(False)).unionByName(
        updates.withColumn("_fresh", lit(True))
    )
    return get_first_row_per_group(
        combined, METRIC_KEY, [desc("_fresh"), desc("computed_at")]
    ).drop("_fresh")


def volatility_coverage(
    prices: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = WINDOWS,
    min_sample: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Count the observed items per window, and how many had enough, too few or no prices."""
    observed_at = col("observed_at")
    in_window = {days: observed_at >= instant(as_of, days) for days in windows}
    item_price_counts = (
        prices.where(observed_at.between(instant(as_of, max(windows)), instant(as_of)))
        .groupBy(*ITEM_KEY)
        .agg(
            *(
                F.sum(when(in_window[days], isnotnull("price").cast("int"))).alias(
                    f"n{days}"
                )
                for days in windows
            )
        )
    )

    def summarize_window(days: int) -> Column:
        price_count = col(f"n{days}")
        return struct(
            lit(days).alias("window_days"),
            F.count(price_count).alias("observed_items"),
            count_if(price_count >= min_sample).alias("computed_items"),
            count_if(price_count.between(1, min_sample - 1)).alias("short_items"),
            count_if(price_count == 0).alias("unpriced_items"),
        )

    return item_price_counts.agg(
        array(*map(summarize_window, windows)).alias("windows")
    ).select(inline("windows"))


def volatility_backtest(
    prices: DataFrame, window_days: int = 30, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute each item's metrics as of the end of every UTC day on which it was observed.

    Each window is the difference of two cumulative sums of daily moments, so cost is independent of window length.
    """
    row_moments = prices.select(
        *ITEM_KEY, utc_day("observed_at").alias("day"), *price_to_moments()
    )
    daily_moments = row_moments.groupBy(*ITEM_KEY, "day").agg(*sum_moments())
    day_window = item_period_window(unix_date("day"))
    cumulative_frame = day_window.rangeBetween(Window.unboundedPreceding, 0)
    lagged_frame = day_window.rangeBetween(Window.unboundedPreceding, -window_days)
    trailing_moments = {
        name: F.sum(name).over(cumulative_frame)
        - coalesce(F.sum(name).over(lagged_frame), lit(0))
        for name in MOMENT_COLUMNS
    }
    return (
        daily_moments.withColumns(trailing_moments)
        .where(col("sample_size") >= min_sample)
        .select(*ITEM_KEY, "day", *moments_to_statistics())
    )


def _volatility_sort_order() -> list[Column | str]:
    return [desc_nulls_last("cv"), *ITEM_KEY]


def top_volatile(
    metrics: DataFrame,
    products: DataFrame,
    window_days: int = 30,
    limit: int = 50,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the catalog items with the highest CV in one window. `also` lists extra `metrics` columns to include."""
    enriched = metrics.where(col("window_days") == window_days).join(products, ITEM_KEY)
    projected = enriched.select(
        *ITEM_KEY, "name", "brand", "image", "url", *STATISTIC_COLUMNS, *also
    )
    return get_top_rows(projected, _volatility_sort_order(), limit)


def volatility_leaderboard(
    metrics: DataFrame, products: DataFrame, limit: int = 50
) -> DataFrame:
    """Rank the most volatile catalog items per window, with CV as a percentage of the window's maximum."""
    enriched = metrics.join(products, ITEM_KEY).select(
        "window_days", *ITEM_KEY, "name", "brand", "mean_price", "cv"
    )
    top_items = get_top_rows_per_group(
        enriched, ["window_days"], _volatility_sort_order(), limit
    )
    # Scale to whole millionths so floating-point error cannot round an exact half in the wrong direction.
    scaled_cv = rint(col("cv") * 1e6)
    max_scaled_cv = F.max(scaled_cv).over(Window.partitionBy("window_days"))
    relative_cv = when(
        max_scaled_cv > 0, F.round(scaled_cv * 100 / max_scaled_cv, 1)
    ).when(isnotnull("cv"), 0.0)
    return top_items.select(
        "window_days",
        "place",
        *ITEM_KEY,
        "name",
        "brand",
        "mean_price",
        "cv",
        relative_cv.alias("relative_cv"),
    )


def item_volatility(prices: DataFrame, items: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the metrics for the given items only, numbering each item's rows by ascending window length."""
    (item_prices,) = filter_to_items(items, prices)
    row_number = F.row_number().over(
        Window.partitionBy(*ITEM_KEY).orderBy("window_days")
    )
    return volatility_metrics(item_prices, as_of).select(
        *METRIC_KEY, row_number.alias("place"), *STATISTIC_COLUMNS
    )


def volatility_cards(metrics: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Build one display-ready card per window for each item in `metrics`; `has_data` is false for empty cards."""

    def build_card(days: int) -> Column:
        values = (
            F.max(when(col("window_days") == days, col(name))).alias(name)
            for name in STATISTIC_COLUMNS
        )
        return struct(lit(days).alias("window_days"), *values)

    cards = metrics.groupBy(*ITEM_KEY).agg(
        array(*map(build_card, windows)).alias("cards")
    )
    return cards.select(*ITEM_KEY, inline("cards")).select(
        *METRIC_KEY,
        isnotnull("sample_size").alias("has_data"),
        "cv",
        "sample_size",
        format_percent(col("cv")).alias("cv_text"),
        format_money(col("mean_price")).alias("mean_text"),
        format_money(col("stddev_price")).alias("stddev_text"),
    )


def category_volatility(metrics: DataFrame, item_paths: DataFrame) -> DataFrame:
    """Roll up one window's CV over the category tree. Each item counts once per node, and always at the root."""
    path_segments = split_category_path()
    depths = sequence(
        lit(1), least(size(path_segments), lit(len(CATEGORY_LEVEL_COLUMNS)))
    )
    ancestors = transform(depths, lambda depth: F.slice(path_segments, 1, depth))
    item_nodes = item_paths.select(
        *ITEM_KEY, explode(ancestors).alias("node")
    ).distinct()
    item_cvs = metrics.where(isnotnull("cv")).select(*ITEM_KEY, "cv")
    root_rows = item_cvs.withColumn("node", array().cast("array<string>"))
    # Sum as decimal so the mean is deterministic regardless of row order.
    mean_cv = F.sum(col("cv").cast("decimal(28,6)")).cast("double") / F.count("*")
    return (
        lookup_join(item_nodes, item_cvs, ITEM_KEY)
        .unionByName(root_rows)
        .groupBy("node")
        .agg(
            F.count("*").alias("item_count"),
            mean_cv.alias("mean_cv"),
            F.max("cv").alias("max_cv"),
        )
        .select(
            size("node").alias("depth"),
            *category_level_columns(col("node")),
            "item_count",
            "mean_cv",
            "max_cv",
        )
    )
