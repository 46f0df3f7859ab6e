"""A forecast of each item's median price in the coming week.

Prices tend to revert to their four-week median (`level`): quickly after a discount, slowly otherwise.
The weekly mean reversion rate is estimated from all weeks before the cutoff.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    unix_micros,
    when,
)

from shelfpulse.functions.clock import MICROS_PER_DAY, to_micros
from shelfpulse.functions.offers import is_discounted
from shelfpulse.operators.observations import MIN_SAMPLE_SIZE, item_period_window
from shelfpulse.operators.ranking import compute_median_bounds
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

HORIZON_DAYS = 7
LEVEL_WEEKS = 4

# A last price that differs from the level by more than this factor is treated as a feed error.
OUTLIER_FACTOR = 4

# Shrinks the reversion rates towards 0 (a naive last-price forecast) when data is sparse.
RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ForecastQuality:
    """Root mean square log errors over the items that have an actual price."""

    items: int
    error: float | None
    last_price_error: float | None


def forecast_prices(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Return `last_price` and `forecast_price` for every item with enough history and a price in the last week.

    Data after `cutoff` is only used to fill `actual_price` where the following week is known.
    """
    features = materialize(_build_weekly_features(prices, cutoff))
    last_price = col("last_price").cast("double")
    level = col("level").cast("double")
    base_price = when(
        F.abs(log(last_price / level)) > math.log(OUTLIER_FACTOR), level
    ).otherwise(last_price)
    log_gap = _clip(log(level / base_price), -1, 1)
    log_change = _clip(log(col("actual_price") / base_price), -1, 1)

    fitted_rates = (
        features.where("week < 0 AND actual_price IS NOT NULL")
        .groupBy("discounted")
        .agg(
            F.round(
                _clip(
                    F.sum(log_gap * log_change)
                    / (F.sum(log_gap * log_gap) + RIDGE_PENALTY),
                    0,
                    1,
                ),
                6,
            )
        )
    )
    reversion_rates = dict(fitted_rates.collect())
    rate = when(col("discounted"), reversion_rates.get(True, 0.0)).otherwise(
        reversion_rates.get(False, 0.0)
    )
    forecast = (base_price * exp(rate * log_gap)).alias("forecast_price")
    return features.where("week = 0").select(
        *ITEM_KEY, "last_price", "actual_price", forecast
    )


def evaluate_forecasts(forecasts: DataFrame) -> ForecastQuality:
    def rmsle(prediction_col: str) -> Column:
        return sqrt(
            avg(F.pow(log(col(prediction_col).cast("double") / col("actual_price")), 2))
        )

    metrics = forecasts.agg(
        count("actual_price"), rmsle("forecast_price"), rmsle("last_price")
    )
    return ForecastQuality(*metrics.first())


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(lit(float(low)), least(lit(float(high)), value))


def _build_weekly_features(prices: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each item's end-of-week features for the week ending at the cutoff (week 0) and all earlier weeks."""
    week = col("week")
    week_offset = ceil(
        (unix_micros("observed_at") - to_micros(cutoff))
        / (HORIZON_DAYS * MICROS_PER_DAY)
    )
    observation = struct(
        "observed_at", "id", "price", is_discounted().alias("discounted")
    )
    price_counts = materialize(
        prices.where("price > 0")
        .withColumn("week", week_offset)
        .where(week <= 1)
        .groupBy(*ITEM_KEY, "week", "price")
        .agg(count("*").alias("rows"), F.max(observation).alias("last"))
    )
    is_feature_week = week <= 0
    weekly_stats = (
        price_counts.groupBy(*ITEM_KEY, "week")
        .agg(F.sum("rows").alias("rows"), F.max("last").alias("last"))
        .withColumn("sample_size", F.sum("rows").over(item_period_window("week")))
        .where(is_feature_week & (col("sample_size") >= MIN_SAMPLE_SIZE))
    )
    # A week's prices provide the previous week's label and feed the level of that week and the next three.
    shifted = price_counts.withColumn(
        "shift", explode(sequence(lit(-1), lit(LEVEL_WEEKS - 1)))
    ).withColumns({"week": week + col("shift"), "is_outcome": col("shift") < 0})
    medians = (
        compute_median_bounds(
            shifted.where(is_feature_week),
            [*ITEM_KEY, "week", "is_outcome"],
            "price",
            weight="rows",
        )
        .groupBy(*ITEM_KEY, "week")
        .agg(
            F.max(when(col("is_outcome"), col("lower_middle"))).alias("actual_price"),
            F.max(when(~col("is_outcome"), col("lower_middle"))).alias("level"),
        )
    )
    return weekly_stats.join(medians, [*ITEM_KEY, "week"]).select(
        *ITEM_KEY,
        "week",
        col("last.price").alias("last_price"),
        "last.discounted",
        "level",
        "actual_price",
    )
