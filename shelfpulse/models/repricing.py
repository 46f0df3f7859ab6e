"""Predict the probability that an item's price has changed when it is next observed.

A logistic regression on repricing frequency and recency, discount status, time since the previous
observation, and the half day of the week. Features are binned, so that the history aggregates
into a small table of distinct feature combinations before the model is fitted.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    pmod,
    rint,
    unix_seconds,
    when,
)

from shelfpulse.functions.clock import SECONDS_PER_DAY, instant
from shelfpulse.functions.offers import is_discounted
from shelfpulse.operators.observations import deduplicate_observations
from shelfpulse.operators.timeline import (
    Timeline,
    nearest_non_null,
    adjacent_row,
    total,
)
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

HALF_DAYS_PER_WEEK = 14

# Smooth each item's change rate with a prior of one change in twenty observations.
PRIOR_CHANGES, PRIOR_CASES = 1, 20

# Discounts more recent than this tend to end soon; older ones are permanent list prices.
PROMOTION_DAYS = 8

_FEATURES = ["liveliness", "idle", "unobserved", "promoted", "half_day"]
_SCORE_BINS = 10_000


@dataclass(frozen=True)
class ChangePredictions:
    """`cases` has `sku, ean, observed_at, changed, probability`; `training_share` is the base rate."""

    cases: DataFrame
    training_share: float


@dataclass(frozen=True)
class PredictionQuality:
    cases: int
    area_under_roc: float | None
    squared_error: float | None
    base_rate_squared_error: float | None


def predict_changes(prices: DataFrame, cutoff: datetime) -> ChangePredictions:
    """Train on the examples up to `cutoff` and score each later one, using only observations that precede it."""
    is_holdout = col("observed_at") > instant(cutoff)
    # Aggregate both splits in one pass: holdout examples keep their key, training examples group by features only.
    grouped = materialize(
        _build_examples(prices)
        .groupBy(
            *(
                when(is_holdout, col(key)).alias(key)
                for key in (*ITEM_KEY, "observed_at")
            ),
            *_FEATURES,
        )
        .agg(count("*").alias("cases"), count_if("changed").alias("changes"))
    )
    training = grouped.where(isnull("observed_at"))
    n_examples, n_changes = training.agg(F.sum("cases"), F.sum("changes")).first()
    base_rate = n_changes / n_examples if n_examples else PRIOR_CHANGES / PRIOR_CASES
    probability = (
        _fit_probability_expr(training)
        if n_examples and 0 < n_changes < n_examples
        else lit(base_rate)
    )
    scored = grouped.where(isnotnull("observed_at")).select(
        *ITEM_KEY,
        "observed_at",
        (col("changes") > 0).alias("changed"),
        probability.alias("probability"),
    )
    return ChangePredictions(scored, base_rate)


def evaluate_predictions(predictions: ChangePredictions) -> PredictionQuality:
    """Compute the ROC AUC from a histogram of scores, and the mean squared errors of the model and the base rate."""
    label = col("changed").cast("double")
    bins = predictions.cases.groupBy(
        floor(col("probability") * _SCORE_BINS).alias("bin")
    ).agg(
        count_if("changed").alias("changed"),
        count_if(~col("changed")).alias("unchanged"),
        F.sum(F.pow(col("probability") - label, 2)).alias("squares"),
    )
    positives = negatives = concordant_pairs = sse = 0
    for row in sorted(bins.collect()):
        concordant_pairs += row.changed * (negatives + row.unchanged / 2)
        positives = positives + row.changed
        negatives = negatives + row.unchanged
        sse = sse + row.squares
    n_examples = positives + negatives
    base_rate = predictions.training_share
    if not n_examples:
        return PredictionQuality(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return PredictionQuality(
        n_examples,
        auc,
        sse / n_examples,
        (positives * (1 - base_rate) ** 2 + negatives * base_rate**2) / n_examples,
    )


def _build_examples(prices: DataFrame) -> DataFrame:
    """Build a labelled example with point-in-time features for each observation with a known price and previous price."""
    timeline = Timeline.of(prices)
    epoch_days = unix_seconds("observed_at") / SECONDS_PER_DAY
    changed = col("changed")
    previous = adjacent_row(
        "price", epoch_days.alias("days"), is_discounted().alias("discounted")
    )
    with_previous = timeline.look_back(
        deduplicate_observations(prices), previous=previous
    )
    with_history = timeline.look_back(
        with_previous.withColumn("changed", col("price") != col("previous.price")),
        past_changes=total(changed.cast("int")),
        past_cases=total(changed.isNotNull().cast("int")),
        quiet_since=nearest_non_null(when(changed | isnull("previous"), epoch_days)),
    )
    change_rate = (col("past_changes") + PRIOR_CHANGES) / (
        col("past_cases") + PRIOR_CASES
    )
    days_since_change = epoch_days - col("quiet_since")

    def quantize(value: Column, step: float) -> Column:
        return rint(value / step) * step

    return with_history.where(changed.isNotNull()).withColumns(
        {
            "liveliness": quantize(log(change_rate / (1 - change_rate)), 0.2),
            "idle": quantize(log1p(days_since_change), 1.0),
            "unobserved": quantize(log1p(epoch_days - col("previous.days")), 0.25),
            "promoted": col("previous.discounted")
            & (days_since_change < PROMOTION_DAYS),
            "half_day": pmod(floor(epoch_days * 2), HALF_DAYS_PER_WEEK),
        }
    )


def _fit_probability_expr(training: DataFrame) -> Column:
    """Fit the regression and return it as an expression, so that scoring needs no model object."""
    feature_cols = [
        col(name).cast("double") for name in _FEATURES if name != "half_day"
    ]
    feature_cols += [
        (col("half_day") == slot).cast("double") for slot in range(HALF_DAYS_PER_WEEK)
    ]
    dataset = materialize(
        training.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            expr("changes / cases AS label"),
            "cases",
        )
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="cases", regParam=1e-3, tol=1e-3
    ).fit(dataset)
    logit = sum(
        (
            value * float(weight)
            for value, weight in zip(feature_cols, model.coefficients)
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-logit))
