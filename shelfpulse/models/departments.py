"""Predict an item's department from its name and brand, using naive Bayes over search terms.

The model is a table of counts by term and department, and items are scored by joining against it. Neither the
vocabulary nor the set of departments needs to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    min_by,
    sequence,
    size,
    struct,
    when,
)

from shelfpulse.functions.terms import extract_distinct_terms
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

SMOOTHING = 0.01


@dataclass(frozen=True)
class HeldOutErrors:
    """Error rates of the model and of the majority-class baseline on labelled held-out items."""

    items: int
    model: float | None
    commonest_label: float | None


def predict_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Return `sku, ean, label, held_out, predicted` for every item.

    An item has a `label` if it belongs to exactly one department. All items of products whose id ends in 0 are
    held out of training for evaluation.
    """
    labels = departments.groupBy(*ITEM_KEY).agg(
        when(count("*") == 1, F.min("department")).alias("label")
    )
    items = materialize(
        products.join(labels, ITEM_KEY, "left").select(
            *ITEM_KEY,
            "label",
            coalesce(col("product_id").endswith("0"), lit(False)).alias("held_out"),
            extract_distinct_terms(concat_ws(" ", "name", "brand")).alias("terms"),
        )
    )
    predictions = (
        _score_labels(items)
        .groupBy(*ITEM_KEY)
        .agg(_best_scored_label()["label"].alias("predicted"))
    )
    return materialize(items.drop("terms").join(predictions, ITEM_KEY, "left"))


def compute_held_out_errors(predictions: DataFrame) -> HeldOutErrors:
    label_counts = (
        _filter_training_items(predictions)
        .groupBy("label")
        .agg(count("*").alias("score"))
    )
    majority_label = label_counts.agg(_best_scored_label()["label"]).first()[0]
    label = col("label")
    error_rates = (
        avg((label != prediction).cast("double"))
        for prediction in (col("predicted"), lit(majority_label))
    )
    return HeldOutErrors(
        *predictions.where("held_out").agg(count(label), *error_rates).first()
    )


def _filter_training_items(items: DataFrame) -> DataFrame:
    return items.where("label IS NOT NULL AND NOT held_out")


def _best_scored_label() -> Column:
    """Aggregate to the highest `score` and its `label`, breaking ties by lowest label."""
    return min_by(struct("label", "score"), struct(-col("score"), "label"))


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm as an integer scaled by 1e9, so that sums do not depend on row order."""
    return floor(log(value) * 1e9)


def _score_labels(items: DataFrame) -> DataFrame:
    """Return `sku, ean, label, score` for each item's candidate labels.

    A label's score is a base score, which assumes it has none of the item's in-vocabulary terms, plus a bonus for
    each term it does have. Among labels with no bonus only the top-scoring one can win, which avoids a cross join of
    items and labels.
    """
    training = _filter_training_items(items)
    term_counts = materialize(
        training.select("label", explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    vocabulary = term_counts.select("term").distinct()
    label_stats = training.groupBy("label").agg(
        _fixed_point_log(count("*")).alias("prior"),
        _fixed_point_log(
            SMOOTHING / (F.sum(size("terms")) + SMOOTHING * max(vocabulary.count(), 1))
        ).alias("unseen"),
    )
    label_stats = materialize(label_stats)
    base_score = col("prior") + col("known") * col("unseen")

    item_terms = items.select(*ITEM_KEY, explode_outer("terms").alias("term"))
    flagged_terms = lookup_join(
        item_terms, vocabulary.withColumn("is_known", lit(True)), ["term"], "left"
    )
    known_counts = materialize(
        flagged_terms.groupBy(*ITEM_KEY).agg(count("is_known").alias("known"))
    )
    bonus = F.sum(_fixed_point_log(1 + col("count") / SMOOTHING)).alias("bonus")
    bonuses = (
        lookup_join(item_terms, term_counts, ["term"])
        .groupBy(*ITEM_KEY, "label")
        .agg(bonus)
    )
    matched_scores = lookup_join(
        bonuses.join(known_counts, ITEM_KEY), label_stats, ["label"]
    ).withColumn("score", base_score + col("bonus"))

    max_known = known_counts.agg(F.max("known")).first()[0] or 0
    base_scores = label_stats.withColumn(
        "known", explode(sequence(lit(0), lit(max_known)))
    ).withColumn("score", base_score)
    fallback_scores = lookup_join(
        known_counts,
        base_scores.groupBy("known").agg(_best_scored_label().alias("best")),
        ["known"],
    ).select(*ITEM_KEY, "best.*")
    return fallback_scores.unionByName(matched_scores.select(fallback_scores.columns))
