"""K-means segmentation of items by their repricing, discount and out-of-stock rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from shelfpulse.functions.offers import in_stock, is_discounted
from shelfpulse.operators.changes import with_previous_price
from shelfpulse.operators.observations import MIN_SAMPLE_SIZE, deduplicate_observations
from shelfpulse.operators.timeline import Timeline
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

FEATURES = ["change_rate", "discount_share", "out_share"]

# A standard deviation below this is floating-point noise in a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def compute_price_features(
    prices: DataFrame, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute the `FEATURES` of each item from its observations with a positive price."""
    return (
        with_previous_price(
            deduplicate_observations(prices).where("price > 0"), Timeline.of(prices)
        )
        .withColumn("changed", col("price") != col("old_price"))
        .groupBy(*ITEM_KEY)
        .agg(
            count("*").alias("sample_size"),
            avg(col("changed").cast("double")).alias("change_rate"),
            avg(is_discounted().cast("double")).alias("discount_share"),
            avg((~in_stock()).cast("double")).alias("out_share"),
        )
        .where(col("sample_size") >= min_sample)
        .drop("sample_size")
    )


def segment_items(
    features: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each item a zero-based `cluster` by Euclidean distance over the standardised features."""
    features = materialize(features)
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not standardised:
        return features.withColumn("cluster", lit(0))
    dataset = features.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster"
    ).fit(dataset)
    return model.transform(dataset).drop("features")


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the item count and feature means of each cluster."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("cluster").agg(count("*").alias("items"), *means)
