"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target size over its actual size. Each of its documents is repeated a Poisson
number of times with that mean, so sampling down and sampling up are one operation, and no source is ever sorted,
numbered or gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    factorial,
    lit,
    log,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfpulse.llm.frames import materialize_for_join, materialize, uniform
from shelfpulse.operators.joins import lookup_join
from shelfpulse.sources.tables import create_local_relation


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """One row per `source`, null being one too: its `size`, its `target_share` of the mix and its `rate`.

    `weights` need not add up to 1. Sources that it omits get nothing, and the weight of absent or empty sources is
    shared among the others. Without `weights`, a source weighs its size to the power `exponent`: 1 keeps the mix as
    it is and 0 makes all sources equal. `size` measures a document, in tokens for instance (null: 0); by default
    documents are counted. The mix is expected to be `epochs` times as large as the input.
    """
    if not all(
        math.isfinite(number) and number >= 0
        for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("weights and epochs must be finite and not negative")
    measure = coalesce(F.sum(lit(1) if size is None else size), lit(0)).cast("double")
    sizes = documents.groupBy("source").agg(measure.alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", exponent))
    else:
        entries = [(source, float(weight)) for source, weight in weights.items()]
        given = create_local_relation(
            documents.sparkSession, entries, "source string, weight double"
        )
        weighted = lookup_join(sizes, given, ["source"], "left")
    usable = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = materialize(weighted.withColumn("weight", usable), "source-sizes")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(try_divide(share * epochs * (total_size or 0.0), "size"), lit(0.0))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def resample_documents(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Repeat each document by the `rate` of its `source`, and put all copies into one random order.

    Adds `copy_no` (from 0) and `shuffle_key`, by which the result is sorted, replacing columns of those names.
    Counts and order depend only on `seed`, `doc_id` and `text`, which may be null, and never on partitioning or
    retries. Rows equal in id and text therefore draw alike, and their copies of one number stand side by side. Texts
    may have any length, a source without a rate is left out, and an empty table stays empty.
    """
    steps = materialize_for_join(
        rates.where("rate > 0").select("source", poisson_pmf("rate").alias("masses")),
        "mixing-rates",
    )
    identity = xxhash64(lit(seed).cast("long"), "doc_id", "text").alias("identity")
    drawn = lookup_join(
        documents.select("source", identity, struct("*").alias("document")),
        steps,
        ["source"],
    )
    copies = inverse_cdf(col("masses"), uniform("identity"))
    repeated = drawn.select(
        "document",
        posexplode(array_repeat("identity", copies)).alias("copy_no", "identity"),
    )
    numbered = col("document").withField("copy_no", col("copy_no"))
    keyed = numbered.withField("shuffle_key", xxhash64("identity", "copy_no"))
    return (
        repeated.select(keyed.alias("document"))
        .select("document.*")
        .orderBy("shuffle_key")
    )


def poisson_pmf(rate: str) -> Column:
    """The chances of 0, 1, 2, ... at a positive mean, as far as double precision can tell them from zero.

    They are worked out as logarithms, because `exp(-rate)` alone vanishes at rates of some hundreds.
    """
    mean = col(rate)
    counts = sequence(lit(0), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    return transform(
        counts, lambda count: exp(count * log(mean) - mean - _log_factorial(count))
    )


def inverse_cdf(masses: Column, draw: Column) -> Column:
    """The smallest count whose cumulative chance reaches `draw`."""

    def take(state: Column, mass: Column) -> Column:
        rest = state["rest"] - mass
        return struct(
            rest.alias("rest"), (state["count"] + (rest > 0).cast("int")).alias("count")
        )

    return aggregate(masses, struct(draw.alias("rest"), lit(0).alias("count")), take)[
        "count"
    ]


def _log_factorial(count: Column) -> Column:
    """Exact up to 20, where `factorial` ends, and by Stirling's series from there."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    return coalesce(
        log(factorial(count)), n * log(n) - n + log(2 * math.pi * n) / 2 + series
    )
