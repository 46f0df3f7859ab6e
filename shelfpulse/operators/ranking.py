"""Skew-tolerant ranking within groups: top-N rows, row numbers, medians and surrogate IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.session import materialize

SortOrder = Sequence[Column | str]

_BANDS_PER_LOG_UNIT = 256
_ROWS_PER_SERIAL_BLOCK = 2**33


def get_top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows with a 1-based `place`. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order_by).limit(max(limit, 0))
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest per-group limit that Spark pushes down before the shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def get_top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based `place`.

    Up to `get_group_limit_threshold`, a skewed group shuffles at most `limit` rows per input partition.
    Above it, groups are numbered across range partitions.
    """
    if limit <= get_group_limit_threshold(df):
        numbered = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        numbered = number_rows(df, keys, order_by)
    return numbered.where(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def get_first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group. Each task keeps only one row per group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Split the rows into sorted range partitions of similar size, so a skewed group spans many partitions.

    `_slice` is the partition ID, and `_serial` increases by one per row within a partition.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Assign 1-based row numbers within each group, without shuffling a whole group to a single task.

    Rows are numbered within their range partition, then offset by the group's row count in earlier partitions.
    """
    partitioned = range_partition_rows(df, keys, order_by)
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_slice", (preceding_count + 1 - col("_first")).alias("_shift")
    )
    with_offsets = lookup_join(
        partitioned, broadcast_if_small(offsets), [*keys, "_slice"]
    )
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null count `n` and the exact value at each of `positions` in sorted order.

    A position is a 1-based expression of `n`. `weight` names an optional column of frequency weights.
    Equal values are aggregated first. A histogram of narrow logarithmic buckets then locates each position,
    and only the distinct values in those buckets are sorted, so no task holds a whole group.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts = (
        df.where(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_count"))
    )
    counts = counts.withColumn(
        "_band",
        floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT),
    )

    group_window = Window.partitionBy(*keys)
    count_below = col("_below")
    bucket_size = col("_size")
    target_buckets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn("n", F.sum(bucket_size).over(group_window))
        .withColumn(
            "_below",
            F.sum(bucket_size).over(group_window.orderBy("_band")) - bucket_size,
        )
        .where(
            reduce(
                or_,
                (
                    pos.between(count_below + 1, count_below + bucket_size)
                    for pos in positions.values()
                ),
            )
        )
    )
    cumulative_count = count_below + F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    statistics = (
        F.min(when(col("_reached") >= pos, col(value_col))).alias(name)
        for name, pos in positions.items()
    )
    candidates = lookup_join(counts, target_buckets, [*keys, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    return candidates.groupBy(*keys).agg(F.max("n").alias("n"), *statistics)


def percentile_position(percentile: int) -> Column:
    """Return the 1-based nearest-rank position of `percentile`, for use with `compute_order_statistics`."""
    return expr(f"greatest((n * {percentile:d} + 99) div 100, 1)")


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each group's count `n` and its medians `lower_middle` and `upper_middle`, equal if `n` is odd."""
    positions = {
        "lower_middle": percentile_position(50),
        "upper_middle": expr("n div 2 + 1"),
    }
    return compute_order_statistics(df, keys, value_col, positions, weight)


def assign_surrogate_ids(df: DataFrame, after: int) -> DataFrame:
    """Assign each row a unique `id` greater than `after`. IDs are interleaved across partitions to stay compact.

    The rows are materialized, so the IDs are stable across repeated reads of the result.
    """
    indexed = materialize(
        df.withColumns(
            {
                "_slice": spark_partition_id(),
                "_row": monotonically_increasing_id() % _ROWS_PER_SERIAL_BLOCK,
            }
        )
    )
    num_partitions = (indexed.agg(F.max("_slice")).first()[0] or 0) + 1
    return indexed.select(
        (col("_row") * num_partitions + col("_slice") + after + 1).alias("id"),
        *df.columns,
    )
