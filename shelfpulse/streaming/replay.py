"""Replay a stored table through a streaming job to backfill the job's output tables."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.schemas import Table
from shelfpulse.sources.store import Store
from shelfpulse.streaming.runner import read_parquet_stream

StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def replay(
    df: DataFrame,
    table: Table,
    order_col: Column,
    job: StreamingJob,
    root: str,
    num_batches: int = 3,
) -> Store:
    """Write `df` unchanged to a landing directory in batches of similar size, running `job` after each batch.

    Batches are ranges of `order_col`, a numeric or time column, so rows with equal values share a batch. The job
    is restarted from its checkpoint each time, as it would be by a scheduler. Returns the store at `root`.
    """
    spark = df.sparkSession
    landing_dir = f"{root}/landed"
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = sorted(
        set(
            (df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [])[:-1]
        )
    )
    for low, high in pairwise([None, *bounds, None]):
        batch_df = df if low is None else df.where(order_col > low)
        batch_df = batch_df if high is None else batch_df.where(order_col <= high)
        batch_df.write.mode("append").parquet(landing_dir)
        job(read_parquet_stream(spark, landing_dir, table), root).awaitTermination()
    return Store.open(spark, root)
