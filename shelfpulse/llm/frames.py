"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    length,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelfpulse.operators.joins import fits_broadcast, lookup_join
from shelfpulse.session import apply_defaults, scratch_work, new_work_path

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DOCUMENT_KEY = ["doc_id", "version"]

_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared work directory and read it back.

    The table survives executor loss, so its upstream shuffle files are released as soon as it is written.
    """
    return _written(rows, new_work_path(rows.sparkSession, purpose))


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `job`, then delete the intermediate tables it created."""
    return materialize_job_results(spark, lambda: [job()], purpose)[0]


def materialize_job_results(
    spark: SparkSession, job: Callable[[], Iterable[DataFrame]], *purposes: str
) -> list[DataFrame]:
    """Like `materialize_job`, for a job that returns one DataFrame per entry in `purposes`."""
    paths = [new_work_path(spark, purpose) for purpose in purposes]
    with scratch_work(spark):
        return [_written(df, path) for df, path in zip(job(), paths, strict=True)]


def _written(rows: DataFrame, path: str) -> DataFrame:
    apply_defaults(rows.sparkSession)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable `SHUFFLE_CLEANUP_KEY` while any thread is writing, unless the session already sets it explicitly."""
    with _active_writers_lock:
        manages_config = (
            spark in _active_writers
            or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if manages_config:
            _active_writers[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            if manages_config:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def materialize_for_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    return apply_join_hint(materialize(rows, purpose))


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise leave it to be shuffled."""
    return broadcast(df) if fits_broadcast(df) else df


def document_key() -> list[Column]:
    """Return the key columns: the ID, plus a text hash to distinguish documents with null or duplicate IDs."""
    return [col("doc_id"), xxhash64("text").alias("version")]


def attach_findings(documents: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join `documents` to `findings_df`, which must have at most one row per `DOCUMENT_KEY`.

    The original columns are nested in a `document` struct to avoid column name collisions.
    """
    return lookup_join(
        documents.select(*document_key(), struct("*").alias("document")),
        findings_df,
        DOCUMENT_KEY,
        "left",
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_batched_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that transfers batches but converts only one row at a time to Python objects."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)


def evaluate_once(func: Callable[..., Column], *args: Column) -> Column:
    """Return `func(*args)`, evaluating each argument once per row even if it is used inside a lambda."""
    field_names = [f"argument_{i}" for i in range(len(args))]
    args_struct = struct(*(arg.alias(name) for arg, name in zip(args, field_names)))
    return transform(
        array(args_struct), lambda values: func(*(values[name] for name in field_names))
    )[0]


def uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in the open interval (0, 1). The result is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)


def sample_per_label(
    examples_df: DataFrame, label_col: str, rows: int, characters: int
) -> DataFrame:
    """Sample distinct `text` values by hash, capping each label at `rows` rows and `characters` total characters."""
    eligible_df = examples_df.select(label_col, "text").where(
        length("text") <= characters
    )
    fractions_df = eligible_df.groupBy(label_col).agg(
        (2 * rows / approx_count_distinct("text")).alias("share")
    )
    sampled_df = lookup_join(
        eligible_df, materialize_for_join(fractions_df, "sample-shares"), [label_col]
    ).where(uniform("text") < col("share"))
    window = Window.partitionBy(label_col).orderBy(uniform("text"), "text")
    within_limits = (row_number().over(window) <= rows) & (
        F.sum(length("text")).over(window) <= characters
    )
    return (
        sampled_df.select(label_col, "text")
        .distinct()
        .withColumn("within", within_limits)
        .where("within")
        .drop("within")
    )
