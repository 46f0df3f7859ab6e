"""Read and write bucketed Parquet directories, so that stored tables join on their key without a shuffle.

Spark only gets bucketing metadata from its catalog, so each bucketed table in a store is registered there as an
external table with one partition per directory. The entry is derived entirely from the store's commits and is
recreated on read, so the catalog can be session-scoped and its entries can be dropped at any time.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, regexp_extract

from shelfpulse.schemas import Table
from shelfpulse.sources.files import HadoopFolder

# Filter pushdown skips whole Parquet pages, so a point lookup in a sorted file reads this many rows.
KEYED_PAGE_ROWS = 1000

_table_registration_lock = threading.Lock()


def bucket_id_expr(table: Table, buckets: int) -> Column:
    """Return an expression for the bucket ID that Spark assigns to each row of the table."""
    return pmod(F.hash(*table.bucketed_by), lit(buckets))


def write_buckets(table: Table, rows: DataFrame, path: str, buckets: int) -> None:
    """Write a new bucketed directory. Small buckets are coalesced into one task; skewed ones are split across tasks."""
    temp_table = f"shelfpulse_write_{uuid.uuid4().hex}"
    bucket_columns = table.bucketed_by
    writer = (
        rows.hint("rebalance", buckets, *bucket_columns)
        .write.bucketBy(buckets, *bucket_columns)
        .sortBy(*bucket_columns, *table.sorted_by)
    )
    options = {"parquet.page.row.count.limit": KEYED_PAGE_ROWS} if table.keyed else {}
    writer.saveAsTable(temp_table, format="parquet", path=path, **options)
    # The table is external, so dropping it does not delete the data files.
    rows.sparkSession.sql(f"DROP TABLE {temp_table}")


def read_buckets(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    buckets: int,
    bucket_ids: Collection[int] | None = None,
) -> DataFrame:
    """Read sibling directories written by `write_buckets`, adding each one's 1-based index in `paths` as `folder_no`.

    If `bucket_ids` is given, files in other buckets are skipped. Spark's own bucket pruning needs a single-column key.
    """
    parent_dir = paths[0].rpartition("/")[0]
    dir_names = [path.rpartition("/")[2] for path in paths]
    for path in paths:
        # The catalog would silently treat a missing directory as an empty partition.
        if not HadoopFolder(spark, path).exists():
            raise FileNotFoundError(path)
    table_definition = f"""({table.ddl}, folder string) USING parquet PARTITIONED BY (folder)
        CLUSTERED BY ({", ".join(table.bucketed_by)}) INTO {buckets} BUCKETS LOCATION {_quote_sql_string(parent_dir)}"""
    table_name = f"shelfpulse_{table.name}_{hashlib.sha256(table_definition.encode()).hexdigest()[:16]}"
    partitions = (
        f"PARTITION (folder = '{name}') LOCATION {_quote_sql_string(f'{parent_dir}/{name}')}"
        for name in dir_names
    )
    with _table_registration_lock:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_definition}")
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}")
    df = spark.table(table_name).where(col("folder").isin(dir_names))
    if bucket_ids is not None:
        # Spark encodes the bucket ID in the file name, e.g. "..._00007.c000.parquet" for bucket 7.
        file_bucket_id = regexp_extract(
            "_metadata.file_name", r"_(\d+)\.[^_]*$", 1
        ).cast("int")
        df = df.where(file_bucket_id.isin(sorted(bucket_ids)))
    return df.select(
        *table.columns, array_position(lit(dir_names), col("folder")).alias("folder_no")
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
