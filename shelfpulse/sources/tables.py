"""Read tables stored as `<name>.parquet` files or directories under a single data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfpulse.schemas import Table
from shelfpulse.session import apply_defaults


def get_table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Columns missing from older files are null."""
    apply_defaults(spark)
    return spark.read.schema(table.ddl).parquet(get_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def create_local_relation(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as new runs or fitted parameters, whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(schema.fieldNames())
    }
    return spark.createDataFrame(pa.table(columns), schema)
