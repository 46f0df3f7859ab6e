"""Export results for downstream consumers. An export never overwrites an existing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lossless JSON: preserve null fields and microsecond timestamp precision. Spark writes UTF-8 unescaped.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` as UTF-8 JSON Lines and return the data read back from the output."""
    df.write.options(**JSON_OPTIONS).json(output_dir)
    return df.sparkSession.read.schema(df.schema).json(output_dir, mode="FAILFAST")


def export_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` as Parquet and return the data read back from the output."""
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
