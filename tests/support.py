"""Test helpers for comparing results and running the library's plain SQL statements in DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    json_columns: Sequence[str] = (),
):
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        _sorted_rows(table, json_columns) for table in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right and not _rows_approx_equal(left, right)
    ]
    assert not mismatches[
        :3
    ], f"{len(mismatches)} of {len(expected_rows)} rows differ; {len(actual_rows)} were returned"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table, json_columns: Sequence[str]) -> list[tuple]:
    def normalize_column(name: str) -> list:
        column = table[name]
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if name in json_columns:
            return [text and _normalize_json(text) for text in column.to_pylist()]
        return column.to_pylist()

    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        zip(*map(normalize_column, table.column_names)),
        key=lambda row: repr([row[i] for i in non_float_indices]),
    )


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
        )
        for a, b in zip(left, right)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_nulls_first(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


class ScanMetrics(NamedTuple):
    """An executed file scan's plan metadata, file and row counts, and whether it was shuffled before any join."""

    text: str
    files: int
    rows: int
    shuffled: bool


def collect_scan_metrics(df: DataFrame, table_name: str) -> list[ScanMetrics]:
    """Execute a DataFrame and return metrics for each scan of the given store table."""
    df.collect()

    def find_scans(node, shuffled: bool) -> Iterator[ScanMetrics]:
        node_type = node.getClass().getSimpleName()
        if (
            node_type == "FileSourceScanExec"
            and f"/{table_name}/" in node.relation().location().rootPaths().toString()
        ):
            partitions = node.inputRDD().filePartitions()
            files = {
                file.urlEncodedPath()
                for i in range(partitions.size())
                for file in partitions.apply(i).files()
            }
            yield ScanMetrics(
                node.metadata().toString(),
                len(files),
                node.metrics().apply("numOutputRows").value(),
                shuffled,
            )
        elif node_type == "AdaptiveSparkPlanExec":
            yield from find_scans(node.executedPlan(), shuffled)
        elif node_type.endswith("QueryStageExec"):
            yield from find_scans(node.plan(), shuffled)
        for i in range(node.children().size()):
            yield from find_scans(
                node.children().apply(i),
                "Join" not in node_type and (shuffled or "Exchange" in node_type),
            )

    return list(find_scans(df._jdf.queryExecution().executedPlan(), False))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
