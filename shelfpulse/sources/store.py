"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a small numbered commit file lists the directories that make up each
table. Readers see only what the latest commit lists, so partial writes from a failed job are never visible,
and files are never modified or deleted while being read. A store supports one writer at a time.

    <root>/commits/0000000007.json
    <root>/<table>/<write id>/[utc_day=2025-01-31/]part-*.parquet
"""

from __future__ import annotations

import dataclasses
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    regexp_extract,
    unix_micros,
)
from pyspark.sql.types import DateType

from shelfpulse.functions.clock import utc_day
from shelfpulse.schemas import Table
from shelfpulse.session import apply_defaults, run_concurrently
from shelfpulse.sources.buckets import bucket_id_expr, read_buckets, write_buckets
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.tables import create_local_relation, get_table_path

BUCKETS_CONFIG_KEY = "spark.shelfpulse.buckets"

MOST_PUSHED_KEYS = 512

_DAY_COLUMN = "utc_day"
_BUCKETS_KEY = "buckets"


class SchemaMismatchError(ValueError):
    """A DataFrame's column names or types do not match the target table's schema."""


class ConcurrentCommitError(RuntimeError):
    """Another writer has committed since this version of the store was opened."""


class TablePart(NamedTuple):
    """One data directory of a table. `day` is set for a UTC day partition, and `buckets` for bucketed data."""

    path: str
    day: str | None = None
    buckets: int | None = None


class DayFileStats(NamedTuple):
    files: int
    bytes: int


@dataclass(frozen=True)
class TableWrite:
    """A pending write: the rows to add, and a predicate that selects which existing parts to retain."""

    table: Table
    rows: DataFrame
    keeps: Callable[[TablePart], bool]
    marks: Mapping[str, Any] = field(default_factory=dict)
    dealt: bool = False
    by_instant: bool = False

    def marking(self, name: str, value: Any) -> TableWrite:
        """Return a copy of this write that also sets a metadata entry when it is staged."""
        return dataclasses.replace(self, marks={**self.marks, name: value})

    def as_dealt(self) -> TableWrite:
        """Return a copy of this date-partitioned write that skips rebalancing: one file per Spark partition and day."""
        return dataclasses.replace(self, dealt=True)

    def instant_by_instant(self) -> TableWrite:
        """Return a copy of this date-partitioned write with one directory per timestamp, as if written separately."""
        return dataclasses.replace(self, by_instant=True)


def append(table: Table, rows: DataFrame) -> TableWrite:
    return TableWrite(table, validate_schema(table, rows), lambda part: True)


def replace(table: Table, rows: DataFrame) -> TableWrite:
    return TableWrite(table, validate_schema(table, rows), lambda part: False)


def replace_days(table: Table, rows: DataFrame, days: Iterable[date]) -> TableWrite:
    """Build a write that overwrites the given day partitions and leaves the others unchanged."""
    replaced_days = {day.isoformat() for day in days}
    return TableWrite(
        table, validate_schema(table, rows), lambda part: part.day not in replaced_days
    )


def validate_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Return `rows` in the table's column order. Raise SchemaMismatchError unless names and types match exactly."""
    expected = [
        (column.name, column.dataType.simpleString()) for column in table.schema
    ]
    if sorted(rows.dtypes) != sorted(expected):
        raise SchemaMismatchError(
            f"{table.name} has the columns {expected}, not {rows.dtypes}"
        )
    return rows.select(table.columns)


def get_distinct_days(table: Table, rows: DataFrame) -> set[date]:
    """Return the day partitions of `table` that `rows` fall into."""
    return {
        row[0] for row in rows.select(day_partition_expr(table)).distinct().collect()
    }


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_version(commits_dir: HadoopFolder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so commits need not be listed."""

    def is_missing(version: int) -> bool:
        return not commits_dir.has(_commit_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def _equals_any(name: str, values: list) -> Column:
    """Build `isin` as a balanced OR tree, since for an IN list Parquet reads every page between its min and max."""
    if len(values) < 2:
        return col(name) == values[0] if values else lit(False)
    return _equals_any(name, values[::2]) | _equals_any(name, values[1::2])


def day_partition_expr(table: Table) -> Column:
    is_date = isinstance(table.schema[table.dated_by].dataType, DateType)
    return col(table.dated_by) if is_date else utc_day(table.dated_by)


@dataclass(frozen=True)
class Store:
    """An immutable version of a store. Updates return a new instance and leave this one readable.

    `marks` holds metadata that is committed atomically with the tables, such as a stream's last batch ID.
    """

    spark: SparkSession
    root: str
    version: int = 0
    parts: Mapping[str, list[TablePart]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Store:
        """Open a committed version, by default the latest. If there are no commits, all tables are empty."""
        apply_defaults(spark)
        root = HadoopFolder(spark, str(root)).address()
        commits_dir = HadoopFolder(spark, f"{root}/commits")
        version = _find_latest_version(commits_dir) if version is None else version
        if not version:
            return cls(spark, root)
        manifest = commits_dir.read_json(_commit_file_name(version))
        parts = {
            name: [TablePart(*part) for part in entries]
            for name, entries in manifest["parts"].items()
        }
        return cls(spark, root, manifest["version"], parts, manifest["marks"])

    @property
    def buckets(self) -> int:
        """The bucket count for all bucketed tables, initialized from the config of the first session to write."""
        conf = self.spark.conf
        configured_buckets = self.marks.get(_BUCKETS_KEY) or conf.get(
            BUCKETS_CONFIG_KEY, None
        )
        return int(configured_buckets or conf.get("spark.sql.shuffle.partitions"))

    def with_buckets(self, buckets: int) -> Store:
        """Set the bucket count for future writes. A table's next `merging` write rebuckets all its existing parts."""
        if buckets < 1:
            raise ValueError("buckets must be positive")
        return self.mark(_BUCKETS_KEY, buckets)

    def has(self, table: Table) -> bool:
        return table.name in self.parts

    def is_in_buckets(self, table: Table) -> bool:
        """Return whether every part of a table uses the store's current bucket count."""
        return all(
            part.buckets == self.buckets for part in self.parts.get(table.name, [])
        )

    def size(self, table: Table) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(
            HadoopFolder(self.spark, part.path).size()
            for part in self.parts.get(table.name, [])
        )

    def read(
        self, table: Table, days: Callable[[date], bool] | None = None
    ) -> DataFrame:
        """Read a table, pruning day partitions for which `days` is false before any files are listed.

        Pruning is only an optimization and does not replace a filter: external files added by `adopt` are always read.
        """
        parts = [
            part
            for part in self.parts.get(table.name, [])
            if days is None or part.day is None or days(date.fromisoformat(part.day))
        ]
        df = self._scan(table, parts)
        if table.moving is None or not self.parts.get(table.moving.name):
            return df
        # Spark knows that a keyed table has unique keys, so it drops this join if no `table.moving` column is selected.
        key_columns = list(table.bucketed_by)
        aliases = {
            name: f"_newer_{name}"
            for name in table.moving.columns
            if name not in key_columns
        }
        joined_df = df.join(
            self.read(table.moving).withColumnsRenamed(aliases), key_columns, "left"
        )
        return joined_df.withColumns(
            {name: coalesce(aliases[name], name) for name in aliases}
        ).select(table.columns)

    def read_evenly(self, table: Table) -> DataFrame:
        """Read an append-only table with tasks split by size rather than by bucket, for aggregating skewed keys."""
        return self._scan(
            table, [TablePart(part.path) for part in self.parts.get(table.name, [])]
        )

    def read_keys(
        self, table: Table, rows: DataFrame, by: str | None = None
    ) -> DataFrame:
        """Look up the keys of `rows` in a keyed table. Only the lookup keys are shuffled.

        With at most `MOST_PUSHED_KEYS` keys, the scan also prunes buckets and pushes down a filter on the string
        column `by` (default: the first key column) to skip Parquet pages. The threshold does not affect results.
        """
        keys = rows.select(*table.bucketed_by).dropna().distinct()
        by = by or table.bucketed_by[0]
        parts = self.parts.get(table.name, [])
        if not parts:
            return self._scan(table, parts)
        pushdown_keys = keys.select(by, bucket_id_expr(table, self.buckets)).head(
            MOST_PUSHED_KEYS + 1
        )
        if len(pushdown_keys) > MOST_PUSHED_KEYS:
            return self._scan(table, parts, self.aligned(table, keys))
        matched_df = self._scan(
            table,
            parts,
            self.aligned(table, keys),
            {bucket for _, bucket in pushdown_keys},
        )
        return matched_df.where(
            _equals_any(by, sorted({value for value, _ in pushdown_keys}))
        )

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        return self.read(table, lambda day: day in days)

    def days(self, table: Table) -> list[date] | None:
        """Return a table's partition dates in order, or None if any of its parts is not partitioned by day."""
        days = {part.day for part in self.parts.get(table.name, [])}
        return None if None in days else sorted(map(date.fromisoformat, days))

    def day_files(
        self, table: Table, days: Callable[[date], bool]
    ) -> dict[date, DayFileStats]:
        """Return the file count and total size of each selected day, in date order, without opening any file."""
        paths = [
            part.path
            for part in self.dated(table).parts[table.name]
            if days(date.fromisoformat(part.day))
        ]
        if not paths:
            return {}
        day = regexp_extract("path", f"/{_DAY_COLUMN}=([0-9-]+)[^/]*/[^/]+$", 1).cast(
            "date"
        )
        stats_df = (
            self.spark.read.format("binaryFile")
            .load(paths)
            .groupBy(day)
            .agg(count("*"), F.sum("length"))
        )
        return {
            day: DayFileStats(file_count, size)
            for day, file_count, size in sorted(stats_df.collect())
        }

    def dated(self, table: Table) -> Store:
        """Return a view of only a table's day partitions, which excludes external parts added by `adopt`."""
        parts = [part for part in self.parts.get(table.name, []) if part.day]
        return Store(self.spark, self.root, parts={table.name: parts})

    def differs_from(self, other: Store, table: Table) -> bool:
        """Return whether the two versions read a table from different parts."""
        table_names = [table.name, *([table.moving.name] if table.moving else [])]
        return any(
            self.parts.get(name, []) != other.parts.get(name, [])
            for name in table_names
        )

    def gained_since(self, version: int, table: Table) -> Store | None:
        """Return a view of the parts added to a table since a committed version, or None if any were removed."""
        baseline = (
            Store.open(self.spark, self.root, version)
            if version <= self.version
            else None
        )
        if baseline is None or baseline.without(self).parts.get(table.name):
            return None
        return Store(
            self.spark,
            self.root,
            parts={table.name: self.without(baseline).parts.get(table.name, [])},
        )

    def without(self, other: Store) -> Store:
        """Return a view for reading only the parts that are in this version but not in `other`."""
        excluded = {part for parts in other.parts.values() for part in parts}
        parts = {
            name: [part for part in entries if part not in excluded]
            for name, entries in self.parts.items()
        }
        return Store(self.spark, self.root, parts=parts)

    def unused_folders(self) -> list[str]:
        """List the directories that this version does not reference, as candidates for a retention policy.

        These include the uncommitted writes of running jobs and directories that older versions may still read.
        """
        referenced = {part.path for parts in self.parts.values() for part in parts}
        parent_dirs = {path.rpartition("/")[0] for path in referenced}

        def find_unused(folder: str) -> list[str]:
            paths = (
                path
                for name in HadoopFolder(self.spark, folder).names()
                if (path := f"{folder}/{name}") not in referenced
            )
            return [
                unused
                for path in paths
                for unused in (find_unused(path) if path in parent_dirs else [path])
            ]

        return [
            path for name in self.parts for path in find_unused(f"{self.root}/{name}")
        ]

    def aligned(self, table: Table, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to match a table's bucketing, so a join on the bucket key does not shuffle the table."""
        return rows.repartition(self.buckets, *table.bucketed_by)

    def outgrown(self, table: Table) -> list[TablePart]:
        """Return the parts of a bucketed table that are due for compaction.

        Compaction starts at the first part that is no larger than all later parts combined, which keeps both the
        part count and write amplification logarithmic. If any part lacks the store's bucket count, all are due.
        """
        parts = self.parts.get(table.name, [])
        if not self.is_in_buckets(table):
            return parts
        sizes = [HadoopFolder(self.spark, part.path).size() for part in parts]
        return next(
            (
                parts[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )

    def merging(self, table: Table, rows: DataFrame | None = None) -> TableWrite:
        """Build a write that adds `rows` to a bucketed table and compacts the parts returned by `outgrown`.

        For a keyed table this is an upsert, and `rows` must have unique keys. `rows` is evaluated more than once,
        and compaction is skipped if it is empty. Omit it to compact only.
        """
        parts_to_compact = self.outgrown(table)
        if rows is not None and (not parts_to_compact or rows.isEmpty()):
            return append(table, rows)
        existing_df = self._scan(table, parts_to_compact)
        if rows is not None and table.keyed:
            existing_df = existing_df.join(
                self.aligned(table, rows), list(table.bucketed_by), "left_anti"
            )
        merged_df = (
            existing_df
            if rows is None
            else existing_df.unionByName(validate_schema(table, rows))
        )
        return TableWrite(
            table,
            merged_df.select(table.columns),
            lambda part: part not in parts_to_compact,
        )

    def adopt(self, data_dir: str, *tables: Table) -> Store:
        """Initialize tables from external Parquet data in `data_dir`, which is read in place rather than copied."""
        parts = dict(self.parts)
        for table in tables:
            source = HadoopFolder(self.spark, get_table_path(data_dir, table))
            if not source.exists():
                raise FileNotFoundError(source.address())
            parts.setdefault(table.name, [TablePart(source.address())])
        return dataclasses.replace(self, parts=parts)

    def stage(self, *writes: TableWrite) -> Store:
        """Run writes concurrently without committing. The new data is visible only through the returned store."""
        parts_per_write = run_concurrently(
            self.spark, *(partial(self._write, write) for write in writes)
        )
        parts = dict(self.parts)
        marks = {**self.marks, _BUCKETS_KEY: self.buckets}
        for write, new_parts in zip(writes, parts_per_write):
            table = write.table
            parts[table.name] = [
                *filter(write.keeps, parts.get(table.name, [])),
                *new_parts,
            ]
            if table.moving and table.moving.name in parts:
                parts[table.moving.name] = list(
                    filter(write.keeps, parts[table.moving.name])
                )
            marks |= write.marks
        return dataclasses.replace(self, parts=parts, marks=marks)

    def mark(self, name: str, value: Any) -> Store:
        return dataclasses.replace(self, marks={**self.marks, name: value})

    def commit(self) -> Store:
        """Atomically publish all staged changes as the next version."""
        version = self.version + 1
        manifest = {"version": version, "parts": self.parts, "marks": self.marks}
        try:
            HadoopFolder(self.spark, f"{self.root}/commits").publish_json(
                _commit_file_name(version), manifest
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} is past version {self.version}; open it again"
            ) from exc
        return dataclasses.replace(self, version=version)

    def _scan(
        self,
        table: Table,
        parts: list[TablePart],
        keys: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        paths = [part.path for part in parts]
        bucket_counts = {part.buckets for part in parts}
        key_columns = list(table.bucketed_by)
        if not paths:
            return create_local_relation(self.spark, [], table.ddl)
        is_bucketed = len(bucket_counts) == 1 and None not in bucket_counts
        if is_bucketed:
            df = read_buckets(
                self.spark,
                table,
                paths,
                *bucket_counts,
                buckets if bucket_counts == {self.buckets} else None,
            )
        else:
            df = self.spark.read.schema(table.ddl).parquet(*paths)
        if keys is not None:
            df = df.join(keys, key_columns, "left_semi")
        if is_bucketed and table.keyed:
            latest_values = (
                max_by(name, "folder_no").alias(name)
                for name in table.columns
                if name not in key_columns
            )
            df = df.groupBy(key_columns).agg(*latest_values)
        return df.select(table.columns) if is_bucketed else df

    def _write(self, write: TableWrite) -> list[TablePart]:
        table = write.table
        path = f"{self.root}/{write.table.name}/{uuid.uuid4().hex}"
        if table.bucketed_by:
            write_buckets(table, write.rows, path, self.buckets)
            return (
                [TablePart(path, buckets=self.buckets)]
                if HadoopFolder(self.spark, path).names()
                else []
            )
        if table.dated_by is None:
            write.rows.write.parquet(path)
            return [TablePart(path)]
        partition_expr = (
            concat_ws("_", day_partition_expr(table), unix_micros(table.dated_by))
            if write.by_instant
            else day_partition_expr(table)
        )
        df = write.rows.withColumn(_DAY_COLUMN, partition_expr)
        # Rebalance to coalesce each day into few files and split large days across tasks.
        df = df if write.dealt else df.hint("rebalance", _DAY_COLUMN)
        df.sortWithinPartitions(_DAY_COLUMN, *table.sorted_by).write.partitionBy(
            _DAY_COLUMN
        ).parquet(path)
        partition_dirs = HadoopFolder(self.spark, path).names()
        return [
            TablePart(f"{path}/{name}", name.partition("=")[2].partition("_")[0])
            for name in partition_dirs
        ]
