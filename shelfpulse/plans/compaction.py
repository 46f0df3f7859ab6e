"""Compact the small files that frequent appends leave in a store, without changing any rows.

Compacted files are written to new directories and swapped in by one atomic commit. Readers of any version see every
row exactly once, an interrupted compaction has no visible effect, and `Store.unused_folders` lists the old directories.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, lit, pmod, xxhash64

from shelfpulse.plans import refresh, series
from shelfpulse.schemas import (
    PRICE_CHANGES,
    PRICE_SERIES,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SEARCH_INDEX,
    SEARCH_POSTINGS,
    Table,
)
from shelfpulse.session import run_concurrently
from shelfpulse.sources.store import (
    DayFileStats,
    Store,
    day_partition_expr,
    replace_days,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

DATE_PARTITIONED_TABLES = (PRICES, PRICE_CHANGES)
CATALOG_TABLES = (PRODUCTS, PRODUCT_CATEGORIES, SEARCH_INDEX, SEARCH_POSTINGS)


class RowMismatchError(RuntimeError):
    """Raised when the rewritten files' rows do not match the source files. Nothing is committed."""


class DayCompactionReport(NamedTuple):
    table: str
    day: date
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


@dataclass(frozen=True)
class CompactionResult:
    """The compacted store and a report for each rewritten day partition."""

    store: Store
    days: list[DayCompactionReport]


def compact_store(
    store: Store, first_open_day: date, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each price and price-change partition before `first_open_day` to at most ceil(size / `file_bytes`) files.

    Open partitions and those within the limit are skipped, so a rerun rewrites nothing unless a partition has received
    late-arriving rows. An adopted external history is left to `layout.import_external_history`. The same commit merges
    the newest directories of the items, links and search index, and syncs the copy maintained by `series`.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    staged = series.stage_series(store) if store.has(PRICE_SERIES) else store
    reports = []
    for table in DATE_PARTITIONED_TABLES:
        staged, table_reports = _stage_compacted_days(
            staged, table, first_open_day, file_bytes
        )
        reports += table_reports
    staged = staged.stage(
        *(store.merging(table) for table in CATALOG_TABLES if store.outgrown(table))
    )
    if staged.parts == store.parts:
        return CompactionResult(store, [])

    # The refresh and series jobs detect new rows by directory, and would otherwise reprocess the full history.
    staged = refresh.carry_over_refresh_state(staged, store)
    staged = series.mark_series_synced(staged) if store.has(PRICE_SERIES) else staged
    compacted = staged.commit()
    for report in reports:
        log.info("%s of %s: %d rows in %d files are now %d rows in %d files", *report)
    return CompactionResult(compacted, reports)


def _stage_compacted_days(
    store: Store, table: Table, first_open_day: date, file_bytes: int
) -> tuple[Store, list[DayCompactionReport]]:
    def get_exceeded_limits(
        stats_by_day: Mapping[date, DayFileStats],
    ) -> dict[date, int]:
        file_limits = {
            day: math.ceil(stats.bytes / file_bytes)
            for day, stats in stats_by_day.items()
        }
        return {
            day: limit
            for day, limit in file_limits.items()
            if stats_by_day[day].files > limit
        }

    stats_before = store.day_files(table, lambda day: day < first_open_day)
    days_to_compact = get_exceeded_limits(stats_before)
    staged, stats_after, file_limits = store, {}, days_to_compact
    # Compacted data compresses better, which can lower a partition's file limit and require another pass.
    while file_limits:
        repartitioned = _repartition_by_file_count(
            staged.dated(table).read_days(table, file_limits), table, file_limits
        )
        staged = staged.stage(
            replace_days(table, repartitioned, file_limits).as_dealt()
        )
        written_stats = staged.day_files(table, file_limits.__contains__)
        stats_after |= written_stats
        file_limits = {
            day: limit
            for day, limit in get_exceeded_limits(written_stats).items()
            if limit < file_limits[day]
        }
    if not days_to_compact:
        return store, []

    rows_before, rows_after = run_concurrently(
        store.spark,
        lambda: _count_rows_per_day(store, table, days_to_compact),
        lambda: _count_rows_per_day(staged, table, days_to_compact),
    )
    if rows_before != rows_after:
        raise RowMismatchError(
            f"{table.name} had {rows_before} rows and would have {rows_after}"
        )
    return staged, [
        DayCompactionReport(
            table.name,
            day,
            rows_before[day],
            stats_before[day].files,
            rows_after[day],
            stats_after[day].files,
        )
        for day in days_to_compact
    ]


def _repartition_by_file_count(
    df: DataFrame, table: Table, file_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition each day into `file_counts[day]` partitions, hashing the whole row to avoid skew from any one item."""

    def lookup_by_day(values: Collection[int]) -> Column:
        return create_map(*map(lit, chain.from_iterable(zip(file_counts, values))))[
            day_partition_expr(table)
        ]

    offsets = list(accumulate(file_counts.values(), initial=0))
    partition_id = lookup_by_day(offsets) + pmod(
        xxhash64(*table.columns), lookup_by_day(file_counts.values())
    )
    return df.repartitionById(offsets[-1], partition_id.cast("int"))


def _count_rows_per_day(
    store: Store, table: Table, days: Collection[date]
) -> dict[date, int]:
    return dict(
        store.dated(table)
        .read_days(table, days)
        .groupBy(day_partition_expr(table))
        .count()
        .collect()
    )
