"""Change a store's physical layout as it grows, without changing its data.

A store starts with external files and the bucket count of its first session. Neither scales: every trailing window
scans an external history in full, and each bucket is read by a single task regardless of its size. Both jobs here write
new directories, verify that they contain the same rows, and publish them in one commit. Readers of older versions are
unaffected, and an interrupted job leaves no visible changes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from shelfpulse.plans import refresh, series
from shelfpulse.plans.compaction import (
    CATALOG_TABLES,
    DATE_PARTITIONED_TABLES,
    TARGET_FILE_BYTES,
    RowMismatchError,
)
from shelfpulse.schemas import PRICE_SERIES, SEEN_DATES, Table
from shelfpulse.session import run_concurrently
from shelfpulse.sources.store import Store, TableWrite

log = logging.getLogger(__name__)

BUCKETED_TABLES = (*CATALOG_TABLES, SEEN_DATES, PRICE_SERIES)


def import_external_history(store: Store) -> Store:
    """Copy external observations and changes into managed date partitions. A rerun commits nothing.

    Afterwards, jobs can prune partitions by date and compaction covers the whole history. Files written by loads are
    not rewritten. External files stay in place and are read only by older versions. Raises `ValueError` if a row has
    a null timestamp, since it cannot be assigned to a partition.
    """
    tables = [table for table in DATE_PARTITIONED_TABLES if store.days(table) is None]
    if not tables:
        return store
    external_dfs = {
        table: store.without(store.dated(table)).read(table) for table in tables
    }
    for table, df in external_dfs.items():
        if not df.where(isnull(table.dated_by)).isEmpty():
            raise ValueError(f"some adopted {table.name} have no {table.dated_by}")

    staged = series.stage_series(store) if store.has(PRICE_SERIES) else store
    staged = staged.stage(
        *(
            TableWrite(table, df, lambda part: part.day is not None)
            for table, df in external_dfs.items()
        )
    )
    _validate_rows_unchanged(store, staged, tables)
    staged = refresh.carry_over_refresh_state(staged, store)
    return (
        series.mark_series_synced(staged) if store.has(PRICE_SERIES) else staged
    ).commit()


def choose_bucket_count(store: Store, bucket_bytes: int = TARGET_FILE_BYTES) -> int:
    """Return the store's bucket count, doubled until its largest table averages at most `bucket_bytes` per bucket.

    Doubling amortizes the cost: over a store's lifetime, rewrites total about twice the final size.
    """
    if bucket_bytes < 1:
        raise ValueError("bucket_bytes must be positive")
    growth_factor = math.ceil(
        max(map(store.size, BUCKETED_TABLES)) / (store.buckets * bucket_bytes)
    )
    return store.buckets << max(growth_factor - 1, 0).bit_length()


def rebucket_store(store: Store, num_buckets: int) -> Store:
    """Rewrite the items, links, search index and price series into `num_buckets` buckets, which later writes also use.

    External items and links are bucketed in the process. Streaming state stays readable and is rebucketed by the next
    batch that updates it. Nothing is committed if the layout already matches.
    """
    target = store.with_buckets(num_buckets)
    tables = [table for table in BUCKETED_TABLES if not target.is_in_buckets(table)]
    if not tables and num_buckets == store.buckets:
        return store
    staged = target.stage(*map(target.merging, tables))
    _validate_rows_unchanged(store, staged, tables)
    rebucketed = staged.commit()
    log.info("%d buckets are now %d", store.buckets, num_buckets)
    return rebucketed


def _validate_rows_unchanged(
    before: Store, after: Store, tables: Sequence[Table]
) -> None:
    """Compare the removed and added directories by row count and sum of row hashes, which avoids a join."""

    def compute_checksum(view: Store, table: Table) -> Row:
        # xxhash64 skips nulls, so include null flags to distinguish which column is null.
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns)).cast(
            "decimal(28,0)"
        )
        return view.read(table).agg(count("*").alias("rows"), F.sum(row_hash)).first()

    views = before.without(after), after.without(before)
    checksums = run_concurrently(
        before.spark,
        *(partial(compute_checksum, view, table) for table in tables for view in views),
    )
    for table, old, new in zip(tables, checksums[::2], checksums[1::2]):
        if old != new:
            raise RowMismatchError(
                f"the {new.rows} rows written of {table.name} differ from the {old.rows} that it had"
            )
