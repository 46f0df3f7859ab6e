"""Ingest landed responses into the catalog, either from feed pages or from sitemaps and product lookups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, unix_micros

from shelfpulse.functions.clock import (
    get_collection_times,
    from_micros,
    is_in_timestamps,
)
from shelfpulse.operators import feed
from shelfpulse.operators.sitemaps import (
    STANDARD_NAMESPACE,
    get_listed_sitemaps,
    extract_listed_product_ids,
)
from shelfpulse.plans.load import LoadResult, find_backlog, stage_load
from shelfpulse.schemas import DISCOVERED_IDS, REJECTED_LOOKUPS, REJECTED_PRODUCTS
from shelfpulse.session import run_concurrently, materialize, new_work_path
from shelfpulse.sources.exports import export_table
from shelfpulse.sources.snapshots import Snapshot, stage_snapshots, publish_snapshots
from shelfpulse.sources.store import Store, append, replace_days

log = logging.getLogger(__name__)

_PENDING_COLLECTIONS_KEY = "sitemaps_of_collections_awaiting_load"


@dataclass(frozen=True)
class CollectionResult:
    """A published snapshot with the counts of valid and malformed products on its pages, including duplicates."""

    snapshot: Snapshot
    extracted: int
    rejected: int


@dataclass(frozen=True)
class SitemapLoadResult:
    """The result of a sitemap-based load, with the number of product sitemaps and unique ids per collection.

    `outcomes` holds the lookup outcome of each discovered id, or 'not_fetched' if it has no lookup.
    """

    load: LoadResult
    sitemaps: dict[datetime, int]
    unique_ids: dict[datetime, int]
    outcomes: DataFrame


def quarantine_path(snapshot_root: str) -> str:
    """Return the path of the quarantine store, whose `rejected_products` table holds the malformed products."""
    return f"{snapshot_root}/quarantine"


def collect_catalog(
    pages: DataFrame,
    snapshot_root: str,
    site: str,
    run_times: Sequence[datetime] | None = None,
) -> list[CollectionResult]:
    """Publish one JSON snapshot per collection of landed feed pages, optionally limited to `run_times`.

    Each response body is parsed once and reused for both the snapshot and the quarantine. Rerunning overwrites a
    collection's snapshot and its rejected products.
    """
    run_times = get_collection_times(pages) if run_times is None else run_times
    if not run_times:
        return []
    spark = pages.sparkSession
    pages = pages.where(is_in_timestamps("run_ts", run_times))
    elements = export_table(
        feed.page_documents(pages, site), new_work_path(spark, "page_documents")
    )
    staged_snapshots, (extracted_counts, rejected_counts) = run_concurrently(
        spark,
        lambda: stage_snapshots(
            feed.deduplicate_valid_elements(elements), run_times, snapshot_root
        ),
        lambda: _quarantine_malformed_products(
            elements, run_times, Store.open(spark, quarantine_path(snapshot_root))
        ),
    )
    # Publish last, because a collection is considered complete once its snapshot exists.
    publish_snapshots(spark, snapshot_root, staged_snapshots)
    for run_ts in run_times:
        log.info(
            "collection of %s: %d products extracted, %d rejected",
            run_ts,
            extracted_counts[run_ts],
            rejected_counts[run_ts],
        )
    return [
        CollectionResult(
            snapshot,
            extracted_counts[snapshot.run_ts],
            rejected_counts[snapshot.run_ts],
        )
        for snapshot in staged_snapshots
    ]


def _quarantine_malformed_products(
    elements: DataFrame, run_times: Sequence[datetime], store: Store
) -> list[dict[datetime, int]]:
    """Write malformed products to the quarantine store and return the valid and malformed counts per collection."""
    validation_results = materialize(feed.select_validation_results(elements))
    rejects = validation_results.where(isnotnull("reason"))
    days = {run_ts.astimezone(UTC).date() for run_ts in run_times}
    other_run_rejects = store.read_days(REJECTED_PRODUCTS, days).where(
        ~is_in_timestamps("run_ts", run_times)
    )
    store.stage(
        replace_days(REJECTED_PRODUCTS, other_run_rejects.unionByName(rejects), days)
    ).commit()
    return [
        _count_rows_per_collection(df, run_times)
        for df in (validation_results.where(isnull("reason")), rejects)
    ]


def discover_ids(
    store: Store, sitemaps: DataFrame, namespace: str = STANDARD_NAMESPACE
) -> Store:
    """Append the product ids of each new sitemap collection to `discovered_ids`, the fetcher's work queue.

    No run is registered, so the collection stays pending until `load_discovered_collections`. Rerunning after more
    sitemaps have landed, or with a corrected namespace, appends only the missing ids.
    """
    run_times = find_backlog(store, get_collection_times(sitemaps)).run_times
    if not run_times:
        return store
    sitemaps = sitemaps.where(is_in_timestamps("run_ts", run_times))
    listed_sitemaps = materialize(get_listed_sitemaps(sitemaps, namespace))
    product_ids = extract_listed_product_ids(sitemaps, listed_sitemaps, namespace)
    new_ids = product_ids.join(
        _read_discovered_ids(store, run_times), feed.DOCUMENT_KEY, "left_anti"
    )
    staged, sitemap_counts = run_concurrently(
        store.spark,
        lambda: store.stage(append(DISCOVERED_IDS, new_ids)),
        lambda: _count_rows_per_collection(listed_sitemaps, run_times),
    )
    for run_ts in (run_ts for run_ts in run_times if not sitemap_counts[run_ts]):
        log.warning(
            "collection of %s names no product sitemap in the namespace %s",
            run_ts,
            namespace,
        )
    return _set_pending_collections(
        staged, _get_pending_collections(store) | sitemap_counts
    ).commit()


def load_discovered_collections(
    store: Store, lookups: DataFrame, site: str
) -> SitemapLoadResult:
    """Load each discovered collection as a run, even if it is empty, from the landed lookups of its stored ids.

    This finalizes the collections, so call it only after the fetcher has finished. Malformed products are written to
    `rejected_lookups` in the same commit as the runs.
    """
    pending = _get_pending_collections(store)
    backlog = find_backlog(store, list(pending))
    discovered_ids = _read_discovered_ids(store, backlog.run_times)
    lookup_results = materialize(
        feed.parse_lookup_results(
            lookups.where(is_in_timestamps("run_ts", backlog.run_times)), site
        )
    )
    matched_results = lookup_results.join(
        discovered_ids, feed.DOCUMENT_KEY, "left_semi"
    )
    load_result, id_counts = run_concurrently(
        store.spark,
        lambda: stage_load(store, feed.get_found_documents(matched_results), backlog),
        lambda: _count_rows_per_collection(discovered_ids, backlog.run_times),
    )
    rejects_write = append(
        REJECTED_LOOKUPS, feed.get_malformed_lookups(matched_results)
    )
    load_result = load_result.commit(
        _set_pending_collections(load_result.store.stage(rejects_write), {})
        if backlog.runs
        else None
    )
    for run_ts in backlog.run_times:
        log.info(
            "collection of %s: %d sitemaps, %d unique ids",
            run_ts,
            pending[run_ts],
            id_counts[run_ts],
        )
    outcomes = discovered_ids.join(lookup_results, feed.DOCUMENT_KEY, "left").fillna(
        {"outcome": "not_fetched"}
    )
    sitemap_counts = {run_ts: pending[run_ts] for run_ts in backlog.run_times}
    return SitemapLoadResult(
        load_result,
        sitemap_counts,
        id_counts,
        outcomes.select(*feed.DOCUMENT_KEY, "outcome"),
    )


def load_sitemap_collections(
    store: Store,
    sitemaps: DataFrame,
    lookups: DataFrame,
    site: str,
    namespace: str = STANDARD_NAMESPACE,
) -> SitemapLoadResult:
    """Run `discover_ids` and then `load_discovered_collections`, for collections whose lookups have all landed."""
    return load_discovered_collections(
        discover_ids(store, sitemaps, namespace), lookups, site
    )


def _get_pending_collections(store: Store) -> dict[datetime, int]:
    """Return the product sitemap count of each collection that has been discovered but not yet loaded."""
    return {
        datetime.fromisoformat(iso_ts): count
        for iso_ts, count in store.marks.get(_PENDING_COLLECTIONS_KEY, {}).items()
    }


def _set_pending_collections(store: Store, pending: dict[datetime, int]) -> Store:
    return store.mark(
        _PENDING_COLLECTIONS_KEY,
        {run_ts.isoformat(): count for run_ts, count in pending.items()},
    )


def _read_discovered_ids(store: Store, run_times: Sequence[datetime]) -> DataFrame:
    days = {run_ts.date() for run_ts in run_times}
    return store.read_days(DISCOVERED_IDS, days).where(
        is_in_timestamps("run_ts", run_times)
    )


def _count_rows_per_collection(
    df: DataFrame, run_times: Sequence[datetime]
) -> dict[datetime, int]:
    counts = {
        from_micros(micros): count
        for micros, count in df.groupBy(unix_micros("run_ts")).count().collect()
    }
    return {run_ts: counts.get(run_ts, 0) for run_ts in run_times}
