"""Build a store's search index and update it incrementally as loads add items.

The forward index, `search_index`, lists each item's terms and so also records which items are indexed. The inverted
index, `search_postings`, lists each term's items, bucketed and sorted by term: a search opens one file per term and
directory, and skips most of it. Names are fixed when an item is first seen, so the index is append-only.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, split

from shelfpulse.operators import search
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.schemas import ITEM_KEY, PRODUCTS, SEARCH_INDEX, SEARCH_POSTINGS
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store, append, replace

MOST_PUSHED_TERMS = 1000

_INDEX_VERSION_KEY = "search_index_version"


def build_search_index(store: Store) -> Store:
    """Rebuild the index for the whole catalog. Subsequent loads index the items they add."""
    return _stage_full_index(store).commit()


def update_search_index(store: Store) -> Store:
    """Index missing items in one commit, using `first_seen` as `added_at`. A rerun commits nothing."""
    staged = _stage_incremental_update(store)
    return staged.commit() if staged.differs_from(store, SEARCH_INDEX) else store


def stage_index_update_if_exists(store: Store) -> Store:
    """Stage `update_search_index` on top of a staged load, if an index exists, so new items are searchable on commit."""
    return _stage_incremental_update(store) if store.has(SEARCH_INDEX) else store


def read_index_for_terms(store: Store, terms: Collection[str]) -> DataFrame:
    """Read the index entries needed to search for `terms`. Matches and ranking are the same as with the full index."""
    if not store.has(SEARCH_POSTINGS):
        return search.index_products(store.read(PRODUCTS))
    return search.index_from_postings(
        store.read(SEARCH_POSTINGS).where(col("term").isin(list(terms)))
    )


def read_index_for_searches(store: Store, searches_df: DataFrame) -> DataFrame:
    """Like `read_index_for_terms`, for a `terms` column. Uses a semi join if there are too many terms to push down."""
    terms_df = broadcast_if_small(
        searches_df.select(explode(split("terms", " ")).alias("term")).distinct()
    )
    terms = [row.term for row in terms_df.head(MOST_PUSHED_TERMS + 1)]
    if len(terms) <= MOST_PUSHED_TERMS or not store.has(SEARCH_POSTINGS):
        return read_index_for_terms(store, terms)
    return search.index_from_postings(
        lookup_join(store.read(SEARCH_POSTINGS), terms_df, ["term"], "left_semi")
    )


def _stage_incremental_update(store: Store) -> Store:
    """Stage entries for unindexed items, reading only product files added since the last update unless compacted."""
    if not store.has(SEARCH_POSTINGS):
        return _stage_full_index(store)
    incremental_view = (
        store.gained_since(store.marks[_INDEX_VERSION_KEY], PRODUCTS) or store
    )
    if not incremental_view.parts.get(PRODUCTS.name):
        return store
    unindexed_df = incremental_view.read(PRODUCTS).join(
        store.read(SEARCH_INDEX), ITEM_KEY, "left_anti"
    )
    entries_df = materialize(
        search.index_products(unindexed_df, also=[col("first_seen").alias("added_at")])
    )
    writes = append(SEARCH_INDEX, entries_df.drop("added_at")), append(
        SEARCH_POSTINGS, search.build_term_postings(entries_df)
    )
    return store.stage(*writes).mark(_INDEX_VERSION_KEY, store.version + 1)


def _stage_full_index(store: Store) -> Store:
    staged = store.stage(
        replace(SEARCH_INDEX, search.index_products(store.read(PRODUCTS)))
    )
    entries_df = staged.read(SEARCH_INDEX).withColumn(
        "added_at", lit(None).cast("timestamp")
    )
    return staged.stage(
        replace(SEARCH_POSTINGS, search.build_term_postings(entries_df))
    ).mark(_INDEX_VERSION_KEY, store.version + 1)
