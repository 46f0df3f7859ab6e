"""Queries for batch product search over the request log, and for matching items by text and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfpulse.functions.clock import get_collection_times, is_in_timestamps
from shelfpulse.operators import identity, search, similarity
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.requests import extract_searches
from shelfpulse.plans import index
from shelfpulse.plans.dimensions import upsert_items
from shelfpulse.plans.load import find_backlog
from shelfpulse.queries.settings import create_working_store
from shelfpulse.schemas import (
    API_REQUESTS,
    CATALOG_SNAPSHOTS,
    PRICES,
    PRODUCTS,
    RUNS,
    SEARCH_POSTINGS,
)
from shelfpulse.session import run_concurrently, materialize, new_work_path
from shelfpulse.sources.exports import export_table
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table, read_tables


def index_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each item's name and brand into Portuguese search terms and write the index.

    Terms are normalized for case, accents, plurals and gender, so 'feijao' matches 'Feijões'.
    """
    return export_table(
        search.index_products(read_table(spark, data_dir, PRODUCTS)),
        new_work_path(spark, "index"),
    )


def _build_index_incrementally(spark: SparkSession, data_dir: str) -> Store:
    store = index.build_search_index(
        create_working_store(spark, data_dir, PRODUCTS, RUNS)
    )
    snapshots = read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    run_times = find_backlog(store, get_collection_times(snapshots)).run_times
    for run_ts in run_times + run_times[-1:]:
        store = index.update_search_index(
            upsert_items(store, snapshots.where(is_in_timestamps("run_ts", [run_ts])))
        )
    return store


def update_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, incrementally add each new snapshot's new items, and return the stored postings.

    The last update is replayed to simulate a retry and is a no-op. `added_at` is the timestamp of the run that added
    the item, or null for items in the initial index. `term_items` is the final number of items containing the term.
    """
    postings = _build_index_incrementally(spark, data_dir).read_evenly(SEARCH_POSTINGS)
    return lookup_join(
        postings, postings.groupBy("term").agg(count("*").alias("term_items")), ["term"]
    )


def search_updated_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top matches for each logged query after adding the new snapshots' items to the stored index.

    Only postings for the queried terms are used, and product names are not tokenized again.
    """
    store = _build_index_incrementally(spark, data_dir)
    searches = search.with_terms(
        extract_searches(read_table(spark, data_dir, API_REQUESTS))
    )
    return search.get_top_matches(
        searches,
        materialize(index.read_index_for_searches(store, searches)),
        store.read(PRODUCTS),
    )


def _load_searches_and_index(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    searches = extract_searches(read_table(spark, data_dir, API_REQUESTS))
    return run_concurrently(
        spark,
        lambda: search.with_terms(searches),
        lambda: index_products(spark, data_dir),
    )


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items matching all terms of each logged search, with their latest offer and a relevance score.

    Returns one row per request and item. A request's limit is applied in item key order, not by score; see
    `search_best_matches` for ranked results.
    """
    products, prices = read_tables(spark, data_dir, PRODUCTS, PRICES)
    return search.get_search_results(
        *_load_searches_and_index(spark, data_dir), products, prices
    )


def search_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring items and the total match count for each distinct logged query.

    The score increases with each term's frequency in the item's name and brand.
    """
    return search.get_top_matches(
        *_load_searches_and_index(spark, data_dir),
        read_table(spark, data_dir, PRODUCTS),
    )


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each logged search, in the requested order with 40 items per page.

    Matches are limited to 200 before sorting. Null prices sort last in both ascending and descending price order.
    """
    products, prices = read_tables(spark, data_dir, PRODUCTS, PRICES)
    return search.get_result_pages(
        *_load_searches_and_index(spark, data_dir), products, prices
    )


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-result searches, along with any of their terms that are missing from the catalog.

    Unknown terms suggest misspellings or assortment gaps. If there are none, each term matches individually but no
    item contains them all.
    """
    return search.find_zero_result_searches(*_load_searches_and_index(spark, data_dir))


def frequent_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that occur in at least 1% of all searches.

    Each term is counted once per request. Requests with no terms are excluded from the total.
    """
    return search.find_frequent_terms(
        extract_searches(read_table(spark, data_dir, API_REQUESTS))
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-identical names, which are likely duplicate listings.

    Two names are similar if their term sets have a Jaccard similarity of at least 0.8. Matching is exact, so there
    are no false negatives.
    """
    return similarity.find_similar_products(read_table(spark, data_dir, PRODUCTS))


def double_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate listings, returning one row per product instead of one per pair."""
    return similarity.cluster_listings(read_table(spark, data_dir, PRODUCTS))


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items that represent the same product across barcode changes and relistings.

    Returns one row per item, with the lowest item key in its group. Use that as the join key to merge histories
    split by a SKU or barcode change.
    """
    return identity.assign_identity_groups(read_table(spark, data_dir, PRODUCTS))
