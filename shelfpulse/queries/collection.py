"""Queries that parse raw feed pages, sitemaps and lookup responses into catalog documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull

from shelfpulse.functions.clock import get_collection_times
from shelfpulse.operators import audits, feed, profile, sitemaps
from shelfpulse.plans import collect
from shelfpulse.queries.settings import site, get_sitemap_namespace
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    DISCOVERED_IDS,
    LOOKUP_RESPONSES,
    PRODUCTS,
    SEARCH_RESPONSES,
    SITEMAP_RESPONSES,
)
from shelfpulse.session import run_concurrently, new_work_path
from shelfpulse.sources.exports import export_table
from shelfpulse.sources.snapshots import (
    LAYOUTS,
    Layout,
    list_snapshots,
    read_snapshots,
    write_snapshots,
)
from shelfpulse.sources.store import Store, append
from shelfpulse.sources.tables import read_table, read_tables

_RESPONSE_TABLES = (SEARCH_RESPONSES, SITEMAP_RESPONSES, LOOKUP_RESPONSES)


def collect_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON snapshot per collection from the raw feed pages and return the snapshot contents.

    One row per collection and product id. The feed can change during pagination, so products are deduplicated
    by keeping the last valid record. Malformed products are quarantined alongside the snapshots.
    """
    snapshot_root = new_work_path(spark, "snapshots")
    collect.collect_catalog(
        read_table(spark, data_dir, SEARCH_RESPONSES), snapshot_root, site(spark)
    )
    product_columns = [
        "product_name",
        "brand",
        "brand_id",
        "url",
        "categories",
        "description",
        "release_date",
        "page",
    ]
    documents = read_snapshots(spark, list_snapshots(spark, snapshot_root))
    return documents.select(
        *feed.DOCUMENT_KEY, *product_columns, array_size("items").alias("item_count")
    )


def search_page_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw product on the valid feed pages, with its page and position.

    Products are not validated or deduplicated, so the result reflects what the shop sent. A page is valid if its
    status is 200 and its entire body parses as a JSON object with a `products` array.
    """
    return feed.extract_raw_products(read_table(spark, data_dir, SEARCH_RESPONSES))


def rejected_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid products with their raw JSON and return the reject reasons.

    One malformed item rejects the entire product, because the items missing from a partially parsed product would
    appear to have been removed from the catalog. See `feed.product_reject_reason` for the possible reasons.
    """
    rejected = feed.validate_pages(read_table(spark, data_dir, SEARCH_RESPONSES)).where(
        isnotnull("reason")
    )
    return export_table(rejected, new_work_path(spark, "rejected_products")).drop("raw")


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's schema, counting products per collection, key path and value type.

    A path that disappears or changes type between collections indicates schema drift, which extraction would
    otherwise silently turn into nulls.
    """
    return profile.profile_schema(read_table(spark, data_dir, SEARCH_RESPONSES))


def extract_item_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item in the collected catalog, with all its fields and its first seller's offer.

    One row per collected product and item position. Items with a missing or duplicate key are kept and left for
    the load step to handle.
    """
    return feed.item_offers(read_table(spark, data_dir, SEARCH_RESPONSES))


def seller_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose first seller is not the cheapest.

    The price history tracks only the first seller. This measures how much it overstates the best available price.
    """
    return feed.find_seller_price_gaps(read_table(spark, data_dir, SEARCH_RESPONSES))


def product_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sitemaps listed in each collection's sitemap indexes and whether they were fetched.

    If a sitemap was not fetched, its products were not looked up.
    """
    return sitemaps.get_product_sitemap_status(
        read_table(spark, data_dir, SITEMAP_RESPONSES), get_sitemap_namespace(spark)
    )


def sitemap_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct product ids in each collection's product sitemaps as the fetcher's work list.

    The id is the trailing number in a URL such as `/feijao-preto-123/p`. A truncated sitemap yields no ids.
    """
    product_ids = sitemaps.extract_sitemap_product_ids(
        read_table(spark, data_dir, SITEMAP_RESPONSES), get_sitemap_namespace(spark)
    )
    store = Store.open(spark, new_work_path(spark, "store"))
    return (
        store.stage(append(DISCOVERED_IDS, product_ids)).commit().read(DISCOVERED_IDS)
    )


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product matching the requested id in each lookup response, as a minimal catalog document.

    Lookups return search results, so the requested product may not be first or may be absent. One row per
    collection and id with a valid match, with its items' SKUs, EANs and prices as parallel arrays.
    """
    lookup_results = feed.parse_lookup_results(
        read_table(spark, data_dir, LOOKUP_RESPONSES), site(spark)
    )
    item_array_columns = {
        f"item_{field}s": col("items")[field] for field in ("sku", "ean", "price")
    }
    return (
        feed.get_found_documents(lookup_results)
        .withColumns(item_array_columns)
        .drop("items")
    )


def lookup_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sitemap products whose lookup is missing or failed with a retryable error."""
    responses = read_tables(spark, data_dir, SITEMAP_RESPONSES, LOOKUP_RESPONSES)
    return audits.find_lookups_to_retry(*responses, get_sitemap_namespace(spark))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses, extracted products, sitemaps and unique ids in each collection.

    One row per collector and collection. A sudden drop in any count is an early sign of a failed fetch.
    """
    return audits.summarize_collections(
        *read_tables(spark, data_dir, *_RESPONSE_TABLES), get_sitemap_namespace(spark)
    )


def collector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product coverage across the two collectors and the store.

    One row per product id, with flags for its presence in the latest feed collection, the latest sitemaps, their
    lookups and the store.
    """
    return audits.compute_collector_coverage(
        *read_tables(spark, data_dir, *_RESPONSE_TABLES, PRODUCTS),
        get_sitemap_namespace(spark),
    )


def catalog_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots as JSON Lines and as indented JSON arrays, then read them back and summarize them.

    One row per layout and document. Every value must match the source, which shows that snapshots can be
    archived and shared as files without data loss.
    """
    documents = read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    run_times = get_collection_times(documents)
    add_price_expr = (
        "(total, price) -> coalesce(CAST(total + price AS decimal(28,4)), total, price)"
    )

    def run_round_trip(layout: Layout) -> DataFrame:
        snapshot_root = new_work_path(spark, "snapshots")
        documents_to_write = (
            documents.dropDuplicates(feed.DOCUMENT_KEY)
            if layout == "lines"
            else documents
        )
        snapshots = write_snapshots(
            documents_to_write, run_times, snapshot_root, layout
        )
        return read_snapshots(spark, snapshots).selectExpr(
            f"'{layout}' AS layout",
            *feed.DOCUMENT_KEY,
            *("product_name", "brand", "url", "description", "categories"),
            "array_size(items) AS item_count",
            "items.ean AS item_eans",
            f"aggregate(items.price, CAST(NULL AS decimal(28,4)), {add_price_expr}) AS price_total",
        )

    lines_summary, array_summary = run_concurrently(
        spark, *(partial(run_round_trip, layout) for layout in LAYOUTS)
    )
    return lines_summary.unionByName(array_summary)
