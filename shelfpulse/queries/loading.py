"""Queries that load catalog snapshots into the store, either end to end or one step at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfpulse.functions.clock import (
    get_collection_times,
    is_after,
    is_in_timestamps,
    get_max_timestamp,
)
from shelfpulse.functions.identifiers import CATEGORY_LEVEL_COLUMNS
from shelfpulse.functions.offers import change_percent, price_changed
from shelfpulse.operators import attributes, audits, catalog, categories
from shelfpulse.operators.joins import lookup_join
from shelfpulse.plans import dimensions, late, load
from shelfpulse.plans.collect import (
    discover_ids,
    load_discovered_collections,
    load_sitemap_collections,
)
from shelfpulse.plans.history import latest_prices
from shelfpulse.plans.scheduled import run_scheduled_pipeline
from shelfpulse.queries.settings import (
    site,
    get_sitemap_namespace,
    create_working_store,
)
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    CATEGORIES,
    ITEM_KEY,
    LOOKUP_RESPONSES,
    PRICES,
    PRODUCT_ATTRIBUTES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    RUNS,
    SEARCH_RESPONSES,
    SITEMAP_RESPONSES,
    VOLATILITY_METRICS,
)
from shelfpulse.session import new_work_path
from shelfpulse.sources.store import Store, replace
from shelfpulse.sources.tables import create_local_relation, read_table, read_tables


def load_catalog_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the snapshots newer than the latest run and return the appended observations.

    Each snapshot becomes a run with one observation per valid item, whether or not it changed. Items, categories,
    category links and the change log are updated in the same commit. `old_price` is the price in the item's
    previous observation.
    """
    load_result = load.load_snapshots(
        create_working_store(spark, data_dir),
        read_table(spark, data_dir, CATALOG_SNAPSHOTS),
    )
    is_changed = price_changed("old_price", "price")
    return load_result.observations.select(
        "run_id", "observed_at", *ITEM_KEY, *catalog.OFFER_COLUMNS, "old_price"
    ).withColumns(
        {
            "changed": is_changed,
            "change_percent": when(is_changed, change_percent("old_price", "price")),
        }
    )


def load_sitemap_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sitemap collector's new collections and return the appended observations.

    Only products that are listed in a sitemap and found by a lookup are loaded. The remaining steps are the same
    as for a snapshot load.
    """
    sitemaps, lookups = read_tables(
        spark, data_dir, SITEMAP_RESPONSES, LOOKUP_RESPONSES
    )
    store = create_working_store(spark, data_dir)
    load_result = load_sitemap_collections(
        store, sitemaps, lookups, site(spark), get_sitemap_namespace(spark)
    ).load
    observations = load_result.observations.select(
        "run_id",
        "observed_at",
        *ITEM_KEY,
        "product_id",
        *catalog.OFFER_COLUMNS,
        "old_price",
    )
    return observations.withColumn("changed", price_changed("old_price", "price"))


def discover_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sitemap collector's discovery and load stages and return the outcome for each discovered product id.

    Discovery stores the fetcher's work list without marking the run as loaded, and runs twice here to simulate a
    retry. The load starts independently and reads the stored ids. An id without a lookup is 'not_fetched'.
    """
    sitemaps, lookups = read_tables(
        spark, data_dir, SITEMAP_RESPONSES, LOOKUP_RESPONSES
    )
    store_root = create_working_store(spark, data_dir).root
    for _ in range(2):
        discover_ids(
            Store.open(spark, store_root), sitemaps, get_sitemap_namespace(spark)
        )
    result = load_discovered_collections(
        Store.open(spark, store_root), lookups, site(spark)
    )
    item_counts = result.load.observations.groupBy("run_id", "product_id").agg(
        count("*").alias("loaded_items"),
        count_if(price_changed("old_price", "price")).alias("changed_items"),
    )
    runs = create_local_relation(
        spark, [run[:2] for run in result.load.runs], "run_id bigint, run_ts timestamp"
    )
    return (
        lookup_join(result.outcomes, runs, ["run_ts"])
        .join(item_counts, ["run_id", "product_id"], "left")
        .select(
            "run_ts", "product_id", "run_id", "outcome", "loaded_items", "changed_items"
        )
        .fillna(0)
    )


def load_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving snapshots and return each inserted observation with its previous and next price.

    `changed` and `next_changed` correspond to the two change log entries that the observation affects.
    `first_seen` and `last_seen` are the item's values after the load; late data can only widen that range.
    """
    load_result = late.load_late_snapshots(
        create_working_store(spark, data_dir),
        read_table(spark, data_dir, CATALOG_SNAPSHOTS),
    )
    return load_result.observations.join(
        load_result.store.read(PRODUCTS), ITEM_KEY
    ).select(
        "run_id",
        "observed_at",
        *ITEM_KEY,
        *catalog.OFFER_COLUMNS,
        "old_price",
        "next_price",
        price_changed("old_price", "price").alias("changed"),
        price_changed("price", "next_price").alias("next_changed"),
        "first_seen",
        "last_seen",
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twice-daily pipeline on the raw feed and return the volatility metrics with each item's latest price.

    Each new collection is saved as a snapshot, loaded as a run, and followed by a volatility refresh as of its
    timestamp. One row per item and window, from the last refresh that had enough prices for it.
    """
    pages = read_table(spark, data_dir, SEARCH_RESPONSES)
    pipeline_result = run_scheduled_pipeline(
        create_working_store(spark, data_dir),
        pages,
        new_work_path(spark, "snapshots"),
        site(spark),
    )
    store = pipeline_result.refresh.store
    latest_item_prices = latest_prices(store).select(
        *ITEM_KEY, col("price").alias("latest_price")
    )
    return store.read(VOLATILITY_METRICS).join(latest_item_prices, ITEM_KEY, "left")


def resume_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery and return the row counts per run, which must match an uninterrupted load.

    The last new snapshot is staged but never committed, as if the job had been killed. A restart then completes
    the load, and replaying all snapshots is a no-op.
    """
    store = create_working_store(spark, data_dir)
    documents = read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    run_times = get_collection_times(documents)
    store = load.load_snapshots(store, documents, run_times[:-1]).store
    load.stage_load(store, documents, load.find_backlog(store, run_times))
    recovered_store = load.load_snapshots(
        Store.open(spark, store.root), documents, run_times
    ).store
    store = load.load_snapshots(recovered_store, documents, run_times).store

    existing_runs = read_table(spark, data_dir, RUNS).selectExpr(
        "id AS run_id", "false AS is_new"
    )
    items_by_last_seen = store.read(PRODUCTS).groupBy(col("last_seen").alias("run_ts"))
    return (
        audits.compute_run_sizes(store.read(RUNS), store.read(PRICES))
        .join(existing_runs, "run_id", "left")
        .join(
            items_by_last_seen.agg(count("*").alias("last_seen_items")),
            "run_ts",
            "left",
        )
        .fillna({"is_new": True, "last_seen_items": 0})
        .select(
            "run_id", "run_ts", "is_new", "price_rows", "item_count", "last_seen_items"
        )
    )


def flatten_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per snapshot item, indicating whether a load keeps, rejects or supersedes it.

    This explains why a run has fewer observations than its snapshot has items.
    """
    return catalog.classify_item_outcomes(
        read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    )


def _read_new_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents, runs = read_tables(spark, data_dir, CATALOG_SNAPSHOTS, RUNS)
    return documents.where(is_after("run_ts", get_max_timestamp(runs, "run_ts")))


def _split_into_two_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the new snapshots into the oldest and the rest, so the second batch merges into tables written by a load."""
    documents = _read_new_documents(spark, data_dir)
    is_oldest = is_in_timestamps("run_ts", get_collection_times(documents)[:1])
    return [documents.where(is_oldest), documents.where(~is_oldest)]


def upsert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new snapshots' paths into the category dimension; `stored_id` is null for inserted paths.

    One row per path, split into three levels. Paths are matched exactly, and existing ids never change because
    the bridge table references them.
    """
    initial_store = create_working_store(spark, data_dir, CATEGORIES)
    paths = categories.extract_distinct_paths(_read_new_documents(spark, data_dir))
    updated_store = initial_store.stage(
        replace(
            CATEGORIES,
            categories.upsert_categories(initial_store.read(CATEGORIES), paths),
        )
    ).commit()
    merged_categories = (
        updated_store.read(CATEGORIES)
        .groupBy("category_path", *CATEGORY_LEVEL_COLUMNS)
        .agg(F.min("id").alias("category_id"))
    )
    existing_ids = initial_store.read(CATEGORIES).selectExpr(
        "id AS category_id", "id AS stored_id"
    )
    return merged_categories.join(existing_ids, "category_id", "left").select(
        "category_path", "category_id", "stored_id", *CATEGORY_LEVEL_COLUMNS
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new snapshots into the item dimension, inserting new items and updating only the dates of others.

    Name, brand, URL and image keep their first-seen values, and the files that store them are not rewritten.
    `catalog_drift` reports the source changes that this ignores.
    """
    initial_store = create_working_store(spark, data_dir, PRODUCTS)
    updated_store = reduce(
        dimensions.upsert_items, _split_into_two_batches(spark, data_dir), initial_store
    )
    inserted_items = (
        updated_store.without(initial_store)
        .read(PRODUCTS)
        .select(*ITEM_KEY, lit(True).alias("is_new"))
    )
    return (
        updated_store.read(PRODUCTS)
        .join(inserted_items, ITEM_KEY, "left")
        .fillna({"is_new": False})
    )


def upsert_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the new snapshots' items to their categories and return the merged bridge table with category paths.

    An item listed under several products gets the paths of all of them, and existing links are preserved. The
    first load quarantines existing rows with a null key or an unknown category; later loads write only new links.
    """
    initial_store = create_working_store(
        spark, data_dir, CATEGORIES, PRODUCT_CATEGORIES
    )
    updated_store = reduce(
        dimensions.link_items, _split_into_two_batches(spark, data_dir), initial_store
    )
    existing_links, merged_links = (
        categories.get_item_paths(
            store.read(PRODUCT_CATEGORIES), store.read(CATEGORIES)
        )
        for store in (initial_store, updated_store)
    )
    return merged_links.join(
        existing_links.withColumn("is_new", lit(False)), merged_links.columns, "left"
    ).fillna({"is_new": True})


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that were added, removed or had their offer changed between consecutive snapshots.

    Unlike the change log, the diff also covers list prices, availability and null prices, so applying it to one
    snapshot's offers reproduces the next snapshot's.
    """
    documents = read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    return catalog.diff_snapshots(documents, get_collection_times(documents))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored item attributes whose first-seen values no longer match what the shop publishes.

    One row per item and attribute, compared exactly against the latest snapshot that contains the item.
    """
    return catalog.detect_catalog_drift(
        *read_tables(spark, data_dir, PRODUCTS, CATALOG_SNAPSHOTS)
    )


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON specifications, properties and shop collections of all snapshots into a stored table.

    One row per snapshot, product and attribute value, for filtering and grouping products. `product_count` is the
    facet count for that value.
    """
    attribute_values = attributes.extract_product_attributes(
        read_table(spark, data_dir, CATALOG_SNAPSHOTS)
    )
    store = Store.open(spark, new_work_path(spark, "store"))
    return (
        store.stage(replace(PRODUCT_ATTRIBUTES, attribute_values))
        .commit()
        .read(PRODUCT_ATTRIBUTES)
    )
