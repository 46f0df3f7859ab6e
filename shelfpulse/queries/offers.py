"""Queries for the product catalog and its current offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import offers, shopping
from shelfpulse.operators.categories import get_item_departments, get_item_paths
from shelfpulse.operators.observations import (
    get_latest_observation_time,
    get_latest_observations,
)
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    CATEGORIES,
    ITEM_KEY,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
)
from shelfpulse.session import run_concurrently, new_work_path
from shelfpulse.sources.exports import export_json
from shelfpulse.sources.tables import read_table, read_tables

_CATEGORIZED_CATALOG_TABLES = (PRODUCTS, PRICES, PRODUCT_CATEGORIES, CATEGORIES)


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 catalog items, ordered by item key.

    Keys are strings and sort lexicographically, so '10' comes before '9'.
    """
    return offers.list_products(read_table(spark, data_dir, PRODUCTS))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each item.

    Observations with a null price are included, and a late-arriving row never replaces a more recent observation.
    """
    latest = get_latest_observations(read_table(spark, data_dir, PRICES))
    return latest.select(
        *ITEM_KEY, "id", "price", "list_price", "available", "observed_at", "run_id"
    )


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offer for each catalog item, as displayed on its product page.

    Items with no observations are kept with null offer columns. `has_price` and `in_stock` are separate flags
    because the shop often reports one without the other.
    """
    return offers.get_current_offers(
        read_table(spark, data_dir, PRODUCTS), latest_prices(spark, data_dir)
    )


def offer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalog as a display-ready price list.

    Returns one row per item, with amounts formatted like 'R$ 1.234,50' and Portuguese labels for stock status and
    missing prices.
    """
    return export_json(
        offers.build_offer_report(current_offers(spark, data_dir)),
        new_work_path(spark, "offer_report"),
    )


def product_page_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each item's product page and price history points as JSON, and return the page metrics.

    Each item gets one document with its offer, 90-day price range, volatility and categories, so a website can
    serve pages without running a query.
    """
    products, prices, product_categories, categories = read_tables(
        spark, data_dir, *_CATEGORIZED_CATALOG_TABLES
    )
    as_of = get_latest_observation_time(prices)
    output_dir = new_work_path(spark, "product_pages")
    pages = offers.build_product_pages(
        products, prices, get_item_paths(product_categories, categories), as_of
    )
    exported_pages, _ = run_concurrently(
        spark,
        lambda: export_json(pages, f"{output_dir}/pages"),
        lambda: export_json(
            offers.get_page_history_points(products, prices, as_of),
            f"{output_dir}/history",
        ),
    )
    return exported_pages.drop("brand", "url", "image", "shown_list_price")


def best_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten in-stock items per department, ranked by discount from their usual price.

    The usual price is the 30-day median. The shop's own list price is ignored because it is easily inflated.
    """
    products, prices, product_categories, categories = read_tables(
        spark, data_dir, *_CATEGORIZED_CATALOG_TABLES
    )
    return offers.find_best_deals(
        prices,
        products,
        get_item_departments(product_categories, categories),
        get_latest_observation_time(prices),
    )


def barcode_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current price spread for barcodes sold under multiple SKUs.

    Items with the same barcode are the same product, so any spread is a potential saving for shoppers.
    """
    return offers.compute_barcode_price_spread(latest_prices(spark, data_dir))


def substitute_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three available substitutes for each item that is out of stock or has risen in price.

    A substitute has the same most specific category, a similar price and preferably the same pack size. An item
    has risen in price if it is at least 10% above its 30-day median.
    """
    products, prices, product_categories, categories = read_tables(
        spark, data_dir, *_CATEGORIZED_CATALOG_TABLES
    )
    return shopping.find_substitutes(
        products,
        prices,
        get_item_paths(product_categories, categories),
        get_latest_observation_time(prices),
    )


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current unit prices (per kilogram, litre or piece) within each category.

    Returns one row per priced item, with the pack size parsed from its name and its difference from the category's
    lowest and median unit price. This shows when a larger pack is not cheaper per unit.
    """
    return shopping.compare_unit_prices(
        shopping.compute_unit_prices(read_table(spark, data_dir, CATALOG_SNAPSHOTS))
    )
