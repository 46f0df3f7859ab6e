"""Current item pricing: offers, price lists, deals and product pages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from shelfpulse.functions.clock import instant
from shelfpulse.functions.display import (
    AVAILABLE_LABEL,
    UNAVAILABLE_LABEL,
    format_money,
    format_name_and_brand,
)
from shelfpulse.functions.identifiers import is_valid_barcode
from shelfpulse.functions.moments import (
    price_to_moments,
    moments_to_statistics,
    sum_moments,
)
from shelfpulse.functions.offers import (
    change_percent,
    in_stock,
    is_purchasable,
    shown_list_price,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.observations import (
    MIN_SAMPLE_SIZE,
    get_latest_observations,
    compute_median_prices,
)
from shelfpulse.operators.ranking import get_top_rows, get_top_rows_per_group
from shelfpulse.operators.volatility import WINDOWS
from shelfpulse.schemas import ITEM_KEY

DETAIL_COLUMNS = ["name", "brand", "url", "image"]
PAGE_HISTORY_DAYS = 90
MEDIAN_PRICE_DAYS = 30


def list_products(products: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` catalog items in key order."""
    return get_top_rows(products.select(*ITEM_KEY, *DETAIL_COLUMNS), ITEM_KEY, limit)


def get_current_offers(
    products: DataFrame, latest_observations: DataFrame
) -> DataFrame:
    """Return every catalog item with its latest observation, if any, as shown on the product page."""
    return products.join(latest_observations, ITEM_KEY, "left").select(
        *ITEM_KEY,
        "name",
        "brand",
        "price",
        "list_price",
        "available",
        "observed_at",
        shown_list_price().alias("shown_list_price"),
        isnotnull("price").alias("has_price"),
        in_stock().alias("in_stock"),
    )


def build_offer_report(offers: DataFrame) -> DataFrame:
    """Format the output of `get_current_offers` as a display-ready price list."""
    return offers.select(
        *ITEM_KEY,
        *format_name_and_brand(),
        coalesce(format_money(col("price")), lit(UNAVAILABLE_LABEL)).alias(
            "price_text"
        ),
        format_money(col("shown_list_price")).alias("list_price_text"),
        when(col("in_stock"), AVAILABLE_LABEL)
        .otherwise(UNAVAILABLE_LABEL)
        .alias("stock_text"),
    )


def filter_trailing_days(prices: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the observations in the `days` days up to `as_of`, both bounds inclusive."""
    return prices.where(
        col("observed_at").between(instant(as_of, days), instant(as_of))
    )


def find_best_deals(
    prices: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    as_of: datetime,
    limit: int = 10,
) -> DataFrame:
    """Return the top `limit` items per department by percentage discount from their median price.

    An item qualifies only if its latest observation in the last day is purchasable.
    """
    price = col("price")
    median_price = col("usual_price")
    deals = (
        get_latest_observations(filter_trailing_days(prices, as_of, 1))
        .where(is_purchasable())
        .join(
            compute_median_prices(
                filter_trailing_days(prices, as_of, MEDIAN_PRICE_DAYS)
            ),
            ITEM_KEY,
        )
        .where(price < median_price)
        .withColumn(
            "saving_percent",
            F.round((median_price - price) * 100 / median_price, 4).cast("double"),
        )
        .join(products, ITEM_KEY)
        .join(departments, ITEM_KEY)
    )
    return get_top_rows_per_group(
        deals, ["department"], [desc("saving_percent"), *ITEM_KEY], limit
    ).select(
        "department",
        "place",
        *ITEM_KEY,
        "name",
        "price",
        "usual_price",
        "saving_percent",
    )


def compute_barcode_price_spread(latest_observations: DataFrame) -> DataFrame:
    """Compute the price spread of each valid barcode that is purchasable under multiple SKUs."""
    return (
        latest_observations.where(is_valid_barcode() & is_purchasable())
        .groupBy("ean")
        .agg(
            count("*").alias("sku_count"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.min(struct("price", "sku"))["sku"].alias("cheapest_sku"),
        )
        .where("sku_count >= 2")
        .withColumn("spread_percent", change_percent("low_price", "high_price"))
    )


def build_product_pages(
    products: DataFrame, prices: DataFrame, item_paths: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one document per catalog item: offer, recent price range, coefficient of variation (CV) and categories.

    Each input is aggregated to one row per item first, so all joins share the same partitioning.
    """
    paths = item_paths.groupBy(*ITEM_KEY).agg(
        sort_array(collect_set("category_path")).alias("paths")
    )
    pages = products.join(_compute_page_metrics(prices, as_of), ITEM_KEY, "left").join(
        paths, ITEM_KEY, "left"
    )
    return pages.select(
        *ITEM_KEY,
        *DETAIL_COLUMNS,
        "price",
        shown_list_price().alias("shown_list_price"),
        in_stock().alias("in_stock"),
        coalesce("points", lit(0)).alias("history_points"),
        "low_price",
        "high_price",
        *(f"cv_{days}" for days in WINDOWS),
        coalesce("paths", array()).alias("category_paths"),
    )


def _compute_page_metrics(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each item's latest offer, recent price range and CV per window.

    Uses a single scan, pre-aggregated to one row per item and distinct price.
    """

    def count_trailing_rows(days: int) -> Column:
        return count_if(
            col("observed_at").between(instant(as_of, days), instant(as_of))
        )

    def cv_for_window(days: int) -> Column:
        is_eligible = (col("window_days") == days) & (
            col("sample_size") >= MIN_SAMPLE_SIZE
        )
        return F.max(when(is_eligible, col("cv"))).alias(f"cv_{days}")

    weights = (
        struct(
            lit(days).alias("window_days"), count_trailing_rows(days).alias("weight")
        )
        for days in WINDOWS
    )
    per_price = prices.groupBy(*ITEM_KEY, "price").agg(
        F.max(struct("observed_at", "id", "price", "list_price", "available")).alias(
            "newest"
        ),
        count_trailing_rows(PAGE_HISTORY_DAYS).alias("points"),
        array(*weights).alias("weights"),
    )
    recent_price = when(col("points") > 0, col("price"))
    metric_cols = ["newest", "points", "low_price", "high_price"]
    return (
        per_price.select("*", inline_outer("weights"))
        .select("*", *price_to_moments("weight"))
        .groupBy(*ITEM_KEY, "window_days")
        .agg(
            F.max("newest").alias("newest"),
            F.sum("points").alias("points"),
            F.min(recent_price).alias("low_price"),
            F.max(recent_price).alias("high_price"),
            *sum_moments(),
        )
        .select(*ITEM_KEY, "window_days", *metric_cols, *moments_to_statistics())
        .groupBy(*ITEM_KEY)
        .agg(
            *(F.max(name).alias(name) for name in metric_cols),
            *map(cv_for_window, WINDOWS),
        )
        .select("*", "newest.*")
    )


def get_page_history_points(
    products: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the chart points for `build_product_pages`, sorted by item and then oldest first.

    Points are returned as rows rather than an array in the page because their number per item is unbounded.
    """
    points = lookup_join(
        filter_trailing_days(prices, as_of, PAGE_HISTORY_DAYS),
        products,
        ITEM_KEY,
        "left_semi",
    )
    return points.select(*ITEM_KEY, "observed_at", "id", "price").orderBy(
        *ITEM_KEY, "observed_at", "id"
    )
