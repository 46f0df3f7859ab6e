"""Queries for item-level and shop-wide price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.functions.clock import instant, start_of_day
from shelfpulse.operators import history, market
from shelfpulse.operators.categories import get_item_departments
from shelfpulse.operators.observations import get_latest_observation_time
from shelfpulse.operators.requests import extract_chart_ranges, extract_product_visits
from shelfpulse.plans.history import append_observations
from shelfpulse.plans.series import cluster_history, read_prices_by_sku
from shelfpulse.schemas import API_REQUESTS, CATEGORIES, PRICES, PRODUCT_CATEGORIES
from shelfpulse.session import new_work_path
from shelfpulse.sources.exports import export_table
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table, read_tables


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full price history, oldest first, of every SKU that visitors viewed.

    One row per observation, including duplicates and null prices. A SKU whose barcode changed still forms a
    single series.
    """
    prices, requests = read_tables(spark, data_dir, PRICES, API_REQUESTS)
    return history.get_price_history(prices, extract_chart_ranges(requests))


def clustered_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as `price_history` from a store in which all but the latest day is clustered by SKU.

    This layout lets a product page read a few files instead of scanning the files for every day.
    """
    prices, requests = read_tables(spark, data_dir, PRICES, API_REQUESTS)
    is_before_latest_day = col("observed_at") < instant(
        start_of_day(get_latest_observation_time(prices))
    )
    store = append_observations(
        Store.open(spark, new_work_path(spark, "store")),
        prices.where(is_before_latest_day),
    )
    store = append_observations(
        cluster_history(store), prices.where(~is_before_latest_day)
    )
    return history.get_price_history(
        read_prices_by_sku(store), extract_chart_ranges(requests)
    )


def history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points for each SKU and trailing range that visitors requested.

    Ranges end at the latest observation. A range of 0 days selects the full history, and null defaults to 7 days.
    """
    prices, requests = read_tables(spark, data_dir, PRICES, API_REQUESTS)
    return history.get_history_for_ranges(
        prices, extract_chart_ranges(requests), get_latest_observation_time(prices)
    )


def price_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product page visit to the offer as of the visit time and to the next different price.

    This shows how stale the pages were and whether visitors would have paid less by waiting.
    """
    prices, requests = read_tables(spark, data_dir, PRICES, API_REQUESTS)
    return history.join_offers_as_of(extract_product_visits(requests), prices)


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price history compacted into periods in which an item's offer was unchanged (SCD Type 2).

    Most observations repeat the previous one, so the result is much smaller than the history. `valid_to` is the
    start of the next period, or null for the current period.
    """
    return export_table(
        history.compute_price_periods(read_table(spark, data_dir, PRICES)),
        new_work_path(spark, "price_spells"),
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which an item was out of stock, with its price before and after.

    Null availability counts as out of stock. `restocked_at` is null for an ongoing stockout.
    """
    return history.find_stockout_episodes(read_table(spark, data_dir, PRICES))


def daily_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free daily price series for each item.

    Days without a price are forward-filled with the last known price, and `age_days` gives its age. This is the
    input for charts and models that need a regular time series.
    """
    return history.forward_fill_daily_prices(read_table(spark, data_dir, PRICES))


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every advertised discount against the item's lowest price in the preceding 30 days.

    One row per discount start. A discount is `genuine` only if its price is below that minimum, which detects
    prices that were inflated ahead of a discount.
    """
    return history.audit_discounts(read_table(spark, data_dir, PRICES))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations so far from the item's median price that they are likely feed errors.

    The thresholds are five times and one fifth of the median, which catch a misplaced decimal point but not an
    ordinary promotion.
    """
    return history.find_price_outliers(read_table(spark, data_dir, PRICES))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, dropped and returning items between runs, which also reveals partial collections.

    One row per run timestamp. Many items dropping out and returning in the next run indicates a failed fetch
    rather than a smaller assortment.
    """
    return market.compute_assortment_churn(read_table(spark, data_dir, PRICES))


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of the active items and estimate their distinct count over trailing windows.

    Distinct counts are not additive across days, but sketches can be merged, so any range can be estimated
    without scanning the history. The error is about 1%.
    """
    daily_activity = market.compute_daily_activity(read_table(spark, data_dir, PRICES))
    return market.estimate_trailing_active_items(
        export_table(daily_activity, new_work_path(spark, "daily_activity"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four price percentiles for each department and week.

    An observation counts once in each of its item's departments. Percentiles are observed prices, without
    interpolation.
    """
    prices, product_categories, categories = read_tables(
        spark, data_dir, PRICES, PRODUCT_CATEGORIES, CATEGORIES
    )
    return market.compute_weekly_price_quantiles(
        prices, get_item_departments(product_categories, categories)
    )


def department_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index for each department.

    Only items priced on two consecutive days contribute, so assortment changes are not mistaken for inflation.
    """
    prices, product_categories, categories = read_tables(
        spark, data_dir, PRICES, PRODUCT_CATEGORIES, CATEGORIES
    )
    return market.compute_department_price_index(
        prices, get_item_departments(product_categories, categories)
    )
