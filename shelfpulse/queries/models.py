"""Queries that fit models. Predictive models are evaluated on a holdout set and log their metrics."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import departments, forecast, price_level, repricing, segments
from shelfpulse.operators.categories import get_item_departments
from shelfpulse.operators.observations import get_latest_observation_time
from shelfpulse.schemas import CATEGORIES, PRICES, PRODUCT_CATEGORIES, PRODUCTS
from shelfpulse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's department from its name and brand, to fill gaps and detect miscategorized items.

    `label` is the item's department if it has exactly one. `held_out` items are excluded from training.
    """
    products, product_categories, categories = read_tables(
        spark, data_dir, PRODUCTS, PRODUCT_CATEGORIES, CATEGORIES
    )
    predictions = departments.predict_departments(
        products, get_item_departments(product_categories, categories)
    )
    log.info("departments: %s", departments.compute_held_out_errors(predictions))
    return predictions


def predict_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price change for each observation in the last 14 days, training on earlier data.

    A crawler with a limited request budget can use this to prioritize frequently repriced items. `changed` is the
    actual outcome.
    """
    prices = read_table(spark, data_dir, PRICES)
    predictions = repricing.predict_changes(
        prices, get_latest_observation_time(prices) - timedelta(days=14)
    )
    log.info("price changes: %s", repricing.evaluate_predictions(predictions))
    return predictions.cases


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each item's median price over the last week, returning forecast and actual values.

    A forecast above the last price suggests buying now; one below it suggests waiting.
    """
    prices = read_table(spark, data_dir, PRICES)
    forecasts = forecast.forecast_prices(
        prices,
        get_latest_observation_time(prices) - timedelta(days=forecast.HORIZON_DAYS),
    )
    log.info("forecast: %s", forecast.evaluate_forecasts(forecasts))
    return forecasts


def price_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into five segments by how often they are repriced, discounted and out of stock.

    Returns one row per item with at least ten positive prices. Cluster IDs are arbitrary; see the logged profiles
    to interpret them.
    """
    segmented_items = segments.segment_items(
        segments.compute_price_features(read_table(spark, data_dir, PRICES))
    )
    for profile in sorted(segments.summarize_segments(segmented_items).collect()):
        log.info("segment: %s", profile.asDict())
    return segmented_items


def fitted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily shop-wide price index that is unaffected by chain drift and assortment changes.

    The index is fitted jointly over all days rather than chained day to day, with the first day as base 100.
    """
    return price_level.fit_price_index(read_table(spark, data_dir, PRICES))
