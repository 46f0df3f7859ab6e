"""Price volatility queries. Trailing windows end at the latest observation in the data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfpulse.functions.moments import STATISTIC_COLUMNS
from shelfpulse.operators import volatility
from shelfpulse.operators.categories import get_item_paths
from shelfpulse.operators.history import drop_price_outliers
from shelfpulse.operators.observations import get_latest_observation_time
from shelfpulse.operators.requests import extract_product_visits
from shelfpulse.plans import refresh
from shelfpulse.plans.history import rebuild_change_log
from shelfpulse.queries.settings import create_working_store
from shelfpulse.schemas import (
    API_REQUESTS,
    CATEGORIES,
    ITEM_KEY,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    VOLATILITY_METRICS,
)
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table, read_tables
from shelfpulse.tracker import Tracker


def _compute_metrics(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = volatility.WINDOWS
) -> DataFrame:
    prices = read_table(spark, data_dir, PRICES)
    return volatility.volatility_metrics(
        prices, get_latest_observation_time(prices), windows=windows
    )


def volatility_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's price standard deviation, mean and cv over the last 7, 30 and 90 days.

    The cv (coefficient of variation, stddev / mean) makes items comparable across price levels. Windows with fewer
    than ten prices are omitted.
    """
    return _compute_metrics(spark, data_dir)


def refresh_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored metrics as of two weeks ago and as of now, retaining rows that no longer have enough prices.

    `computed_at` identifies the refresh that produced a row. The second refresh is incremental: it reads only the
    observations that entered or left a window.
    """
    return _refresh_twice(create_working_store(spark, data_dir, PRICES)).read(
        VOLATILITY_METRICS
    )


def _refresh_twice(store: Store) -> Store:
    now = get_latest_observation_time(store.read(PRICES))
    for as_of in (now - timedelta(days=14), now):
        store = refresh.refresh_volatility(store, as_of).store
    return store


def rank_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the metrics and change log, then build the volatility and price change leaderboards from them.

    This is the website's serving path, which reads no raw observations. Each leaderboard holds the top 50, and
    volatility has one leaderboard per window. Metrics that the last refresh could not recompute are still ranked,
    but flagged as `stale`.
    """
    tracker = Tracker(
        rebuild_change_log(
            _refresh_twice(create_working_store(spark, data_dir, PRICES, PRODUCTS))
        )
    )
    boards = (
        tracker.price_changes()
        .withColumnRenamed("observed_at", "as_of")
        .withColumn("board", lit("changes"))
    )
    for days in volatility.WINDOWS:
        board = tracker.most_volatile(days).withColumns(
            {"board": lit("volatility"), "window_days": lit(days)}
        )
        boards = boards.unionByName(
            board.withColumnRenamed("computed_at", "as_of"), allowMissingColumns=True
        )
    metric_columns = [
        "as_of",
        "stale",
        *STATISTIC_COLUMNS,
        "old_price",
        "new_price",
        "change_percent",
    ]
    return boards.select(
        "board",
        "window_days",
        "place",
        *ITEM_KEY,
        "name",
        "brand",
        "image",
        "url",
        *metric_columns,
    )


def top_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 items with the most volatile prices over the last 30 days.

    Items are ranked by cv, and must be in the catalog and have at least ten prices in the window.
    """
    return volatility.top_volatile(
        _compute_metrics(spark, data_dir, [30]),
        read_table(spark, data_dir, PRODUCTS),
        30,
    )


def top_volatile_without_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most volatile items, excluding zero prices and outliers that would dominate the ranking."""
    prices, products = read_tables(spark, data_dir, PRICES, PRODUCTS)
    metrics = volatility.volatility_metrics(
        drop_price_outliers(prices), get_latest_observation_time(prices), windows=[30]
    )
    return volatility.top_volatile(metrics, products, 30)


def volatility_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 50 most volatile items per window, with cv normalized against the top item.

    `relative_cv` sets the length of the item's bar in the UI and is 100 for the top item.
    """
    return volatility.volatility_leaderboard(
        _compute_metrics(spark, data_dir), read_table(spark, data_dir, PRODUCTS)
    )


def item_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility per window for every item whose product page was visited.

    One row per visited item and window with enough prices, shortest window first.
    """
    prices, requests = read_tables(spark, data_dir, PRICES, API_REQUESTS)
    return volatility.item_volatility(
        prices, extract_product_visits(requests), get_latest_observation_time(prices)
    )


def volatility_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three display-ready cards, one per window, for every item that has at least one metric.

    A window without enough prices still gets a card, so the UI can report insufficient data.
    """
    return volatility.volatility_cards(_compute_metrics(spark, data_dir))


def volatility_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items with and without enough prices for a metric in each window.

    This is an early indicator of missed runs: a 7-day window covers only fourteen runs, and a metric needs ten prices.
    """
    prices = read_table(spark, data_dir, PRICES)
    return volatility.volatility_coverage(prices, get_latest_observation_time(prices))


def volatility_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's point-in-time 30-day volatility as of the end of each day.

    One row per item and day on which it was observed. There is no look-ahead, so the series can be
    used to backtest rules based on the metric.
    """
    return volatility.volatility_backtest(read_table(spark, data_dir, PRICES))


def category_volatility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up 30-day volatility to every node of the category tree.

    An item is usually linked to both a path and its ancestors, but is counted only once per node.
    """
    paths = get_item_paths(
        *read_tables(spark, data_dir, PRODUCT_CATEGORIES, CATEGORIES)
    )
    return volatility.category_volatility(
        _compute_metrics(spark, data_dir, [30]), paths
    )
