"""Price change queries derived from the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import changes
from shelfpulse.operators.identity import assign_identity_groups
from shelfpulse.plans.history import rebuild_change_log
from shelfpulse.queries.settings import create_working_store
from shelfpulse.schemas import PRICE_CHANGES, PRICES, PRODUCTS
from shelfpulse.session import new_work_path
from shelfpulse.sources.exports import export_json
from shelfpulse.sources.tables import read_tables


def _load_changes_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prices_df, products_df = read_tables(spark, data_dir, PRICES, PRODUCTS)
    return changes.build_change_log(prices_df), products_df


def backfill_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole stored change log from the history.

    Returns one row per pair of an item's consecutive observations whose prices are both known and differ. The
    result matches the log that incremental, run-by-run loads would have written.
    """
    return rebuild_change_log(create_working_store(spark, data_dir, PRICES)).read(
        PRICE_CHANGES
    )


def recent_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent price changes, with product details.

    All changes in a run share its timestamp, so ties are broken by item key.
    """
    return changes.get_recent_changes_from_history(
        *read_tables(spark, data_dir, PRICES, PRODUCTS)
    )


def changes_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent price changes in three views: all, increases only and decreases only.

    The limit is applied before the direction filter, so a view can be empty even if older changes would match.
    """
    recent_df = changes.get_recent_changes_from_history(
        *read_tables(spark, data_dir, PRICES, PRODUCTS), limit=100
    )
    return changes.rank_changes_by_direction(recent_df)


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole change log with product details and Brazilian display formats.

    Amounts, percentages and local times (America/Sao_Paulo) are preformatted strings, for consumers without a database.
    """
    return export_json(
        changes.build_change_report(*_load_changes_and_products(spark, data_dir)),
        new_work_path(spark, "change_report"),
    )


def brand_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of price increases and decreases per brand and week.

    Change size is reported as a median, because a single feed error would skew the mean.
    """
    return changes.summarize_brand_repricing(
        *_load_changes_and_products(spark, data_dir)
    )


def relisting_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price changes across a relisting under a new sku or barcode, which the change log treats as unrelated items."""
    prices_df, products_df = read_tables(spark, data_dir, PRICES, PRODUCTS)
    return changes.find_relisting_changes(
        prices_df, assign_identity_groups(products_df)
    )
