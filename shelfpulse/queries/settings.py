"""Shop settings for the built-in queries, read from the Spark session configuration."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from shelfpulse.plans.history import register_external_tables
from shelfpulse.schemas import CORE_TABLES, Table
from shelfpulse.session import is_local, new_work_path
from shelfpulse.sources.database import Database
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.store import Store

SITE_KEY = "spark.shelfpulse.site"
SITEMAP_NAMESPACE_KEY = "spark.shelfpulse.sitemapNamespace"
TRIAL_DATABASE_URL_KEY = "spark.shelfpulse.trialDatabase.url"


def site(spark: SparkSession) -> str:
    return spark.conf.get(SITE_KEY, "https://loja.example")


def get_sitemap_namespace(spark: SparkSession) -> str:
    return spark.conf.get(
        SITEMAP_NAMESPACE_KEY, "http://sitemaps.example/schemas/sitemap/0.9"
    )


def create_working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store backed by the given tables in `data_dir`, defaulting to the five core tables."""
    return register_external_tables(
        spark, new_work_path(spark, "store"), data_dir, tables or CORE_TABLES
    )


def get_trial_database(spark: SparkSession) -> Database:
    """Return the database that queries can publish to.

    If no JDBC URL is configured, a local session falls back to a new embedded Derby database. That database is only
    visible within its own process, so a cluster must be configured with one that all executors can reach.
    """
    url = spark.conf.get(TRIAL_DATABASE_URL_KEY, None)
    if url:
        return Database(spark, url)
    db_uri = urlparse(HadoopFolder(spark, new_work_path(spark, "database")).address())
    if not is_local(spark) or db_uri.scheme != "file":
        raise RuntimeError(
            f"set {TRIAL_DATABASE_URL_KEY} to the JDBC address of a database that every executor can reach"
        )
    Path(db_uri.path).mkdir(parents=True)
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{db_uri.path}/derby.log"
    )
    return Database(
        spark, f"jdbc:derby:{db_uri.path}/tables;create=true", connections=2
    )
