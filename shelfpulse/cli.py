"""Command-line interface. Run with `python -m shelfpulse COMMAND` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from shelfpulse import schemas
from shelfpulse.operators.legacy import get_accepted_prices
from shelfpulse.operators.sitemaps import STANDARD_NAMESPACE
from shelfpulse.plans import (
    collect,
    compaction,
    exchange,
    history,
    index,
    late,
    layout,
    load,
    migrate,
    refresh,
    scheduled,
    series,
    serving,
)
from shelfpulse.queries.directory import all_queries
from shelfpulse.session import build_session
from shelfpulse.sources.database import Database
from shelfpulse.sources.exports import JSON_OPTIONS, export_table
from shelfpulse.sources.snapshots import (
    LAYOUTS,
    list_snapshots,
    read_catalog_file,
    read_snapshots,
)
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table, read_tables
from shelfpulse.streaming import lookups, observations
from shelfpulse.streaming.runner import read_parquet_stream
from shelfpulse.streaming.snapshots import start_ingest
from shelfpulse.tracker import Tracker

DATABASE_CONFIG_PREFIX = "spark.shelfpulse.database."
MAX_PRINTED_ROWS = 1000

STREAMS = {
    "price-changes": (schemas.PRICES, observations.start_price_changes),
    "current-offers": (schemas.PRICES, observations.start_current_offers),
    "price-bars": (schemas.PRICES, observations.start_price_bars),
    "sliding-volatility": (schemas.PRICES, observations.start_sliding_volatility),
    "lookup-health": (schemas.LOOKUP_RESPONSES, lookups.start_lookup_health),
    "lookup-load": (schemas.LOOKUP_RESPONSES, lookups.start_lookup_load),
}

log = logging.getLogger(__name__)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


ARGUMENTS = {
    "--store": {"required": True, "help": "the store's folder"},
    "--data": {"required": True, "help": "a folder of <table>.parquet"},
    "--snapshots": {"required": True, "help": "the folder of JSON snapshots"},
    "--target": {"required": True, "help": "the folder of the serving tables"},
    "--landing": {"required": True, "help": "the folder in which Parquet files land"},
    "--file": {"required": True, "help": "a JSON catalog file, or a folder of them"},
    "--site": {
        "required": True,
        "help": "the shop's address, such as https://loja.example",
    },
    "--namespace": {
        "default": STANDARD_NAMESPACE,
        "help": "the sitemaps' XML namespace",
    },
    "--layout": {"choices": LAYOUTS, "default": "array"},
    "--run-ts": {
        "type": _parse_timestamp,
        "required": True,
        "help": "when the catalog was collected, in ISO format",
    },
    "--now": {
        "type": _parse_timestamp,
        "help": "the time to take as now, in ISO format; UTC unless it has an offset",
    },
    "--first-open-day": {
        "type": date.fromisoformat,
        "help": "the first UTC day to leave alone; by default today",
    },
    "--file-mib": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
        "help": "the size of merged files",
    },
    "--buckets": {
        "type": int,
        "help": "by default as many as keep a bucket within --file-mib",
    },
    "--since": {"type": int, "help": "the store version that was published last"},
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of printing them"
    },
    "--limit": {"type": int},
    "--order": {"choices": ["key", "rank"]},
    "--sort-by": {"choices": ["relevance", "price_asc", "price_desc"]},
    "--page-no": {"type": int},
    "--direction": {"choices": ["all", "up", "down"]},
    "--window-days": {"type": int},
    "--range-days": {"type": int},
    "job": {"choices": STREAMS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those that `queries` lists",
    },
}


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Create a store by registering the five core tables of a data folder, without copying them."""
    history.register_external_tables(spark, args.store, args.data)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Publish one JSON snapshot per collection of landed feed pages."""
    collect.collect_catalog(
        read_table(spark, args.data, schemas.SEARCH_RESPONSES),
        args.snapshots,
        args.site,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the published snapshots that are newer than the store's runs."""
    load.stage_published(
        Store.open(spark, args.store), list_snapshots(spark, args.snapshots)
    ).commit()


def _load_table(spark: SparkSession, args: Namespace) -> None:
    """Load new snapshots from the catalog snapshots table in a data folder."""
    load.load_snapshots(
        Store.open(spark, args.store),
        read_table(spark, args.data, schemas.CATALOG_SNAPSHOTS),
    )


def _load_file(spark: SparkSession, args: Namespace) -> None:
    """Load a catalog that another collector saved as JSON."""
    documents_df = read_catalog_file(spark, args.file, args.run_ts, args.layout)
    load.load_snapshots(Store.open(spark, args.store), documents_df, [args.run_ts])


def _load_late(spark: SparkSession, args: Namespace) -> None:
    """Backfill published snapshots that arrived after newer runs, and correct the change log."""
    store = _open_existing_store(spark, args)
    snapshots = list_snapshots(spark, args.snapshots)
    late_run_times = load.find_backlog(
        store, [snapshot.run_ts for snapshot in snapshots]
    ).refused
    documents_df = read_snapshots(
        spark, [snapshot for snapshot in snapshots if snapshot.run_ts in late_run_times]
    )
    late.load_late_snapshots(store, documents_df, late_run_times)


def _discover(spark: SparkSession, args: Namespace) -> None:
    """Store the product ids from landed sitemaps for the fetcher, leaving their collections open."""
    sitemaps_df = read_table(spark, args.data, schemas.SITEMAP_RESPONSES)
    collect.discover_ids(Store.open(spark, args.store), sitemaps_df, args.namespace)


def _load_lookups(spark: SparkSession, args: Namespace) -> None:
    """Load and close the discovered collections, once the fetcher has landed their lookups."""
    lookups_df = read_table(spark, args.data, schemas.LOOKUP_RESPONSES)
    collect.load_discovered_collections(
        _open_existing_store(spark, args), lookups_df, args.site
    )


def _load_sitemaps(spark: SparkSession, args: Namespace) -> None:
    """Discover and load in one step, for collections whose sitemaps and lookups have all landed."""
    response_dfs = read_tables(
        spark, args.data, schemas.SITEMAP_RESPONSES, schemas.LOOKUP_RESPONSES
    )
    collect.load_sitemap_collections(
        Store.open(spark, args.store), *response_dfs, args.site, args.namespace
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute 7, 30 and 90 day volatility."""
    refresh.refresh_volatility(
        _open_existing_store(spark, args), args.now or datetime.now(UTC)
    )


def _run_scheduled_job(spark: SparkSession, args: Namespace) -> None:
    """Run the twice-daily pipeline: collect, load and refresh."""
    pages_df = read_table(spark, args.data, schemas.SEARCH_RESPONSES)
    scheduled.run_scheduled_pipeline(
        Store.open(spark, args.store), pages_df, args.snapshots, args.site
    )


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index. Subsequent loads keep it up to date."""
    index.build_search_index(_open_existing_store(spark, args))


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Add missing items to the search index."""
    index.update_search_index(_open_existing_store(spark, args))


def _cluster_history(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the history clustered by sku for the product page. Compaction keeps it up to date."""
    series.cluster_history(_open_existing_store(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of closed days, and the small folders of items, links and the search index."""
    first_open_day = args.first_open_day or datetime.now(UTC).date()
    compaction.compact_store(
        _open_existing_store(spark, args), first_open_day, args.file_mib << 20
    )


def _partition_history(spark: SparkSession, args: Namespace) -> None:
    """Copy an external history table into daily partitions, so that jobs read only the days they need."""
    layout.import_external_history(_open_existing_store(spark, args))


def _rebucket(spark: SparkSession, args: Namespace) -> None:
    """Rebucket the items, links and search index with a bucket count suited to their size."""
    store = _open_existing_store(spark, args)
    num_buckets = (
        layout.choose_bucket_count(store, args.file_mib << 20)
        if args.buckets is None
        else args.buckets
    )
    layout.rebucket_store(store, num_buckets)


def _rebuild_changes(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the change log from the price history."""
    history.rebuild_change_log(_open_existing_store(spark, args))


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders that the latest store version does not reference. Nothing is deleted."""
    for folder in _open_existing_store(spark, args).unused_folders():
        print(folder)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate the legacy tables into a new store."""
    legacy_dfs = read_tables(
        spark,
        args.data,
        schemas.LEGACY_PRICES,
        schemas.LEGACY_PRODUCTS,
        schemas.PRODUCT_CATEGORIES,
    )
    categories_df = read_table(spark, args.data, schemas.CATEGORIES)
    store = migrate.migrate_legacy_store(
        Store.open(spark, args.store), *legacy_dfs, categories_df
    )
    counts = (
        store.read(table).count()
        for table in (schemas.PRICES, schemas.REJECTED_LEGACY_PRICES)
    )
    log.info("%d observations migrated, %d set aside", *counts)


def _merge_legacy(spark: SparkSession, args: Namespace) -> None:
    """Merge legacy observations into an existing store and correct its change log."""
    legacy_prices_df = get_accepted_prices(
        read_table(spark, args.data, schemas.LEGACY_PRICES)
    )
    _, corrections_df = history.merge_late_observations(
        _open_existing_store(spark, args), legacy_prices_df
    )
    log.info(
        "corrections to the change log: %s",
        dict(corrections_df.groupBy("action").count().collect()),
    )


def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the serving database's tables into a new store."""
    exchange.import_database(Store.open(spark, args.store), _get_database(spark))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the store's appended and upserted rows to the serving database."""
    store = _open_existing_store(spark, args)
    exchange.publish_store(
        store,
        _get_database(spark),
        Store.open(spark, args.store, args.since) if args.since else None,
    )
    log.info("published version %d", store.version)


def _publish_files(spark: SparkSession, args: Namespace) -> None:
    """Export the seven serving tables as files, quarantining rows that violate key constraints."""
    published = serving.publish_serving_tables(
        _open_existing_store(spark, args), args.target
    )
    log.info("id sequences continue at %s", published.marks[serving.NEXT_IDS])


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load snapshots as they are published, and refresh volatility after each."""
    start_ingest(spark, args.snapshots, args.store, args.every).awaitTermination()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from incoming observations or lookups."""
    source_table, start_stream = STREAMS[args.job]
    start_stream(
        read_parquet_stream(spark, args.landing, source_table),
        args.store,
        every=args.every,
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data folder."""
    _output_results(all_queries()[args.name](spark, args.data), args.output)


COMMANDS = {
    "adopt": (_adopt, "--store --data"),
    "collect": (_collect, "--data --snapshots --site"),
    "load": (_load, "--store --snapshots"),
    "load-table": (_load_table, "--store --data"),
    "load-file": (_load_file, "--store --file --run-ts --layout"),
    "load-late": (_load_late, "--store --snapshots"),
    "discover": (_discover, "--store --data --namespace"),
    "load-lookups": (_load_lookups, "--store --data --site"),
    "load-sitemaps": (_load_sitemaps, "--store --data --site --namespace"),
    "refresh": (_refresh, "--store --now"),
    "schedule": (_run_scheduled_job, "--store --data --snapshots --site"),
    "index": (_build_index, "--store"),
    "update-index": (_update_index, "--store"),
    "cluster-history": (_cluster_history, "--store"),
    "compact": (_compact, "--store --first-open-day --file-mib"),
    "take-over-history": (_partition_history, "--store"),
    "rebucket": (_rebucket, "--store --buckets --file-mib"),
    "rebuild-changes": (_rebuild_changes, "--store"),
    "unused-folders": (_list_unused_folders, "--store"),
    "migrate": (_migrate, "--store --data"),
    "merge-legacy": (_merge_legacy, "--store --data"),
    "import-database": (_import_database, "--store"),
    "publish": (_publish, "--store --since"),
    "publish-files": (_publish_files, "--store --target"),
    "ingest": (_ingest, "--store --snapshots --every"),
    "stream": (_run_stream, "job --store --landing --every"),
    "query": (_run_query, "name --data --output"),
}

TRACKER_QUERIES = {
    "products": (Tracker.products, "--limit"),
    "search": (Tracker.search, "q --limit --order"),
    "search-page": (Tracker.search_page, "q --sort-by --page-no"),
    "offer": (Tracker.offer, "sku ean"),
    "history": (Tracker.history, "sku --ean --range-days --now"),
    "price-changes": (Tracker.price_changes, "--limit --direction"),
    "most-volatile": (Tracker.most_volatile, "--window-days --limit"),
    "item-volatility": (Tracker.item_volatility, "sku ean"),
}


def _run_tracker_query(
    question: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> None:
    parameters = inspect.signature(question).parameters
    query_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    _output_results(
        question(Tracker(_open_existing_store(spark, args)), **query_kwargs),
        args.output,
    )


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store.open(spark, args.store)
    if not store.version:
        raise SystemExit(f"there is no store at {store.root}")
    return store


def _get_database(spark: SparkSession) -> Database:
    """Build the database from the Spark session config, which keeps the password off the command line."""
    conf_items = spark.conf.getAll.items()
    options = {
        key.removeprefix(DATABASE_CONFIG_PREFIX): text
        for key, text in conf_items
        if key.startswith(DATABASE_CONFIG_PREFIX)
    }
    if "url" not in options:
        raise SystemExit(
            f"set {DATABASE_CONFIG_PREFIX}url to the database's JDBC address"
        )
    return Database(spark, options.pop("url"), options)


def _output_results(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        export_table(df, output_path)
        return
    json_rows = df.select(to_json(struct("*"), JSON_OPTIONS)).head(MAX_PRINTED_ROWS + 1)
    for (line,) in json_rows[:MAX_PRINTED_ROWS]:
        print(line)
    if len(json_rows) > MAX_PRINTED_ROWS:
        log.warning(
            "printed the first %d rows only; use --output for all of them",
            MAX_PRINTED_ROWS,
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Catalog and price-history jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, summary: str, arguments: str, handler: Callable) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS.get(argument, {}))

    for name, (handler, arguments) in COMMANDS.items():
        add_command(name, _get_docstring_summary(handler), arguments, handler)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (query, arguments) in TRACKER_QUERIES.items():
        add_command(
            name,
            _get_docstring_summary(query),
            f"--store {arguments} --output",
            partial(_run_tracker_query, query),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
