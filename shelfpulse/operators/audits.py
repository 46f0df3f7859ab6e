"""Data quality audits for the tracker: run statistics, collector coverage and key constraint violations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shelfpulse.functions.clock import instant, get_max_timestamp
from shelfpulse.functions.offers import price_changed
from shelfpulse.operators import feed
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.sitemaps import (
    get_listed_sitemaps,
    extract_sitemap_product_ids,
)
from shelfpulse.operators.timeline import Timeline, nearest_non_null
from shelfpulse.schemas import ITEM_KEY


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_run_sizes(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the observations, distinct items and null-price rows of each registered run."""
    sizes = prices.groupBy("run_id").agg(
        count("*").alias("price_rows"),
        count_distinct(*ITEM_KEY).alias("item_count"),
        count_if(isnull("price")).alias("unpriced_rows"),
    )
    return (
        runs.withColumnRenamed("id", "run_id").join(sizes, "run_id", "left").fillna(0)
    )


def summarize_runs(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the `compute_run_sizes` counts plus each run's number of price changes, in one pass over the history.

    An item's rows are first aggregated to one per timestamp and run. Among rows with the same timestamp, only the one
    stored last is used to detect changes.
    """
    observations = prices.groupBy(*ITEM_KEY, "observed_at", "run_id").agg(
        count("*").alias("price_rows"),
        count_if(isnull("price")).alias("unpriced_rows"),
        F.max("id").alias("id"),
        max_by("price", "id").alias("price"),
    )
    timeline = Timeline.of(prices).along("observed_at", "id")
    is_last_at_ts = ~col("next_at").eqNullSafe(col("observed_at"))
    with_next = timeline.look_ahead(
        observations, next_at=nearest_non_null(col("observed_at"))
    )
    with_previous = timeline.look_back(
        with_next, previous=nearest_non_null(when(is_last_at_ts, struct("price")))
    )
    row_count, unpriced_count = (
        F.sum(name).alias(name) for name in ("price_rows", "unpriced_rows")
    )
    change_count = count_if(
        is_last_at_ts & price_changed("previous.price", "price")
    ).alias("changes")
    item_totals = with_previous.groupBy(*ITEM_KEY, "run_id").agg(
        row_count, unpriced_count, change_count
    )
    run_totals = item_totals.groupBy("run_id").agg(
        row_count,
        count("*").alias("item_count"),
        unpriced_count,
        F.sum("changes").alias("change_count"),
    )
    return (
        runs.withColumnRenamed("id", "run_id")
        .join(run_totals, "run_id", "left")
        .fillna(0)
    )


def find_key_violations(
    *,
    prices: DataFrame,
    products: DataFrame,
    runs: DataFrame,
    categories: DataFrame,
    links: DataFrame,
    legacy_products: DataFrame | None = None,
) -> DataFrame:
    """Find primary and foreign key violations (null keys, duplicate keys and orphans), with their row counts.

    Rows are aggregated by key before any join, so a frequently violated key contributes only one row.
    """

    def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias("row_count"))

    def build_report(table: str, rule: Column, key_counts: DataFrame) -> DataFrame:
        return key_counts.withColumns({"table_name": lit(table), "rule": rule}).where(
            isnotnull("rule")
        )

    def primary_key_rule(*keys: str) -> Column:
        has_null = reduce(or_, map(isnull, keys))
        return when(has_null, "null_key").when(col("row_count") > 1, "duplicate_key")

    def find_orphans(key_counts: DataFrame, parents: DataFrame) -> DataFrame:
        return lookup_join(
            key_counts.dropna(subset="ref_id"),
            parents.selectExpr("id AS ref_id"),
            ["ref_id"],
            "left_anti",
        )

    link_counts = count_by_key(links, *ITEM_KEY, col("category_id").alias("ref_id"))
    reports = [
        build_report(
            "prices",
            lit("unknown_item"),
            count_by_key(prices, *ITEM_KEY).join(products, ITEM_KEY, "left_anti"),
        ),
        build_report(
            "prices",
            lit("unknown_run"),
            find_orphans(count_by_key(prices, col("run_id").alias("ref_id")), runs),
        ),
        build_report(
            "product_categories", primary_key_rule(*ITEM_KEY, "ref_id"), link_counts
        ),
        build_report(
            "product_categories",
            lit("unknown_category"),
            find_orphans(link_counts, categories),
        ),
        build_report(
            "products", primary_key_rule(*ITEM_KEY), count_by_key(products, *ITEM_KEY)
        ),
    ]
    if legacy_products is not None:
        reports.append(
            build_report(
                "legacy_products",
                primary_key_rule(*ITEM_KEY),
                count_by_key(legacy_products, *ITEM_KEY),
            )
        )
    return _union_by_name(reports).select(
        "table_name", "rule", *ITEM_KEY, "ref_id", "row_count"
    )


def summarize_collections(
    pages: DataFrame, sitemaps: DataFrame, lookups: DataFrame, namespace: str
) -> DataFrame:
    """Count responses and extracted products per collector run, plus listed sitemaps and ids for sitemap runs."""

    def tag_rows(collector: str, measure: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(collector).alias("collector"), "run_ts", lit(measure).alias("measure")
        )

    def count_measure(measure: str) -> Column:
        return count_if(col("measure") == measure)

    valid_elements = feed.explode_page_elements(pages).where(isnull("reason"))
    valid_lookups = feed.validate_lookups(lookups).where("outcome = 'ok'")
    tagged_dfs = [
        tag_rows("search", "responses", pages.select("run_ts", "page").distinct()),
        tag_rows(
            "search",
            "extracted_products",
            valid_elements.select(feed.PAGE_POSITION).distinct(),
        ),
        tag_rows("sitemap", "responses", lookups.select(feed.DOCUMENT_KEY).distinct()),
        tag_rows(
            "sitemap",
            "extracted_products",
            valid_lookups.select(feed.DOCUMENT_KEY).distinct(),
        ),
        tag_rows("sitemap", "landed_sitemaps", sitemaps),
        tag_rows("sitemap", "sitemap_count", get_listed_sitemaps(sitemaps, namespace)),
        tag_rows(
            "sitemap", "unique_ids", extract_sitemap_product_ids(sitemaps, namespace)
        ),
    ]
    is_sitemap = col("collector") == "sitemap"
    return (
        _union_by_name(tagged_dfs)
        .groupBy("collector", "run_ts")
        .agg(
            *(
                count_measure(measure).alias(measure)
                for measure in ("responses", "extracted_products")
            ),
            *(
                when(is_sitemap, count_measure(measure)).alias(measure)
                for measure in ("sitemap_count", "unique_ids")
            ),
        )
    )


def compute_collector_coverage(
    pages: DataFrame,
    sitemaps: DataFrame,
    lookups: DataFrame,
    products: DataFrame,
    namespace: str,
) -> DataFrame:
    """Flag, per product id, whether each collector's latest run found it and whether it exists in `products`."""
    in_latest_search = _is_in_latest_collection(pages)
    in_latest_sitemap = _is_in_latest_collection(sitemaps)
    sources = {
        "in_search": feed.explode_page_elements(pages.where(in_latest_search)).where(
            isnull("reason")
        ),
        "in_sitemap": extract_sitemap_product_ids(
            sitemaps.where(in_latest_sitemap), namespace
        ),
        "in_lookup": feed.validate_lookups(lookups.where(in_latest_sitemap)).where(
            "outcome = 'ok'"
        ),
        "in_store": products,
    }
    product_sources = _union_by_name(
        [
            df.select("product_id", lit(flag).alias("source"))
            for flag, df in sources.items()
        ]
    )
    return (
        product_sources.dropna()
        .groupBy("product_id")
        .agg(
            *(bool_or(col("source") == flag).alias(flag) for flag in sources),
            count_if(col("source") == "in_store").alias("stored_items"),
        )
    )


def _is_in_latest_collection(df: DataFrame) -> Column:
    run_ts = get_max_timestamp(df, "run_ts")
    return lit(False) if run_ts is None else col("run_ts") == instant(run_ts)


def find_lookups_to_retry(
    sitemaps: DataFrame, lookups: DataFrame, namespace: str
) -> DataFrame:
    """Return the sitemap product ids that the fetcher should retry, with the `outcome` of the last attempt.

    These are the ids that were never requested ('never_asked') or hit a transport error. Responses with
    no matching product or a malformed one are excluded, since a retry would return the same result.
    """
    outcomes = (
        feed.validate_lookups(lookups).select(*feed.DOCUMENT_KEY, "outcome").distinct()
    )
    return (
        extract_sitemap_product_ids(sitemaps, namespace)
        .join(outcomes, feed.DOCUMENT_KEY, "left")
        .select(
            *feed.DOCUMENT_KEY, coalesce("outcome", lit("never_asked")).alias("outcome")
        )
        .where(~col("outcome").isin("ok", "no_match", "malformed"))
    )
