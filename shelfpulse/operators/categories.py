"""The category dimension and the bridge table that links items to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, isnull, size, struct, when

from shelfpulse.functions.identifiers import category_level_columns, split_category_path
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import assign_surrogate_ids
from shelfpulse.schemas import ITEM_KEY

LINK_KEY = [*ITEM_KEY, "category_id"]


def _select_category_paths(categories: DataFrame) -> DataFrame:
    return categories.select(col("id").alias("category_id"), "category_path")


def get_item_paths(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct `sku, ean, category_path` rows. Links with a null key or an unknown category are dropped."""
    with_paths = lookup_join(
        links.dropna(subset=LINK_KEY),
        _select_category_paths(categories),
        ["category_id"],
    )
    return with_paths.select(*ITEM_KEY, "category_path").distinct()


def get_item_departments(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct `sku, ean, department` rows, where the department is the first level of a category path."""
    return (
        get_item_paths(links, categories)
        .select(*ITEM_KEY, split_category_path()[0].alias("department"))
        .distinct()
    )


def specificity_sort_key(path: Column) -> Column:
    """Return a `depth, category_path` struct that sorts the most specific path highest."""
    return struct(
        size(array_remove(split_category_path(path), "")).alias("depth"),
        path.alias("category_path"),
    )


def with_levels(categories: DataFrame) -> DataFrame:
    return categories.select(
        "id", "category_path", *category_level_columns(split_category_path())
    )


def extract_distinct_paths(documents: DataFrame) -> DataFrame:
    """Return the distinct category paths in catalog documents, including those of products without a valid item."""
    return (
        documents.select(explode("categories").alias("category_path"))
        .dropna()
        .distinct()
    )


def upsert_categories(categories: DataFrame, paths: DataFrame) -> DataFrame:
    """Add new `paths` to the dimension with new surrogate ids and derive the level columns. Existing ids never change."""
    max_id = categories.agg(F.max("id")).first()[0] or 0
    new_categories = assign_surrogate_ids(
        paths.join(categories, "category_path", "left_anti"), after=max_id
    )
    return with_levels(
        categories.select("id", "category_path").unionByName(new_categories)
    )


def join_category_ids(categories: DataFrame, df: DataFrame) -> DataFrame:
    """Add `category_id` to `df` by joining on `category_path`. Rows with an unknown path are dropped."""
    category_ids = categories.groupBy("category_path").agg(
        F.min("id").alias("category_id")
    )
    return lookup_join(df, category_ids, ["category_path"])


def with_link_reject_reason(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `reason`: 'null_key', 'unknown_category', or null for a valid link."""
    has_null = isnull("sku") | isnull("ean") | isnull("category_id")
    reason = when(has_null, "null_key").when(
        isnull("category_path"), "unknown_category"
    )
    return lookup_join(
        links, _select_category_paths(categories), ["category_id"], "left"
    ).select(*LINK_KEY, reason.alias("reason"))


def build_item_links(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Build a link from every item row to each path in its `categories` column, without deduplicating."""
    return join_category_ids(
        categories,
        items.select(*ITEM_KEY, explode("categories").alias("category_path")),
    ).select(*LINK_KEY)


def upsert_links(
    links: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add links from every item to all paths in its `categories` column, then deduplicate the bridge table.

    Links are never deleted, even if the item is no longer in that category.
    """
    return (
        links.select(*LINK_KEY)
        .unionByName(build_item_links(items, categories))
        .distinct()
    )
