"""Extract product ids from landed sitemaps for the fetcher to look up."""

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    regexp_extract,
)

from shelfpulse.operators.joins import broadcast_if_small, lookup_join

STANDARD_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"

# Substring that identifies a product sitemap URL, and regex that captures the id at the end of a product URL.
PRODUCT_SITEMAP_MARKER = "/sitemap/product-"
PRODUCT_ID_PATTERN = r"-([0-9]+)/p\z"


def extract_locations(
    body: Column, namespace: str, roots: Sequence[str] = ()
) -> Column:
    """Extract the text of a document's `loc` elements in `namespace`, with XML entities decoded.

    Returns an empty array if the XML is malformed, or if `roots` is given and does not include the root
    tag. Implemented as a Python UDF because Spark's built-in XML functions ignore namespaces.
    """

    def parse_locations(document: str | None) -> list[str]:
        try:
            root = ElementTree.fromstring(document or "")
        except ElementTree.ParseError:
            return []
        if roots and root.tag.rpartition("}")[2] not in roots:
            return []
        return [
            element.text
            for element in root.iterfind(f".//{{{namespace}}}loc")
            if element.text
        ]

    @arrow_udf("array<string>")
    def sitemap_locations(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_locations(document.as_py()) for document in documents],
            pa.list_(pa.string()),
        )

    return sitemap_locations(body)


def get_listed_sitemaps(
    sitemaps: DataFrame,
    namespace: str = STANDARD_NAMESPACE,
    marker: str = PRODUCT_SITEMAP_MARKER,
) -> DataFrame:
    """Return the distinct `run_ts, url` of the product sitemaps listed in each collection's sitemap indexes."""
    body = col("body")
    return (
        sitemaps.where(body.contains("sitemapindex"))
        .select(
            "run_ts",
            explode(extract_locations(body, namespace, roots=["sitemapindex"])).alias(
                "url"
            ),
        )
        .where(col("url").contains(marker))
        .distinct()
    )


def get_product_sitemap_status(
    sitemaps: DataFrame,
    namespace: str = STANDARD_NAMESPACE,
    marker: str = PRODUCT_SITEMAP_MARKER,
) -> DataFrame:
    """Return each listed product sitemap with a `landed` flag that is true if any response exists for it."""
    landed = sitemaps.select("run_ts", "url", lit(True).alias("landed")).distinct()
    return (
        get_listed_sitemaps(sitemaps, namespace, marker)
        .join(landed, ["run_ts", "url"], "left")
        .select(
            "run_ts",
            col("url").alias("sitemap_url"),
            isnotnull("landed").alias("landed"),
        )
    )


def extract_sitemap_product_ids(
    sitemaps: DataFrame,
    namespace: str = STANDARD_NAMESPACE,
    marker: str = PRODUCT_SITEMAP_MARKER,
) -> DataFrame:
    """Return the distinct `run_ts, product_id` in the listed sitemaps, with the number of sitemaps containing each id."""
    return extract_listed_product_ids(
        sitemaps, get_listed_sitemaps(sitemaps, namespace, marker), namespace
    )


def extract_listed_product_ids(
    sitemaps: DataFrame, listed_sitemaps: DataFrame, namespace: str
) -> DataFrame:
    """Extract ids like `extract_sitemap_product_ids`, using precomputed `run_ts, url` rows of listed sitemaps."""
    return (
        lookup_join(
            sitemaps,
            broadcast_if_small(listed_sitemaps),
            ["run_ts", "url"],
            "left_semi",
        )
        .select(
            "run_ts",
            "url",
            explode(extract_locations(col("body"), namespace)).alias("address"),
        )
        .withColumn("product_id", regexp_extract("address", PRODUCT_ID_PATTERN, 1))
        .where("product_id <> ''")
        .groupBy("run_ts", "product_id")
        .agg(count_distinct("url").alias("sitemap_count"))
    )
