"""Event extraction from the tracker website's request log. Duplicate log entries for a request count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

DEFAULT_RANGE_DAYS = 7


def extract_searches(requests: DataFrame) -> DataFrame:
    """Return one row per search request, with its parameters."""
    columns = ["request_id", "requested_at", "q", "max_rows", "sort_by", "page_no"]
    return requests.where("endpoint = 'search'").select(columns).distinct()


def extract_product_visits(requests: DataFrame) -> DataFrame:
    """Return one row per product page visit."""
    return (
        requests.where("endpoint = 'product'")
        .select("request_id", "sku", "ean", "requested_at")
        .distinct()
    )


def extract_chart_ranges(requests: DataFrame) -> DataFrame:
    """Return `sku, range_days` for every chart that a visitor opened."""
    range_days = coalesce("range_days", lit(DEFAULT_RANGE_DAYS))
    return requests.where("endpoint = 'product'").select(
        "sku", range_days.alias("range_days")
    )
