"""Table definitions for the tracker.

An item is keyed by (sku, ean); a product has several items. Identifiers are strings and are compared exactly.
A run is one collection of the whole catalog, and all of its observations share the run timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

ITEM_KEY = ["sku", "ean"]
MONEY_TYPE = "decimal(18,4)"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    A store either partitions the table by the UTC date of the `dated_by` column, or hash-buckets it by
    `bucketed_by` so that joins on those columns avoid a shuffle. Files are sorted by those columns and by
    `sorted_by` to enable data skipping.

    Writes to a `keyed` table are upserts on `bucketed_by`. `moving` is a keyed overlay table that holds newer
    values for some columns, so they can be updated without rewriting the others.
    """

    name: str
    ddl: str
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    keyed: bool = False
    moving: Table | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def item_state_table(name: str, ddl: str) -> Table:
    """Define a keyed table with one row per item and the given columns after `sku` and `ean`."""
    return Table(
        name, f"sku string, ean string, {ddl}", bucketed_by=(*ITEM_KEY,), keyed=True
    )


# Core tables.

RUNS = Table("runs", "id bigint, run_ts timestamp")

PRICES = Table(
    "prices",
    f"""id bigint, sku string, ean string, price {MONEY_TYPE}, list_price {MONEY_TYPE}, available boolean,
    observed_at timestamp, run_id bigint""",
    dated_by="observed_at",
    sorted_by=("sku",),
)

_ITEM_DETAILS_DDL = "sku string, ean string, product_id string, name string, brand string, url string, image string"

SEEN_DATES = item_state_table("seen_dates", "first_seen timestamp, last_seen timestamp")

PRODUCTS = Table(
    "products",
    f"{_ITEM_DETAILS_DDL}, first_seen timestamp, last_seen timestamp",
    bucketed_by=(*ITEM_KEY,),
    moving=SEEN_DATES,
)

CATEGORIES = Table(
    "categories",
    "id bigint, category_path string, level1 string, level2 string, level3 string",
)

PRODUCT_CATEGORIES = Table(
    "product_categories",
    "sku string, ean string, category_id bigint",
    bucketed_by=(*ITEM_KEY, "category_id"),
)

CORE_TABLES = (RUNS, PRICES, PRODUCTS, CATEGORIES, PRODUCT_CATEGORIES)

# Derived tables.

LATEST_PRICES = Table("latest_prices", PRICES.ddl)

PRICE_SERIES = Table(
    "price_series", PRICES.ddl, bucketed_by=("sku",), sorted_by=("observed_at",)
)

PRICE_CHANGES = Table(
    "price_changes",
    f"""sku string, ean string, observed_at timestamp, run_id bigint, old_price {MONEY_TYPE}, new_price {MONEY_TYPE},
    change_percent double""",
    dated_by="observed_at",
)

VOLATILITY_METRICS = Table(
    "volatility_metrics",
    """sku string, ean string, window_days int, stddev_price double, mean_price double, cv double,
    sample_size bigint, computed_at timestamp""",
)

SEARCH_INDEX = Table(
    "search_index",
    "sku string, ean string, search_vector array<string>",
    bucketed_by=(*ITEM_KEY,),
)

SEARCH_POSTINGS = Table(
    "search_postings",
    "term string, sku string, ean string, tf int, added_at timestamp",
    bucketed_by=("term",),
)

PRODUCT_ATTRIBUTES = Table(
    "product_attributes",
    """run_ts timestamp, product_id string, source string, group_name string, attribute string, value string,
    product_count bigint""",
    dated_by="run_ts",
    sorted_by=("attribute", "value"),
)

DISCOVERED_IDS = Table(
    "discovered_ids",
    "run_ts timestamp, product_id string, sitemap_count bigint",
    dated_by="run_ts",
)

# Quarantine tables: rejected rows, each with a rejection reason.

REJECTED_PRODUCTS = Table(
    "rejected_products",
    "run_ts timestamp, page bigint, pos int, product_id string, reason string, raw string",
    dated_by="run_ts",
)

REJECTED_LOOKUPS = Table(
    "rejected_lookups",
    "run_ts timestamp, product_id string, reason string, raw string",
    dated_by="run_ts",
)

REJECTED_ITEMS = Table(
    "rejected_items",
    f"""run_ts timestamp, product_id string, item_pos int, sku string, ean string, name string, price {MONEY_TYPE},
    list_price {MONEY_TYPE}, available boolean, reason string""",
    dated_by="run_ts",
)

REJECTED_PRICES = Table("rejected_prices", f"{PRICES.ddl}, reason string")

REJECTED_LINKS = Table("rejected_links", f"{PRODUCT_CATEGORIES.ddl}, reason string")

# Landing tables, written by the fetcher and the website.

SEARCH_RESPONSES = Table(
    "search_responses", "run_ts timestamp, page bigint, status int, body string"
)

SITEMAP_RESPONSES = Table(
    "sitemap_responses", "url string, run_ts timestamp, body string"
)

LOOKUP_RESPONSES = Table(
    "lookup_responses", "product_id string, run_ts timestamp, status int, body string"
)

API_REQUESTS = Table(
    "api_requests",
    """request_id bigint, requested_at timestamp, endpoint string, q string, max_rows int, sort_by string,
    page_no int, sku string, ean string, range_days int""",
)

CATALOG_SNAPSHOTS = Table(
    "catalog_snapshots",
    f"""run_ts timestamp, product_id string, product_name string, brand string, brand_id string,
    link_text string, url string, categories array<string>, category_ids array<string>, description string,
    meta_tag_description string, release_date string, cluster_highlights string, product_clusters string,
    specification_groups string, properties string,
    items array<struct<
        sku string, ean string, reference_id string, name string, price {MONEY_TYPE}, list_price {MONEY_TYPE},
        price_without_discount {MONEY_TYPE}, reward_value {MONEY_TYPE}, available boolean, available_quantity bigint,
        installments string, seller string, seller_id string, images array<string>, dimensions string,
        unit_multiplier double>>,
    raw string""",
)

# Legacy tables, which store timestamps as strings and monetary values as floats.

LEGACY_PRICES = Table(
    "legacy_prices",
    "id bigint, sku string, ean string, price double, list_price double, available int, observed_at string",
)

LEGACY_PRODUCTS = Table(
    "legacy_products", f"{_ITEM_DETAILS_DDL}, first_seen string, last_seen string"
)

REJECTED_LEGACY_PRICES = Table(
    "rejected_legacy_prices", f"{LEGACY_PRICES.ddl}, reason string"
)

REJECTED_LEGACY_PRODUCTS = Table(
    "rejected_legacy_products", f"{LEGACY_PRODUCTS.ddl}, reason string"
)

LEGACY_ORPHANS = Table(
    "legacy_orphans", "sku string, ean string, price_rows bigint, reason string"
)
