"""Test data builders. All products, prices and responses are synthetic, including the malformed ones."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfpulse.schemas import PRICES, Table

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
SITE_URL = "https://loja.example"
SITEMAP_NAMESPACE = "http://sitemaps.example/schemas/sitemap/0.9"

# Sentinel for a key that is absent from a raw product, as opposed to null.
MISSING = object()


def at(days: float = 0, **more: float) -> datetime:
    return START_TIME + timedelta(days=days, **more)


def seen(days: float = 0, **more: float) -> datetime:
    """Return the same timestamp as `at`, but as a naive datetime to match Spark's output."""
    return at(days, **more).replace(tzinfo=None)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_arrow_table(table: Table, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), table.schema)


def append_parquet_file(table_dir: Path, table: Table, records: Iterable[dict]) -> None:
    """Write the records to a new Parquet part file in the table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, records),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_observation(sku: str, days: float, price, **more) -> dict:
    more["list_price"] = to_decimal(more.get("list_price"))
    return {
        "sku": sku,
        "ean": "e",
        "observed_at": at(days),
        "price": to_decimal(price),
        "available": True,
        **more,
    }


def make_price_series(
    sku: str, prices: Iterable, start: float = 0, step: float = 1, **more
) -> list[dict]:
    """Build one observation per price, `step` days apart. A `MISSING` price leaves a gap."""
    indexed = enumerate(prices)
    return [
        make_observation(sku, start + i * step, price, **more)
        for i, price in indexed
        if price is not MISSING
    ]


def with_ids(observations: Iterable[dict]) -> list[dict]:
    return [{"id": row_id, **row} for row_id, row in enumerate(observations, 1)]


def history(spark: SparkSession, observations: Iterable[dict]) -> DataFrame:
    return make_df(spark, PRICES, with_ids(observations))


def product(sku: str, name: str | None = "Produto", **more) -> dict:
    return {"sku": sku, "ean": "e", "product_id": sku, "name": name, **more}


def make_item(sku: str | None, price=10, **more) -> dict:
    return {
        "sku": sku,
        "ean": "e",
        "price": to_decimal(price),
        "available": True,
        **more,
    }


def make_document(
    days: float, product_id: str | None, *items: dict | None, **more
) -> dict:
    return {
        "run_ts": at(days),
        "product_id": product_id,
        "product_name": "Produto",
        "items": list(items),
        **more,
    }


def _drop_missing(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not MISSING}


def make_raw_seller(price=8.5, available=True, **more) -> dict:
    offer = _drop_missing({"Price": price, "ListPrice": 9.9, "IsAvailable": available})
    return _drop_missing(
        {"sellerId": "1", "sellerName": "Loja A", "commertialOffer": offer, **more}
    )


def make_raw_item(sku="1001", price=8.5, **more) -> dict:
    images = [{"imageUrl": f"https://img.loja.example/{index}.jpg"} for index in (1, 2)]
    fields = {
        "itemId": sku,
        "ean": "e",
        "name": "Pacote",
        "images": images,
        "sellers": [make_raw_seller(price)],
    }
    return _drop_missing({**fields, **more})


def make_raw_product(product_id="100", *raw_items: dict, **more) -> dict:
    fields = {
        "productId": product_id,
        "productName": "Feijão Preto 1kg",
        "brand": "Serra",
        "linkText": "feijao-100",
    }
    return _drop_missing(
        {
            **fields,
            "categories": ["/Mercearia/Grãos/"],
            "items": list(raw_items) or [make_raw_item()],
            **more,
        }
    )


def make_search_response(page_number: int, *products, days: float = 0, **more) -> dict:
    return {
        "run_ts": at(days),
        "page": page_number,
        "status": 200,
        "body": json.dumps({"products": products}),
        **more,
    }


def make_lookup_response(product_id: str, *products, days: float = 0, **more) -> dict:
    body = json.dumps({"products": products})
    return {
        "run_ts": at(days),
        "product_id": product_id,
        "status": 200,
        "body": body,
        **more,
    }


def make_sitemap_response(
    name: str, *url_paths: str, days: float = 0, root: str = "urlset", **more
) -> dict:
    entry_tag = "url" if root == "urlset" else "sitemap"
    entries = "".join(
        f"<{entry_tag}><loc>{SITE_URL}/{url_path}</loc></{entry_tag}>"
        for url_path in url_paths
    )
    body = f'<?xml version="1.0" encoding="UTF-8"?>\n<{root} xmlns="{SITEMAP_NAMESPACE}">{entries}</{root}>'
    return {"url": f"{SITE_URL}/{name}", "run_ts": at(days), "body": body, **more}
