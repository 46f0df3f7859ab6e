"""Parse landed responses from the shop's product feed into catalog documents.

The feed is read in two ways: page by page, and by looking up one product ID at a time. Both return
`{"products": [...]}`. Bodies are parsed map-side, and only the fields a job needs are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfpulse.functions import json_values as J
from shelfpulse.functions.offers import percent_of
from shelfpulse.operators.joins import broadcast_if_small
from shelfpulse.operators.ranking import get_first_row_per_group

PAGE_POSITION = ["run_ts", "page", "pos"]
DOCUMENT_KEY = ["run_ts", "product_id"]

# Track the first seller's offer, not the cheapest. The "commertialOffer" misspelling comes from the feed.
_SELLER_PATH = "$.sellers[0]"
_OFFER_PATH = f"{_SELLER_PATH}.commertialOffer"


def _image_urls(item: Column, path: str) -> Column:
    images = try_variant_get(item, path, "array<struct<imageUrl: string>>")
    return coalesce(images["imageUrl"], array())


# Map each catalog document field and item field to its extractor function and JSON path in the feed.
PRODUCT_FIELDS = {
    "product_name": (J.text_at, "$.productName"),
    "brand": (J.text_at, "$.brand"),
    "brand_id": (J.text_at, "$.brandId"),
    "link_text": (J.text_at, "$.linkText"),
    "categories": (J.texts_at, "$.categories"),
    "category_ids": (J.texts_at, "$.categoryIds"),
    "description": (J.text_at, "$.description"),
    "meta_tag_description": (J.text_at, "$.metaTagDescription"),
    "release_date": (J.text_at, "$.releaseDate"),
    "cluster_highlights": (J.json_at, "$.clusterHighlights"),
    "product_clusters": (J.json_at, "$.productClusters"),
    "specification_groups": (J.json_at, "$.specificationGroups"),
    "properties": (J.json_at, "$.properties"),
}
ITEM_FIELDS = {
    "sku": (J.text_at, "$.itemId"),
    "ean": (J.text_at, "$.ean"),
    "reference_id": (J.json_at, "$.referenceId"),
    "name": (J.text_at, "$.name"),
    "price": (J.money_at, f"{_OFFER_PATH}.Price"),
    "list_price": (J.money_at, f"{_OFFER_PATH}.ListPrice"),
    "price_without_discount": (J.money_at, f"{_OFFER_PATH}.PriceWithoutDiscount"),
    "reward_value": (J.money_at, f"{_OFFER_PATH}.RewardValue"),
    "available": (J.flag_at, f"{_OFFER_PATH}.IsAvailable"),
    "available_quantity": (J.count_at, f"{_OFFER_PATH}.AvailableQuantity"),
    "installments": (J.json_at, f"{_OFFER_PATH}.Installments"),
    "seller": (J.text_at, f"{_SELLER_PATH}.sellerName"),
    "seller_id": (J.text_at, f"{_SELLER_PATH}.sellerId"),
    "images": (_image_urls, "$.images"),
    "dimensions": (J.text_at, "$.measurementUnit"),
    "unit_multiplier": (J.number_at, "$.unitMultiplier"),
}
SLIM_ITEM_FIELDS = ("sku", "ean", "name", "price", "list_price", "available", "images")

# Make `from_json` accept only strictly valid JSON, with no size limits.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def _with_products(responses: DataFrame) -> DataFrame:
    """Replace `body` with `products`, an array of raw products that is null if the response is unusable.

    A body that is valid JSON but exceeds the parser's limits, such as 20 million characters in one string, fails the
    job with an error that includes its key instead of being treated as invalid.
    """
    # The parser stops after the first value and ignores trailing content. Append a random sentinel that no body
    # can predict to check that the whole body was consumed.
    sentinel = uuid.uuid4().hex
    wrapped_body = when(
        col("status") == 200, concat(lit("["), "body", lit(f',{{"end":"{sentinel}"}}]'))
    )
    parsed = col("_parsed")
    is_valid_json = (
        get(
            from_json(wrapped_body, "array<struct<end: string>>", _STRICT_JSON_OPTIONS),
            1,
        )["end"]
        == sentinel
    )
    response_key = to_json(
        struct(*(name for name in responses.columns if name != "body"))
    )
    too_large_error = raise_error(
        concat(lit("a valid response is too large to parse: "), response_key)
    )
    products = when(
        J.text_at(parsed, "$[1].end") == sentinel, J.get_array(parsed, "$[0].products")
    )
    products = products.when(parsed.isNull() & is_valid_json, too_large_error)
    return (
        responses.withColumn("_parsed", try_parse_json(wrapped_body))
        .withColumn("products", products)
        .drop("body", "_parsed")
    )


def product_reject_reason(product: Column) -> Column:
    """Return the reason for rejecting an entire raw product, or null if it is valid.

    The reason is the first of these that applies anywhere in the product: 'product' (not an object), 'items' (not an
    array of objects), 'sellers' (not an array starting with an object), 'offer' (the first seller's offer is not an
    object) or 'images' (not an array of objects). A missing key is allowed, but an explicit null is not.
    """

    def is_malformed(value: Column, path: str, is_valid: Column) -> Column:
        return ~is_valid & J.get_variant(value, path).isNotNull()

    def item_error_code(item: Column) -> Column:
        return (
            when(is_malformed(item, "$.sellers", J.is_object(item, _SELLER_PATH)), 0)
            .when(is_malformed(item, _OFFER_PATH, J.is_object(item, _OFFER_PATH)), 1)
            .when(
                is_malformed(item, "$.images", J.is_object_array(item, "$.images")), 2
            )
        )

    min_error_code = array_min(
        transform(J.get_array(product, "$.items"), item_error_code)
    )
    return (
        when(~J.is_object(product), "product")
        .when(
            is_malformed(product, "$.items", J.is_object_array(product, "$.items")),
            "items",
        )
        .otherwise(get(lit(["sellers", "offer", "images"]), min_error_code))
    )


def _fields(value: Column, known: dict, names: Sequence[str]) -> list[Column]:
    return [known[name][0](value, known[name][1]).alias(name) for name in names]


def _parse_items(product: Column, names: Sequence[str]) -> Column:
    items = transform(
        J.get_array(product, "$.items"),
        lambda item: struct(*_fields(item, ITEM_FIELDS, names)),
    )
    return coalesce(items, array()).alias("items")


def _product_url(product: Column, site: str) -> Column:
    return concat(
        lit(f"{site.rstrip('/')}/"), J.text_at(product, "$.linkText"), lit("/p")
    ).alias("url")


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Return `run_ts, page, pos, product, product_id, reason` for each element of every usable page.

    Duplicate pages produce duplicate elements, which are cheaper to deduplicate after column pruning.
    """
    product = col("product")
    return (
        _with_products(pages.where("status = 200"))
        # With a plain explode, Spark would infer a filter that parses every body a second time.
        .select("run_ts", "page", posexplode_outer("products").alias("pos", "product"))
        .where(isnotnull("pos"))
        .withColumns(
            {
                "product_id": J.text_at(product, "$.productId"),
                "reason": product_reject_reason(product),
            }
        )
    )


def extract_raw_products(pages: DataFrame) -> DataFrame:
    """Return the ID, name and raw JSON of every element of every usable page, including invalid elements.

    Only pages that landed more than once are shuffled for deduplication.
    """
    product = col("product")
    page_key = ["run_ts", "page"]
    successful_pages = pages.where("status = 200")
    duplicate_keys = broadcast_if_small(
        successful_pages.groupBy(page_key).count().where("count > 1")
    )
    unique_pages = successful_pages.join(duplicate_keys, page_key, "left_anti")
    return explode_page_elements(
        unique_pages.unionByName(
            successful_pages.join(duplicate_keys, page_key, "left_semi").dropDuplicates(
                page_key
            )
        )
    ).select(
        *PAGE_POSITION,
        "product_id",
        *_fields(product, PRODUCT_FIELDS, ["product_name"]),
        when(J.is_object(product), to_json(product)).alias("raw"),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one validation result per element of each usable page. Malformed elements have a `reason` and `raw` JSON."""
    return select_validation_results(page_documents(pages, site=""))


def select_validation_results(elements: DataFrame) -> DataFrame:
    """Return the same result as `validate_pages` from precomputed `page_documents` output."""
    return elements.select(
        *PAGE_POSITION, "product_id", "reason", col("rejected_raw").alias("raw")
    ).distinct()


def deduplicate_valid_elements(elements: DataFrame) -> DataFrame:
    """Keep the last valid element in page order for each run and product ID. Null IDs are treated as equal."""
    valid_elements = elements.where(isnull("reason")).drop("reason", "rejected_raw")
    return get_first_row_per_group(
        valid_elements, DOCUMENT_KEY, [desc("page"), desc("pos")]
    ).drop("pos")


def select_collected_products(pages: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` from the valid, deduplicated products in `pages`."""
    return deduplicate_valid_elements(
        explode_page_elements(pages).select(
            *PAGE_POSITION, "product_id", "reason", *columns
        )
    )


def page_documents(pages: DataFrame, site: str) -> DataFrame:
    """Parse each element of every usable page into a catalog document. Malformed ones have a `reason` and `rejected_raw`."""
    product = col("product")
    return explode_page_elements(pages).select(
        *PAGE_POSITION,
        "product_id",
        "reason",
        when(isnotnull("reason"), to_json(product)).alias("rejected_raw"),
        *_fields(product, PRODUCT_FIELDS, list(PRODUCT_FIELDS)),
        _product_url(product, site),
        _parse_items(product, list(ITEM_FIELDS)),
        to_json(product).alias("raw"),
    )


def build_catalog_documents(pages: DataFrame, site: str) -> DataFrame:
    """Build the full catalog document for each collected product, including its source `page`."""
    return deduplicate_valid_elements(page_documents(pages, site))


def item_offers(pages: DataFrame) -> DataFrame:
    """Return one row per item of each collected product, with all item fields and the first seller's offer."""
    documents = select_collected_products(
        pages, _parse_items(col("product"), list(ITEM_FIELDS))
    )
    items = documents.select(
        *DOCUMENT_KEY, posexplode("items").alias("item_pos", "item")
    )
    return items.select(*DOCUMENT_KEY, "item_pos", "item.*")


def find_seller_price_gaps(pages: DataFrame) -> DataFrame:
    """Find collected items that another seller has in stock at a lower price than the tracked first seller."""

    def parse_offer(seller: Column, position: Column) -> Column:
        return struct(
            J.money_at(seller, "$.commertialOffer.Price").alias("price"),
            position.alias("position"),
            J.flag_at(seller, "$.commertialOffer.IsAvailable").alias("available"),
            J.text_at(seller, "$.sellerId").alias("seller_id"),
        )

    def parse_item_offers(item: Column) -> Column:
        offers = transform(J.get_array(item, "$.sellers"), parse_offer)
        return struct(
            *_fields(item, ITEM_FIELDS, ["sku", "ean", "price"]), offers.alias("offers")
        )

    documents = select_collected_products(
        pages,
        transform(J.get_array(col("product"), "$.items"), parse_item_offers).alias(
            "items"
        ),
    )
    first_price = col("item.price")
    best_offer = array_min("rivals")
    cheaper_offers = F.filter(
        "item.offers",
        lambda offer: offer.available & (offer.price > 0) & (offer.price < first_price),
    )
    return (
        documents.select(*DOCUMENT_KEY, posexplode("items").alias("item_pos", "item"))
        .withColumn("rivals", cheaper_offers)
        .where(size("rivals") > 0)
        .select(
            *DOCUMENT_KEY,
            "item_pos",
            "item.sku",
            "item.ean",
            first_price.alias("first_price"),
            size("rivals").alias("rival_count"),
            best_offer.price.alias("best_price"),
            best_offer.seller_id.alias("best_seller_id"),
            percent_of(first_price - best_offer.price, first_price).alias(
                "gap_percent"
            ),
        )
    )


def validate_lookups(lookups: DataFrame) -> DataFrame:
    """Return `run_ts, product_id, outcome, reason, product` for each landed lookup. Supports streaming input.

    The product is the first one whose ID is a string exactly matching the requested ID. The outcome is the first
    that applies of 'no_answer', 'throttled', 'http_error', 'bad_body', 'no_match', 'malformed' and 'ok'.
    """

    def matches_requested_id(product: Column) -> Column:
        return (J.text_at(product, "$.productId") == col("product_id")) & J.is_string(
            product, "$.productId"
        )

    status = col("status")
    parsed_response = struct(
        isnotnull("products").alias("usable"),
        get(F.filter("products", matches_requested_id), 0).alias("product"),
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == 429, "throttled")
        .when(status != 200, "http_error")
        .when(~col("usable"), "bad_body")
        .when(isnull("product"), "no_match")
        .when(isnotnull("reason"), "malformed")
        .otherwise("ok")
    )
    return (
        _with_products(lookups)
        # The generator blocks predicate pushdown, so downstream filters cannot cause the body to be parsed again.
        .select(*DOCUMENT_KEY, "status", inline(array(parsed_response)))
        .withColumn(
            "reason", when(isnotnull("product"), product_reject_reason(col("product")))
        )
        .select(*DOCUMENT_KEY, outcome.alias("outcome"), "reason", "product")
    )


def parse_lookup_results(lookups: DataFrame, site: str = "") -> DataFrame:
    """Return one row per distinct lookup with its outcome, slim document and, if malformed, `raw` JSON.

    Without a `site`, the document's `url` is relative.
    """
    product = col("product")
    results = validate_lookups(lookups).select(
        *DOCUMENT_KEY,
        "outcome",
        "reason",
        when(isnotnull("reason"), to_json(product)).alias("raw"),
        *_fields(product, PRODUCT_FIELDS, ["product_name", "brand"]),
        _product_url(product, site),
        coalesce(J.texts_at(product, "$.categories"), array()).alias("categories"),
        _parse_items(product, SLIM_ITEM_FIELDS),
    )
    return results.dropDuplicates(DOCUMENT_KEY)


def get_found_documents(results: DataFrame) -> DataFrame:
    """Return the slim catalog documents of successful lookups from `parse_lookup_results` output."""
    return results.where("outcome = 'ok'").drop("outcome", "reason", "raw")


def get_malformed_lookups(results: DataFrame) -> DataFrame:
    """Return the malformed products to quarantine from `parse_lookup_results` output."""
    return results.where("outcome = 'malformed'").select(*DOCUMENT_KEY, "reason", "raw")
