"""The collection results in DuckDB SQL.

DuckDB has no XML parser, so sitemaps are read with patterns. That is right for documents that declare the
sitemap namespace as their default one and are either sound or cut short.
"""

_NAMESPACE = "http://sitemaps.example/schemas/sitemap/0.9"
_OFFER = "$.sellers[0].commertialOffer"


def _json_money(value: str, path: str) -> str:
    return f"""CASE WHEN json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST({value} ->> '{path}' AS DECIMAL(18, 4)) END"""


def _flag(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'BOOLEAN' THEN CAST({value} ->> '{path}' AS BOOLEAN) END"


def _is_not_object_array(value: str, path: str) -> str:
    return f"""(json_type({value}, '{path}') <> 'ARRAY'
        OR len([kind FOR kind IN json_type({value}, '{path}[*]') IF kind <> 'OBJECT']) > 0)"""


def _any_item_matches(condition: str) -> str:
    return f"len([item FOR item IN json_extract(product, '$.items[*]') IF {condition}]) > 0"


_HAS_INVALID_SELLERS = "json_exists(item, '$.sellers') AND json_type(item, '$.sellers[0]') IS DISTINCT FROM 'OBJECT'"
_HAS_INVALID_OFFER = f"json_type(item, '{_OFFER}') <> 'OBJECT'"
_IS_VALID_RESPONSE = "CASE WHEN status = 200 AND json_valid(body) THEN json_type(body, '$.products') = 'ARRAY' END"


def _response_elements(responses: str) -> str:
    """Each element of the usable responses, with the reason to reject it, if any."""
    return f"""(
    SELECT *, product ->> '$.productId' AS found_id,
        CASE WHEN json_type(product) IS DISTINCT FROM 'OBJECT' THEN 'product'
            WHEN {_is_not_object_array("product", "$.items")} THEN 'items'
            WHEN {_any_item_matches(_HAS_INVALID_SELLERS)} THEN 'sellers'
            WHEN {_any_item_matches(_HAS_INVALID_OFFER)} THEN 'offer'
            WHEN {_any_item_matches(_is_not_object_array("item", "$.images"))} THEN 'images' END AS reason
    FROM (
        SELECT * EXCLUDE (listed), unnest(listed) AS product, CAST(unnest(range(len(listed))) AS INT) AS pos
        FROM (
            SELECT * EXCLUDE (body), json_extract(CASE WHEN {_IS_VALID_RESPONSE} THEN body END, '$.products[*]') AS listed
            FROM (SELECT DISTINCT * FROM {responses}))))"""


def explode_items(documents: str) -> str:
    """One row per item of raw products, with its key and its first seller's offer."""
    return f"""(
    SELECT *, item ->> '$.itemId' AS sku, item ->> '$.ean' AS ean, {_json_money("item", _OFFER + ".Price")} AS price,
        {_json_money("item", _OFFER + ".ListPrice")} AS list_price, {_flag("item", _OFFER + ".IsAvailable")} AS available
    FROM (
        SELECT run_ts, product_id, unnest(items) AS item, CAST(unnest(range(len(items))) AS INT) AS item_pos
        FROM (SELECT *, json_extract(product, '$.items[*]') AS items FROM {documents})))"""


_PAGE_ELEMENTS = _response_elements("search_responses")

COLLECTED_PRODUCTS = f"""(
    SELECT run_ts, found_id AS product_id, page, product FROM {_PAGE_ELEMENTS} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, found_id ORDER BY page DESC, pos DESC) = 1)"""

_LOOKUP_RESULTS = f"""(
    SELECT run_ts, product_id, product, reason FROM {_response_elements("lookup_responses")}
    WHERE found_id = product_id AND json_type(product, '$.productId') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY run_ts, product_id ORDER BY pos) = 1)"""

VALID_LOOKUPS = f"(SELECT * FROM {_LOOKUP_RESULTS} WHERE reason IS NULL)"

LOOKUP_OUTCOMES = f"""(
    SELECT run_ts, product_id,
        CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 429 THEN 'throttled'
            WHEN status <> 200 THEN 'http_error' WHEN ({_IS_VALID_RESPONSE}) IS NOT TRUE THEN 'bad_body'
            WHEN product IS NULL THEN 'no_match' WHEN reason IS NOT NULL THEN 'malformed' ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM lookup_responses) LEFT JOIN {_LOOKUP_RESULTS} USING (run_ts, product_id))"""

_NAME_AND_BRAND_COLUMNS = (
    "product ->> '$.productName' AS product_name, product ->> '$.brand' AS brand"
)
_URL_COLUMN = "'https://loja.example/' || (product ->> '$.linkText') || '/p' AS url"

COLLECT_CATALOG = f"""
SELECT run_ts, product_id, {_NAME_AND_BRAND_COLUMNS}, product ->> '$.brandId' AS brand_id, {_URL_COLUMN},
    CAST(product -> '$.categories' AS TEXT[]) AS categories, product ->> '$.description' AS description,
    product ->> '$.releaseDate' AS release_date, page,
    CAST(coalesce(json_array_length(product, '$.items'), 0) AS INT) AS item_count
FROM {COLLECTED_PRODUCTS}
"""

# In these two, JSON text agrees with the library's in value, not in spelling.
RAW_PAGE_PRODUCTS = f"""
SELECT run_ts, page, pos, found_id AS product_id, product ->> '$.productName' AS product_name,
    CASE WHEN json_type(product) = 'OBJECT' THEN CAST(product AS TEXT) END AS raw
FROM {_PAGE_ELEMENTS}
"""

ITEM_OFFERS = f"""
SELECT run_ts, product_id, item_pos, sku, ean, nullif(CAST(item -> '$.referenceId' AS TEXT), 'null') AS reference_id,
    item ->> '$.name' AS name, price, list_price,
    {_json_money("item", _OFFER + ".PriceWithoutDiscount")} AS price_without_discount,
    {_json_money("item", _OFFER + ".RewardValue")} AS reward_value,
    available, CAST(item ->> '{_OFFER}.AvailableQuantity' AS BIGINT) AS available_quantity,
    nullif(CAST(item -> '{_OFFER}.Installments' AS TEXT), 'null') AS installments,
    item ->> '$.sellers[0].sellerName' AS seller, item ->> '$.sellers[0].sellerId' AS seller_id,
    [json_extract_string(image, '$.imageUrl') FOR image IN json_extract(item, '$.images[*]')] AS images,
    item ->> '$.measurementUnit' AS dimensions, CAST(item ->> '$.unitMultiplier' AS DOUBLE) AS unit_multiplier
FROM {explode_items(COLLECTED_PRODUCTS)}
"""

REJECTED_PRODUCTS = f"""
SELECT run_ts, page, pos, found_id AS product_id, reason FROM {_PAGE_ELEMENTS} WHERE reason IS NOT NULL
"""

FEED_SCHEMA_PROFILE = f"""
WITH RECURSIVE taken AS (SELECT * FROM {_PAGE_ELEMENTS} WHERE json_type(product) = 'OBJECT'),
walked AS (
    SELECT run_ts, page, pos, '$' AS key_path, product AS node FROM taken
    UNION ALL
    SELECT run_ts, page, pos,
        key_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(CASE WHEN json_type(node) = 'OBJECT' THEN node -> '$.*' ELSE node -> '$[*]' END)
    FROM walked)
SELECT run_ts, key_path,
    CASE WHEN json_type(node) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(node))
        WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE 'number' END AS value_type,
    count(*) AS value_count, count(DISTINCT (page, pos)) AS product_count,
    product_count / (SELECT count(*) FROM taken WHERE taken.run_ts = walked.run_ts) AS product_share
FROM walked WHERE key_path <> '$' GROUP BY run_ts, key_path, value_type
"""

SELLER_PRICE_GAP = f"""
WITH offers AS (
    SELECT *, {_json_money("seller", "$.commertialOffer.Price")} AS rival_price
    FROM (
        SELECT *, unnest(sellers) AS seller, unnest(range(len(sellers))) AS seller_pos
        FROM (SELECT *, json_extract(item, '$.sellers[*]') AS sellers FROM {explode_items(COLLECTED_PRODUCTS)})))
SELECT run_ts, product_id, item_pos, sku, ean, price AS first_price, CAST(count(*) AS INT) AS rival_count,
    min(rival_price) AS best_price, first(seller ->> '$.sellerId' ORDER BY rival_price, seller_pos) AS best_seller_id,
    CAST(price - min(rival_price) AS DOUBLE) / CAST(price AS DOUBLE) * 100 AS gap_percent
FROM offers
WHERE seller_pos > 0 AND rival_price > 0 AND rival_price < price AND {_flag("seller", "$.commertialOffer.IsAvailable")}
GROUP BY run_ts, product_id, item_pos, sku, ean, price
"""

LOOKUP_PRODUCTS = f"""
WITH lists AS (
    SELECT run_ts, product_id, list(sku ORDER BY item_pos) AS skus, list(ean ORDER BY item_pos) AS eans,
        list(price ORDER BY item_pos) AS amounts
    FROM {explode_items(VALID_LOOKUPS)} GROUP BY run_ts, product_id)
SELECT run_ts, product_id, {_NAME_AND_BRAND_COLUMNS}, {_URL_COLUMN}, coalesce(CAST(product -> '$.categories' AS TEXT[]), []) AS categories,
    coalesce(skus, []) AS item_skus, coalesce(eans, []) AS item_eans, coalesce(amounts, []) AS item_prices
FROM {VALID_LOOKUPS} LEFT JOIN lists USING (run_ts, product_id)
"""


def _sitemap_locations(root: str) -> str:
    return rf"""(
    SELECT run_ts, url, replace(unnest(regexp_extract_all(body, '<loc>([^<]*)</loc>', 1)), '&amp;', '&') AS address
    FROM sitemap_responses
    WHERE regexp_matches(body, '(?s)<{root} [^>]*xmlns="{_NAMESPACE}".*</{root}>\s*$'))"""


_LISTED_SITEMAPS = f"""(
    SELECT DISTINCT run_ts, address AS url FROM {_sitemap_locations("sitemapindex")}
    WHERE address LIKE '%/sitemap/product-%')"""

PRODUCT_SITEMAPS = f"""
SELECT run_ts, url AS sitemap_url,
    EXISTS (SELECT 1 FROM sitemap_responses s WHERE s.run_ts = listed.run_ts AND s.url = listed.url) AS landed
FROM {_LISTED_SITEMAPS} listed
"""

SITEMAP_PRODUCT_IDS = f"""
SELECT run_ts, regexp_extract(address, '-([0-9]+)/p$', 1) AS product_id, count(DISTINCT url) AS sitemap_count
FROM {_sitemap_locations("urlset")} JOIN {_LISTED_SITEMAPS} USING (run_ts, url)
WHERE product_id <> '' GROUP BY run_ts, product_id
"""

LOOKUP_RETRY_LIST = f"""
SELECT run_ts, product_id, coalesce(tried.outcome, 'never_asked') AS outcome
FROM ({SITEMAP_PRODUCT_IDS}) LEFT JOIN {LOOKUP_OUTCOMES} tried USING (run_ts, product_id)
WHERE tried.outcome IS NULL OR tried.outcome IN ('no_answer', 'throttled', 'http_error', 'bad_body')
"""

COLLECTION_SUMMARY = f"""
WITH sound AS (SELECT run_ts FROM {_PAGE_ELEMENTS} WHERE reason IS NULL), found AS {VALID_LOOKUPS},
listed AS {_LISTED_SITEMAPS}, ids AS ({SITEMAP_PRODUCT_IDS})
SELECT 'search' AS collector, run_ts, count(DISTINCT page) AS responses,
    (SELECT count(*) FROM sound WHERE run_ts = c.run_ts) AS extracted_products,
    CAST(NULL AS BIGINT) AS sitemap_count, CAST(NULL AS BIGINT) AS unique_ids
FROM search_responses c GROUP BY run_ts
UNION ALL
SELECT 'sitemap', run_ts, (SELECT count(DISTINCT product_id) FROM lookup_responses WHERE run_ts = c.run_ts),
    (SELECT count(*) FROM found WHERE run_ts = c.run_ts), (SELECT count(*) FROM listed WHERE run_ts = c.run_ts),
    (SELECT count(*) FROM ids WHERE run_ts = c.run_ts)
FROM (SELECT run_ts FROM sitemap_responses UNION SELECT run_ts FROM lookup_responses) c
"""

COLLECTOR_COVERAGE = f"""
WITH sightings AS (
    SELECT product_id, 'search' AS source FROM {COLLECTED_PRODUCTS} WHERE run_ts = (SELECT max(run_ts) FROM search_responses)
    UNION ALL
    SELECT product_id, 'sitemap' FROM ({SITEMAP_PRODUCT_IDS}) WHERE run_ts = (SELECT max(run_ts) FROM sitemap_responses)
    UNION ALL
    SELECT product_id, 'lookup' FROM {VALID_LOOKUPS} WHERE run_ts = (SELECT max(run_ts) FROM sitemap_responses)
    UNION ALL
    SELECT product_id, 'store' FROM products)
SELECT product_id, bool_or(source = 'search') AS in_search, bool_or(source = 'sitemap') AS in_sitemap,
    bool_or(source = 'lookup') AS in_lookup, bool_or(source = 'store') AS in_store,
    count(*) FILTER (source = 'store') AS stored_items
FROM sightings WHERE product_id IS NOT NULL GROUP BY product_id
"""

CATALOG_JSON_ROUND_TRIP = """
SELECT layout, run_ts, product_id, product_name, brand, url, description, categories,
    CAST(len(items) AS INT) AS item_count, [item.ean FOR item IN items] AS item_eans,
    CAST(list_sum([item.price FOR item IN items]) AS DECIMAL(28, 4)) AS price_total
FROM (SELECT DISTINCT ON (run_ts, product_id) * FROM catalog_snapshots), (VALUES ('lines'), ('array')) layouts(layout)
"""
