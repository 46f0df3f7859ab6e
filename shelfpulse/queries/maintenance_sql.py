"""DuckDB SQL reference implementations of the maintenance queries."""

from shelfpulse.queries.shared_sql import DAY, change_log, metrics

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
)


def _parse_timestamp(column: str) -> str:
    return rf"""TRY_CAST(
        CASE WHEN regexp_full_match({column}, '{_ISO_TIMESTAMP_PATTERN}') THEN {column} || 'Z'
            WHEN regexp_full_match({column}, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)') THEN {column} END AS TIMESTAMPTZ)"""


WRITE_PRICE_STORE = f"""
SELECT {DAY} AS day, run_id, count(*) AS price_rows, count(DISTINCT (sku, ean)) AS item_count,
    count(price) AS priced_rows, CAST(sum(price) AS DECIMAL(28, 4)) AS price_total, min(id) AS min_id, max(id) AS max_id
FROM prices GROUP BY day, run_id
"""

REORGANISE_PRICE_STORE = f"""
SELECT sku, ean, name, coalesce(price_rows, 0) AS price_rows, price_total, last_day, coalesce(link_rows, 0) AS link_rows
FROM products
LEFT JOIN (
    SELECT sku, ean, count(*) AS price_rows, CAST(sum(price) AS DECIMAL(28, 4)) AS price_total, max({DAY}) AS last_day
    FROM prices GROUP BY sku, ean
) USING (sku, ean)
LEFT JOIN (SELECT sku, ean, count(*) AS link_rows FROM product_categories GROUP BY sku, ean) USING (sku, ean)
"""

# The file count is implementation-defined (up to the limit), so it is omitted.
DAILY_PRICE_TOTALS = f"""
WITH dated AS (SELECT *, {DAY} AS day, day < max(day) OVER () AS closed FROM prices)
SELECT day, closed, count(*) AS price_rows,
    count(*) FILTER (id > (SELECT min(id) FROM dated WHERE NOT closed)) AS later_rows,
    count(DISTINCT (sku, ean)) AS item_count, CAST(sum(price) AS DECIMAL(28, 4)) AS price_total
FROM dated GROUP BY day, closed
"""

DATABASE_EXCHANGE = """
SELECT table_name, size AS store_rows, size AS database_rows,
    CAST(0 AS BIGINT) AS only_in_store, CAST(0 AS BIGINT) AS only_in_database
FROM (
    SELECT 'runs' AS table_name, count(*) AS size FROM runs
    UNION ALL SELECT 'prices', count(*) FROM prices SEMI JOIN products USING (sku, ean)
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'categories', count(*) FROM categories
    UNION ALL SELECT 'product_categories', count(DISTINCT (sku, ean, category_id)) FROM product_categories
        WHERE sku IS NOT NULL AND ean IS NOT NULL AND category_id IN (SELECT id FROM categories))
"""

_DISTINCT_ITEM_COUNT = "count(DISTINCT (sku, ean))"

PUBLISH_SERVING_TABLES = f"""
WITH served AS (SELECT * FROM prices SEMI JOIN products USING (sku, ean)),
links AS (
    SELECT sku, ean,
        CASE WHEN sku IS NULL OR ean IS NULL OR category_id IS NULL THEN 'null_key'
            WHEN category_id NOT IN (SELECT id FROM categories) THEN 'unknown_category'
            WHEN row_number() OVER (PARTITION BY sku, ean, category_id) > 1 THEN 'duplicate_key' END AS reason
    FROM product_categories)
SELECT * REPLACE (CAST(price_total AS DECIMAL(28, 4)) AS price_total) FROM (
    SELECT 'prices' AS table_name, 'published' AS outcome, count(*) AS row_count, {_DISTINCT_ITEM_COUNT} AS item_count,
        sum(price) AS price_total, coalesce(max(id), 0) + 1 AS next_id FROM served
    UNION ALL SELECT 'prices', 'unknown_item', count(*), {_DISTINCT_ITEM_COUNT}, sum(price), NULL
        FROM prices ANTI JOIN products USING (sku, ean) HAVING count(*) > 0
    UNION ALL SELECT 'runs', 'published', count(*), NULL, NULL, coalesce(max(id), 0) + 1 FROM runs
    UNION ALL SELECT 'categories', 'published', count(*), NULL, NULL, coalesce(max(id), 0) + 1 FROM categories
    UNION ALL SELECT 'products', 'published', count(*), {_DISTINCT_ITEM_COUNT}, NULL, NULL FROM products
    UNION ALL SELECT 'product_categories', 'published', count(*), {_DISTINCT_ITEM_COUNT}, NULL, NULL FROM links WHERE reason IS NULL
    UNION ALL SELECT 'product_categories', reason, count(*), {_DISTINCT_ITEM_COUNT}, NULL, NULL FROM links
        WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'price_changes', 'published', count(*), {_DISTINCT_ITEM_COUNT}, sum(new_price), count(*) + 1
        FROM {change_log("served")}
    UNION ALL SELECT 'volatility_metrics', 'published', count(*), {_DISTINCT_ITEM_COUNT}, NULL, NULL
        FROM {metrics("SELECT max(observed_at) FROM served", "served")})
"""

MIGRATE_LEGACY_STORE = f"""
SELECT *,
    CASE WHEN sku IS NULL OR sku = '' THEN 'no_sku' WHEN ean IS NULL THEN 'no_ean'
        WHEN observed_at IS NULL THEN 'bad_time' END AS reject_reason
FROM (
    SELECT id, sku, ean, TRY_CAST(CAST(price AS TEXT) AS DECIMAL(18, 4)) AS price,
        TRY_CAST(CAST(list_price AS TEXT) AS DECIMAL(18, 4)) AS list_price, available <> 0 AS available,
        {_parse_timestamp("observed_at")} AS observed_at, CAST(NULL AS BIGINT) AS run_id
    FROM legacy_prices)
"""

CONFORM_LEGACY_PRODUCTS = f"""
SELECT sku, ean, product_id, name, brand, url, image,
    {_parse_timestamp("first_seen")} AS first_seen,
    {_parse_timestamp("last_seen")} AS last_seen,
    CASE WHEN sku IS NULL OR sku = '' OR ean IS NULL THEN 'no_key'
        WHEN EXISTS (SELECT 1 FROM products p WHERE p.sku = older.sku AND p.ean = older.ean) THEN 'known'
        WHEN count(*) OVER (PARTITION BY sku, ean) > 1 THEN 'conflict' ELSE 'new' END AS outcome
FROM (SELECT DISTINCT * FROM legacy_products) older
"""

REPAIR_CHANGE_LOG = f"""
WITH merged AS (
    SELECT * FROM prices
    UNION ALL BY NAME
    SELECT * EXCLUDE (reject_reason) FROM ({MIGRATE_LEGACY_STORE}) ANTI JOIN prices USING (sku, ean, observed_at)
    WHERE reject_reason IS NULL)
SELECT sku, ean, observed_at,
    CASE WHEN o.old_price IS NULL THEN 'insert' WHEN n.old_price IS NULL THEN 'delete' ELSE 'update' END AS action,
    n.old_price, n.new_price, o.old_price AS previous_old_price
FROM {change_log()} o FULL JOIN {change_log("merged")} n USING (sku, ean, observed_at)
WHERE o.old_price IS DISTINCT FROM n.old_price
"""

RUN_SUMMARY = f"""
WITH changes AS {change_log()}
SELECT r.id AS run_id, run_ts, count(p.id) AS price_rows,
    count(DISTINCT (sku, ean)) FILTER (p.id IS NOT NULL) AS item_count, count(p.id) - count(price) AS unpriced_rows,
    (SELECT count(*) FROM changes WHERE changes.run_id = r.id) AS change_count
FROM runs r LEFT JOIN prices p ON p.run_id = r.id
GROUP BY r.id, run_ts
"""


def _null_or_duplicate_keys(table: str, ref_id: str, has_null: str) -> str:
    return f"""
    SELECT '{table}', CASE WHEN {has_null} THEN 'null_key' ELSE 'duplicate_key' END, sku, ean, {ref_id}, count(*)
    FROM {table} GROUP BY ALL HAVING {has_null} OR count(*) > 1"""


KEY_VIOLATIONS = f"""
SELECT 'prices' AS table_name, 'unknown_item' AS rule, sku, ean, CAST(NULL AS BIGINT) AS ref_id, count(*) AS row_count
FROM prices ANTI JOIN products USING (sku, ean) GROUP BY sku, ean
UNION ALL
SELECT 'prices', 'unknown_run', NULL, NULL, run_id, count(*) FROM prices
WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT id FROM runs) GROUP BY run_id
UNION ALL
SELECT 'product_categories', 'unknown_category', sku, ean, category_id, count(*) FROM product_categories
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories) GROUP BY sku, ean, category_id
UNION ALL {_null_or_duplicate_keys("product_categories", "category_id", "sku IS NULL OR ean IS NULL OR category_id IS NULL")}
UNION ALL {_null_or_duplicate_keys("products", "NULL", "sku IS NULL OR ean IS NULL")}
UNION ALL {_null_or_duplicate_keys("legacy_products", "NULL", "sku IS NULL OR ean IS NULL")}
"""
