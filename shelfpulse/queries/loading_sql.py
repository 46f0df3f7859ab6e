"""DuckDB SQL reference implementations of the loading queries."""

from shelfpulse.queries.collection_sql import (
    COLLECTED_PRODUCTS,
    VALID_LOOKUPS,
    LOOKUP_OUTCOMES,
    SITEMAP_PRODUCT_IDS,
    explode_items,
)
from shelfpulse.queries.shared_sql import (
    deduplicated_prices,
    latest_per_item,
    metrics,
    percent,
)

SNAPSHOT_ITEMS = """(
    SELECT run_ts, product_id, item_pos, item.sku, item.ean, product_name AS name, brand, url,
        item.images[1] AS image, item.price, item.list_price, item.available, categories
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS item, CAST(unnest(range(len(items))) AS INT) AS item_pos
        FROM (
            SELECT DISTINCT run_ts, product_id, product_name, brand, url, categories, items FROM catalog_snapshots)))"""

_DEDUP_ROW_NUMBER = "row_number() OVER (PARTITION BY run_ts, sku, ean ORDER BY product_id DESC NULLS LAST, item_pos DESC)"
_IS_NEW = "run_ts > ALL (SELECT run_ts FROM runs)"


def deduplicated_items(items: str) -> str:
    """Return a subquery that drops invalid item keys and keeps one row per collection run and item."""
    return f"(SELECT * FROM {items} WHERE sku <> '' AND ean IS NOT NULL QUALIFY {_DEDUP_ROW_NUMBER} = 1)"


def load_ctes(landing_table: str, items: str) -> str:
    """Return CTEs for loading a landing table: `new_runs`, the `loaded` observations and the resulting `history`."""
    return f"""
WITH new_runs AS (
    SELECT run_ts, (SELECT coalesce(max(id), 0) FROM runs) + row_number() OVER (ORDER BY run_ts) AS run_id
    FROM (SELECT DISTINCT run_ts FROM {landing_table}) WHERE {_IS_NEW}),
loaded AS (
    SELECT run_id, run_ts AS observed_at, sku, ean, product_id, price, list_price, available
    FROM {deduplicated_items(items)} JOIN new_runs USING (run_ts)),
history AS (
    SELECT id, sku, ean, price, observed_at, run_id FROM prices
    UNION ALL SELECT (SELECT coalesce(max(id), 0) + 1 FROM prices), sku, ean, price, observed_at, run_id FROM loaded)"""


_LOADED_WITH_OLD_PRICE = f"""(
    SELECT l.*, h.price AS old_price, (l.price <> h.price) IS TRUE AS changed
    FROM loaded l
    ASOF LEFT JOIN {deduplicated_prices("history")} h ON h.sku = l.sku AND h.ean = l.ean AND l.observed_at > h.observed_at)"""

METRICS_AFTER_LOAD = metrics("SELECT run_ts FROM new_runs", "history")

LOAD_CATALOG_SNAPSHOTS = f"""{load_ctes("catalog_snapshots", SNAPSHOT_ITEMS)}
SELECT * EXCLUDE (product_id), CASE WHEN changed THEN {percent("price - old_price", "old_price")} END AS change_percent
FROM {_LOADED_WITH_OLD_PRICE}
"""

_LISTED_LOOKUPS = f"(SELECT * FROM {VALID_LOOKUPS} JOIN ({SITEMAP_PRODUCT_IDS}) USING (run_ts, product_id))"
LOAD_SITEMAP_COLLECTION = f"{load_ctes('sitemap_responses', explode_items(_LISTED_LOOKUPS))} SELECT * FROM {_LOADED_WITH_OLD_PRICE}"

DISCOVER_THEN_LOAD = f"""{load_ctes("sitemap_responses", explode_items(_LISTED_LOOKUPS))}
SELECT run_ts, product_id, run_id, coalesce(tried.outcome, 'not_fetched') AS outcome, count(sku) AS loaded_items,
    count(*) FILTER (changed) AS changed_items
FROM ({SITEMAP_PRODUCT_IDS})
JOIN new_runs USING (run_ts)
LEFT JOIN {LOOKUP_OUTCOMES} tried USING (run_ts, product_id)
LEFT JOIN {_LOADED_WITH_OLD_PRICE} USING (run_id, product_id)
GROUP BY ALL
"""

LOAD_LATE_SNAPSHOTS = f"""
WITH late_runs AS (
    SELECT run_ts, (SELECT max(id) FROM runs) + row_number() OVER (ORDER BY run_ts) AS run_id
    FROM (SELECT run_ts FROM catalog_snapshots EXCEPT SELECT run_ts FROM runs)
    WHERE run_ts < (SELECT max(run_ts) FROM runs)),
loaded AS (
    SELECT run_id, observed_at, sku, ean, price, list_price, available
    FROM (SELECT *, run_ts AS observed_at FROM {deduplicated_items(SNAPSHOT_ITEMS)} JOIN late_runs USING (run_ts))
    ANTI JOIN prices USING (sku, ean, observed_at)),
history AS (
    SELECT id, sku, ean, price, observed_at FROM prices UNION ALL SELECT 0, sku, ean, price, observed_at FROM loaded),
neighbours AS (
    SELECT sku, ean, observed_at, lag(price) OVER in_time AS old_price, lead(price) OVER in_time AS next_price
    FROM {deduplicated_prices("history")} WINDOW in_time AS (PARTITION BY sku, ean ORDER BY observed_at))
SELECT loaded.*, old_price, next_price, (price <> old_price) IS TRUE AS changed,
    (price <> next_price) IS TRUE AS next_changed,
    CASE WHEN p.sku IS NULL OR p.first_seen IS NOT NULL THEN least(p.first_seen, min(observed_at) OVER item) END
        AS first_seen,
    greatest(p.last_seen, max(observed_at) OVER item) AS last_seen
FROM loaded JOIN neighbours USING (sku, ean, observed_at) LEFT JOIN products p USING (sku, ean)
WINDOW item AS (PARTITION BY sku, ean)
"""

SCHEDULED_REFRESH = f"""{load_ctes("search_responses", explode_items(COLLECTED_PRODUCTS))}
SELECT fresh.*, price AS latest_price FROM {METRICS_AFTER_LOAD} fresh JOIN {latest_per_item("history")} USING (sku, ean)
"""

UPSERT_PRODUCTS = f"""
WITH seen AS (
    SELECT *, max(run_ts) OVER (PARTITION BY sku, ean) AS last_sight FROM {deduplicated_items(SNAPSHOT_ITEMS)} WHERE {_IS_NEW}
    QUALIFY run_ts = min(run_ts) OVER (PARTITION BY sku, ean))
SELECT products.* REPLACE (coalesce(last_sight, last_seen) AS last_seen), false AS is_new
FROM products LEFT JOIN seen USING (sku, ean)
UNION ALL
SELECT sku, ean, product_id, name, brand, url, image, run_ts, last_sight, true
FROM seen ANTI JOIN products USING (sku, ean)
"""

RESUME_SNAPSHOT_LOAD = f"""{load_ctes("catalog_snapshots", SNAPSHOT_ITEMS)},
items AS ({UPSERT_PRODUCTS})
SELECT r.*, (SELECT count(*) FROM history WHERE run_id = r.run_id) AS price_rows,
    (SELECT count(DISTINCT (sku, ean)) FROM history WHERE run_id = r.run_id) AS item_count,
    (SELECT count(*) FROM items WHERE last_seen = r.run_ts) AS last_seen_items
FROM (SELECT id AS run_id, run_ts, false AS is_new FROM runs UNION ALL SELECT run_id, run_ts, true FROM new_runs) r
"""

FLATTEN_ITEMS = f"""
SELECT * EXCLUDE (categories),
    CASE WHEN sku IS NULL OR sku = '' THEN 'no_sku' WHEN ean IS NULL THEN 'no_ean'
        WHEN {_DEDUP_ROW_NUMBER} > 1 THEN 'superseded' ELSE 'kept' END AS outcome
FROM {SNAPSHOT_ITEMS}
"""

# IDs assigned to new category paths are implementation-defined, so they are omitted.
MERGED_CATEGORY_PATHS = f"""
WITH paths AS (
    SELECT category_path, min(id) AS stored_id, string_split(trim(category_path, '/'), '/') AS pieces
    FROM (
        SELECT category_path, id FROM categories
        UNION ALL SELECT unnest(categories), NULL FROM catalog_snapshots WHERE {_IS_NEW})
    WHERE category_path IS NOT NULL GROUP BY category_path)
SELECT category_path, stored_id, pieces[1] AS level1, pieces[2] AS level2, pieces[3] AS level3 FROM paths
"""

UPSERT_PRODUCT_CATEGORIES = f"""
SELECT sku, ean, category_path, bool_and(is_new) AS is_new
FROM (
    SELECT sku, ean, category_path, false AS is_new FROM product_categories JOIN categories ON category_id = id
    UNION ALL SELECT sku, ean, unnest(categories), true FROM {SNAPSHOT_ITEMS} WHERE sku <> '' AND {_IS_NEW})
WHERE sku IS NOT NULL AND ean IS NOT NULL AND category_path IS NOT NULL
GROUP BY sku, ean, category_path
"""

SNAPSHOT_DIFF = f"""
WITH offers AS {deduplicated_items(SNAPSHOT_ITEMS)},
steps AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_ts
    FROM (SELECT DISTINCT run_ts FROM catalog_snapshots) QUALIFY previous_ts IS NOT NULL)
SELECT s.*, CASE WHEN o.sku IS NULL THEN 'added' WHEN n.sku IS NULL THEN 'removed' ELSE 'changed' END AS kind,
    o.price AS old_price, n.price AS new_price, o.list_price AS old_list_price, n.list_price AS new_list_price,
    o.available AS old_available, n.available AS new_available
FROM (SELECT * FROM steps, (SELECT DISTINCT sku, ean FROM offers)) s
LEFT JOIN offers o ON o.run_ts = s.previous_ts AND o.sku = s.sku AND o.ean = s.ean
LEFT JOIN offers n ON n.run_ts = s.run_ts AND n.sku = s.sku AND n.ean = s.ean
WHERE (o.sku, o.price, o.list_price, o.available) IS DISTINCT FROM (n.sku, n.price, n.list_price, n.available)
"""

_ATTRIBUTE_DIFFS = " UNION ALL ".join(
    f"""
    SELECT sku, ean, '{column}' AS attribute, p.{column} AS stored_value, c.{column} AS current_value, run_ts
    FROM products p JOIN published c USING (sku, ean) WHERE p.{column} IS DISTINCT FROM c.{column}"""
    for column in ("product_id", "name", "brand", "url", "image")
)

CATALOG_DRIFT = f"""
WITH published AS (SELECT * FROM {deduplicated_items(SNAPSHOT_ITEMS)} QUALIFY run_ts = max(run_ts) OVER (PARTITION BY sku, ean))
{_ATTRIBUTE_DIFFS}
"""


def _json_field(value: str, key: str) -> str:
    """Return an expression that extracts a JSON object field, using the last occurrence of a duplicate key."""
    return f"json_extract({value}, '$.*')[-list_position(list_reverse(json_keys({value})), {key})]"


def _json_string(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


PRODUCT_ATTRIBUTES = f"""
WITH texts AS MATERIALIZED (
    SELECT run_ts, product_id, source, CAST(CASE WHEN json_valid(text) THEN text END AS JSON) AS whole
    FROM catalog_snapshots
    UNPIVOT (text FOR source IN (properties, specification_groups, product_clusters, cluster_highlights))),
elements AS (SELECT run_ts, product_id, source, unnest(json_extract(whole, '$[*]')) AS element FROM texts),
specifications AS (
    SELECT run_ts, product_id, source, {_json_field("element", "'name'")} AS group_name,
        unnest(json_extract({_json_field("element", "'specifications'")}, '$[*]')) AS listed
    FROM elements WHERE source = 'specification_groups'
    UNION ALL SELECT run_ts, product_id, source, NULL, element FROM elements WHERE source = 'properties'),
entries AS (
    SELECT run_ts, product_id, source, group_name, {_json_field("listed", "'name'")} AS attribute,
        unnest(json_extract({_json_field("listed", "'values'")}, '$[*]')) AS value
    FROM specifications
    UNION ALL SELECT run_ts, product_id, source, NULL, {_json_field("element", "'id'")}, {_json_field("element", "'name'")}
    FROM elements WHERE source LIKE '%cluster%'
    UNION ALL SELECT run_ts, product_id, source, NULL, to_json(key), {_json_field("whole", "key")}
    FROM (SELECT *, unnest(json_keys(whole)) AS key FROM texts WHERE source LIKE '%cluster%'))
SELECT *, count(*) OVER (PARTITION BY run_ts, source, group_name, attribute, value) AS product_count
FROM (
    SELECT DISTINCT run_ts, product_id, source, {_json_string("group_name")} AS group_name,
        {_json_string("attribute")} AS attribute, {_json_string("value")} AS value
    FROM entries)
WHERE attribute IS NOT NULL AND value IS NOT NULL
"""
