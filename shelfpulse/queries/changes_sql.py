"""DuckDB reference SQL for the price change queries."""

from shelfpulse.queries.search_sql import ITEM_IDENTITY_GROUPS
from shelfpulse.queries.shared_sql import (
    NAME_AND_BRAND_TEXT,
    WEEK,
    change_log,
    format_money,
    percent,
)

BACKFILL_PRICE_CHANGES = f"SELECT * FROM {change_log()}"

_ENRICHED_CHANGES = f"""(
    SELECT *, CASE WHEN new_price > old_price THEN 'up' ELSE 'down' END AS way,
        CAST(row_number() OVER (ORDER BY observed_at DESC, sku, ean) AS INT) AS newness
    FROM {change_log()} JOIN products USING (sku, ean))"""

RECENT_PRICE_CHANGES = f"""
SELECT newness AS place, sku, ean, name, brand, image, url, old_price, new_price, change_percent, observed_at
FROM {_ENRICHED_CHANGES} WHERE newness <= 50
"""

CHANGES_BY_DIRECTION = f"""
SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY newness) AS INT) AS place,
    sku, ean, name, brand, old_price, new_price, change_percent, observed_at
FROM {_ENRICHED_CHANGES}, (VALUES ('all'), ('up'), ('down')) tabs(direction)
WHERE newness <= 100 AND direction IN ('all', way)
"""

CHANGE_REPORT = f"""
WITH sized AS (
    SELECT *, CAST(abs(old_price) * 10000 AS HUGEINT) AS whole,
        (CAST(abs(new_price - old_price) * 10000 AS HUGEINT) * 20000 + whole) // nullif(2 * whole, 0) AS hundredths
    FROM {_ENRICHED_CHANGES})
SELECT sku, ean, observed_at, {NAME_AND_BRAND_TEXT}, way AS direction,
    {format_money("old_price")} AS old_text,
    {format_money("new_price")} AS new_text,
    CASE WHEN change_percent > 0 THEN '+' ELSE '-' END
        || hundredths // 100 || '.' || lpad(CAST(hundredths % 100 AS TEXT), 2, '0') || '%' AS percent_text,
    strftime(observed_at AT TIME ZONE 'America/Sao_Paulo', '%d/%m, %H:%M') AS time_text
FROM sized
"""

BRAND_REPRICING = f"""
SELECT brand, {WEEK} AS week, count(*) FILTER (way = 'up') AS rises, count(*) FILTER (way = 'down') AS falls,
    count(DISTINCT (sku, ean)) AS changed_items, median(abs(change_percent)) AS median_abs_percent
FROM {_ENRICHED_CHANGES}
GROUP BY brand, week
"""

RELISTING_PRICE_CHANGES = f"""
WITH lives AS (
    SELECT sku, ean, min(observed_at) AS first_at, first(price ORDER BY observed_at, id) AS new_price,
        max(observed_at) AS last_at, last(price ORDER BY observed_at, id) AS last_price
    FROM prices WHERE price > 0 GROUP BY sku, ean),
members AS (SELECT * FROM lives JOIN ({ITEM_IDENTITY_GROUPS}) USING (sku, ean)),
successions AS (
    SELECT n.sku, n.ean, n.first_at AS observed_at, o.sku AS old_sku, o.ean AS old_ean, o.last_price AS old_price,
        n.new_price
    FROM members n JOIN members o USING (group_sku, group_ean)
    WHERE o.last_at < n.first_at
    QUALIFY row_number() OVER (PARTITION BY n.sku, n.ean ORDER BY o.last_at DESC, o.sku DESC, o.ean DESC) = 1)
SELECT *, {percent("new_price - old_price", "old_price")} AS change_percent
FROM successions WHERE new_price <> old_price
"""
