"""DuckDB SQL equivalents of the history queries, including exact baselines for validating the approximate ones."""

from shelfpulse.queries.shared_sql import (
    DAILY_PRICES,
    DAY,
    ITEM_DEPARTMENTS,
    MAX_OBSERVED_AT,
    WEEK,
    WINDOWS,
    deduplicated_prices,
    percent,
    median_prices,
)

PRICE_HISTORY = """
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY observed_at, ean, id) AS place,
    id, ean, price, list_price, available, observed_at
FROM prices WHERE sku IN (SELECT sku FROM api_requests WHERE endpoint = 'product')
"""

CLUSTERED_PRICE_HISTORY = PRICE_HISTORY

HISTORY_RANGE = f"""
SELECT sku, range_days, id, ean, price, observed_at,
    strftime(observed_at AT TIME ZONE 'America/Sao_Paulo', '%d/%m') AS day_label
FROM prices
JOIN (SELECT DISTINCT sku, coalesce(range_days, 7) AS range_days FROM api_requests WHERE endpoint = 'product')
    USING (sku)
WHERE range_days = 0 OR (range_days > 0 AND observed_at >= {MAX_OBSERVED_AT} - to_hours(24 * range_days))
"""

PRICE_AT_REQUEST = f"""
WITH offers AS {deduplicated_prices()},
visits AS (SELECT DISTINCT request_id, sku, ean, requested_at FROM api_requests WHERE endpoint = 'product'),
known AS (
    SELECT v.*, o.price, o.available, o.observed_at
    FROM visits v LEFT JOIN offers o ON o.sku = v.sku AND o.ean = v.ean AND o.observed_at <= v.requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY o.observed_at DESC) = 1)
SELECT k.*, o.price AS next_price, o.observed_at AS next_at
FROM known k
LEFT JOIN offers o ON o.sku = k.sku AND o.ean = k.ean AND o.observed_at > k.requested_at AND o.price <> k.price
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY o.observed_at) = 1
"""

_NUMBERED_OBSERVATIONS = f"(SELECT *, row_number() OVER (PARTITION BY sku, ean ORDER BY observed_at) AS n FROM {deduplicated_prices()})"

PRICE_SPELLS = f"""
WITH islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY sku, ean, price, list_price, available ORDER BY n) AS island
    FROM {_NUMBERED_OBSERVATIONS})
SELECT sku, ean, min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY sku, ean ORDER BY min(observed_at)) AS valid_to,
    max(observed_at) AS last_observed_at, price, list_price, available, count(*) AS observations
FROM islands GROUP BY sku, ean, price, list_price, available, island
"""

STOCKOUT_EPISODES = f"""
WITH numbered AS {_NUMBERED_OBSERVATIONS},
episodes AS (
    SELECT sku, ean, min(observed_at) AS started_at, min(n) AS first_n, max(n) AS last_n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY sku, ean ORDER BY n) AS island
        FROM numbered WHERE available IS NOT TRUE)
    GROUP BY sku, ean, island)
SELECT e.sku, e.ean, started_at, back.observed_at AS restocked_at, last_n - first_n + 1 AS observations,
    prior.price AS price_before, back.price AS price_after
FROM episodes e
LEFT JOIN numbered prior ON prior.sku = e.sku AND prior.ean = e.ean AND prior.n = first_n - 1
LEFT JOIN numbered back ON back.sku = e.sku AND back.ean = e.ean AND back.n = last_n + 1
"""

DAILY_PRICE_GRID = f"""
WITH days AS (
    SELECT sku, ean, {DAY} AS day, first(price ORDER BY observed_at DESC, id DESC) FILTER (price IS NOT NULL) AS price
    FROM prices GROUP BY ALL),
grid AS (
    SELECT sku, ean, first_day + CAST(unnest(range(last_day - first_day + 1)) AS INT) AS day
    FROM (SELECT sku, ean, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY sku, ean))
SELECT g.sku, g.ean, g.day, seen.day IS NOT NULL AS observed, p.price, CAST(g.day - p.day AS INT) AS age_days
FROM grid g
ASOF LEFT JOIN (SELECT * FROM days WHERE price IS NOT NULL) p ON p.sku = g.sku AND p.ean = g.ean AND g.day >= p.day
LEFT JOIN days seen ON seen.sku = g.sku AND seen.ean = g.ean AND seen.day = g.day
"""

DISCOUNT_AUDIT = f"""
SELECT sku, ean, observed_at AS started_at, price, list_price,
    {percent("list_price - price", "list_price")} AS claimed_percent, prior_low, price < prior_low AS genuine
FROM (
    SELECT *, lag((list_price > price) IS TRUE) OVER (PARTITION BY sku, ean ORDER BY observed_at) AS was_discounted,
        min(price) OVER (
            PARTITION BY sku, ean ORDER BY epoch_us(observed_at)
            RANGE BETWEEN 30 * 86400000000 PRECEDING AND 1 PRECEDING) AS prior_low
    FROM {deduplicated_prices()} WHERE price > 0)
WHERE list_price > price AND NOT was_discounted
"""

PRICE_OUTLIERS = f"""
SELECT id, sku, ean, observed_at, price, usual_price, CASE WHEN price > usual_price THEN 'high' ELSE 'low' END AS side,
    CAST(price AS DOUBLE) / CAST(usual_price AS DOUBLE) AS ratio
FROM prices JOIN {median_prices()} USING (sku, ean)
WHERE price > 0 AND (price >= 5 * usual_price OR 5 * price <= usual_price)
"""

ASSORTMENT_CHURN = """
WITH present AS (
    SELECT *, dense_rank() OVER (ORDER BY observed_at) AS n FROM (SELECT DISTINCT sku, ean, observed_at FROM prices)),
instants AS (
    SELECT observed_at, count(*) AS item_count, count(*) FILTER (gap IS NULL) AS new_items,
        count(*) FILTER (gap > 1) AS returned_items, count(*) FILTER (gap_after IS DISTINCT FROM 1) AS leaving
    FROM (
        SELECT *, n - lag(n) OVER item AS gap, lead(n) OVER item - n AS gap_after
        FROM present WINDOW item AS (PARTITION BY sku, ean ORDER BY n))
    GROUP BY observed_at)
SELECT observed_at, item_count, new_items, returned_items,
    coalesce(lag(leaving) OVER (ORDER BY observed_at), 0) AS dropped_items
FROM instants
"""

DEPARTMENT_PRICE_INDEX = f"""
WITH priced AS (
    SELECT *, dense_rank() OVER (PARTITION BY department ORDER BY day) AS n
    FROM {DAILY_PRICES} JOIN {ITEM_DEPARTMENTS} USING (sku, ean)),
links AS (
    SELECT p.department, p.day, count(*) AS priced_items, count(b.price) AS matched_items,
        coalesce(exp(avg(ln(CAST(p.price AS DOUBLE) / CAST(b.price AS DOUBLE)))), 1) AS link
    FROM priced p
    LEFT JOIN priced b ON b.department = p.department AND b.sku = p.sku AND b.ean = p.ean AND b.n = p.n - 1
    GROUP BY p.department, p.day)
SELECT *, 100 * product(link) OVER (PARTITION BY department ORDER BY day) AS index_value FROM links
"""

EXACT_ACTIVE_ITEMS = f"""
WITH dated AS (SELECT *, {DAY} AS seen_on FROM prices)
SELECT day, window_days, count(id) AS observations, count(DISTINCT (sku, ean)) FILTER (id IS NOT NULL) AS items
FROM (SELECT DISTINCT seen_on AS day, window_days FROM dated, {WINDOWS})
LEFT JOIN (SELECT * FROM dated WHERE available AND price > 0) ON seen_on > day - window_days AND seen_on <= day
GROUP BY day, window_days
"""

ACTIVE_OBSERVATIONS = f"SELECT * EXCLUDE (items) FROM ({EXACT_ACTIVE_ITEMS})"

APPROX_PRICE_QUANTILES = f"""
SELECT department, week, n AS observations, sorted[(n + 9) // 10] AS p10, sorted[(n + 1) // 2] AS p50,
    sorted[n - n // 10] AS p90, sorted[n - n // 100] AS p99
FROM (
    SELECT department, {WEEK} AS week, count(*) AS n, list(price ORDER BY price) AS sorted
    FROM prices JOIN {ITEM_DEPARTMENTS} USING (sku, ean) WHERE price > 0
    GROUP BY department, week)
"""
