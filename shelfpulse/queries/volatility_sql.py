"""DuckDB SQL equivalents of the volatility queries."""

from shelfpulse.queries.changes_sql import RECENT_PRICE_CHANGES
from shelfpulse.queries.history_sql import PRICE_OUTLIERS
from shelfpulse.queries.shared_sql import (
    DAY,
    ITEM_PATHS,
    MAX_OBSERVED_AT,
    STATISTICS,
    WINDOWS,
    metrics,
    format_money,
)

VOLATILITY_METRICS = f"SELECT * FROM {metrics()}"

_TWO_REFRESH_TIMES = (
    f"SELECT {MAX_OBSERVED_AT} - to_hours(24 * 14) UNION ALL SELECT {MAX_OBSERVED_AT}"
)
REFRESH_VOLATILITY = f"SELECT * FROM {metrics(_TWO_REFRESH_TIMES)}"

RANK_STORED_TABLES = f"""
SELECT 'volatility' AS board, window_days,
    CAST(row_number() OVER (PARTITION BY window_days ORDER BY cv DESC NULLS LAST, sku, ean) AS INT) AS place,
    sku, ean, name, brand, image, url, computed_at AS as_of, computed_at <> {MAX_OBSERVED_AT} AS stale,
    stddev_price, mean_price, cv, sample_size
FROM ({REFRESH_VOLATILITY}) JOIN products USING (sku, ean)
QUALIFY place <= 50
UNION ALL BY NAME
SELECT 'changes' AS board, observed_at AS as_of, * EXCLUDE (observed_at) FROM ({RECENT_PRICE_CHANGES})
"""


def _top_ranked_items(history: str = "prices") -> str:
    return f"""(
    SELECT *, CAST(row_number() OVER (PARTITION BY window_days ORDER BY cv DESC NULLS LAST, sku, ean) AS INT) AS place
    FROM {metrics(history=history)} JOIN products USING (sku, ean)
    QUALIFY place <= 50)"""


TOP_VOLATILE = f"""
SELECT place, sku, ean, name, brand, image, url, stddev_price, mean_price, cv, sample_size
FROM {_top_ranked_items()} WHERE window_days = 30
"""

_PRICES_WITHOUT_OUTLIERS = (
    f"(SELECT * FROM prices ANTI JOIN ({PRICE_OUTLIERS}) USING (id) WHERE price > 0)"
)
TOP_VOLATILE_WITHOUT_ERRORS = f"""
SELECT place, sku, ean, name, brand, image, url, stddev_price, mean_price, cv, sample_size
FROM {_top_ranked_items(_PRICES_WITHOUT_OUTLIERS)} WHERE window_days = 30
"""

VOLATILITY_LEADERBOARD = f"""
WITH scaled AS (
    SELECT *, CAST(cv * 1e6 AS BIGINT) AS own, CAST(max(cv) OVER (PARTITION BY window_days) * 1e6 AS BIGINT) AS best
    FROM {_top_ranked_items()})
SELECT window_days, place, sku, ean, name, brand, mean_price, cv,
    CASE WHEN cv IS NULL THEN NULL
        WHEN best > 0 THEN sign(own) * ((abs(own) * 2000 + best) // (2 * best)) / 10 ELSE 0 END AS relative_cv
FROM scaled
"""

ITEM_VOLATILITY = f"""
SELECT sku, ean, window_days, CAST(row_number() OVER (PARTITION BY sku, ean ORDER BY window_days) AS INT) AS place,
    stddev_price, mean_price, cv, sample_size
FROM {metrics()} JOIN (SELECT DISTINCT sku, ean FROM api_requests WHERE endpoint = 'product') USING (sku, ean)
"""

VOLATILITY_CARDS = f"""
WITH fresh AS {metrics()}
SELECT sku, ean, window_days, sample_size IS NOT NULL AS has_data, cv, sample_size,
    CAST(round(CAST(cv AS DECIMAL(24, 6)) * 100, 2) AS TEXT) || '%' AS cv_text,
    {format_money("mean_price")} AS mean_text,
    {format_money("stddev_price")} AS stddev_text
FROM (SELECT * FROM (SELECT DISTINCT sku, ean FROM fresh), {WINDOWS}) LEFT JOIN fresh USING (sku, ean, window_days)
"""

VOLATILITY_COVERAGE = f"""
WITH items AS (
    SELECT window_days, count(price) AS priced
    FROM prices, {WINDOWS} WHERE observed_at >= {MAX_OBSERVED_AT} - to_hours(24 * window_days)
    GROUP BY window_days, sku, ean)
SELECT window_days, count(priced) AS observed_items, count(*) FILTER (priced >= 10) AS computed_items,
    count(*) FILTER (priced BETWEEN 1 AND 9) AS short_items, count(*) FILTER (priced = 0) AS unpriced_items
FROM {WINDOWS} LEFT JOIN items USING (window_days)
GROUP BY window_days
"""

VOLATILITY_BACKTEST = f"""
WITH dated AS (SELECT sku, ean, price, {DAY} AS priced_on FROM prices)
SELECT sku, ean, day, {STATISTICS}
FROM (SELECT DISTINCT sku, ean, priced_on AS day FROM dated) JOIN dated USING (sku, ean)
WHERE priced_on BETWEEN day - 29 AND day
GROUP BY sku, ean, day HAVING count(price) >= 10
"""

CATEGORY_VOLATILITY_ROLLUP = f"""
WITH rated AS (SELECT sku, ean, cv FROM {metrics()} WHERE window_days = 30 AND cv IS NOT NULL),
nodes AS (
    SELECT sku, ean, pieces[1:depth] AS node FROM {ITEM_PATHS}, (VALUES (1), (2), (3)) depths(depth)
    UNION SELECT sku, ean, [] FROM rated)
SELECT CAST(len(node) AS INT) AS depth, node[1] AS level1, node[2] AS level2, node[3] AS level3,
    count(*) AS item_count, CAST(sum(CAST(cv AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS mean_cv, max(cv) AS max_cv
FROM nodes JOIN rated USING (sku, ean)
GROUP BY node
"""
