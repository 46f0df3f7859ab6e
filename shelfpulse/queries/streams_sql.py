"""DuckDB SQL batch queries equivalent to the final results of the streaming jobs."""

from shelfpulse.queries.collection_sql import (
    VALID_LOOKUPS,
    LOOKUP_OUTCOMES,
    explode_items,
)
from shelfpulse.queries.loading_sql import (
    METRICS_AFTER_LOAD,
    SNAPSHOT_ITEMS,
    deduplicated_items,
    load_ctes,
)
from shelfpulse.queries.shared_sql import (
    DAY,
    STATISTICS,
    change_log,
    deduplicated_prices,
    latest_per_item,
)

INGEST_STREAM = f"""{load_ctes("catalog_snapshots", SNAPSHOT_ITEMS)}
SELECT fresh.*, run_id FROM {METRICS_AFTER_LOAD} fresh JOIN new_runs ON run_ts = computed_at
"""

PRICE_CHANGE_STREAM = f"SELECT * EXCLUDE (run_id) FROM {change_log()}"

LATEST_OFFER_STREAM = f"""
SELECT sku, ean, id, price, list_price, available IS TRUE AS in_stock, observed_at, first_observed_at
FROM {latest_per_item()}
JOIN (SELECT sku, ean, min(observed_at) AS first_observed_at FROM prices GROUP BY sku, ean) USING (sku, ean)
"""

DAILY_PRICE_BARS_STREAM = f"""
SELECT sku, ean, {DAY} AS day, first(price ORDER BY observed_at, id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY observed_at, id) AS close_price, count(*) AS observations
FROM prices WHERE price IS NOT NULL GROUP BY sku, ean, day
"""

SLIDING_VOLATILITY_STREAM = f"""
SELECT sku, ean, CAST({DAY} - CAST(age AS INT) AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, {STATISTICS}
FROM prices, range(7) ages(age)
GROUP BY sku, ean, window_start HAVING count(price) >= 10
"""

LOOKUP_LOAD_STREAM = f"""
SELECT run_ts, l.sku, l.ean, product_id, l.price, l.available, h.price AS old_price,
    (l.price <> h.price) IS TRUE AS changed
FROM {deduplicated_items(explode_items(VALID_LOOKUPS))} l
ASOF LEFT JOIN {deduplicated_prices()} h ON h.sku = l.sku AND h.ean = l.ean AND run_ts > observed_at
"""

LOOKUP_HEALTH_STREAM = f"SELECT run_ts, outcome, count(*) AS lookups FROM {LOOKUP_OUTCOMES} GROUP BY run_ts, outcome"
