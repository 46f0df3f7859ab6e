"""DuckDB SQL reference implementations of the model outputs that do not depend on training."""

from shelfpulse.queries.shared_sql import (
    DAILY_PRICES,
    ITEM_DEPARTMENTS,
    MAX_OBSERVED_AT,
    deduplicated_prices,
)

DEPARTMENT_LABELS = f"""
SELECT sku, ean, CASE WHEN count(department) = 1 THEN min(department) END AS label,
    (product_id LIKE '%0') IS TRUE AS held_out
FROM products LEFT JOIN {ITEM_DEPARTMENTS} USING (sku, ean)
GROUP BY sku, ean, product_id
"""

LATER_CHANGE_CASES = f"""
SELECT sku, ean, observed_at, price <> lag(price) OVER (PARTITION BY sku, ean ORDER BY observed_at) AS changed
FROM {deduplicated_prices()}
QUALIFY changed IS NOT NULL AND observed_at > {MAX_OBSERVED_AT} - to_hours(24 * 14)
"""

LAST_AND_ACTUAL_PRICES = f"""
SELECT sku, ean, last(price ORDER BY observed_at, id) FILTER (known) AS last_price,
    (list(price ORDER BY price) FILTER (NOT known))[(count(*) FILTER (NOT known) + 1) // 2] AS actual_price
FROM (SELECT *, observed_at <= {MAX_OBSERVED_AT} - to_hours(24 * 7) AS known FROM prices WHERE price > 0)
GROUP BY sku, ean
HAVING count(*) FILTER (known) >= 10 AND max(observed_at) FILTER (known) > {MAX_OBSERVED_AT} - to_hours(24 * 14)
"""

PRICE_BEHAVIOUR = f"""
SELECT sku, ean, count(*) FILTER (price <> old_price) / (count(*) - 1) AS change_rate,
    count(*) FILTER (list_price > price) / count(*) AS discount_share,
    count(*) FILTER (available IS NOT TRUE) / count(*) AS out_share
FROM (
    SELECT *, lag(price) OVER (PARTITION BY sku, ean ORDER BY observed_at) AS old_price
    FROM {deduplicated_prices()} WHERE price > 0)
GROUP BY sku, ean HAVING count(*) >= 10
"""

DAILY_LOG_PRICES = f"SELECT sku, ean, day, ln(price) AS log_price FROM {DAILY_PRICES}"

PRICED_ITEMS_PER_DAY = (
    f"SELECT day, count(*) AS priced_items FROM {DAILY_PRICES} GROUP BY day"
)
