"""DuckDB SQL reference implementations of the catalog and offer queries."""

from shelfpulse.queries.shared_sql import (
    IS_BARCODE,
    ITEM_DEPARTMENTS,
    ITEM_PATHS,
    NAME_AND_BRAND_TEXT,
    MAX_OBSERVED_AT,
    latest_per_item,
    metrics,
    format_money,
    percent,
    median_prices,
)

LIST_PRODUCTS = """
SELECT CAST(row_number() OVER (ORDER BY sku, ean) AS INT) AS place, sku, ean, name, brand, url, image
FROM products QUALIFY place <= 20
"""

LATEST_PRICES = f"SELECT sku, ean, id, price, list_price, available, observed_at, run_id FROM {latest_per_item()}"

CURRENT_OFFERS = f"""
SELECT sku, ean, name, brand, price, list_price, available, observed_at,
    CASE WHEN list_price <> 0 AND list_price IS DISTINCT FROM price THEN list_price END AS shown_list_price,
    price IS NOT NULL AS has_price, available IS TRUE AS in_stock
FROM products LEFT JOIN {latest_per_item()} USING (sku, ean)
"""

OFFER_REPORT = f"""
SELECT sku, ean, {NAME_AND_BRAND_TEXT},
    coalesce({format_money("price")}, 'indisponível') AS price_text,
    {format_money("shown_list_price")} AS list_price_text,
    CASE WHEN in_stock THEN 'disponível' ELSE 'indisponível' END AS stock_text
FROM ({CURRENT_OFFERS})
"""

PRODUCT_PAGE_EXPORT = f"""
WITH history AS (
    SELECT sku, ean, count(*) AS points, min(price) AS low_price, max(price) AS high_price
    FROM prices WHERE observed_at >= {MAX_OBSERVED_AT} - to_hours(24 * 90) GROUP BY sku, ean),
volatility AS (
    SELECT sku, ean, max(cv) FILTER (window_days = 7) AS cv_7, max(cv) FILTER (window_days = 30) AS cv_30,
        max(cv) FILTER (window_days = 90) AS cv_90
    FROM {metrics()} GROUP BY sku, ean),
shelves AS (SELECT sku, ean, list(category_path ORDER BY category_path) AS paths FROM {ITEM_PATHS} GROUP BY sku, ean)
SELECT sku, ean, name, price, in_stock, coalesce(points, 0) AS history_points, low_price, high_price,
    cv_7, cv_30, cv_90, coalesce(paths, []) AS category_paths
FROM ({CURRENT_OFFERS})
LEFT JOIN history USING (sku, ean) LEFT JOIN volatility USING (sku, ean) LEFT JOIN shelves USING (sku, ean)
"""

_LAST_30_DAYS = f"observed_at >= {MAX_OBSERVED_AT} - to_hours(24 * 30)"
BEST_DEALS = f"""
WITH deals AS (
    SELECT sku, ean, name, price, usual_price, CAST(usual_price * 10000 AS HUGEINT) AS whole,
        ((CAST((usual_price - price) * 10000 AS HUGEINT) * 2000000 + whole) // (2 * whole)) / 1e4 AS saving_percent
    FROM products JOIN {latest_per_item()} USING (sku, ean) JOIN {median_prices(_LAST_30_DAYS)} USING (sku, ean)
    WHERE observed_at >= {MAX_OBSERVED_AT} - to_hours(24) AND available AND price > 0 AND price < usual_price)
SELECT department,
    CAST(row_number() OVER (PARTITION BY department ORDER BY saving_percent DESC, sku, ean) AS INT) AS place,
    sku, ean, name, price, usual_price, saving_percent
FROM deals JOIN {ITEM_DEPARTMENTS} USING (sku, ean)
QUALIFY place <= 10
"""

BARCODE_PRICE_SPREAD = f"""
SELECT ean, count(*) AS sku_count, min(price) AS low_price, max(price) AS high_price,
    first(sku ORDER BY price, sku) AS cheapest_sku, {percent("max(price) - min(price)", "min(price)")} AS spread_percent
FROM {latest_per_item()} WHERE {IS_BARCODE} AND price > 0 AND available
GROUP BY ean HAVING count(*) >= 2
"""
