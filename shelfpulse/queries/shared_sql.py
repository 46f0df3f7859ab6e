"""Shared DuckDB SQL fragments, written for readability rather than performance."""

MAX_OBSERVED_AT = "(SELECT max(observed_at) FROM prices)"
DAY = "CAST(observed_at AT TIME ZONE 'UTC' AS DATE)"
WEEK = f"CAST(date_trunc('week', {DAY}) AS DATE)"
WINDOWS = "(VALUES (7), (30), (90)) windows(window_days)"
IS_BARCODE = (
    "(regexp_full_match(ean, '[0-9]{8,14}') AND NOT regexp_full_match(ean, '0+'))"
)

# Round the mean with integer arithmetic, because floating-point error could round exact halves the wrong way.
STATISTICS = """
    round(stddev_samp(price), 6) AS stddev_price,
    sign(sum(price)) * ((CAST(abs(sum(price)) * 2000000 AS HUGEINT) + count(price)) // (2 * count(price))) / 1e6
        AS mean_price,
    round(stddev_samp(price) / nullif(avg(price), 0), 6) AS cv,
    count(price) AS sample_size"""


def deduplicated_prices(history: str = "prices") -> str:
    """Return a subquery that deduplicates prices by item and timestamp, keeping the highest ID."""
    return f"""(
    SELECT * FROM {history}
    QUALIFY row_number() OVER (PARTITION BY sku, ean, observed_at ORDER BY id DESC) = 1)"""


def latest_per_item(history: str = "prices") -> str:
    """Return a subquery that selects the latest row for each item."""
    return f"""(
    SELECT * FROM {history}
    QUALIFY row_number() OVER (PARTITION BY sku, ean ORDER BY observed_at DESC, id DESC) = 1)"""


def percent(numerator: str, denominator: str) -> str:
    return (
        f"CAST({numerator} AS DOUBLE) / nullif(CAST({denominator} AS DOUBLE), 0) * 100"
    )


def change_log(history: str = "prices") -> str:
    return f"""(
    SELECT sku, ean, observed_at, run_id, old_price, price AS new_price,
        {percent("price - old_price", "old_price")} AS change_percent
    FROM (
        SELECT *, lag(price) OVER (PARTITION BY sku, ean ORDER BY observed_at) AS old_price
        FROM {deduplicated_prices(history)})
    WHERE price <> old_price)"""


def metrics(
    refresh_times_sql: str = f"SELECT {MAX_OBSERVED_AT}", history: str = "prices"
) -> str:
    """Return a subquery for the metrics table after a refresh at each timestamp returned by `refresh_times_sql`."""
    return f"""(
    SELECT sku, ean, window_days, {STATISTICS}, computed_at
    FROM {history}, ({refresh_times_sql}) refreshes(computed_at), {WINDOWS}
    WHERE price IS NOT NULL AND observed_at BETWEEN computed_at - to_hours(24 * window_days) AND computed_at
    GROUP BY sku, ean, window_days, computed_at
    HAVING count(*) >= 10
    QUALIFY computed_at = max(computed_at) OVER (PARTITION BY sku, ean, window_days))"""


def median_prices(condition: str = "true") -> str:
    return f"""(
    SELECT sku, ean, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM prices WHERE price > 0 AND {condition}
    GROUP BY sku, ean HAVING count(*) >= 10)"""


def format_money(amount: str) -> str:
    cents = f"CAST(round(abs(CAST({amount} AS DECIMAL(24, 6))), 2) * 100 AS BIGINT)"
    return f"""(
        CASE WHEN {amount} < 0 THEN '-' ELSE '' END || 'R$' || chr(160)
        || replace(format('{{:,}}', {cents} // 100), ',', '.') || ',' || lpad(CAST({cents} % 100 AS TEXT), 2, '0'))"""


NAME_AND_BRAND_TEXT = (
    "coalesce(nullif(name, ''), '—') AS name_text, coalesce(brand, '') AS brand_text"
)

ITEM_PATHS = """(
    SELECT DISTINCT sku, ean, category_path, string_split(trim(category_path, '/'), '/') AS pieces
    FROM product_categories JOIN categories ON category_id = id
    WHERE sku IS NOT NULL AND ean IS NOT NULL)"""

ITEM_DEPARTMENTS = (
    f"(SELECT DISTINCT sku, ean, pieces[1] AS department FROM {ITEM_PATHS})"
)

DAILY_PRICES = f"""(
    SELECT sku, ean, {DAY} AS day, price FROM prices WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY sku, ean, day ORDER BY observed_at DESC, id DESC) = 1)"""
