"""Brute-force DuckDB SQL reference implementations of the search and matching queries."""

from shelfpulse.functions.terms import (
    ACCENTED_CHARS,
    UNACCENTED_CHARS,
    PLURAL_SUFFIXES,
    STOP_WORDS,
)
from shelfpulse.queries.loading_sql import UPSERT_PRODUCTS
from shelfpulse.queries.shared_sql import IS_BARCODE, latest_per_item


def _tokenize(column: str) -> str:
    suffix_cases = " ".join(
        f"WHEN word LIKE '%{plural}' THEN left(word, -{len(plural)}) || '{singular}'"
        for plural, singular in PLURAL_SUFFIXES.items()
    )
    return rf"""[
        regexp_replace(stem, '^(.{{4,}})[aeo]$', '\1') FOR stem IN [
            translate(CASE WHEN length(word) <= 3 THEN word {suffix_cases} ELSE word END, '{ACCENTED_CHARS}', '{UNACCENTED_CHARS}')
            FOR word IN regexp_extract_all(lower(coalesce({column}, '')), '[\p{{L}}\p{{N}}]+')
            IF word NOT IN {STOP_WORDS}]]"""


INDEX_PRODUCTS = f"SELECT sku, ean, list_concat({_tokenize('name')}, {_tokenize('brand')}) AS search_vector FROM products"

_SEARCHES = f"""(
    SELECT *, list_sort(list_distinct({_tokenize("q")})) AS words
    FROM (
        SELECT DISTINCT request_id, requested_at, q, max_rows, sort_by, page_no
        FROM api_requests WHERE endpoint = 'search'))"""

_WITH_MATCHES = f"""
WITH searches AS MATERIALIZED (SELECT * FROM {_SEARCHES} WHERE length(trim(q, ' ')) >= 2 AND len(words) > 0),
indexed AS MATERIALIZED ({INDEX_PRODUCTS}),
matches AS (
    SELECT words, sku, ean, name, brand, url, image, price, list_price, available,
        round(list_avg([tf / (tf + 1) FOR tf IN [len([t FOR t IN search_vector IF t = w]) FOR w IN words]]), 6) AS rank,
        CAST(row_number() OVER (PARTITION BY words ORDER BY sku, ean) AS INT) AS key_place
    FROM (SELECT DISTINCT words FROM searches) JOIN indexed ON list_has_all(search_vector, words)
    JOIN products USING (sku, ean) LEFT JOIN {latest_per_item()} USING (sku, ean))"""

SEARCH_PRODUCTS = f"""{_WITH_MATCHES}
SELECT request_id, key_place AS place, sku, ean, name, brand, url, image, price, list_price, available, rank
FROM searches JOIN matches USING (words) WHERE key_place <= coalesce(max_rows, 20)
"""

SEARCH_BEST_MATCHES = f"""{_WITH_MATCHES}
SELECT q, CAST(row_number() OVER (PARTITION BY q ORDER BY rank DESC, sku, ean) AS INT) AS place,
    sku, ean, name, rank, count(*) OVER (PARTITION BY q) AS match_count
FROM (SELECT DISTINCT q, words FROM searches) JOIN matches USING (words)
QUALIFY place <= 20
"""

UPDATE_SEARCH_INDEX = f"""
SELECT term, sku, ean, CAST(count(*) AS INT) AS tf, added_at, count(*) OVER (PARTITION BY term) AS term_items
FROM (
    SELECT unnest(list_concat({_tokenize("name")}, {_tokenize("brand")})) AS term, sku, ean,
        CASE WHEN is_new THEN first_seen END AS added_at
    FROM ({UPSERT_PRODUCTS}))
GROUP BY term, sku, ean, added_at
"""

SEARCH_UPDATED_INDEX = f"""
WITH merged AS MATERIALIZED ({UPSERT_PRODUCTS})
SELECT * FROM (WITH products AS (SELECT * FROM merged) SELECT * FROM ({SEARCH_BEST_MATCHES}))
"""

SEARCH_RESULT_PAGES = f"""{_WITH_MATCHES},
sorted AS (
    SELECT *, CAST(coalesce(page_no, 0) AS BIGINT) * 40 AS skipped,
        CAST(count(*) OVER (PARTITION BY request_id) AS INT) AS total,
        CAST(row_number() OVER (
            PARTITION BY request_id
            ORDER BY CASE WHEN sort_by = 'price_asc' THEN price END ASC NULLS LAST,
                CASE WHEN sort_by = 'price_desc' THEN price END DESC NULLS LAST, key_place) AS INT) AS place
    FROM searches JOIN matches USING (words) WHERE key_place <= 200)
SELECT request_id, place, sku, ean, name, price, total, skipped + 40 < total AS has_more
FROM sorted WHERE place BETWEEN skipped + 1 AND skipped + 40
"""

UNANSWERED_SEARCHES = f"""{_WITH_MATCHES},
vocabulary AS (SELECT coalesce(list(DISTINCT term), []) AS known FROM indexed, unnest(search_vector) terms(term))
SELECT array_to_string(words, ' ') AS terms, requests, last_requested_at,
    [word FOR word IN words IF NOT list_contains(known, word)] AS unknown_terms
FROM (
    SELECT words, count(*) AS requests, max(requested_at) AS last_requested_at
    FROM searches ANTI JOIN matches USING (words) GROUP BY words), vocabulary
"""

FREQUENT_SEARCH_TERMS = f"""
WITH searches AS (SELECT words, count(*) OVER () AS total_requests FROM {_SEARCHES} WHERE len(words) > 0)
SELECT term, count(*) AS estimated_requests, total_requests
FROM searches, unnest(words) terms(term)
GROUP BY term, total_requests HAVING count(*) * 100 >= total_requests
"""

SIMILAR_PRODUCT_NAMES = f"""
WITH named AS (
    SELECT product_id, list_distinct({_tokenize("name")}) AS words FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sku, ean) = 1),
spelled AS (SELECT product_id, len(words) AS size, unnest(words) AS term FROM named)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM spelled a JOIN spelled b ON a.term = b.term AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

DOUBLE_LISTING_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_PRODUCT_NAMES}),
links AS (SELECT product_a AS here, product_b AS there FROM pairs UNION ALL SELECT product_b, product_a FROM pairs),
reach(product_id, other) AS (
    SELECT here, here FROM links
    UNION SELECT product_id, there FROM reach JOIN links ON other = here)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
"""

ITEM_IDENTITY_GROUPS = f"""
WITH RECURSIVE coded AS (SELECT sku, ean FROM products WHERE {IS_BARCODE}),
reach(sku, other) AS (
    SELECT sku, sku FROM products
    UNION SELECT reach.sku, b.sku FROM reach JOIN coded a ON a.sku = other JOIN coded b ON b.ean = a.ean)
SELECT item.sku, item.ean, min(member.sku) AS group_sku,
    first(member.ean ORDER BY member.sku, member.ean) AS group_ean, count(*) AS group_size
FROM products item JOIN reach ON reach.sku = item.sku JOIN products member ON member.sku = other
GROUP BY item.sku, item.ean
"""
