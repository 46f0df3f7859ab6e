"""Batch full-text search over the catalog.

An item matches if it contains all terms of a search. Searches with the same terms are evaluated once, and
each is joined only with the items that contain its rarest term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    isnull,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfpulse.functions.terms import STOP_WORDS, extract_distinct_terms, extract_terms
from shelfpulse.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    repartition_without_coalescing,
)
from shelfpulse.operators.observations import get_latest_observations, filter_to_items
from shelfpulse.operators.offers import DETAIL_COLUMNS
from shelfpulse.operators.ranking import (
    get_group_limit_threshold,
    get_top_rows_per_group,
)
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

MIN_QUERY_LENGTH = 2
DEFAULT_ROWS = 20
MAX_RESULTS_PER_SEARCH = 200
PAGE_SIZE = 40


def index_products(
    products: DataFrame,
    fields: Sequence[str] = ("name", "brand"),
    stop_words: Sequence[str] = STOP_WORDS,
    also: Sequence[Column | str] = (),
) -> DataFrame:
    """Tokenize `fields` into a search index of `sku, ean, search_vector`, plus any extra columns in `also`.

    Searches read the index twice, so persist it.
    """
    return products.select(
        *ITEM_KEY,
        extract_terms(concat_ws(" ", *fields), stop_words).alias("search_vector"),
        *also,
    )


def build_term_postings(index: DataFrame) -> DataFrame:
    """Return one row per item and distinct `term`, with its term frequency `tf` and the index's other columns."""
    vector = col("search_vector")
    postings = index.withColumn("term", explode(array_distinct(vector)))
    return postings.withColumn(
        "tf", size(vector) - size(array_remove(vector, col("term")))
    ).drop("search_vector")


def index_from_postings(postings: DataFrame) -> DataFrame:
    """Rebuild an index from only the terms in `postings`, which is sufficient to match and rank on those terms."""
    return postings.groupBy(*ITEM_KEY).agg(
        flatten(collect_list(array_repeat("term", "tf"))).alias("search_vector")
    )


def query_terms(q: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a query's distinct terms in order, space-separated; empty if it is too short or has no terms."""
    terms = array_join(extract_distinct_terms(q, stop_words), " ")
    return when(length(trim(q)) >= MIN_QUERY_LENGTH, terms).otherwise("")


def contains_all_terms(required_terms: Column) -> Column:
    """Return whether `search_vector` contains every term in the given array. Prefixes do not match."""
    return forall(required_terms, lambda term: array_contains("search_vector", term))


def relevance(terms: Column) -> Column:
    """Return the mean of tf / (tf + 1) over `terms` to six decimals, where tf is the frequency in `search_vector`."""
    term_array = split(terms, " ")
    vector = col("search_vector")
    frequencies = transform(
        term_array, lambda term: size(vector) - size(array_remove(vector, term))
    )
    return F.round(
        aggregate(frequencies, lit(0.0), lambda acc, tf: acc + tf / (tf + 1))
        / size(term_array),
        6,
    )


def paginate(
    results: DataFrame,
    search_window: WindowSpec,
    sort_by: Column,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Sort the capped results of each search, and add `place`, `total`, `page_no` and `has_more`.

    'price_asc' and 'price_desc' both sort null prices last. Any other value sorts by item key.
    """
    price = col("price")
    price_order = (
        when(sort_by == "price_asc", price)
        .when(sort_by == "price_desc", -price)
        .asc_nulls_last()
    )
    return (
        results.withColumn(
            "place", row_number().over(search_window.orderBy(price_order, *ITEM_KEY))
        )
        .withColumn("total", count("*").over(search_window).cast("int"))
        .withColumn("page_no", floor((col("place") - 1) / page_size).cast("int"))
        .withColumn("has_more", (col("page_no") + 1) * page_size < col("total"))
    )


def with_terms(
    searches: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the `terms` of each query `q`, materialized to avoid recomputation, and drop searches that have none."""
    return materialize(
        searches.withColumn("terms", query_terms("q", stop_words))
    ).where("terms <> ''")


def _explode_postings(index: DataFrame) -> DataFrame:
    return index.select(
        *ITEM_KEY,
        "search_vector",
        explode(array_distinct("search_vector")).alias("term"),
    )


def _sort_terms_by_frequency(searches: DataFrame, index: DataFrame) -> DataFrame:
    """For each distinct `terms`, return its `words` by ascending document frequency and its unindexed `unknown_terms`."""
    search_terms = (
        searches.select("terms")
        .distinct()
        .withColumn("term", explode(split("terms", " ")))
    )
    doc_frequencies = (
        _explode_postings(index).groupBy("term").agg(count("*").alias("holders"))
    )
    return materialize(
        lookup_join(search_terms, doc_frequencies, ["term"], "left")
        .groupBy("terms")
        .agg(
            sort_array(collect_list(struct("holders", "term")))["term"].alias("words"),
            sort_array(collect_list(when(isnull("holders"), col("term")))).alias(
                "unknown_terms"
            ),
        )
    )


def find_matches(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Return `terms, sku, ean, search_vector` for each distinct search and each item that matches it."""
    return _match_sorted_terms(_sort_terms_by_frequency(searches, index), index)


def _match_sorted_terms(sorted_terms: DataFrame, index: DataFrame) -> DataFrame:
    rarest_terms = sorted_terms.where("size(unknown_terms) = 0").selectExpr(
        "terms", "words[0] AS term", "slice(words, 2, size(words)) AS others"
    )
    if fits_broadcast(rarest_terms):
        candidates = _explode_postings(
            repartition_without_coalescing(index, ITEM_KEY)
        ).join(broadcast(rarest_terms), "term")
    else:
        candidates = salted_join(
            _explode_postings(index), rarest_terms, ["term"], spread_by=ITEM_KEY
        )
    return candidates.where(contains_all_terms(col("others"))).drop("term", "others")


def _with_offers(
    matches: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich matches with product details and the latest offer, computed only for the matched items."""
    matches = materialize(matches)
    products, prices = filter_to_items(matches, products, prices)
    return lookup_join(
        matches,
        products.join(get_latest_observations(prices), ITEM_KEY, "left"),
        ITEM_KEY,
    )


def get_search_results(
    searches: DataFrame, index: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the first `max_rows` matches per search in key order, with product details, latest offer and `rank`."""
    row_limit = col("wanted")
    requests = searches.select(
        "request_id", "terms", coalesce("max_rows", lit(DEFAULT_ROWS)).alias("wanted")
    )
    requests = requests.where(row_limit >= 1)
    sorted_terms = _sort_terms_by_frequency(requests, index)

    def get_limited_matches(batch: DataFrame, limit: int) -> DataFrame:
        batch_terms = (
            sorted_terms.join(batch.select("terms").distinct(), "terms", "left_semi")
            if large_limit
            else sorted_terms
        )
        top_matches = get_top_rows_per_group(
            _match_sorted_terms(batch_terms, index), ["terms"], ITEM_KEY, limit
        )
        return lookup_join(
            top_matches, batch.select("terms", "wanted").distinct(), ["terms"]
        ).where("place <= wanted")

    # Process the rare searches with very large limits separately, so the rest keep the group limit pushdown.
    is_small = row_limit <= get_group_limit_threshold(requests)
    small_limit, large_limit = requests.agg(
        F.max(when(is_small, row_limit)), F.max(when(~is_small, row_limit))
    ).first()
    matches = get_limited_matches(requests.where(is_small), small_limit or 1)
    if large_limit:
        matches = matches.unionByName(
            get_limited_matches(requests.where(~is_small), large_limit)
        )

    ranked = matches.select(
        "terms", "wanted", "place", *ITEM_KEY, relevance(col("terms")).alias("rank")
    )
    enriched = _with_offers(ranked, products, prices)
    return salted_join(
        requests, enriched, ["terms", "wanted"], spread_by=["request_id"]
    ).select(
        "request_id",
        "place",
        *ITEM_KEY,
        *DETAIL_COLUMNS,
        "price",
        "list_price",
        "available",
        "rank",
    )


def get_top_matches(
    searches: DataFrame,
    index: DataFrame,
    products: DataFrame,
    limit: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return the highest-scoring matches and the total match count for each distinct `q`."""
    matches = materialize(
        find_matches(searches, index).select(
            "terms", *ITEM_KEY, relevance(col("terms")).alias("rank")
        )
    )
    counts = matches.groupBy("terms").agg(count("*").alias("match_count"))
    top_matches = get_top_rows_per_group(
        matches, ["terms"], [desc("rank"), *ITEM_KEY], limit
    ).join(counts, "terms")
    with_names = lookup_join(top_matches, products.select(*ITEM_KEY, "name"), ITEM_KEY)
    return lookup_join(
        searches.select("q", "terms").distinct(), with_names, ["terms"]
    ).select("q", "place", *ITEM_KEY, "name", "rank", "match_count")


def get_result_pages(
    searches: DataFrame, index: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return page `page_no` of each search. Matches are capped in key order first, then sorted by `sort_by`."""
    result_keys = ["terms", "sort_by"]
    normalized_sort = when(
        col("sort_by").isin("price_asc", "price_desc"), col("sort_by")
    ).otherwise("relevance")
    requests = searches.select(
        "request_id",
        "terms",
        normalized_sort.alias("sort_by"),
        coalesce("page_no", lit(0)).alias("page_no"),
    ).where("page_no >= 0")
    capped_matches = get_top_rows_per_group(
        find_matches(requests, index), ["terms"], ITEM_KEY, MAX_RESULTS_PER_SEARCH
    )
    offers = _with_offers(
        capped_matches.select("terms", *ITEM_KEY), products, prices
    ).select("terms", *ITEM_KEY, "name", "price")
    results = offers.join(requests.select(*result_keys).distinct(), "terms")
    pages = paginate(results, Window.partitionBy(*result_keys), col("sort_by"))
    return salted_join(
        requests, pages, [*result_keys, "page_no"], spread_by=["request_id"]
    ).select("request_id", "place", *ITEM_KEY, "name", "price", "total", "has_more")


def find_zero_result_searches(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Return the `terms` that match no item, with their request count and the terms missing from the index."""
    request_stats = searches.groupBy("terms").agg(
        count("*").alias("requests"), F.max("requested_at").alias("last_requested_at")
    )
    sorted_terms = _sort_terms_by_frequency(searches, index)
    # A single-term search fails only if its term is not indexed, so only multi-term searches need matching.
    is_multi_term = col("terms").contains(" ")
    matched_terms = (
        _match_sorted_terms(sorted_terms.where(is_multi_term), index)
        .select("terms")
        .distinct()
    )
    candidates = request_stats.join(sorted_terms.drop("words"), "terms").where(
        is_multi_term | (size("unknown_terms") > 0)
    )
    return candidates.join(matched_terms, "terms", "left_anti")


def find_frequent_terms(
    searches: DataFrame, min_percent: float = 1, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the terms that occur in at least `min_percent` percent of the searches that have any term.

    The counts are exact: partial aggregation already reduces a popular term to one row per task.
    """
    # Each search with terms also emits an empty-string sentinel, which yields the total in the same pass.
    terms = searches.select(
        posexplode(extract_distinct_terms("q", stop_words)).alias("position", "term")
    )
    with_sentinel = when(col("position") == 0, array("term", lit(""))).otherwise(
        array("term")
    )
    counts = materialize(
        terms.select(explode(with_sentinel).alias("term")).groupBy("term").count()
    )
    total = counts.where("term = ''").agg(F.sum("count")).first()[0] or 0
    return counts.where(
        (col("term") != "") & (col("count") * 100 >= total * min_percent)
    ).select(
        "term",
        col("count").alias("estimated_requests"),
        lit(total).cast("bigint").alias("total_requests"),
    )
