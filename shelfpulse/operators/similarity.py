"""Near-duplicate product detection using the exact Jaccard similarity of name terms.

Identical names are deduplicated first. The remaining names are matched by prefix filtering (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", WWW 2008), with several terms per signature: two similar
names can differ in only a few terms, so their rarest shared terms fall in both prefixes once terms are sorted
by ascending frequency. Only names that share a signature are compared, and there are no false negatives.
"""

from __future__ import annotations

import json
import math
from fractions import Fraction
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfpulse.functions.terms import extract_distinct_terms
from shelfpulse.operators.identity import connected_components, merge_components
from shelfpulse.operators.joins import (
    lookup_join,
    salted_join,
    repartition_without_coalescing,
)
from shelfpulse.operators.ranking import get_first_row_per_group
from shelfpulse.schemas import ITEM_KEY
from shelfpulse.session import materialize

SIMILARITY_THRESHOLD = 0.8

# Multi-term signatures are selective, but their number grows quickly with the number of unshared terms
# allowed. Names that allow more than _MAX_UNSHARED_TERMS use single-term signatures instead.
_SIGNATURE_TERMS = 4
_MAX_UNSHARED_TERMS = 5

_PRODUCTS_PER_BLOCK = 200

# Run another pivot pass while the candidate pairs per signature row exceed the first limit
# and the last pass reduced them to at most the given fraction.
_PAIRS_PER_SIGNED_NAME = 4
_PASS_REDUCTION_THRESHOLD = 0.75


def extract_name_terms(products: DataFrame) -> DataFrame:
    """Return `product_id, terms` with the space-joined distinct name terms of each product's first item."""
    first_items = get_first_row_per_group(
        products.dropna(subset="product_id"), ["product_id"], ITEM_KEY
    )
    names = first_items.select(
        "product_id", array_join(extract_distinct_terms("name"), " ").alias("terms")
    )
    return materialize(names).where("terms <> ''")


def find_similar_names(
    names: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return `terms_a, terms_b, similarity` for each pair of distinct term sets at or above `threshold`."""
    return _verified(
        _join_candidate_pairs(*_build_signatures(names, threshold)), threshold
    )


def _build_signatures(
    names: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the signatures of each distinct name for both join sides: the longer name `a` and the shorter name `b`."""
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    min_similarity = Fraction(str(threshold))
    # Maximum fraction of unshared terms in the longer and the shorter name of a similar pair.
    longer_slack = 1 - min_similarity
    shorter_slack = (1 - min_similarity) / (1 + min_similarity)
    terms_per_signature = min(
        _SIGNATURE_TERMS, math.ceil(min_similarity / longer_slack)
    )
    multi_term_cutoff = math.floor(_MAX_UNSHARED_TERMS / longer_slack * min_similarity)

    sorted_terms = materialize(
        _sort_terms_by_frequency(names.select("terms").distinct())
    )
    size = F.size("ordered")

    def explode_signatures(
        side: str, slack: Fraction, max_multi_term_size: int
    ) -> DataFrame:
        multi_term = when(
            size <= max_multi_term_size,
            _multi_term_signatures(slack, terms_per_signature),
        ).otherwise(array())
        single_term = when(
            size > multi_term_cutoff, _single_term_signatures(slack)
        ).otherwise(array())
        signatures = explode(concat(multi_term, single_term)).alias("signature")
        return sorted_terms.select(
            col("terms").alias(f"terms_{side}"), size.alias(f"size_{side}"), signatures
        )

    return explode_signatures(
        "a", longer_slack, math.floor(multi_term_cutoff / min_similarity)
    ), explode_signatures("b", shorter_slack, multi_term_cutoff)


def _join_candidate_pairs(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    pairs = salted_join(longer, shorter, ["signature"], spread_by=["terms_a"])
    return pairs.where("size_a > size_b OR (size_a = size_b AND terms_a > terms_b)")


def _verified(pairs: DataFrame, threshold: float) -> DataFrame:
    overlap = F.size(array_intersect(split("terms_a", " "), split("terms_b", " ")))
    similarity = (overlap / (col("size_a") + col("size_b") - overlap)).alias(
        "similarity"
    )
    return (
        pairs.select("terms_a", "terms_b", similarity)
        .where(col("similarity") >= threshold)
        .distinct()
    )


def cluster_similar_names(
    names: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the `connected_components` of `find_similar_names` without enumerating all pairs in dense clusters.

    Each name is first compared with a pivot, the shortest name of each of its signatures, which connects a dense
    cluster in linear work. If the pivot is an outlier, a new one is sampled from outside the signature's largest
    component, repeating while this prunes enough pairs. The final pass only compares pairs with at least one name
    outside that component.
    """
    longer, shorter = _build_signatures(names, threshold)

    def build_edges(pairs: DataFrame) -> DataFrame:
        similar_pairs = _verified(pairs.where("terms_a <> terms_b"), threshold)
        return similar_pairs.selectExpr(
            "greatest(terms_a, terms_b) AS node", "least(terms_a, terms_b) AS lower"
        )

    pivots = shorter.groupBy("signature").agg(
        F.min(struct("size_b", "terms_b")).alias("pivot")
    )
    components = connected_components(
        build_edges(
            lookup_join(longer, pivots.select("signature", "pivot.*"), ["signature"])
        )
    )

    def with_component(signatures: DataFrame, side: str) -> DataFrame:
        terms_col = f"terms_{side}"
        joined = lookup_join(
            signatures,
            components.withColumnRenamed("node", terms_col),
            [terms_col],
            "left",
        )
        return joined.withColumn(f"group_{side}", coalesce("lower", terms_col)).drop(
            "lower"
        )

    previous_pair_count = math.inf
    for seed in count():
        shorter = materialize(with_component(shorter, "b"))
        largest = F.max(struct("count", "group_b"))
        main_components = (
            shorter.groupBy("signature", "group_b").count().groupBy("signature")
        )
        main_components = main_components.agg(
            largest["group_b"].alias("main"),
            largest["count"].alias("inside"),
            F.sum("count").alias("n"),
        )
        main_components = materialize(main_components)
        row_count, pair_count = main_components.selectExpr(
            "sum(n)", "sum(double(n) * (n - inside))"
        ).first()
        main_components = main_components.select("signature", "main")
        if (
            not pair_count
            or pair_count <= _PAIRS_PER_SIGNED_NAME * row_count
            or pair_count > _PASS_REDUCTION_THRESHOLD * previous_pair_count
        ):
            break
        pivot_candidates = lookup_join(shorter, main_components, ["signature"]).where(
            "group_b <> main"
        )
        sampled_pivot = min_by(
            struct("size_b", "terms_b"), xxhash64("terms_b", lit(seed))
        ).alias("pivot")
        pivots = (
            pivot_candidates.groupBy("signature")
            .agg(sampled_pivot)
            .select("signature", "pivot.*")
        )
        components, previous_pair_count = (
            merge_components(
                components, build_edges(lookup_join(longer, pivots, ["signature"]))
            ),
            pair_count,
        )

    # Shorter names in the main (largest) component only join longer names outside it; the rest join any longer name.
    longer = lookup_join(
        with_component(longer, "a"), main_components, ["signature"]
    ).withColumn("with_main", explode(lit([False, True])))
    longer = longer.where("NOT with_main OR group_a <> main")
    shorter = lookup_join(shorter, main_components, ["signature"]).withColumn(
        "with_main", col("group_b") == col("main")
    )
    longer, shorter = (
        side.withColumn("signature", xxhash64("signature", "with_main")).drop(
            "main", "with_main"
        )
        for side in (longer, shorter)
    )
    return merge_components(
        components,
        build_edges(
            _join_candidate_pairs(materialize(longer), shorter).where(
                "group_a <> group_b"
            )
        ),
    )


def _sort_terms_by_frequency(names: DataFrame) -> DataFrame:
    tokens = repartition_without_coalescing(names, ["terms"]).withColumn(
        "term", explode(split("terms", " "))
    )
    tokens_with_counts = lookup_join(tokens, tokens.groupBy("term").count(), ["term"])
    sorted_by_frequency = sort_array(collect_list(struct("count", "term")))
    return tokens_with_counts.groupBy("terms").agg(
        sorted_by_frequency["term"].alias("ordered")
    )


def _allowed_unshared_terms(slack: Fraction) -> Column:
    return expr(f"int(size(ordered) * {slack.numerator}L div {slack.denominator})")


def _single_term_signatures(slack: Fraction) -> Column:
    return transform(
        F.slice("ordered", 1, _allowed_unshared_terms(slack) + 1),
        lambda term: xxhash64(term),
    )


def _multi_term_signatures(slack: Fraction, num_terms: int) -> Column:
    """Hash every combination of `num_terms` terms that skips at most the allowed number of unshared terms."""
    combinations_by_skips = [
        list(combinations(range(num_terms + skips), num_terms))
        for skips in range(_MAX_UNSHARED_TERMS + 1)
    ]
    index_combinations = get(
        from_json(lit(json.dumps(combinations_by_skips)), "array<array<array<int>>>"),
        _allowed_unshared_terms(slack),
    )
    return transform(
        index_combinations,
        lambda indices: xxhash64(
            *(get("ordered", indices[i]) for i in range(num_terms))
        ),
    )


def find_similar_products(
    products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return `product_a, product_b, similarity` for every pair of products with identical or similar names.

    The output is quadratic in the number of products that share a name. Pair generation is distributed across
    tasks, but `cluster_listings` is better suited to such catalogs.
    """
    names = extract_name_terms(products)
    num_blocks = ceil(col("count") / _PRODUCTS_PER_BLOCK)
    name_counts = materialize(
        names.groupBy("terms").count().withColumn("blocks", num_blocks)
    )
    exact_matches = name_counts.where("count > 1").selectExpr(
        "terms AS terms_a", "terms AS terms_b", "1.0D AS similarity"
    )
    name_pairs = find_similar_names(names, threshold).unionByName(exact_matches)
    name_pairs = lookup_join(
        name_pairs, name_counts.selectExpr("terms AS terms_b", "blocks"), ["terms_b"]
    )
    block_id = pmod(xxhash64("product_id"), "blocks")
    product_blocks = materialize(
        lookup_join(names, name_counts, ["terms"]).select(
            "product_id", "terms", block_id
        )
    )

    # For identical names, join a product only to its own and later blocks, so few pairs are generated in both orders.
    same_name = col("terms_a") == col("terms_b")
    target_blocks = sequence(
        when(same_name, col("own_block")).otherwise(0), col("blocks") - 1
    )
    left = salted_join(
        product_blocks.toDF("a", "terms_a", "own_block"),
        name_pairs,
        ["terms_a"],
        spread_by=["a"],
    )
    left = materialize(left).withColumn("block", explode(target_blocks))
    right = product_blocks.toDF("b", "terms_b", "block")
    return (
        salted_join(left, right, ["terms_b", "block"], spread_by=["a"])
        .where(~same_name | expr("own_block < block OR a < b"))
        .select(
            least("a", "b").alias("product_a"),
            greatest("a", "b").alias("product_b"),
            "similarity",
        )
    )


def cluster_listings(
    products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return `product_id, group_id, group_size` for products connected by identical or similar names.

    `group_id` is the lowest product id in the cluster. The result has at most one row per product, regardless
    of how many products share a name.
    """
    names = extract_name_terms(products)
    components = cluster_similar_names(names, threshold).withColumnRenamed(
        "node", "terms"
    )
    members = lookup_join(names, components, ["terms"], "left").select(
        "product_id", coalesce("lower", "terms").alias("root")
    )
    clusters = members.groupBy("root").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, clusters.where("group_size > 1"), ["root"]).drop("root")
