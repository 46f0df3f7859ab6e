"""Tests for name similarity matching and identity groups, checked against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfpulse.operators import similarity
from shelfpulse.operators.identity import connected_components, assign_identity_groups
from shelfpulse.operators.similarity import cluster_listings, find_similar_products
from shelfpulse.schemas import PRODUCTS
from shelfpulse.sources.tables import create_local_relation
from tests.builders import make_df, product
from tests.support import rows


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_similarity_join_matches_brute_force_across_name_lengths(spark, threshold):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(90)]
    term_sets = []
    for size in [*range(1, 31), 45, 46, 50, 60] * 2:
        base_terms = rng.sample(vocabulary, size)
        for _ in range(6):
            sampled_terms = rng.sample(base_terms, size - rng.randint(0, size // 4))
            term_sets.append(
                {*sampled_terms, *rng.sample(vocabulary, rng.randint(0, 1 + size // 8))}
            )
    terms_by_sku = {f"{i:03d}": terms for i, terms in enumerate(term_sets)}
    products = [product(sku, " ".join(terms)) for sku, terms in terms_by_sku.items()]
    products += [product("x", "de"), product("y", None)]

    jaccard_scores = (
        (
            a,
            b,
            Fraction(
                len(terms_by_sku[a] & terms_by_sku[b]),
                len(terms_by_sku[a] | terms_by_sku[b]),
            ),
        )
        for a, b in combinations(terms_by_sku, 2)
    )
    expected_pairs = [
        (a, b, float(score))
        for a, b, score in jaccard_scores
        if score >= Fraction(str(threshold))
    ]
    assert (
        rows(find_similar_products(make_df(spark, PRODUCTS, products), threshold))
        == expected_pairs
    )

    groups = {sku: {sku} for sku in terms_by_sku}
    for a, b, _ in expected_pairs:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    expected_groups = [
        (sku, min(group), len(group)) for sku, group in groups.items() if len(group) > 1
    ]
    assert (
        rows(cluster_listings(make_df(spark, PRODUCTS, products), threshold))
        == expected_groups
    )


def test_identical_names_are_paired_once_across_blocks(spark):
    products = [product(f"{i:03d}", "Sacola Presente Azul Grande") for i in range(450)]
    pairs_df = find_similar_products(
        make_df(
            spark,
            PRODUCTS,
            [*products, product("near", "Sacola Presente Azul Grande Nova")],
        )
    )
    assert (
        pairs_df.selectExpr("count(*)", "count(DISTINCT product_a, product_b)").first()
        == (451 * 450 // 2,) * 2
    )


@pytest.mark.parametrize(
    "unlike",
    [[], ["w0 w1 w2 w3", *(f"w4 w5 w6 w7 w8 x{n} y{n} z{n}" for n in range(3))]],
)
def test_clustering_near_duplicates_uses_linear_number_of_comparisons(
    spark, monkeypatch, unlike
):
    comparison_counts = []
    original_verified = similarity._verified

    def spy_verified(pairs_df, threshold):
        comparison_counts.append(pairs_df.count())
        return original_verified(pairs_df, threshold)

    monkeypatch.setattr(similarity, "_verified", spy_verified)
    common_prefix = " ".join(f"w{i}" for i in range(9))
    names = [*(f"{common_prefix} own{n}" for n in range(20_000)), *unlike]
    groups_df = cluster_listings(
        make_df(
            spark, PRODUCTS, [product(f"{n:05d}", name) for n, name in enumerate(names)]
        )
    )
    assert rows(groups_df.groupBy("group_id", "group_size").count()) == [
        ("00000", 20_000, 20_000)
    ]
    assert sum(comparison_counts) < 20 * 20_000


def test_high_frequency_name_forms_single_cluster(spark):
    products = [product(f"{i:04d}", "Sacola Presente Azul Grande") for i in range(5000)]
    products += [
        product("near", "SACOLAS azul grande presente nova"),
        product("far", "Sacola Azul"),
    ]
    groups_df = cluster_listings(make_df(spark, PRODUCTS, products))
    assert rows(groups_df.groupBy("group_id", "group_size").count()) == [
        ("0000", 5001, 5001)
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(700, 900))]
    edges += [rng.sample(range(300, 700), 2) for _ in range(250)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = create_local_relation(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, lower int"
    )
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert rows(connected_components(edges_df)) == expected


def test_placeholder_barcodes_do_not_link_items(spark):
    item_keys = [
        ("9", "11111111"),
        ("10", "11111111"),
        ("10", "22222222"),
        ("10", ""),
        ("8", "22222222"),
        ("7", ""),
    ]
    item_keys += [(sku, ean) for sku in "56" for ean in ("SEM GTIN", "00000000")]
    groups_df = assign_identity_groups(
        make_df(spark, PRODUCTS, [product(sku, ean=ean) for sku, ean in item_keys])
    )
    expected = [("10", "", 5), ("5", "00000000", 2), ("6", "00000000", 2), ("7", "", 1)]
    assert (
        rows(groups_df.select("group_sku", "group_ean", "group_size").distinct())
        == expected
    )
