"""Tests for unit prices and substitute suggestions."""

import random

import pytest

from shelfpulse.operators import shopping
from shelfpulse.schemas import CATALOG_SNAPSHOTS, PRODUCTS
from shelfpulse.sources.tables import create_local_relation
from tests.builders import (
    at,
    make_document,
    make_df,
    history,
    make_item,
    make_observation,
    product,
    make_price_series,
)
from tests.support import sort_nulls_first, rows

CATEGORY_PATHS_DDL = "sku string, ean string, category_path string"


def test_unit_prices_are_comparable_across_pack_sizes(spark):
    def make_listing(
        sku: str,
        name: str | None,
        price,
        days: int = 1,
        categories=("/Mercearia/", "/Mercearia/Arroz/"),
        **kwargs,
    ):
        return make_document(
            days,
            sku,
            make_item(sku, price, **kwargs),
            product_name=name,
            categories=[*categories, None],
        )

    documents = [
        make_listing("bag", "Arroz 5kg", 99, days=0),
        make_listing("bag", "Arroz 5kg", 20),
        {
            **make_listing("case", "Arroz 500g", 18),
            "items": [make_item("case", 18, name="Caixa com 6")],
        },
        make_listing(
            "loose", "Arroz a Granel por kg", 2, dimensions="kg", unit_multiplier=0.25
        ),
        make_listing("sold out", "Arroz 1kg", 3, available=None),
        make_listing("unpriced", "Arroz 1kg", 0),
        make_listing("unsized", None, 7, dimensions="kg", unit_multiplier=0.0),
        make_listing("without shelf", "Leite 1,5L", 6, categories=()),
    ]
    comparison = shopping.compare_unit_prices(
        shopping.compute_unit_prices(make_df(spark, CATALOG_SNAPSHOTS, documents * 2))
    )
    columns = [
        "sku",
        "unit",
        "size_source",
        "unit_price",
        "peers",
        "above_best_percent",
        "above_median_percent",
    ]
    assert rows(comparison, *columns) == [
        ("bag", "kg", "name", 4, 3, 0, -33.33),
        ("case", "kg", "name", 6, 3, 50, 0),
        ("loose", "kg", "sales_unit", 8, 3, 100, 33.33),
        ("sold out", "kg", "name", 3, 3, -25, -50),
        ("unsized", "un", "assumed", 7, 1, 0, 0),
        ("without shelf", "l", "name", 4, 0, None, None),
    ]


def test_pack_size_in_both_product_and_item_name_is_counted_once(spark):
    quantities = {
        ("Ovos Brancos com 12 unidades", "Ovos Brancos com 12 unidades"): 12,
        ("Ovos Brancos com 12 unidades", "Ovos com 12 unidades, caixa com 3"): 36,
        ("Cerveja Pack com 6 x 350ml", "Cerveja Pack com 6 x 350ml"): 2.1,
        ("Cerveja 350ml Pack com 6", "Cerveja 350ml Pack com 6"): 2.1,
        ("Arroz 500g", "Caixa com 6"): 3,
    }
    documents = [
        make_document(
            0, str(i), make_item(str(i), name=item_name), product_name=product_name
        )
        for i, (product_name, item_name) in enumerate(quantities)
    ]
    actual = rows(
        shopping.compute_unit_prices(make_df(spark, CATALOG_SNAPSHOTS, documents)),
        "sku",
        "quantity",
    )
    assert [quantity for _, quantity in actual] == pytest.approx(
        list(quantities.values())
    )


def test_stale_offer_is_excluded_from_benchmark(spark):
    documents = [
        make_document(
            days,
            sku,
            make_item(sku, price),
            product_name="Arroz 1kg",
            categories=["/Arroz/"],
        )
        for days, sku, price in [(0, "gone", 1), (1, "listed", 5)]
    ]
    comparison = shopping.compare_unit_prices(
        shopping.compute_unit_prices(make_df(spark, CATALOG_SNAPSHOTS, documents))
    )
    actual = rows(comparison, "sku", "stale", "in_stock", "peers", "best_unit_price")
    assert actual == [("gone", True, False, 1, 5), ("listed", False, True, 1, 5)]


def test_substitutes_match_brute_force_pairwise_comparison(spark):
    rng, items = random.Random(5), {}
    for i, usual_price in enumerate(rng.sample(range(100, 1000), 240)):
        category = rng.choice(["/A/x/"] * 4 + ["/A/y/", "/B/", None])
        size = rng.choice(["1kg", "500g", "2L", ""])
        state = rng.choice(["fine"] * 4 + ["out_of_stock", "dearer", "stale"])
        items[f"{i:03d}"] = {
            "usual": usual_price,
            "shelf": category,
            "size": size,
            "state": state,
        }

    prices = []
    for sku, attrs in items.items():
        prices += make_price_series(sku, [attrs["usual"]] * 3)
        current_price = (
            attrs["usual"] * 1.25 if attrs["state"] == "dearer" else attrs["usual"]
        )
        if attrs["state"] != "stale":
            prices.append(
                make_observation(
                    sku,
                    10,
                    current_price,
                    available=None if attrs["state"] == "out_of_stock" else True,
                )
            )
    products = [
        product(sku, f"Produto {attrs['size']}") for sku, attrs in items.items()
    ] + [product("never seen")]
    paths = [
        (sku, "e", path)
        for sku, attrs in items.items()
        if attrs["shelf"]
        for path in {attrs["shelf"], "/A/"}
    ]

    expected = []
    for sku, target in items.items():
        if target["state"] in ("out_of_stock", "dearer"):
            price_limit = (
                target["usual"] * 1.25 if target["state"] == "dearer" else float("inf")
            )
            ranked = sorted(
                (
                    not (target["size"] and candidate["size"] == target["size"]),
                    abs(candidate["usual"] - target["usual"]),
                    candidate_sku,
                )
                for candidate_sku, candidate in items.items()
                if candidate["state"] == "fine"
                and target["shelf"]
                and candidate["shelf"] == target["shelf"]
                if candidate["usual"] < price_limit
            )
            top_matches = [
                (rank, entry[-1]) for rank, entry in enumerate(ranked[:3], 1)
            ] or [(None, None)]
            expected += [(sku, target["state"], *entry) for entry in top_matches]

    tables = (
        make_df(spark, PRODUCTS, products),
        history(spark, prices),
        create_local_relation(spark, paths, CATEGORY_PATHS_DDL),
    )
    substitutes = shopping.find_substitutes(*tables, as_of=at(10))
    assert rows(
        substitutes, "sku", "reason", "place", "substitute_sku"
    ) == sort_nulls_first(expected)
