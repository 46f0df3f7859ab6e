"""Tests for the serving queries, through the Python API and the CLI."""

import json

import pytest

from shelfpulse import cli, schemas
from shelfpulse.plans.history import rebuild_change_log
from shelfpulse.plans.index import build_search_index
from shelfpulse.plans.load import load_snapshots
from shelfpulse.plans.refresh import refresh_volatility
from shelfpulse.schemas import PRICES, PRODUCTS
from shelfpulse.sources.store import Store, append
from shelfpulse.tracker import Tracker
from tests import builders as make
from tests.builders import (
    SITE_URL,
    at,
    make_document,
    make_df,
    history,
    make_item,
    make_observation,
    product,
    make_price_series,
)


def column(df, name: str = "sku") -> list:
    """Collect a column's values, preserving row order."""
    return [row[name] for row in df.collect()]


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory) -> Tracker:
    products = [
        product("2", "Doce de Leite"),
        product("9", "Leite Integral Leite Puro", brand="Serra"),
    ]
    products += [product(f"s{i:03d}", "Suco") for i in range(205)]
    prices = [
        *make_price_series("9", [4, 6] * 5, step=0.5),
        make_observation("9", 0.25, 1, ean="other"),
    ]
    prices += [make_observation(f"s{i:03d}", 0, i) for i in range(1, 205)]
    store = Store.open(spark, str(tmp_path_factory.mktemp("store")))
    store = store.stage(
        append(PRODUCTS, make_df(spark, PRODUCTS, products)),
        append(PRICES, history(spark, prices)),
    )
    snapshot = [
        make_document(5, "9", make_item("9", 5)),
        make_document(5, "10", make_item("10", 8.5), product_name="Feijão Preto"),
    ]
    store = load_snapshots(
        build_search_index(store), make_df(spark, schemas.CATALOG_SNAPSHOTS, snapshot)
    ).store
    return Tracker(refresh_volatility(store, at(5)).store)


def test_products_are_sorted_lexicographically(tracker):
    assert column(tracker.products(limit=2)) == ["10", "2"]


@pytest.mark.parametrize(
    ("q", "expected"),
    [
        ("leite", ["2", "9"]),
        ("PRETO feijões", ["10"]),
        ("serra", ["9"]),
        ("lei", []),
        ("leite preto", []),
        ("de", []),
    ],
)
def test_search_requires_all_terms_to_match(tracker, q, expected):
    assert column(tracker.search(q)) == expected


def test_search_limit_applies_in_key_or_rank_order(tracker):
    (top_by_key,), (top_by_rank,) = (
        tracker.search("leite", 1, order).collect() for order in ("key", "rank")
    )
    assert [(row.sku, row.price, row.rank) for row in (top_by_key, top_by_rank)] == [
        ("2", None, 0.5),
        ("9", 5, 0.666667),
    ]


def test_results_are_capped_before_sorting_and_pagination(tracker):
    first_page, last_page = (
        tracker.search_page("suco", "price_desc", page_no).collect()
        for page_no in (0, 4)
    )
    assert [row.price for row in first_page] == list(range(199, 159, -1))
    assert [row.price for row in last_page] == [*range(39, 0, -1), None]
    assert [(page[0].total, page[0].has_more) for page in (first_page, last_page)] == [
        (200, True),
        (200, False),
    ]
    assert column(tracker.search_page("leite", "price_asc")) == ["9", "2"]


def test_sku_history_includes_all_eans_unless_filtered(tracker):
    assert column(tracker.history("9"), "price")[:3] == [4, 1, 6]
    assert column(tracker.history("9", "other"), "price") == [1]
    assert column(tracker.history("9", range_days=1, now=at(5)), "price") == [4, 6, 5]
    assert column(tracker.offer("9", "e"), "price") == [5]


def test_changes_and_volatility_are_read_from_stored_tables(tracker):
    assert [
        column(tracker.price_changes(direction=direction))
        for direction in ("all", "up", "down")
    ] == [["9"], [], ["9"]]
    assert [column(tracker.most_volatile(days)) for days in (30, 31)] == [["9"], []]
    assert column(tracker.item_volatility("9", "e"), "window_days") == [7, 30, 90]


def test_stale_metrics_are_ranked_and_old_change_log_partitions_are_pruned(
    spark, store
):
    prices_df = history(
        spark,
        [
            *make_price_series("ended", [1, 9] * 5, step=0.5),
            *make_price_series("going", [5, 6] * 30, step=0.5),
        ],
    )
    products_df = make_df(spark, PRODUCTS, map(product, ["ended", "going"]))
    store = store.stage(append(PRICES, prices_df), append(PRODUCTS, products_df))
    tracker = Tracker(
        rebuild_change_log(refresh_volatility(store, at(5), at(30)).store)
    )
    assert [(row.sku, row.stale) for row in tracker.most_volatile(7).collect()] == [
        ("ended", True),
        ("going", False),
    ]

    latest_changes_df = tracker.price_changes(limit=3)
    assert (
        len(column(latest_changes_df)) == 3
        and tracker.price_changes(limit=999).count() == 9 + 59
    )
    assert {
        path.split("=")[1][:10]
        for path in latest_changes_df.inputFiles()
        if "=" in path
    } == {"2025-03-29", "2025-03-30"}


def test_cli_end_to_end_from_raw_pages_to_search(spark, tmp_path, capsys):
    pages = [
        make.make_search_response(
            0, make.make_raw_product("1", make.make_raw_item(price=8 + day)), days=day
        )
        for day in (0, 1)
    ]
    make.append_parquet_file(
        tmp_path / "data" / "search_responses.parquet", schemas.SEARCH_RESPONSES, pages
    )
    store_arg, data_arg, snapshots_arg = (
        f"--{name}={tmp_path / name}" for name in ("store", "data", "snapshots")
    )

    def run_cli(*args: str) -> list[dict]:
        cli.main(args)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    with pytest.raises(SystemExit, match="no store"):
        run_cli("search", "feijão", store_arg)
    run_cli("schedule", store_arg, data_arg, snapshots_arg, f"--site={SITE_URL}")
    assert [
        (row["name"], row["price"]) for row in run_cli("search", "feijão", store_arg)
    ] == [("Feijão Preto 1kg", 9)]
    assert [
        row["change_percent"]
        for row in run_cli("price-changes", store_arg, "--direction=up")
    ] == [12.5]
    assert len(run_cli("query", "search_page_products", data_arg)) == 2
