"""Test that loads write items, category links and the search index incrementally and read them without a shuffle."""

import random

import pytest

from shelfpulse.operators import catalog, search
from shelfpulse.plans import index
from shelfpulse.plans.dimensions import (
    plan_category_writes,
    plan_item_writes,
    link_items,
    upsert_items,
)
from shelfpulse.plans.load import load_snapshots
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    SEARCH_POSTINGS,
    SEEN_DATES,
)
from shelfpulse.sources.store import Store, append, replace
from shelfpulse.sources.tables import create_local_relation
from shelfpulse.tracker import Tracker
from tests.builders import at, make_document, make_df, make_item, product, seen
from tests.support import (
    assert_same_table,
    rows,
    collect_scan_metrics,
    settings,
    values,
)

# Disable broadcast joins and use more shuffle partitions than the store has buckets.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "13",
}


def snapshot(spark, day: int, skus, category_path: str = "/Old/", **overrides):
    return make_df(
        spark,
        CATALOG_SNAPSHOTS,
        [
            make_document(
                day, sku, make_item(sku), categories=[category_path], **overrides
            )
            for sku in skus
        ],
    )


def test_load_writes_only_new_items_new_links_and_changed_dates(spark, store):
    first = load_snapshots(store, snapshot(spark, 0, "abc")).store
    documents_df = snapshot(spark, 1, "az", product_name="Renamed").union(
        snapshot(spark, 1, "b", "/New/")
    )
    second = load_snapshots(first, documents_df).store

    added = second.without(first)
    removed = first.without(second)
    assert (
        not removed.parts[PRODUCTS.name] and not removed.parts[PRODUCT_CATEGORIES.name]
    )
    assert [
        values(added.read(table), "sku")
        for table in (PRODUCTS, SEEN_DATES, PRODUCT_CATEGORIES)
    ] == [
        ["z"],
        ["a", "b"],
        ["b", "z"],
    ]
    assert rows(second.read(PRODUCTS), "sku", "name", "first_seen", "last_seen") == [
        ("a", "Produto", seen(0), seen(1)),
        ("b", "Produto", seen(0), seen(1)),
        ("c", "Produto", seen(0), seen(0)),
        ("z", "Renamed", seen(1), seen(1)),
    ]
    assert upsert_items(second, documents_df) is second
    assert not link_items(second, documents_df).differs_from(second, PRODUCT_CATEGORIES)


def test_stored_items_and_links_are_joined_without_shuffle(spark, store):
    for day, skus in enumerate(["abc", "bcd"]):
        store = link_items(
            upsert_items(store, snapshot(spark, day, skus)), snapshot(spark, day, skus)
        )
    documents_df = snapshot(spark, 2, "de")
    with settings(spark, LARGE_DATA_CONF):
        incoming_df = store.aligned(
            PRODUCTS,
            catalog.aggregate_first_last_seen(
                catalog.deduplicate_items(catalog.explode_items(documents_df))
            ),
        )
        changes_df = catalog.compute_item_changes(store.read(PRODUCTS), incoming_df)
        (items_scan,), (dates_scan,) = collect_scan_metrics(
            changes_df, PRODUCTS.name
        ), collect_scan_metrics(changes_df, SEEN_DATES.name)
        (links_scan,) = collect_scan_metrics(
            plan_category_writes(store, documents_df)[1].rows, PRODUCT_CATEGORIES.name
        )
        assert not collect_scan_metrics(
            store.read(PRODUCTS).select("sku", "name"), SEEN_DATES.name
        )
    assert not (items_scan.shuffled or dates_scan.shuffled or links_scan.shuffled)
    assert "name:string" not in items_scan.text


def test_incremental_writes_match_full_table_rewrite(spark, store):
    rng = random.Random(5)
    expected_df = make_df(
        spark,
        PRODUCTS,
        [product("a", None), product("b", first_seen=at(5), last_seen=at(6))],
    )
    store = store.stage(append(PRODUCTS, expected_df))
    for day, is_late in [
        (10, False),
        (11, False),
        (2, True),
        (12, False),
        (13, False),
        (1, True),
    ]:
        deduplicated_df = catalog.deduplicate_items(
            catalog.explode_items(
                snapshot(spark, day, rng.sample("abcdefg", 4), brand=str(day))
            )
        )
        expected_df = catalog.upsert_products(
            expected_df, deduplicated_df, is_late
        ).drop("is_new")
        expected_df = spark.createDataFrame(expected_df.toArrow(), PRODUCTS.schema)
        store = store.stage(*plan_item_writes(store, deduplicated_df, is_late))
    assert_same_table(store.read(PRODUCTS), expected_df)
    assert len(store.parts[SEEN_DATES.name]) < 4

    restored_df = make_df(spark, PRODUCTS, [product("a", last_seen=at(0))])
    assert_same_table(
        store.stage(replace(PRODUCTS, restored_df)).read(PRODUCTS), restored_df
    )


def test_reads_path_with_special_characters_and_raises_on_missing_directory(
    spark, tmp_path
):
    root = tmp_path / "d'água 100%"
    store = upsert_items(Store.open(spark, str(root)), snapshot(spark, 0, "ab"))
    assert values(Store.open(spark.newSession(), str(root)).read(PRODUCTS), "sku") == [
        "a",
        "b",
    ]
    (part,) = store.parts[PRODUCTS.name]
    with pytest.raises(FileNotFoundError):
        Store(
            spark,
            store.root,
            parts={PRODUCTS.name: [part._replace(path=f"{part.path}0")]},
        ).read(PRODUCTS)


def test_index_update_is_atomic_and_appends_only_new_items(spark, store):
    existing_products = [product("1", "Leite de Coco"), product("2", None)]
    indexed = index.build_search_index(
        store.stage(append(PRODUCTS, make_df(spark, PRODUCTS, existing_products)))
    )
    loaded = upsert_items(
        indexed, snapshot(spark, 3, "123", product_name="Coco Ralado Coco")
    )

    index.stage_index_update_if_exists(loaded)
    assert values(Tracker(Store.open(spark, store.root)).search("coco"), "sku") == ["1"]
    updated = index.update_search_index(loaded)
    assert rows(updated.without(indexed).read(SEARCH_POSTINGS)) == [
        ("coco", "3", "e", 2, seen(3)),
        ("ralad", "3", "e", 1, seen(3)),
    ]
    assert not indexed.without(updated).parts[SEARCH_POSTINGS.name]
    assert rows(Tracker(updated).search("coco"), "sku", "rank") == [
        ("1", 0.5),
        ("3", 0.666667),
    ]
    assert index.update_search_index(updated) is updated


def test_search_pushes_down_term_filter_and_matches_full_index(
    spark, store, monkeypatch
):
    products_df = make_df(
        spark,
        PRODUCTS,
        [product(str(n), f"suco suco x{n % 7} y{n % 50} z{n}") for n in range(2000)],
    )
    store = index.build_search_index(store.stage(append(PRODUCTS, products_df)))
    (scan,) = collect_scan_metrics(
        index.read_index_for_terms(store, ["y3", "z53"]), SEARCH_POSTINGS.name
    )
    assert "In(term" in scan.text and scan.files <= 2 and scan.rows < 8000 / 2

    queries_df = search.with_terms(
        create_local_relation(
            spark, [("Sucos x3 y3",), ("z53",), ("x1 nada",)], "q string"
        )
    )
    expected = search.get_top_matches(
        queries_df, search.index_products(products_df), products_df
    ).toArrow()
    assert_same_table(
        search.get_top_matches(
            queries_df, index.read_index_for_searches(store, queries_df), products_df
        ),
        expected,
    )
    monkeypatch.setattr(index, "MOST_PUSHED_TERMS", 2)
    assert_same_table(
        search.get_top_matches(
            queries_df, index.read_index_for_searches(store, queries_df), products_df
        ),
        expected,
    )
