"""Tests for legacy migration, change log repair, and database reads and writes."""

import pytest

from shelfpulse import schemas
from shelfpulse.operators.changes import build_change_log
from shelfpulse.plans.history import merge_late_observations, rebuild_change_log
from shelfpulse.plans.load import load_snapshots
from shelfpulse.plans.migrate import migrate_legacy_store
from shelfpulse.queries.settings import get_trial_database
from shelfpulse.schemas import (
    CATEGORIES,
    PRICE_CHANGES,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
)
from shelfpulse.sources.store import Store, append
from tests.builders import (
    at,
    make_document,
    make_df,
    history,
    make_item,
    to_decimal,
    make_observation,
    product,
    seen,
    make_price_series,
    with_ids,
)
from tests.support import assert_same_table, rows, values


def test_migration_converts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, store
):
    valid_row = {
        "sku": "1",
        "ean": "",
        "price": 0.1 + 0.2,
        "available": 1,
        "observed_at": "2025-03-01 00:00:00",
    }
    legacy_prices = [
        valid_row,
        valid_row,
        {**valid_row, "observed_at": "ontem"},
        {**valid_row, "sku": "", "observed_at": None},
    ]
    legacy_products = [
        product("1"),
        product("1"),
        product("2", "one name"),
        product("2", "another"),
        product(None),
    ]
    link = {"sku": "1", "ean": "", "category_id": 4}
    legacy_dfs = (
        make_df(spark, schemas.LEGACY_PRICES, with_ids(legacy_prices)),
        make_df(spark, schemas.LEGACY_PRODUCTS, legacy_products).drop(
            "first_seen", "last_seen"
        ),
        make_df(spark, PRODUCT_CATEGORIES, [link, link, {**link, "ean": None}]),
    )
    store = migrate_legacy_store(store, *legacy_dfs)

    converted = rows(
        store.read(PRICES), "id", "price", "available", "observed_at", "run_id"
    )
    assert converted == [
        (row_id, to_decimal("0.3"), True, seen(0), None) for row_id in (1, 2)
    ]
    rejected = rows(
        store.read(schemas.REJECTED_LEGACY_PRICES),
        "id",
        "price",
        "observed_at",
        "reason",
    )
    assert rejected == [
        (3, 0.1 + 0.2, "ontem", "bad_time"),
        (4, 0.1 + 0.2, None, "no_sku"),
    ]
    assert rows(store.read(PRODUCTS), "sku", "first_seen") == [("1", None)]
    assert values(store.read(schemas.REJECTED_LEGACY_PRODUCTS), "reason") == [
        "conflict",
        "conflict",
        "no_key",
    ]
    assert rows(store.read(PRODUCT_CATEGORIES)) == [("1", "", 4)]
    assert (
        migrate_legacy_store(Store.open(spark, store.root), *legacy_dfs).version
        == store.version
    )


def test_migration_reports_orphans_and_next_load_preserves_category_links(
    spark, store, tmp_path
):
    observations = [
        {"sku": sku, "ean": "e", "observed_at": "2025-03-01 00:00:00"} for sku in "1223"
    ]
    legacy_dfs = (
        make_df(spark, schemas.LEGACY_PRICES, with_ids(observations)),
        make_df(
            spark,
            schemas.LEGACY_PRODUCTS,
            [product("1"), product("2", "one name"), product("2", "another")],
        ),
        make_df(
            spark, PRODUCT_CATEGORIES, [{"sku": "1", "ean": "e", "category_id": 4}]
        ),
    )
    snapshot_df = make_df(
        spark, schemas.CATALOG_SNAPSHOTS, [make_document(1, "9", make_item("9"))]
    )
    store = migrate_legacy_store(
        store,
        *legacy_dfs,
        make_df(spark, schemas.CATEGORIES, [{"id": 4, "category_path": "/A/"}])
    )
    assert rows(store.read(schemas.LEGACY_ORPHANS)) == [
        ("2", "e", 2, "conflict"),
        ("3", "e", 1, "unknown_item"),
    ]
    assert rows(load_snapshots(store, snapshot_df).store.read(PRODUCT_CATEGORIES)) == [
        ("1", "e", 4)
    ]

    store_without_categories = migrate_legacy_store(
        Store.open(spark, str(tmp_path / "other")), *legacy_dfs
    )
    with pytest.raises(ValueError, match="no categories"):
        load_snapshots(store_without_categories, snapshot_df)


def test_migration_fails_if_target_store_exists(store):
    legacy_dfs = [
        store.read(table)
        for table in (
            schemas.LEGACY_PRICES,
            schemas.LEGACY_PRODUCTS,
            PRODUCT_CATEGORIES,
        )
    ]
    with pytest.raises(FileExistsError):
        migrate_legacy_store(store.commit(), *legacy_dfs)


def test_late_observations_correct_change_log_idempotently(spark, store):
    existing_rows = [
        row
        for sku in ("moved", "hidden", "known")
        for row in make_price_series(sku, [1, 10, 12, 13], step=2)
    ]
    store = rebuild_change_log(
        store.stage(append(PRICES, history(spark, existing_rows)))
    )
    out_of_order_rows = [
        make_observation("moved", 3, 99),
        make_observation("moved", 3, 11),
        make_observation("hidden", 3, None),
    ]
    late_df = history(spark, [*out_of_order_rows, make_observation("known", 2, 77)])

    before = store
    store, corrections_df = merge_late_observations(store, late_df)
    assert before.without(store).days(PRICE_CHANGES) == [at(4).date()]
    assert store.without(before).days(PRICE_CHANGES) == [at(3).date(), at(4).date()]
    assert rows(corrections_df.drop("ean")) == [
        ("hidden", seen(4), "delete", None, None, 10),
        ("moved", seen(3), "insert", 10, 11, None),
        ("moved", seen(4), "update", 11, 12, 10),
    ]
    assert_same_table(store.read(PRICE_CHANGES), build_change_log(store.read(PRICES)))
    assert (
        len(set(values(store.read(PRICES), "id"))) == store.read(PRICES).count() == 14
    )

    replayed_store, corrections_df = merge_late_observations(store, late_df)
    assert replayed_store is store and corrections_df.isEmpty()


def test_publish_supports_long_keys(spark):
    database = get_trial_database(spark)
    products_df = make_df(spark, PRODUCTS, [product("9" * 3000)])
    database.publish(PRODUCTS, products_df, schemas.ITEM_KEY)
    assert_same_table(database.read(PRODUCTS, "sku"), products_df)
