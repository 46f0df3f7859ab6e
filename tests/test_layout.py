"""Tests that loads, refreshes, searches and streams keep working after a store is partitioned by day or rebucketed."""

import pytest
from pyspark.sql.functions import col

from shelfpulse import cli
from shelfpulse.operators.volatility import volatility_metrics
from shelfpulse.plans import refresh
from shelfpulse.plans.compaction import RowMismatchError
from shelfpulse.plans.dimensions import plan_category_writes
from shelfpulse.plans.index import build_search_index
from shelfpulse.plans.layout import (
    BUCKETED_TABLES,
    choose_bucket_count,
    rebucket_store,
    import_external_history,
)
from shelfpulse.plans.load import load_snapshots
from shelfpulse.plans.series import cluster_history, read_prices_by_sku
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    VOLATILITY_METRICS,
    item_state_table,
)
from shelfpulse.sources import store as stores
from shelfpulse.sources.store import Store, append
from shelfpulse.sources.tables import create_local_relation
from shelfpulse.tracker import Tracker
from tests.builders import (
    at,
    make_document,
    make_df,
    make_item,
    append_parquet_file,
    product,
    seen,
    make_price_series,
    with_ids,
)
from tests.support import (
    assert_same_table,
    rows,
    collect_scan_metrics,
    settings,
    values,
)


def snapshot(spark, day: float, *skus: str):
    documents = [
        make_document(
            day, sku, make_item(sku, day), product_name=f"x{sku}", categories=["/A/"]
        )
        for sku in skus
    ]
    return make_df(spark, CATALOG_SNAPSHOTS, documents)


def test_importing_external_history_enables_partition_pruning(spark, store, tmp_path):
    append_parquet_file(
        tmp_path / "prices.parquet",
        PRICES,
        with_ids(make_price_series("old", [4, 6] * 6, step=0.25)),
    )
    external_files = sorted((tmp_path / "prices.parquet").iterdir())
    store = load_snapshots(
        cluster_history(store.adopt(str(tmp_path), PRICES)), snapshot(spark, 3, "old")
    ).store
    before = refresh.refresh_volatility(store, at(3)).store
    cli.main(["take-over-history", f"--store={store.root}"])
    after = Store.open(spark, store.root)

    assert after.days(PRICES) == [at(day).date() for day in range(4)]
    assert [
        version.read_days(PRICES, {at(1).date()}).count() for version in (before, after)
    ] == [12, 4]
    assert (
        rows(after.read(PRICES))
        == rows(before.read(PRICES))
        == rows(read_prices_by_sku(after))
    )
    assert set(before.dated(PRICES).parts[PRICES.name]) < set(after.parts[PRICES.name])
    assert sorted((tmp_path / "prices.parquet").iterdir()) == external_files
    assert (
        not collect_scan_metrics(read_prices_by_sku(after), PRICES.name)
        and import_external_history(after) is after
    )
    refreshed = refresh.refresh_volatility(after, at(4)).store
    assert_same_table(
        refreshed.read(VOLATILITY_METRICS),
        volatility_metrics(after.read(PRICES), at(4)),
    )


def test_import_rejects_observation_without_timestamp(store, tmp_path):
    append_parquet_file(
        tmp_path / "prices.parquet", PRICES, [{"id": 1, "sku": "a", "ean": "e"}]
    )
    with pytest.raises(ValueError, match="no observed_at"):
        import_external_history(store.adopt(str(tmp_path), PRICES))


def test_load_and_search_work_after_rebucketing(spark, store):
    store = build_search_index(
        load_snapshots(store, snapshot(spark, 0, "a", "b")).store
    )
    before = cluster_history(load_snapshots(store, snapshot(spark, 1, "b", "c")).store)
    cli.main(["rebucket", f"--store={store.root}", "--buckets=3"])
    after = Store.open(spark, store.root)
    for table in BUCKETED_TABLES:
        assert [part.buckets for part in after.parts[table.name]] == [3]
        assert rows(after.read(table)) == rows(before.read(table))
    assert rebucket_store(after, 3) is after

    snapshot_df = snapshot(spark, 2, "c", "d")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (links_scan,) = collect_scan_metrics(
            plan_category_writes(after, snapshot_df)[1].rows, PRODUCT_CATEGORIES.name
        )
    loaded = load_snapshots(after, snapshot_df).store
    assert loaded.buckets == 3 and not links_scan.shuffled
    assert rows(loaded.read(PRODUCTS), "sku", "last_seen") == list(
        zip("abcd", map(seen, (0, 1, 2, 2)))
    )
    assert [values(Tracker(loaded).search(f"x{sku}"), "sku") for sku in "bd"] == [
        ["b"],
        ["d"],
    ]


def test_streaming_state_is_rebucketed_on_next_batch(spark, store):
    state_table = item_state_table("state", "version int")

    def make_batch(version: int, skus: str):
        return create_local_relation(
            spark, [(sku, "e", version) for sku in skus], state_table.ddl
        )

    store = rebucket_store(
        store.stage(append(state_table, make_batch(1, "abc"))).stage(
            append(state_table, make_batch(2, "b"))
        ),
        5,
    )
    assert rows(
        store.read_keys(state_table, make_batch(0, "abz")), "sku", "version"
    ) == [("a", 1), ("b", 2)]
    store = store.stage(store.merging(state_table, make_batch(3, "")))
    store = store.stage(store.merging(state_table, make_batch(3, "cd")))
    assert [part.buckets for part in store.parts[state_table.name]] == [5]
    assert rows(store.read(state_table), "sku", "version") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 3),
    ]


def test_bucket_count_doubles_until_largest_table_fits(spark, store):
    assert (
        choose_bucket_count(store) == store.buckets
        and rebucket_store(store, store.buckets) is store
    )
    store = store.with_buckets(3).stage(
        append(PRODUCTS, make_df(spark, PRODUCTS, map(product, "abcdefgh")))
    )
    table_size = store.size(PRODUCTS)
    assert [
        choose_bucket_count(store, int(table_size / ratio))
        for ratio in (0.1, 2.9, 3.1, 5.9, 13)
    ] == [3, 3, 6, 6, 24]
    with pytest.raises(ValueError):
        rebucket_store(store, 0)


def test_rebucket_does_not_commit_on_row_mismatch(spark, store, monkeypatch):
    store = store.stage(
        append(PRODUCTS, make_df(spark, PRODUCTS, map(product, "ab")))
    ).commit()

    def write_with_swapped_columns(
        table, df, *args, original_write=stores.write_buckets
    ):
        original_write(
            table, df.withColumns({"name": col("brand"), "brand": col("name")}), *args
        )

    monkeypatch.setattr(stores, "write_buckets", write_with_swapped_columns)
    with pytest.raises(RowMismatchError):
        rebucket_store(store, 2)
    assert Store.open(spark, store.root) == store
