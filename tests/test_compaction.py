"""Test store compaction and history clustering with late-arriving rows, failures and replays."""

from pathlib import Path

import pytest

from shelfpulse import cli
from shelfpulse.operators.volatility import volatility_metrics
from shelfpulse.plans import refresh
from shelfpulse.plans.compaction import compact_store
from shelfpulse.plans.history import append_observations
from shelfpulse.plans.index import build_search_index
from shelfpulse.plans.load import load_snapshots
from shelfpulse.plans.series import cluster_history, read_prices_by_sku
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    PRICE_CHANGES,
    PRICE_SERIES,
    PRICES,
    PRODUCTS,
    VOLATILITY_METRICS,
)
from shelfpulse.sources.store import Store, replace_days
from shelfpulse.tracker import Tracker
from tests.builders import (
    at,
    make_document,
    make_df,
    history,
    make_item,
    append_parquet_file,
    make_observation,
    product,
    make_price_series,
    with_ids,
)
from tests.support import assert_same_table, rows, collect_scan_metrics, values


def day(offset: int):
    return at(offset).date()


def count_files_per_day(store: Store, table=PRICES) -> list[int]:
    return [
        day_stats.files for day_stats in store.day_files(table, lambda _: True).values()
    ]


def make_skewed_history(spark, items: int, runs: int, runs_per_day: int):
    """Build a price history with one row per item per run, where one hot SKU has a third of the rows."""
    return spark.range(items * runs).selectExpr(
        "id",
        f"if(id % {items} % 3 = 0, 'hot', string(id % {items})) AS sku",
        "'e' AS ean",
        "CAST(nullif(pmod(hash(id), 900), 0) AS decimal(18,4)) AS price",
        "CAST(NULL AS decimal(18,4)) AS list_price",
        "true AS available",
        f"timestamp_seconds({at(0).timestamp():.0f} + id div {items} * {86_400 // runs_per_day}) AS observed_at",
        f"id div {items} AS run_id",
    )


def test_compacts_many_appends_into_one_file_per_closed_day(spark, store):
    prices_df = make_skewed_history(spark, items=3, runs=1000, runs_per_day=320)
    before = append_observations(store, prices_df, run_by_run=True)
    compaction = compact_store(before, day(3))
    after = compaction.store
    assert compaction.days == [
        ("prices", day(offset), 960, 320, 960, 1) for offset in range(3)
    ]
    assert count_files_per_day(after) == [1, 1, 1, 40]
    assert_same_table(after.read(PRICES), prices_df)
    assert sorted(after.unused_folders()) == sorted(
        part.path for part in before.parts[PRICES.name][:960]
    )
    assert compact_store(after, day(3)).store is after
    assert append_observations(after, prices_df) is after


def test_large_day_is_split_into_evenly_sized_files_within_limit(spark, store):
    store = append_observations(
        store,
        make_skewed_history(spark, items=600, runs=40, runs_per_day=40),
        run_by_run=True,
    )
    compacted = compact_store(store, day(1), file_bytes=50_000).store
    sizes = [
        Path(path.removeprefix("file:")).stat().st_size
        for path in compacted.read(PRICES).inputFiles()
    ]
    assert 1 < len(sizes) <= -(-sum(sizes) // 50_000) and max(sizes) < 1.3 * min(sizes)
    assert compact_store(compacted, day(1), file_bytes=50_000).store is compacted


def test_late_rows_recompact_only_their_day_and_failed_commit_leaves_store_unchanged(
    spark, store, monkeypatch
):
    store = append_observations(
        store,
        history(spark, make_price_series("1", range(6), step=0.5)),
        run_by_run=True,
    )
    compacted = compact_store(store, day(2)).store
    with_late_rows = append_observations(
        compacted, history(spark, [make_observation("1", 0.7, 9, id=50)])
    )
    snapshot_df = with_late_rows.read(PRICES)

    def fail_commit(_: Store):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "commit", fail_commit)
        compact_store(with_late_rows, day(2))
    assert Store.open(spark, store.root) == with_late_rows

    cli.main(["compact", f"--store={store.root}", f"--first-open-day={day(2)}"])
    recompacted = Store.open(spark, store.root)
    assert [
        part.day for part in recompacted.without(with_late_rows).parts[PRICES.name]
    ] == [str(day(0))]
    assert (
        values(recompacted.read(PRICES), "price")
        == values(snapshot_df, "price")
        == [0, 1, 2, 3, 4, 5, 9]
    )
    unused_paths = tuple(recompacted.unused_folders())
    assert all(
        part.path.startswith(unused_paths)
        for part in with_late_rows.without(recompacted).parts[PRICES.name]
    )
    assert not any(
        part.path.startswith(unused_paths) for part in recompacted.parts[PRICES.name]
    )


def test_load_refresh_and_search_work_after_compaction(
    spark, store, tmp_path, monkeypatch
):
    def load_run(store: Store, run: int) -> Store:
        documents = [
            make_document(run / 2, sku, make_item(sku, run), product_name=f"x{sku}")
            for sku in ("old", f"new{run}")
        ]
        return load_snapshots(store, make_df(spark, CATALOG_SNAPSHOTS, documents)).store

    append_parquet_file(
        tmp_path / "prices.parquet",
        PRICES,
        with_ids(make_price_series("old", [4, 6] * 5, step=0.01)),
    )
    append_parquet_file(
        tmp_path / "products.parquet", PRODUCTS, [product("old", "xold")]
    )
    store = load_run(
        load_run(build_search_index(store.adopt(str(tmp_path), PRICES, PRODUCTS)), 2), 3
    )
    before = refresh.refresh_volatility(store, at(1.5)).store
    compaction = compact_store(before, day(2))
    assert compaction.days == [
        ("prices", day(1), 4, 2, 4, 1),
        ("price_changes", day(1), 2, 2, 2, 1),
    ]
    for table in (PRICES, PRICE_CHANGES, PRODUCTS):
        assert_same_table(compaction.store.read(table), before.read(table))
    assert [part.buckets for part in compaction.store.parts[PRODUCTS.name]] == [
        store.buckets
    ]

    original_read, tables_read = Store.read, []
    monkeypatch.setattr(
        Store,
        "read",
        lambda self, table, *days: tables_read.append(table)
        or original_read(self, table, *days),
    )
    store = refresh.refresh_volatility(load_run(compaction.store, 4), at(2)).store
    assert refresh.WINDOW_MOMENTS in tables_read
    assert_same_table(
        store.read(VOLATILITY_METRICS), volatility_metrics(store.read(PRICES), at(2))
    )
    assert [
        values(Tracker(store).search(f"x{sku}"), "sku") for sku in ("new2", "new4")
    ] == [["new2"], ["new4"]]


def test_clustering_prunes_sku_history_scan_to_one_file(spark, store):
    unclustered = append_observations(
        store, make_skewed_history(spark, items=10_000, runs=60, runs_per_day=2)
    )
    clustered = cluster_history(unclustered)
    unclustered_df, clustered_df = (
        Tracker(version).history("5") for version in (unclustered, clustered)
    )
    (day_scan,), (sku_scan,) = collect_scan_metrics(
        unclustered_df, PRICES.name
    ), collect_scan_metrics(clustered_df, PRICE_SERIES.name)
    assert (day_scan.files, sku_scan.files) == (
        30,
        1,
    ) and sku_scan.rows < day_scan.rows / 10
    assert not collect_scan_metrics(clustered_df, PRICES.name)
    assert (
        clustered_df.collect() == unclustered_df.collect()
        and cluster_history(clustered) is clustered
    )


def test_clustered_history_is_never_stale(spark, store):
    store = cluster_history(
        append_observations(store, history(spark, make_price_series("1", range(4))))
    )
    for offset in range(3):
        store = append_observations(
            store,
            history(spark, [make_observation("1", offset + 0.5, 9, id=50 + offset)]),
        )
        assert rows(read_prices_by_sku(store)) == rows(store.read(PRICES))
        store = compact_store(store, day(3)).store
    assert rows(read_prices_by_sku(store)) == rows(
        store.read(PRICES)
    ) and not collect_scan_metrics(read_prices_by_sku(store), PRICES.name)
    assert len(store.parts[PRICE_SERIES.name]) < 4

    rewritten = store.stage(
        replace_days(PRICES, history(spark, [make_observation("2", 0, 7)]), [day(0)])
    ).commit()
    for version in (rewritten, cluster_history(rewritten)):
        assert rows(read_prices_by_sku(version)) == rows(rewritten.read(PRICES))
