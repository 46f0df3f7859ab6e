"""Tests for the store, the snapshot directory and the shared working directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfpulse import session
from shelfpulse.functions.clock import get_collection_times
from shelfpulse.plans import history as stored_history
from shelfpulse.schemas import CATALOG_SNAPSHOTS, LATEST_PRICES, PRICES, PRODUCTS, RUNS
from shelfpulse.sources import snapshots
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.store import (
    ConcurrentCommitError,
    SchemaMismatchError,
    Store,
    append,
    validate_schema,
    replace,
    replace_days,
)
from shelfpulse.sources.tables import read_table
from tests.builders import (
    at,
    make_document,
    make_df,
    history,
    make_item,
    to_decimal,
    make_observation,
    product,
    make_price_series,
)
from tests.support import assert_same_table, rows, values


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_staged_tables_become_visible_atomically_on_commit(spark, store):
    writes = append(PRODUCTS, make_df(spark, PRODUCTS, [product("1")])), append(
        PRICES, history(spark, make_price_series("1", [5]))
    )
    staged = store.stage(*writes)
    assert [
        Store.open(spark, store.root).read(table).count()
        for table in (PRODUCTS, PRICES)
    ] == [0, 0]
    staged.commit()
    assert [
        Store.open(spark, store.root).read(table).count()
        for table in (PRODUCTS, PRICES)
    ] == [1, 1]


def test_earlier_versions_stay_readable(spark, store):
    for sku in "ab":
        store = store.stage(
            replace(PRODUCTS, make_df(spark, PRODUCTS, [product(sku)]))
        ).commit()
    first_version = Store.open(spark, store.root, version=1)
    assert (
        values(first_version.read(PRODUCTS), "sku"),
        values(store.read(PRODUCTS), "sku"),
    ) == (["a"], ["b"])
    assert store.unused_folders() == [
        part.path for part in first_version.parts[PRODUCTS.name]
    ]


def test_open_finds_latest_version_after_each_commit(spark, store):
    for version in range(1, 11):
        store = store.commit()
        assert Store.open(spark, store.root).version == version


def test_commit_from_stale_version_is_rejected(store):
    store.commit()
    with pytest.raises(ConcurrentCommitError):
        store.commit()


def test_adopting_missing_table_fails_fast(store, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.adopt(str(tmp_path), RUNS)


def test_append_rejects_schema_mismatch(spark, store):
    prices = history(spark, make_price_series("1", [5]))
    wrong_type_df = prices.withColumn("price", prices.price.cast("double"))
    for invalid_df in (
        prices.drop("run_id"),
        prices.withColumn("note", prices.sku),
        wrong_type_df,
    ):
        with pytest.raises(SchemaMismatchError):
            stored_history.append_observations(store, invalid_df)


def test_append_is_idempotent_and_does_not_rewrite_existing_files(
    spark, store, tmp_path
):
    prices = history(spark, make_price_series("1", [5, 6, 7, 8], step=0.75))
    store = stored_history.append_observations(store, prices.where("id <= 3"))
    mtimes_before = get_data_file_mtimes(tmp_path)
    store = stored_history.append_observations(store, prices.where("id >= 3"))
    mtimes_after = get_data_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert stored_history.append_observations(store, prices) is store
    assert get_data_file_mtimes(tmp_path) == mtimes_after
    assert_same_table(store.read(PRICES), prices)


def test_latest_prices_track_appends_and_are_not_overwritten_by_late_rows(spark, store):
    store = stored_history.stage_latest_prices(
        stored_history.append_observations(
            store, history(spark, make_price_series("1", [5, 6]))
        )
    )
    late_prices = history(
        spark,
        [make_observation("1", 0.5, 9, id=70), make_observation("2", 0.5, 3, id=60)],
    )
    store = stored_history.append_observations(store, late_prices)
    assert rows(store.read(LATEST_PRICES), "sku", "price") == [("1", 6), ("2", 3)]
    assert stored_history.get_max_price_id(store) == 70


def test_day_partitions_are_overwritten_and_read_individually(spark, store):
    store = store.stage(
        append(PRICES, history(spark, make_price_series("old", [1, 2, 3])))
    )
    store = store.stage(
        replace_days(
            PRICES, history(spark, [make_observation("new", 1.9, 9)]), [at(1).date()]
        )
    )
    assert values(store.read(PRICES), "price") == [1, 3, 9]
    assert values(store.read(PRICES, lambda day: day >= at(1).date()), "price") == [
        3,
        9,
    ]


@pytest.mark.parametrize("layout", snapshots.LAYOUTS)
def test_snapshot_json_round_trip_preserves_all_fields(
    spark, data_dir, tmp_path, layout, monkeypatch
):
    monkeypatch.setattr(snapshots, "DOCUMENTS_PER_ARRAY", 100)
    item = make_item("007", 0.0001, images=[None, ""])
    edge_cases = [
        make_document(
            0, None, None, item, description='"ação"\n\u2028🛒', categories=[]
        )
    ]
    documents = read_table(spark, data_dir, CATALOG_SNAPSHOTS).unionByName(
        make_df(spark, CATALOG_SNAPSHOTS, edge_cases)
    )
    snapshots.write_snapshots(
        documents, get_collection_times(documents), str(tmp_path), layout
    )
    loaded_df = snapshots.read_snapshots(
        spark, snapshots.list_snapshots(spark, str(tmp_path))
    )
    assert_same_table(
        loaded_df.drop("page"), documents.distinct() if layout == "array" else documents
    )

    texts = [
        path.read_text(encoding="utf-8") for path in get_data_file_mtimes(tmp_path)
    ]
    assert any("ação" in text and "🛒" in text for text in texts)
    parsed = [
        (
            json.loads(text)
            if layout == "array"
            else map(json.loads, text.strip().split("\n"))
        )
        for text in texts
    ]
    assert {tuple(record) for part in parsed for record in part} == {
        tuple(CATALOG_SNAPSHOTS.columns)
    }


def test_rewriting_snapshot_replaces_previous_revision(spark, tmp_path):
    for product_id in "12":
        documents = make_df(spark, CATALOG_SNAPSHOTS, [make_document(0, product_id)])
        snapshots.write_snapshots(documents, [at(0), at(1)], str(tmp_path))
    snapshot_list = snapshots.list_snapshots(spark, str(tmp_path))
    assert [(snapshot.run_ts, snapshot.revision) for snapshot in snapshot_list] == [
        (at(0), 2),
        (at(1), 2),
    ]
    assert values(snapshots.read_snapshots(spark, snapshot_list), "product_id") == ["2"]


def test_reads_catalog_file_from_external_collector(spark, tmp_path):
    item = {
        "sku": "1",
        "ean": "07",
        "referenceId": [{"Key": "RefId"}],
        "price": 8.489999999999998,
        "images": [],
    }
    documents = [
        {
            "product_id": "1",
            "brand_id": 7,
            "properties": [{"name": "Peso líquido"}],
            "items": [item],
        }
    ] * 300
    path = tmp_path / "catalog.json"
    path.write_text(
        json.dumps(documents, indent=2, ensure_ascii=False), encoding="utf-8"
    )
    loaded_df = snapshots.read_catalog_file(spark, str(path), at(0))
    assert loaded_df.count() == 300
    (row,) = validate_schema(CATALOG_SNAPSHOTS, loaded_df).distinct().collect()
    assert (row.brand_id, json.loads(row.properties)) == (
        "7",
        documents[0]["properties"],
    )
    assert (row["items"][0].price, json.loads(row["items"][0].reference_id)) == (
        to_decimal("8.49"),
        [{"Key": "RefId"}],
    )


def test_scratch_work_cleans_up_only_paths_created_in_its_scope(spark):
    def write_work_folder() -> HadoopFolder:
        path = session.new_work_path(spark, "any")
        spark.range(1).write.parquet(path)
        return HadoopFolder(spark, path)

    preexisting = write_work_folder()
    with session.scratch_work(spark):
        outer = write_work_folder()
        with session.scratch_work(spark):
            inner = write_work_folder()
        assert outer.exists() and not inner.exists()
    assert preexisting.exists() and not outer.exists()


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_path_uses_configured_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        {session.CHECKPOINT_DIR_KEY: "hdfs:///shared/"}
    )
    assert session.new_work_path(cluster_session, "any").startswith(
        "hdfs:///shared/shelfpulse/any-"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.shared_folder(make_fake_cluster_session({}))
