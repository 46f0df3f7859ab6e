"""Tests for streaming jobs under restarts, duplicate deliveries and late-arriving data."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse import schemas
from shelfpulse.schemas import LOOKUP_RESPONSES, PRICE_CHANGES, PRICES, RUNS, Table
from shelfpulse.session import CLUSTER_DEFAULTS
from shelfpulse.sources.files import HadoopFolder
from shelfpulse.sources.snapshots import write_snapshots
from shelfpulse.sources.store import Store, append
from shelfpulse.streaming import lookups, observations, runner
from shelfpulse.streaming.runner import read_parquet_stream
from shelfpulse.streaming.snapshots import start_ingest
from tests import builders as make
from tests.builders import (
    make_lookup_response,
    at,
    make_observation,
    make_raw_item,
    make_raw_product,
    seen,
    make_price_series,
    with_ids,
)
from tests.support import rows, settings, values


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes input records, runs a job from its checkpoint to completion and reopens the store."""

    def run_job(job, records: list[dict], table: Table = PRICES) -> Store:
        if records:
            make.append_parquet_file(
                tmp_path / "landed",
                table,
                with_ids(records) if table is PRICES else records,
            )
        job(
            read_parquet_stream(spark, str(tmp_path / "landed"), table), store.root
        ).awaitTermination()
        return Store.open(spark, store.root)

    return run_job


@pytest.fixture
def crash(deliver, monkeypatch):
    """Like `deliver`, but fail the job after the store commits and before Spark checkpoints the batch as complete."""
    original_commit = Store.commit

    def commit_then_fail(store: Store):
        original_commit(store)
        raise OSError("made-up outage")

    def run_failing_job(*args) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up outage"
        ):
            patch.setattr(Store, "commit", commit_then_fail)
            deliver(*args)

    return run_failing_job


def test_price_changes_are_logged_once_and_price_state_never_expires(deliver, crash):
    job = observations.start_price_changes
    first_batch = [
        *make_price_series("absent", [10]),
        *make_price_series("unpriced", [10, None]),
        *make_price_series("redelivered", [1, 2]),
    ]
    crash(job, first_batch)
    later_records = [
        make_observation("absent", 400, 99),
        make_observation("absent", 400, 12),
        make_observation("unpriced", 2, 12),
    ]
    store = deliver(
        job, [*first_batch, *later_records, make_observation("redelivered", 2, 2)]
    )
    logged_changes = rows(store.read(PRICE_CHANGES), "sku", "old_price", "new_price")
    assert logged_changes == [("absent", 10, 12), ("redelivered", 1, 2)]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (observations.start_price_changes, observations.LAST_KNOWN_PRICES),
        (observations.start_current_offers, observations.CURRENT_OFFERS),
    ],
    ids=["changes", "offers"],
)
def test_state_writes_are_incremental_across_restarts(deliver, crash, job, state):
    initial_store = deliver(job, [make_observation(str(i), 0, 1) for i in range(3000)])
    crash(job, [make_observation("7", 1, 2), make_observation("new", 1, 5)])
    final_store = deliver(job, [make_observation("7", 2, 3)])
    assert rows(
        final_store.without(initial_store).read_evenly(state), "sku", "price"
    ) == [("7", 2), ("7", 3), ("new", 5)]
    assert initial_store.parts[state.name] == final_store.parts[state.name][:1]
    assert final_store.read(state).count() == 3001 and values(
        final_store.read(state).where("sku = '7'"), "price"
    ) == [3]


def test_late_row_does_not_overwrite_newer_offer(deliver):
    job = observations.start_current_offers
    deliver(
        job,
        [
            make_observation("1", 4, 8, id=1),
            make_observation("1", 5, None, id=2, available=None),
        ],
    )
    store = deliver(
        job, [make_observation("1", 0, 3, id=3), make_observation("1", 4, 8, id=1)]
    )
    offers_df = store.read(observations.CURRENT_OFFERS)
    assert rows(offers_df, "id", "price", "in_stock", "first_observed_at") == [
        (2, None, False, seen(0))
    ]


def test_late_rows_update_only_the_affected_daily_bar(deliver, crash):
    job = observations.start_price_bars
    store_before = deliver(
        job,
        [
            make_observation("1", 0.5, 5),
            make_observation("1", 0.5, 6),
            make_observation("1", 300, 9),
        ],
    )
    crash(
        job,
        [make_observation("1", 0.1, 7, id=9), make_observation("1", 0.9, None, id=10)],
    )
    store_after = deliver(job, [])
    assert rows(observations.read_price_bars(store_after).drop("sku", "ean")) == [
        (at(0).date(), 7, 7, 5, 6, 3),
        (at(300).date(), 9, 9, 9, 9, 1),
    ]
    assert [
        part.day
        for part in store_after.without(store_before).parts[
            observations.PRICE_BARS.name
        ]
    ] == [f"{at(0):%F}"]


def test_sliding_windows_aggregate_out_of_order_batches(deliver, crash):
    job = observations.start_sliding_volatility
    crash(
        job,
        [
            *make_price_series("1", [11] * 5, start=5.5, step=0.1),
            make_observation("1", 300, 1),
        ],
    )
    store = deliver(job, make_price_series("1", [9] * 5, step=0.1))
    expected = [(seen(start), 1.054093, 10, 0.105409, 10) for start in (-1, 0)]
    assert (
        rows(observations.read_sliding_volatility(store).drop("sku", "ean")) == expected
    )


def test_lookups_are_deduplicated_across_batches(deliver, crash):
    job = lookups.start_lookup_health
    ok_response = make_lookup_response("1", make_raw_product("1"))
    crash(
        job,
        [ok_response, ok_response, make_lookup_response("2", status=429)],
        LOOKUP_RESPONSES,
    )
    store = deliver(
        job,
        [ok_response, make_lookup_response("3", make_raw_product("3"))],
        LOOKUP_RESPONSES,
    )
    assert rows(store.read(lookups.LOOKUP_HEALTH), "outcome", "lookups") == [
        ("ok", 2),
        ("throttled", 1),
    ]


def test_very_late_lookup_is_counted_once_without_spark_state(spark, deliver, tmp_path):
    job = lookups.start_lookup_health
    ok_response = make_lookup_response("1", make_raw_product("1"))
    with settings(spark, CLUSTER_DEFAULTS):
        deliver(
            job,
            [ok_response, make_lookup_response("1", status=429, days=900)],
            LOOKUP_RESPONSES,
        )
        deliver(
            job, [make_lookup_response("2", status=429, days=900)], LOOKUP_RESPONSES
        )
        store = deliver(
            job,
            [ok_response, make_lookup_response("2", make_raw_product("2"))],
            LOOKUP_RESPONSES,
        )
    assert rows(store.read(lookups.LOOKUP_HEALTH)) == [
        (seen(0), "ok", 2),
        (seen(900), "throttled", 2),
    ]
    assert not list(tmp_path.glob("store/streams/*/state"))


def test_counted_lookups_are_compacted_across_batches(spark, store, tmp_path):
    for batch in range(7):
        make.append_parquet_file(
            tmp_path / "landed",
            LOOKUP_RESPONSES,
            [make_lookup_response(str(i), status=429) for i in (0, batch)],
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "landed"), LOOKUP_RESPONSES, files_per_batch=1
    )
    lookups.start_lookup_health(stream_df, store.root).awaitTermination()
    store = Store.open(spark, store.root)
    assert rows(store.read(lookups.LOOKUP_HEALTH), "outcome", "lookups") == [
        ("throttled", 7)
    ]
    assert len(store.parts[lookups.COUNTED_LOOKUPS.name]) <= 3


def test_lookups_in_date_partitions_are_not_recounted(spark, store, deliver):
    partitioned_table = Table(
        lookups.COUNTED_LOOKUPS.name, lookups.COUNTED_LOOKUPS.ddl, dated_by="run_ts"
    )
    existing_records = [
        {"run_ts": at(day), "product_id": "1", "outcome": "throttled"} for day in (0, 1)
    ]
    store.stage(
        append(
            partitioned_table, make.make_df(spark, partitioned_table, existing_records)
        )
    ).commit()
    store = deliver(
        lookups.start_lookup_health,
        [make_lookup_response("1", status=429), make_lookup_response("2", status=429)],
        LOOKUP_RESPONSES,
    )
    assert values(store.read(lookups.LOOKUP_HEALTH), "lookups") == [1]
    assert values(store.read(lookups.COUNTED_LOOKUPS), "product_id") == ["1", "1", "2"]


def test_new_checkpoint_on_existing_store_fails_instead_of_skipping_batches(
    deliver, monkeypatch
):
    deliver(observations.start_current_offers, make_price_series("1", [5]))
    monkeypatch.setattr(
        runner, "checkpoint_path", lambda root, name: f"{root}/streams/fresh-{name}"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(observations.start_current_offers, make_price_series("2", [6]))


def test_small_batches_have_bounded_write_amplification(spark, store, tmp_path):
    for batch in range(20):
        response = make_lookup_response(
            str(batch),
            make_raw_product(
                str(batch), *(make_raw_item(f"{batch}-{i}") for i in range(5))
            ),
        )
        make.append_parquet_file(tmp_path / "landed", LOOKUP_RESPONSES, [response])
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "landed"), LOOKUP_RESPONSES, files_per_batch=1
    )
    lookups.start_lookup_load(stream_df, store.root).awaitTermination()
    assert lookups.read_collected_offers(Store.open(spark, store.root)).count() == 100
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "store").rglob("*.parquet")
        )
        <= 3 * 100
    )


def test_running_job_processes_new_files(spark, store, tmp_path):
    make.append_parquet_file(
        tmp_path / "landed", PRICES, with_ids(make_price_series("1", [5]))
    )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "landed"), PRICES, files_per_batch=1
    )
    query = observations.start_price_changes(stream_df, store.root, every="1 second")
    try:
        query.processAllAvailable()
        make.append_parquet_file(
            tmp_path / "landed", PRICES, with_ids(make_price_series("1", [6], start=1))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        Store.open(spark, store.root).read(PRICE_CHANGES), "change_percent"
    ) == [20]


def test_duplicate_item_precedence_is_independent_of_arrival_order(
    spark, store, deliver
):
    def make_response(product_id: str, *items: dict) -> dict:
        return make_lookup_response(
            product_id, make_raw_product(product_id, *items), days=1
        )

    store.stage(
        append(PRICES, make.history(spark, make_price_series("a", [5, 6])))
    ).commit()
    invalid_responses = [
        make_response("2", make_raw_item(sellers=[])),
        make_response("3", make_raw_item(None)),
    ]
    first_batch = [
        make_response("9", make_raw_item("a", 9)),
        make_response("1", make_raw_item("b", 1)),
    ]
    deliver(
        lookups.start_lookup_load, [*first_batch, *invalid_responses], LOOKUP_RESPONSES
    )
    second_batch = [make_response("10", make_raw_item("a", 10), make_raw_item("b", 10))]
    store = deliver(
        lookups.start_lookup_load, [*second_batch, *invalid_responses], LOOKUP_RESPONSES
    )

    offers = rows(
        lookups.read_collected_offers(store), "sku", "price", "old_price", "changed"
    )
    assert offers == [("a", 9, 5, True), ("b", 10, None, False)]
    assert values(store.read(schemas.REJECTED_LOOKUPS), "reason") == ["sellers"]
    assert values(store.read(schemas.REJECTED_ITEMS), "reason") == ["no_sku"]


def test_snapshot_is_ingested_once_and_only_when_complete(
    spark, store, tmp_path, monkeypatch
):
    snapshot_root = str(tmp_path / "snapshots")

    def publish_snapshot(day: int) -> None:
        documents_df = make.make_df(
            spark,
            schemas.CATALOG_SNAPSHOTS,
            [make.make_document(day, "1", make.make_item("1"))],
        )
        write_snapshots(documents_df, [at(day)], snapshot_root)

    def ingest_and_list_runs() -> list:
        start_ingest(spark, snapshot_root, store.root).awaitTermination()
        return values(Store.open(spark, store.root).read(RUNS), "run_ts")

    assert ingest_and_list_runs() == []
    publish_snapshot(0)
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFolder, "publish_json", lambda *_: None)
        publish_snapshot(1)
    assert ingest_and_list_runs() == [seen(0)]
    publish_snapshot(1)
    publish_snapshot(0)
    assert ingest_and_list_runs() == [seen(0), seen(1)]
    assert values(Store.open(spark, store.root).read(PRICES), "run_id") == [1, 2]
