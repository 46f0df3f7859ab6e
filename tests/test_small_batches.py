"""Tests that a small batch's reads scale with the batch size rather than with the accumulated streaming state."""

import pytest

from shelfpulse.schemas import item_state_table
from shelfpulse.sources import store as stores
from shelfpulse.sources.store import Store, append
from shelfpulse.sources.tables import create_local_relation
from tests.support import rows, collect_scan_metrics, settings

STATE_TABLE = item_state_table("state", "version int")
NUM_ITEMS = 400_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Store:
    """Return a store with NUM_ITEMS items, where every 1,000th item has a second version."""
    store = Store.open(spark, str(tmp_path_factory.mktemp("large")))
    for version, step in ((1, 1), (2, 1000)):
        items = spark.range(0, NUM_ITEMS, step).selectExpr(
            "string(id) AS sku", "'e' AS ean", f"{version} AS version"
        )
        store = store.stage(append(STATE_TABLE, items))
    return store


def keys(spark, *key_rows: tuple):
    return create_local_relation(spark, key_rows, "sku string, ean string")


def test_small_key_lookup_prunes_buckets_and_pages(spark, large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        (single_key_scan,) = collect_scan_metrics(
            large.read_keys(STATE_TABLE, keys(spark, ("123000", "e"))), STATE_TABLE.name
        )
        sparse_keys = keys(
            spark, *((str(sku), "e") for sku in range(1, NUM_ITEMS, 33_333))
        )
        (multi_key_scan,) = collect_scan_metrics(
            large.read_keys(STATE_TABLE, sparse_keys), STATE_TABLE.name
        )
    assert (
        single_key_scan.files == 2
        and single_key_scan.rows < NUM_ITEMS / 200
        and not single_key_scan.shuffled
    )
    assert multi_key_scan.rows < NUM_ITEMS / 3 and not multi_key_scan.shuffled


@pytest.mark.parametrize("most_pushed", [0, 3, 512])
def test_key_pushdown_does_not_change_results(spark, large, monkeypatch, most_pushed):
    monkeypatch.setattr(stores, "MOST_PUSHED_KEYS", most_pushed)
    lookup_keys = [
        ("7", "e"),
        ("7", "e"),
        ("5000", "e"),
        ("8", "other"),
        ("d'água", "e"),
        (None, "e"),
        ("9", None),
    ]
    assert rows(large.read_keys(STATE_TABLE, keys(spark, *lookup_keys))) == [
        ("5000", "e", 2),
        ("7", "e", 1),
    ]
    assert large.read_keys(STATE_TABLE, keys(spark)).isEmpty()


def test_all_keys_are_found_at_pushdown_limit(spark, large):
    skus = range(0, 500 * stores.MOST_PUSHED_KEYS, 500)
    result = large.read_keys(
        STATE_TABLE, keys(spark, *((str(sku), "e") for sku in skus))
    )
    assert rows(result) == sorted(
        (str(sku), "e", 1 if sku % 1000 else 2) for sku in skus
    )
