"""Loading snapshots, and the jobs around it, including stops and replays."""

import random

import pytest
from pyspark.sql.functions import col

from shelfpulse import schemas
from shelfpulse.operators.catalog import (
    explode_items,
    deduplicate_items,
    upsert_products,
)
from shelfpulse.operators.categories import get_item_paths
from shelfpulse.operators.changes import build_change_log
from shelfpulse.operators.volatility import volatility_metrics
from shelfpulse.plans import collect, scheduled
from shelfpulse.plans.dimensions import plan_category_writes
from shelfpulse.plans.history import append_observations
from shelfpulse.plans.late import load_late_snapshots
from shelfpulse.plans.load import find_backlog, load_snapshots, stage_load
from shelfpulse.plans.refresh import refresh_volatility
from shelfpulse.schemas import (
    CATALOG_SNAPSHOTS,
    PRICE_CHANGES,
    PRICES,
    PRODUCTS,
    RUNS,
    VOLATILITY_METRICS,
)
from shelfpulse.sources.snapshots import list_snapshots
from shelfpulse.sources.store import Store, append, replace
from tests import builders as make
from tests.builders import (
    MISSING,
    SITEMAP_NAMESPACE,
    SITE_URL,
    at,
    make_document,
    make_df,
    history,
    make_item,
    seen,
    make_price_series,
)
from tests.support import assert_same_table, rows, values

PRICES_BY_RUN = {
    "moves": [10, 10, 12.5, 10],
    "unpriced between": [10, None, 12, 12],
    "absent between": [10, MISSING, 12, MISSING],
    "through zero": [10, 0, 5, 5],
    "newcomer": [MISSING, MISSING, 7, 7],
}


@pytest.fixture
def four_snapshots(spark):
    documents = [
        make_document(
            day,
            sku,
            make_item(sku, price),
            brand=f"as of day {day}" if day else None,
            categories=[f"/Day/{day}/"],
        )
        for sku, prices in PRICES_BY_RUN.items()
        for day, price in enumerate(prices)
        if price is not MISSING
    ]
    return make_df(spark, CATALOG_SNAPSHOTS, documents)


def collect_store_contents(store: Store) -> list:
    """A store's tables without their generated ids."""
    tables = [
        store.read(table).drop("id")
        for table in (PRICES, schemas.LATEST_PRICES, PRODUCTS, PRICE_CHANGES)
    ]
    paths = get_item_paths(
        store.read(schemas.PRODUCT_CATEGORIES), store.read(schemas.CATEGORIES)
    )
    return [rows(table) for table in (store.read(RUNS), *tables, paths)]


def test_a_load_logs_changes_and_freezes_attributes(store, four_snapshots):
    load = load_snapshots(store, four_snapshots)
    store = load.store
    assert rows(store.read(PRICE_CHANGES), "sku", "run_id", "change_percent") == [
        ("absent between", 3, 20),
        ("moves", 3, 25),
        ("moves", 4, -20),
        ("through zero", 2, -100),
        ("through zero", 3, None),
    ]
    assert_same_table(store.read(PRICE_CHANGES), build_change_log(store.read(PRICES)))
    assert [(run.run_id, run.items, run.changes) for run in load.runs] == [
        (1, 4, 0),
        (2, 3, 1),
        (3, 5, 3),
        (4, 4, 1),
    ]
    products = {
        row[0]: row[1:]
        for row in rows(store.read(PRODUCTS), "sku", "brand", "first_seen", "last_seen")
    }
    assert products["absent between"] == (None, seen(0), seen(2))
    assert products["newcomer"] == ("as of day 2", seen(2), seen(3))


def test_a_stopped_and_replayed_load_equals_an_undisturbed_one(
    spark, store, four_snapshots, tmp_path
):
    undisturbed = load_snapshots(
        Store.open(spark, str(tmp_path / "other")), four_snapshots
    ).store

    store = load_snapshots(store, four_snapshots, [at(0), at(1)]).store
    stage_load(store, four_snapshots, find_backlog(store, [at(2)]))
    assert Store.open(spark, store.root) == store
    store = load_snapshots(store, four_snapshots).store
    replay = load_snapshots(store, four_snapshots)

    assert (replay.runs, replay.refused, Store.open(spark, store.root).version) == (
        [],
        [],
        store.version,
    )
    assert collect_store_contents(store) == collect_store_contents(undisturbed)
    ids = rows(store.read(PRICES), "id", "run_id")
    assert len(dict(ids)) == len(ids)
    assert [run_id > 2 for _, run_id in ids] == sorted(run_id > 2 for _, run_id in ids)


def test_each_upsert_changes_nothing_the_second_time(store, four_snapshots):
    def upsert(before: Store) -> Store:
        products = upsert_products(
            before.read(PRODUCTS), deduplicate_items(explode_items(four_snapshots))
        ).drop("is_new")
        return before.stage(
            replace(PRODUCTS, products), *plan_category_writes(before, four_snapshots)
        )

    once = upsert(store)
    twice = upsert(once)
    for table in (
        PRODUCTS,
        schemas.CATEGORIES,
        schemas.PRODUCT_CATEGORIES,
        schemas.REJECTED_LINKS,
    ):
        assert_same_table(twice.read(table), once.read(table))


def test_old_snapshots_are_refused_and_empty_ones_registered(
    spark, store, four_snapshots
):
    store = store.stage(
        append(RUNS, make_df(spark, RUNS, [{"id": 40, "run_ts": at(3)}]))
    )
    load = load_snapshots(store, four_snapshots, [at(2), at(3), at(9)])
    assert (load.refused, load.runs) == ([at(2)], [(41, at(9), 0, 0)])
    assert values(load.store.read(RUNS), "id") == [40, 41]
    assert load.store.read(PRICES).isEmpty()


def test_one_copy_is_kept_and_unkeyed_items_are_set_aside(spark, store):
    dangling = make_df(
        spark, schemas.PRODUCT_CATEGORIES, [{"sku": "a", "ean": "e", "category_id": 1}]
    )
    documents = [
        make_document(
            0,
            "9",
            make_item("a", 1),
            make_item("a", 2, images=[]),
            categories=["/Nine/", None],
        ),
        make_document(
            0, "10", make_item("a", 3), make_item("b", ean=""), categories=["/Ten/"]
        ),
        make_document(0, None, make_item("a", 4)),
        make_document(
            0,
            "11",
            make_item(""),
            make_item(None),
            None,
            make_item("c", ean=None),
            categories=["/Unlinked/"],
        ),
    ]
    no_categories = store.read(schemas.CATEGORIES)
    store = store.stage(
        append(schemas.PRODUCT_CATEGORIES, dangling),
        append(schemas.CATEGORIES, no_categories),
    )
    store = load_snapshots(
        store, make_df(spark, CATALOG_SNAPSHOTS, documents * 2)
    ).store

    assert rows(store.read(PRICES), "sku", "ean", "price") == [
        ("a", "e", 2),
        ("b", "", 10),
    ]
    assert values(store.read(schemas.REJECTED_ITEMS), "reason") == [
        "no_ean",
        "no_sku",
        "no_sku",
        "no_sku",
    ]
    assert values(store.read(schemas.CATEGORIES), "level1") == [
        "Nine",
        "Ten",
        "Unlinked",
    ]
    assert collect_store_contents(store)[-1] == [
        ("a", "e", "/Nine/"),
        ("a", "e", "/Ten/"),
        ("b", "", "/Ten/"),
    ]
    assert values(store.read(schemas.REJECTED_LINKS), "reason") == ["unknown_category"]


def test_a_later_load_does_not_read_the_history(store, four_snapshots, monkeypatch):
    store = load_snapshots(store, four_snapshots, [at(0)]).store
    read, tables_read = Store.read, []
    monkeypatch.setattr(
        Store,
        "read",
        lambda self, table, *days: tables_read.append(table)
        or read(self, table, *days),
    )
    load_snapshots(store, four_snapshots)
    assert schemas.LATEST_PRICES in tables_read and PRICES not in tables_read


def test_a_refresh_keeps_rows_that_lost_their_sample(spark, store):
    store = store.stage(
        append(PRICES, history(spark, make_price_series("1", [9, 11] * 5, step=0.5)))
    )
    first = refresh_volatility(store, at(5))
    second = refresh_volatility(first.store, at(20))
    assert second.upserted == {(at(20), 7): 0, (at(20), 30): 1, (at(20), 90): 1}
    metrics = second.store.read(VOLATILITY_METRICS)
    assert rows(metrics, "window_days", "computed_at") == [
        (7, seen(5)),
        (30, seen(20)),
        (90, seen(20)),
    ]
    assert_same_table(
        refresh_volatility(second.store, at(20)).store.read(VOLATILITY_METRICS), metrics
    )


def test_moving_the_windows_on_equals_computing_them_afresh(spark, store):
    source = random.Random(2)
    for step, day in enumerate([20, 20.5, 20.5, 24, 23, 300, 26]):
        late = [
            make.make_observation(
                source.choice("ab"),
                source.randint(24, 54) / 2,
                source.choice([None, 0, 1.5, 7]),
                id=row,
            )
            for row in range(100 * step, 100 * step + 60)
        ]
        store = (
            append_observations(store, history(spark, late)) if step % 2 == 0 else store
        )
        store = refresh_volatility(store, at(day), windows=[2, 7], min_sample=2).store
        afresh = volatility_metrics(
            store.read(PRICES), at(day), windows=[2, 7], min_sample=2
        )
        assert_same_table(
            store.read(VOLATILITY_METRICS).where(col("computed_at") == at(day)), afresh
        )


def test_a_later_refresh_reads_only_the_edges_of_its_windows(spark, store, monkeypatch):
    store = store.stage(
        append(PRICES, history(spark, make_price_series("1", [5] * 35)))
    )
    store = refresh_volatility(store, at(33), windows=[30]).store
    read, files_read = Store.read, []

    def recording_read(self, table, *days):
        result = read(self, table, *days)
        files_read.extend(result.inputFiles() if table is PRICES else [])
        return result

    monkeypatch.setattr(Store, "read", recording_read)
    store = refresh_volatility(store, at(33.5), windows=[30]).store
    assert len(files_read) == 2
    assert values(store.read(VOLATILITY_METRICS), "sample_size") == [30]


def test_the_schedule_finishes_what_a_failed_stage_left(
    spark, store, tmp_path, monkeypatch
):
    root = store.root
    snapshot_root = str(tmp_path / "snapshots")
    store.stage(
        append(PRICES, history(spark, make_price_series("1001", [8.5] * 9, step=0.5)))
    ).commit()
    pages = make_df(
        spark,
        schemas.SEARCH_RESPONSES,
        [make.make_search_response(0, make.make_raw_product(), None, days=5)],
    )

    def run() -> scheduled.ScheduledRunResult:
        return scheduled.run_scheduled_pipeline(
            Store.open(spark, root), pages, snapshot_root, SITE_URL
        )

    def fail(*_):
        raise OSError("made-up outage")

    for stage, runs_registered in (("stage_published", 0), ("refresh_volatility", 1)):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(scheduled, stage, fail)
            run()
        stopped = Store.open(spark, root)
        assert (stopped.read(RUNS).count(), stopped.has(VOLATILITY_METRICS)) == (
            runs_registered,
            False,
        )

    finished = run()
    assert (finished.collections, finished.load.runs) == ([], [])
    assert values(finished.refresh.store.read(VOLATILITY_METRICS), "sample_size") == [
        10,
        10,
        10,
    ]
    assert run().refresh.store.version == finished.refresh.store.version
    assert [snapshot.revision for snapshot in list_snapshots(spark, snapshot_root)] == [
        1
    ]


def test_collecting_again_replaces_the_snapshot_and_its_rejects(spark, tmp_path):
    landed = [
        make.make_search_response(
            0, make.make_raw_product(), make.make_raw_product(), None
        ),
        make.make_search_response(0, days=1, status=500),
    ]
    for _ in range(2):
        collections = collect.collect_catalog(
            make_df(spark, schemas.SEARCH_RESPONSES, landed * 2),
            str(tmp_path),
            SITE_URL,
        )
    assert [(found.extracted, found.rejected) for found in collections] == [
        (2, 1),
        (0, 0),
    ]
    assert list_snapshots(spark, str(tmp_path)) == [
        found.snapshot for found in collections
    ]
    quarantine = Store.open(spark, collect.quarantine_path(str(tmp_path)))
    assert rows(quarantine.read(schemas.REJECTED_PRODUCTS), "pos", "reason", "raw") == [
        (2, "product", "null")
    ]


def test_the_sitemap_route_loads_listed_products_once(spark, store):
    index = make.make_sitemap_response(
        "sitemap.xml", "sitemap/product-0.xml", root="sitemapindex"
    )
    listing = make.make_sitemap_response(
        "sitemap/product-0.xml", "a-1/p", "a-2/p", "a-3/p"
    )
    answers = [
        make.make_lookup_response(
            "1", make.make_raw_product("1", make.make_raw_item("listed"))
        ),
        make.make_lookup_response("2", make.make_raw_product("2", items=None)),
        make.make_lookup_response(
            "4", make.make_raw_product("4", make.make_raw_item("unlisted"))
        ),
    ]
    landed = make_df(spark, schemas.SITEMAP_RESPONSES, [index, listing]), make_df(
        spark, schemas.LOOKUP_RESPONSES, answers
    )
    result = collect.load_sitemap_collections(
        store, *landed, SITE_URL, SITEMAP_NAMESPACE
    )
    store = Store.open(spark, store.root)
    assert (result.sitemaps, result.unique_ids) == ({at(0): 1}, {at(0): 3})
    assert values(store.read(PRICES), "sku") == ["listed"]
    assert values(store.read(schemas.DISCOVERED_IDS), "product_id") == ["1", "2", "3"]
    assert rows(store.read(schemas.REJECTED_LOOKUPS), "product_id", "reason") == [
        ("2", "items")
    ]
    assert (
        collect.load_sitemap_collections(
            store, *landed, SITE_URL, SITEMAP_NAMESPACE
        ).load.store
        is store
    )


def test_discovery_leaves_the_run_open_until_the_lookups_have_landed(spark, store):
    index = make.make_sitemap_response(
        "sitemap.xml", "sitemap/product-1.xml", root="sitemapindex"
    )
    sitemaps = make_df(
        spark,
        schemas.SITEMAP_RESPONSES,
        [index, make.make_sitemap_response("sitemap/product-1.xml", "a-1/p", "b-2/p")],
    )
    for namespace in ("urn:mistaken", SITEMAP_NAMESPACE, SITEMAP_NAMESPACE):
        store = collect.discover_ids(store, sitemaps, namespace)
    assert list(store.parts) == [schemas.DISCOVERED_IDS.name]
    assert values(store.read(schemas.DISCOVERED_IDS), "product_id") == ["1", "2"]

    answers = [
        make.make_lookup_response(
            number, make.make_raw_product(number, make.make_raw_item(number))
        )
        for number in "123"
    ]
    lookups = make_df(spark, schemas.LOOKUP_RESPONSES, answers)
    store = collect.load_discovered_collections(
        Store.open(spark, store.root), lookups, SITE_URL
    ).load.store
    assert rows(store.read(PRICES), "sku", "run_id") == [("1", 1), ("2", 1)]
    assert (
        collect.load_discovered_collections(store, lookups, SITE_URL).load.store
        is store
    )


def test_late_snapshots_give_the_change_log_of_loading_in_order(store, four_snapshots):
    store = load_snapshots(store, four_snapshots, [at(1), at(3)]).store
    late = load_late_snapshots(
        store, four_snapshots, [at(0), at(2), at(2.5), at(3), at(4)]
    )
    assert late.runs == [(3, at(0)), (4, at(2)), (5, at(2.5))]
    assert late.store.read(PRICES).count() == four_snapshots.count()
    assert_same_table(
        late.store.read(PRICE_CHANGES), build_change_log(late.store.read(PRICES))
    )
    assert rows(late.store.read(PRODUCTS), "sku", "first_seen", "last_seen")[:3] == [
        ("absent between", seen(0), seen(2)),
        ("moves", seen(0), seen(3)),
        ("newcomer", seen(2), seen(3)),
    ]
    assert load_late_snapshots(late.store, four_snapshots).store is late.store
