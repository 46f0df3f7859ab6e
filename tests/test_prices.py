"""Tests for volatility, price changes, offers and price history, using inputs small enough to verify by hand."""

import random

import pytest

from shelfpulse.operators import changes, market, offers, volatility
from shelfpulse.operators import history as views
from shelfpulse.operators.observations import get_latest_before, get_latest_observations
from shelfpulse.schemas import PRODUCTS, VOLATILITY_METRICS
from shelfpulse.sources.tables import create_local_relation
from tests.builders import (
    MISSING,
    at,
    make_df,
    history,
    make_observation,
    product,
    seen,
    make_price_series,
)
from tests.support import rows, values

SECOND_IN_DAYS = 1 / 86400
GROUPS_DDL = (
    "sku string, ean string, group_sku string, group_ean string, group_size int"
)


def test_volatility_respects_window_bounds_and_minimum_sample_size(spark):
    def make_recent_series(sku: str, prices: list, **kwargs) -> list[dict]:
        return make_price_series(sku, prices, start=-5, step=0.5, **kwargs)

    prices = [
        *make_recent_series("varied", [9, 11] * 5, available=False),
        *make_recent_series("constant", [5] * 10),
        *make_recent_series("zeros", [0] * 10),
        *make_recent_series("short", [5] * 9 + [None]),
        *make_recent_series("on the border", [10] * 9),
        make_observation("on the border", -7, 20),
        *make_recent_series("past the border", [10] * 9),
        make_observation("past the border", -7 - SECOND_IN_DAYS, 20),
        *make_price_series("old", range(1, 11), start=-49),
        make_observation("constant", SECOND_IN_DAYS, 99),
    ]
    metrics = volatility.volatility_metrics(history(spark, prices), at(0)).drop(
        "ean", "computed_at"
    )
    expected = {
        "constant": ((7, 30, 90), (0, 5, 0, 10)),
        "old": ((90,), (3.02765, 5.5, 0.550482, 10)),
        "on the border": ((7, 30, 90), (3.162278, 11, 0.28748, 10)),
        "past the border": ((30, 90), (3.162278, 11, 0.28748, 10)),
        "varied": ((7, 30, 90), (1.054093, 10, 0.105409, 10)),
        "zeros": ((7, 30, 90), (0, 0, None, 10)),
    }
    assert rows(metrics) == [
        (sku, days, *stats)
        for sku, (windows, stats) in expected.items()
        for days in windows
    ]


def test_leaderboard_normalizes_cv_by_window_maximum(spark):
    cv_rows = [
        (7, "a", 0.2),
        (7, "b", 0.0005),
        (7, "c", None),
        (7, "unlisted", 0.9),
        (30, "a", 0.0),
        (30, "b", 0.0),
    ]
    records = [
        {"window_days": days, "sku": sku, "ean": "e", "cv": cv}
        for days, sku, cv in cv_rows
    ]
    products = make_df(spark, PRODUCTS, map(product, "abc"))
    leaderboard = volatility.volatility_leaderboard(
        make_df(spark, VOLATILITY_METRICS, records), products
    )
    expected = [
        (7, 1, "a", 100),
        (7, 2, "b", 0.3),
        (7, 3, "c", None),
        (30, 1, "a", 0),
        (30, 2, "b", 0),
    ]
    assert rows(leaderboard, "window_days", "place", "sku", "relative_cv") == expected


def test_changes_are_split_by_direction_after_limit(spark):
    change_log = changes.build_change_log(
        history(spark, make_price_series("1", [9, 0, 2, 3]))
    )
    recent = changes.get_recent_changes(
        change_log, make_df(spark, PRODUCTS, [product("1")]), limit=2
    )
    ranked = rows(
        changes.rank_changes_by_direction(recent),
        "direction",
        "place",
        "change_percent",
    )
    assert ranked == [("all", 1, 50), ("all", 2, None), ("up", 1, 50), ("up", 2, None)]


def test_relisting_change_requires_predecessor_to_have_ended(spark):
    prices = [
        *make_price_series("first", [9, 10, 0]),
        *make_price_series("second", [12, 13], start=2),
        *make_price_series("beside", [20], start=3),
    ]
    members = [(sku, "e", "beside", "e", 3) for sku in ("first", "second", "beside")]
    groups = create_local_relation(spark, members, GROUPS_DDL)
    relisting_changes = changes.find_relisting_changes(history(spark, prices), groups)
    assert rows(
        relisting_changes, "old_sku", "sku", "observed_at", "change_percent"
    ) == [
        ("first", "beside", seen(3), 100),
        ("first", "second", seen(2), 20),
    ]


def test_relisting_predecessor_matches_brute_force_search_for_last_ended_member(spark):
    rng = random.Random(4)
    listings = {"A": ("abc", 0, 1, 10), "B": ("abc", 0, 5, 50), "C": ("abc", 3, 4, 12)}
    for i in range(300):
        start = rng.randrange(20)
        listings[f"{i:03d}"] = (
            rng.choice("000123456"),
            start,
            start + rng.randrange(6),
            rng.randint(1, 4),
        )
    expected = []
    for sku, (group, start, _, price) in sorted(listings.items()):
        candidates = [
            (end, old_sku, old_price)
            for old_sku, (old_group, _, end, old_price) in listings.items()
            if old_group == group and end < start
        ]
        if candidates and max(candidates)[2] != price:
            expected.append((sku, *max(candidates)[1:], price))

    prices = [
        make_observation(sku, day, price)
        for sku, (_, *days, price) in listings.items()
        for day in days
    ]
    groups = create_local_relation(
        spark,
        [(sku, "e", listing[0], "e", 2) for sku, listing in listings.items()],
        GROUPS_DDL,
    )
    actual = rows(
        changes.find_relisting_changes(history(spark, prices), groups),
        "sku",
        "old_sku",
        "old_price",
        "new_price",
    )
    assert actual == expected and actual[-1] == ("C", "A", 10, 12)


def test_recent_change_is_detected_after_long_gap(spark):
    prices = [
        make_observation("back", 0, 5),
        make_observation("back", 400, 6),
        make_observation("new", 400, 1),
    ]
    prices += make_price_series("steady", [1, 2, 3], start=399, step=0.5)
    products = make_df(spark, PRODUCTS, map(product, ["back", "new", "steady"]))
    recent = changes.get_recent_changes_from_history(
        history(spark, prices), products, limit=2
    )
    assert rows(recent, "place", "sku", "old_price") == [
        (1, "back", 5),
        (2, "steady", 2),
    ]


def test_list_price_is_hidden_when_null_zero_or_equal_to_price(spark):
    cases = {"a": (8, 10), "b": (8, 8), "c": (8, 0), "d": (0, None), "e": (None, 10)}
    prices = [
        make_observation(sku, 0, price, list_price=list_price, available=None)
        for sku, (price, list_price) in cases.items()
    ]
    current_offers = offers.get_current_offers(
        make_df(spark, PRODUCTS, map(product, "abcdef")), history(spark, prices)
    )
    actual = [
        row[1:] for row in rows(current_offers, "sku", "shown_list_price", "has_price")
    ]
    assert actual == [
        (10, True),
        (None, True),
        (None, True),
        (None, True),
        (10, False),
        (None, False),
    ]
    assert set(values(current_offers, "in_stock")) == {False}


def test_latest_observation_orders_by_timestamp_then_id(spark):
    prices = history(
        spark,
        [
            make_observation("1", 2, 5),
            make_observation("1", 2, None),
            make_observation("1", 1, 7),
        ],
    )
    assert rows(get_latest_observations(prices), "id", "price") == [(2, None)]
    assert rows(get_latest_before(prices, [at(1), at(2), at(3)]), "run_ts", "id") == [
        (seen(2), 3),
        (seen(3), 2),
    ]


def test_price_periods_and_stockouts_span_missing_observations(spark):
    states = [
        (5, True),
        (5, False),
        (None, None),
        (MISSING, None),
        (None, None),
        (6, True),
        (6, True),
        (6, False),
    ]
    observations = [
        (day, *state) for day, state in enumerate(states) if state[0] is not MISSING
    ]
    prices = history(
        spark,
        [
            make_observation("1", day, price, available=available)
            for day, price, available in observations
        ],
    )
    assert rows(
        views.compute_price_periods(prices),
        "valid_from",
        "valid_to",
        "last_observed_at",
        "observations",
    ) == [
        (seen(0), seen(1), seen(0), 1),
        (seen(1), seen(2), seen(1), 1),
        (seen(2), seen(5), seen(4), 2),
        (seen(5), seen(7), seen(6), 2),
        (seen(7), None, seen(7), 1),
    ]
    episodes = rows(views.find_stockout_episodes(prices).drop("sku", "ean"))
    assert episodes == [(seen(1), seen(5), 3, 5, 6), (seen(7), None, 1, 6, None)]


def test_daily_prices_are_forward_filled_but_not_backfilled(spark):
    prices = history(
        spark,
        [
            *make_price_series("1", [None, 0, MISSING, None, 4]),
            make_observation("1", 4.5, None),
        ],
    )
    daily_prices = [
        row[1:]
        for row in rows(
            views.forward_fill_daily_prices(prices),
            "day",
            "observed",
            "price",
            "age_days",
        )
    ]
    assert daily_prices == [
        (True, None, None),
        (True, 0, 0),
        (False, 0, 1),
        (True, 0, 2),
        (True, 4, 0),
    ]


def test_as_of_join_returns_offer_at_request_time(spark):
    prices = history(spark, make_price_series("1", [5, None, 5, 7], step=20))
    visits = [("1", "e", at(day)) for day in (-1, 0, 19, 20, 500)]
    visits = create_local_relation(
        spark, visits, "sku string, ean string, requested_at timestamp"
    )
    joined = views.join_offers_as_of(visits, prices)
    assert [
        row[1:]
        for row in rows(
            joined, "requested_at", "observed_at", "price", "next_price", "next_at"
        )
    ] == [
        (None, None, None, None),
        (seen(0), 5, 7, seen(60)),
        (seen(0), 5, 7, seen(60)),
        (seen(20), None, None, None),
        (seen(60), 7, None, None),
    ]


def test_discount_is_genuine_only_below_prior_30_day_low(spark):
    def make_discounted_series(sku: str, *prior_rows: tuple) -> list[dict]:
        return [
            *(make_observation(sku, *row) for row in prior_rows),
            *make_price_series(sku, [8, 8], start=30, list_price=12),
        ]

    prices = [
        *make_discounted_series("raised first", (0, 8), (29, 12)),
        *make_discounted_series("low long ago", (-SECOND_IN_DAYS, 8), (29, 12)),
        *make_discounted_series("unseen for long", (-1, 12)),
        *make_discounted_series("always discounted"),
    ]
    audit = rows(
        views.audit_discounts(history(spark, prices)), "sku", "prior_low", "genuine"
    )
    assert audit == [
        ("low long ago", 12, True),
        ("raised first", 8, False),
        ("unseen for long", None, None),
    ]


def test_outliers_are_measured_against_lower_median(spark):
    prices = history(
        spark,
        make_price_series(
            "1", [2, 2.0001, 10, 10, 10, 11, 11, 11, 49.9999, 50, 0, None]
        ),
    )
    assert rows(views.find_price_outliers(prices), "price", "usual_price", "side") == [
        (2, 10, "low"),
        (50, 10, "high"),
    ]


def test_churn_counts_reconcile_between_runs(spark):
    prices = [
        *make_price_series("stays", [1, 1, 1]),
        *make_price_series("returns", [1, MISSING, None]),
        *make_price_series("joins", [MISSING, 1]) * 2,
    ]
    churn = rows(market.compute_assortment_churn(history(spark, prices)))
    assert churn == [
        (seen(0), 2, 2, 0, 0),
        (seen(1), 2, 1, 0, 1),
        (seen(2), 2, 0, 1, 1),
    ]


def test_chained_index_links_only_items_priced_on_consecutive_days(spark):
    prices = [
        *make_price_series("a", [1, 4, MISSING, 2]),
        *make_price_series("b", [3, 3]),
        *make_price_series("c", [1, 0, MISSING, 100]),
    ]
    departments = create_local_relation(
        spark,
        [(sku, "e", "A") for sku in "abc"],
        "sku string, ean string, department string",
    )
    index = rows(
        market.compute_department_price_index(history(spark, prices), departments)
    )
    assert [row[2:4] for row in index] == [(3, 0), (2, 2), (2, 1)]
    assert [row[-1] for row in index] == pytest.approx([100, 200, 100])
