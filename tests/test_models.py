"""Tests for models and estimators: held-out quality, exact fits, and no leakage of future data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from shelfpulse.functions.clock import instant
from shelfpulse.models import departments, forecast, price_level, repricing, segments
from shelfpulse.operators import market
from shelfpulse.operators.observations import get_latest_observation_time
from shelfpulse.queries import history_sql, models, models_sql
from shelfpulse.queries.history import approx_active_items
from shelfpulse.schemas import PRICES, PRODUCTS
from shelfpulse.sources.tables import create_local_relation, read_table
from tests.builders import (
    MISSING,
    at,
    make_df,
    history,
    make_observation,
    product,
    make_price_series,
)
from tests.support import assert_same_table, rows, run_sql, values


@pytest.fixture
def prices(spark, data_dir):
    return read_table(spark, data_dir, PRICES)


def scramble_prices_after(prices, cutoff):
    scrambled = (col("price") + pmod(F.hash("id"), 3)).cast(
        prices.schema["price"].dataType
    )
    return prices.withColumn(
        "price",
        when(col("observed_at") > instant(cutoff), scrambled).otherwise(prices.price),
    )


def test_department_classifier_beats_majority_class_baseline(spark, data_dir):
    predictions = models.predict_department(spark, data_dir)
    pdf = predictions.toArrow().to_pandas()
    metrics = departments.compute_held_out_errors(predictions)
    training, held_out = (
        pdf[pdf.label.notna() & (pdf.held_out == flag)] for flag in (False, True)
    )
    assert set(pdf.predicted) <= set(training.label)
    assert metrics.model == pytest.approx((held_out.label != held_out.predicted).mean())
    assert metrics.commonest_label == pytest.approx(
        (held_out.label != training.label.mode()[0]).mean()
    )
    assert metrics.items >= 50 and metrics.model <= metrics.commonest_label / 2


@pytest.mark.parametrize(
    ("links", "expected"), [([("10", "B")], None), ([("1", "A"), ("10", "B")], "A")]
)
def test_held_out_labels_are_excluded_from_training(spark, links, expected):
    products = make_df(
        spark,
        PRODUCTS,
        [product("1", "Arroz"), product("10", "Sabão"), product("2", None)],
    )
    labels = create_local_relation(
        spark,
        [(sku, "e", name) for sku, name in links],
        "sku string, ean string, department string",
    )
    assert (
        values(departments.predict_departments(products, labels), "predicted")
        == [expected] * 3
    )


def test_department_classifier_handles_many_classes_without_collisions(spark):
    skus = [f"{i}1" for i in range(3000)]
    products = make_df(
        spark, PRODUCTS, [product(sku, f"produto t{sku}") for sku in skus]
    )
    labels = create_local_relation(
        spark,
        [(sku, "e", f"D{sku}") for sku in skus],
        "sku string, ean string, department string",
    )
    assert (
        departments.predict_departments(products, labels)
        .where("predicted = label")
        .count()
        == 3000
    )


def test_change_probabilities_beat_base_rate_without_leakage(prices):
    now = get_latest_observation_time(prices)
    predictions = repricing.predict_changes(prices, now - timedelta(days=14))
    cases = predictions.cases.toArrow().to_pandas()
    metrics = repricing.evaluate_predictions(predictions)
    num_changed = cases.changed.sum()
    num_unchanged = (~cases.changed).sum()
    auc = (
        cases.probability.rank()[cases.changed].sum()
        - num_changed * (num_changed + 1) / 2
    ) / (num_changed * num_unchanged)
    assert cases.probability.between(0, 1).all()
    assert auc >= 0.65 and metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert metrics.squared_error == pytest.approx(
        ((cases.probability - cases.changed) ** 2).mean()
    )
    assert metrics.squared_error < metrics.base_rate_squared_error

    scrambled_prices = scramble_prices_after(prices, now - timedelta(microseconds=1))
    scrambled_predictions = repricing.predict_changes(
        scrambled_prices, now - timedelta(days=14)
    )
    assert_same_table(
        scrambled_predictions.cases.drop("changed"), predictions.cases.drop("changed")
    )


def test_forecast_beats_last_price_baseline_without_leakage(prices):
    cutoff = get_latest_observation_time(prices) - timedelta(days=7)
    forecasts = forecast.forecast_prices(prices, cutoff)
    pdf = forecasts.toArrow().to_pandas()
    metrics = forecast.evaluate_forecasts(forecasts)
    log_errors = np.log(pdf.forecast_price / pdf.actual_price.astype(float))
    assert (pdf.forecast_price > 0).all() and np.isfinite(pdf.forecast_price).all()
    assert metrics.error == pytest.approx(np.sqrt((log_errors**2).mean()))
    assert metrics.error <= 0.95 * metrics.last_price_error

    scrambled_forecasts = forecast.forecast_prices(
        scramble_prices_after(prices, cutoff), cutoff
    )
    assert_same_table(
        scrambled_forecasts.drop("actual_price"), forecasts.drop("actual_price")
    )


def test_forecast_ignores_outlier_in_last_price(spark):
    forecasts = forecast.forecast_prices(
        history(spark, make_price_series("1", [5] * 11 + [500])), at(11)
    )
    assert rows(forecasts, "last_price", "actual_price", "forecast_price") == [
        (500, None, 5)
    ]


def test_forecast_trains_on_old_history(spark):
    weekly_dips = [
        row
        for i in range(20)
        for row in make_price_series(f"old{i}", ([10] * 6 + [8]) * 5, start=1)
    ]
    current_dip = make_price_series("new", [10] * 13 + [8], start=127)
    forecasts = forecast.forecast_prices(
        history(spark, weekly_dips + current_dip), at(140)
    )
    assert values(forecasts, "forecast_price") == [pytest.approx(10, abs=0.1)]


def test_segments_are_compact_and_items_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    items = models.price_behaviour_clusters(spark, data_dir).toArrow().to_pandas()
    points = (items[segments.FEATURES] - items[segments.FEATURES].mean()) / items[
        segments.FEATURES
    ].std()
    centroids = points.groupby(items.cluster).mean()
    distances = pd.DataFrame(
        {
            cluster: ((points - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert set(items.cluster) <= set(range(5))
    assert (distances.idxmin(axis=1) == items.cluster).mean() >= 0.98
    assert (
        (points - centroids.loc[items.cluster].to_numpy()) ** 2
    ).sum().sum() <= 0.6 * (points**2).sum().sum()


@pytest.mark.parametrize("lively", [0, 3])
def test_items_with_same_price_behaviour_share_a_segment(spark, lively):
    prices = [
        row
        for i in range(8)
        for row in make_price_series(str(i), [5, 6 if i < lively else 5] * 5)
    ]
    segmented = segments.segment_items(
        segments.compute_price_features(history(spark, prices))
    )
    assert values(segments.summarize_segments(segmented), "items") == (
        [3, 5] if lively else [8]
    )


def test_fitted_index_matches_alternating_least_squares(spark, data_dir):
    daily = run_sql(data_dir, models_sql.DAILY_LOG_PRICES).to_pandas()
    item_ids = daily.groupby(["sku", "ean"]).ngroup()
    day_ids = daily.groupby("day").ngroup()
    day_effects = np.zeros(day_ids.max() + 1)
    for _ in range(300):
        item_effects = np.bincount(
            item_ids, daily.log_price - day_effects[day_ids]
        ) / np.bincount(item_ids)
        day_effects = np.bincount(
            day_ids, daily.log_price - item_effects[item_ids]
        ) / np.bincount(day_ids)
    fitted = [
        value
        for _, value in rows(
            models.fitted_price_index(spark, data_dir), "day", "index_value"
        )
    ]
    assert fitted == pytest.approx(100 * np.exp(day_effects - day_effects[0]), rel=1e-9)


def test_fitted_index_is_null_for_disconnected_days(spark):
    prices = [
        *make_price_series("a", [10, MISSING, 20]),
        *make_price_series("b", [MISSING, 3000, 1000]),
        *make_price_series("apart", [7, 9], start=3),
        *make_price_series("unpriced", [0, None, 0, 5]),
    ]
    index = rows(price_level.fit_price_index(history(spark, prices)))
    assert [row[1] for row in index] == [1, 1, 2, 2, 1]
    assert [row[2] for row in index] == pytest.approx([100, 600, 200, None, None])


def test_fitted_index_handles_chain_of_5000_days(spark):
    levels = [100 + day % 7 for day in range(5000)]
    chain = [
        row
        for day in range(4999)
        for row in make_price_series(str(day), levels[day : day + 2], start=day)
    ]
    index = rows(price_level.fit_price_index(history(spark, chain)))
    assert [row[2] for row in index] == pytest.approx(levels, rel=1e-8)


def test_active_items_are_estimated_within_five_percent(spark, data_dir):
    exact = run_sql(data_dir, history_sql.EXACT_ACTIVE_ITEMS).to_pandas()
    merged = exact.merge(
        approx_active_items(spark, data_dir).toArrow().to_pandas(),
        on=["day", "window_days"],
    )
    assert len(merged) == len(exact)
    assert (
        (merged.item_estimate - merged["items"]).abs()
        <= np.maximum(0.05 * merged["items"], 2)
    ).all()


def test_daily_sketches_merge_over_any_date_range(spark):
    prices = [
        make_observation("1", 0, 5, ean="23"),
        make_observation("12", 0, 5, ean="3"),
        make_observation("1", 1, 5, ean="23"),
    ]
    prices += [
        make_observation("sold out", 2, 5, available=False),
        make_observation("free", 2, 0),
    ]
    activity = market.compute_daily_activity(history(spark, prices))
    ranges = [(0, 2), (1, 2), (2, 2), (8, 9)]
    estimates = [
        tuple(
            market.estimate_active_items_between(
                activity, at(start).date(), at(end).date()
            ).first()
        )
        for start, end in ranges
    ]
    assert estimates == [(3, 2), (1, 1), (0, 0), (0, 0)]
