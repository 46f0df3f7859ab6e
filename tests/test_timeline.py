"""Tests that time slicing preserves results for histories with too many timestamps for one task."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_trunc, spark_partition_id

from shelfpulse.operators import timeline
from shelfpulse.operators.timeline import (
    Timeline,
    lowest,
    nearest_non_null,
    adjacent_row,
    total,
)
from shelfpulse.queries import (
    changes,
    changes_sql,
    history,
    history_sql,
    models,
    models_sql,
    streams,
    streams_sql,
)
from shelfpulse.session import run_concurrently
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_table, run_sql, settings

SQL_BY_FUNCTION = {
    changes.backfill_price_changes: changes_sql.BACKFILL_PRICE_CHANGES,
    history.price_spells: history_sql.PRICE_SPELLS,
    history.stockout_episodes: history_sql.STOCKOUT_EPISODES,
    history.price_at_request: history_sql.PRICE_AT_REQUEST,
    history.discount_audit: history_sql.DISCOUNT_AUDIT,
    history.assortment_churn: history_sql.ASSORTMENT_CHURN,
    streams.price_change_stream: streams_sql.PRICE_CHANGE_STREAM,
    models.predict_price_change: models_sql.LATER_CHANGE_CASES,
}


@pytest.fixture
def long_history(spark):
    """Return a skewed history with a third of the rows on one item, unique timestamps and mostly null values."""
    return spark.range(450_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 500)) AS sku",
        "'e' AS ean",
        "timestamp_micros(id) AS observed_at",
        "if(id % 70001 < 3, hash(id), NULL) AS x",
    )


def test_history_is_sliced_only_for_high_cardinality_timestamps(long_history):
    assert Timeline.of(long_history).sliced
    assert not Timeline.of(
        long_history.withColumn("observed_at", date_trunc("millisecond", "observed_at"))
    ).sliced


@pytest.mark.parametrize("direction", [Timeline.look_back, Timeline.look_ahead])
def test_slicing_reduces_skew_and_preserves_results(spark, long_history, direction):
    x = col("x")
    aggregates = {
        "adjacent": adjacent_row("x"),
        "known": nearest_non_null(x),
        "low": lowest(x),
        "sum": total(x),
    }
    unsliced_df, sliced_df = (
        direction(Timeline(is_sliced), long_history, **aggregates)
        for is_sliced in (False, True)
    )
    assert unsliced_df.exceptAll(sliced_df).isEmpty() and sliced_df.count() == 450_000

    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        sliced_df = direction(Timeline(sliced=True), long_history, **aggregates)
        partition_stats = (
            sliced_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("sum"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 450_000 / 10


def test_sliced_queries_match_reference_sql(spark, tmp_path, monkeypatch, request):
    monkeypatch.setattr(timeline, "MOST_INSTANTS_PER_TASK", 0)
    data_dir = write_edge_case_tables(tmp_path, request.config.getoption("--seed"))
    results = run_concurrently(
        spark, *(partial(query, spark, data_dir) for query in SQL_BY_FUNCTION)
    )
    for result_df, sql in zip(results, SQL_BY_FUNCTION.values()):
        expected = run_sql(data_dir, sql)
        assert_same_table(result_df.select(expected.column_names), expected)
