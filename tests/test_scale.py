"""Tests that hot keys are split or pre-aggregated to avoid skew, and that scans prune columns and push down filters."""

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count_distinct,
    desc,
    spark_partition_id,
    udf,
)

from shelfpulse.functions.moments import MOMENT_COLUMNS
from shelfpulse.operators import feed, joins, ranking, sitemaps
from shelfpulse.operators.changes import build_change_log, detect_price_changes
from shelfpulse.operators.history import drop_price_outliers, find_price_outliers
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.observations import deduplicate_observations
from shelfpulse.operators.offers import build_product_pages
from shelfpulse.operators.timeline import Timeline
from shelfpulse.queries import (
    changes,
    collection,
    history,
    history_sql,
    offers,
    search,
    search_sql,
    volatility,
)
from shelfpulse.schemas import PRICES, PRODUCTS, SITEMAP_RESPONSES
from shelfpulse.sources.tables import create_local_relation, read_table
from shelfpulse.streaming.observations import aggregate_window_moments
from tests.builders import SITEMAP_NAMESPACE, START_TIME
from tests.support import (
    assert_same_table,
    sort_nulls_first,
    rows,
    run_sql,
    settings,
    count_shuffled_rows,
    values,
)

# Simulate large data: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame of 90,000 rows, a third of which have key 0."""
    with settings(spark, LARGE_DATA_CONF):
        yield spark.range(0, 90_000, numPartitions=12).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 3000) AS key"
        )


def max_partition_fraction(df: DataFrame, expected_rows: int) -> float:
    """Return the fraction of rows in the largest partition. All columns are hashed to prevent column pruning."""
    partition_stats = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    assert sum(sizes) == expected_rows
    return max(sizes) / expected_rows


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    totals = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    assert max_partition_fraction(skewed.join(totals, "key"), 90_000) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed, totals, ["key"]), 90_000) < 0.1


def test_salted_join_distributes_fan_out_across_partitions(spark, skewed):
    right_df = spark.range(52).selectExpr(
        "int(if(id < 3, id, 0)) AS key", "id AS partner"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined = salted_join(
            skewed, right_df, ["key"], spread_by=["id"], rows_per_salt=200
        )
        assert max_partition_fraction(joined, 30_000 * 50 + 60) < 0.1


def test_number_rows_splits_hot_key_across_partitions(skewed):
    numbered = ranking.number_rows(skewed, ["key"], [desc("id")])
    assert max_partition_fraction(numbered, 90_000) < 0.2
    assert numbered.where("key = 0 AND place <> 30000 - id / 3").isEmpty()
    assert numbered.where("key <> 0 AND place <> 30 - id div 3000").isEmpty()


def test_top_rows_are_correct_above_group_limit_threshold(skewed):
    limit = ranking.get_group_limit_threshold(skewed) + 1
    top_rows = ranking.get_top_rows_per_group(skewed, ["key"], ["id"], limit)
    assert rows(top_rows.where("key = 0"), "place", "id") == [
        (i + 1, 3 * i) for i in range(limit)
    ]
    assert top_rows.count() == 60_000 + limit


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (search.search_products, search_sql.SEARCH_PRODUCTS),
        (history.price_history, history_sql.PRICE_HISTORY),
        (history.price_outliers, history_sql.PRICE_OUTLIERS),
    ],
    ids=["search", "history", "outliers"],
)
def test_results_match_sql_when_broadcast_is_disabled(
    spark, data_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, LARGE_DATA_CONF):
        assert_same_table(query(spark, data_dir), run_sql(data_dir, statement))


def test_surrogate_ids_are_unique_and_stable(skewed):
    with_ids = ranking.assign_surrogate_ids(
        skewed.withColumnRenamed("id", "row").repartition("key"), after=100
    )
    assert with_ids.agg(count_distinct("id"), F.min("id") > 100).first() == (
        90_000,
        True,
    )
    assert rows(with_ids) == rows(with_ids)


def test_weighted_median_bounds_match_full_sort(spark):
    rng = random.Random(11)
    scales = {None: 1e-9, "narrow": 0.01, "wide": 1e6}
    records = [
        (
            key,
            rng.choice(
                [None, 0.0, rng.uniform(-1, 3) * scale, 1 + rng.random() * scale]
            ),
            weight,
        )
        for key, scale in scales.items()
        for weight in [1, 2, 3, 4] * 125
    ]
    records += [("two", 1.0, 1), ("two", 900.0, 1), ("none", None, 1)]
    expected = []
    for group in [*scales, "two"]:
        ordered = sorted(
            x
            for key, x, weight in records
            if key == group and x is not None
            for _ in range(weight)
        )
        expected.append(
            (
                group,
                len(ordered),
                ordered[(len(ordered) - 1) // 2],
                ordered[len(ordered) // 2],
            )
        )
    df = create_local_relation(spark, records, "key string, x double, weight int")
    assert rows(
        ranking.compute_median_bounds(df, ["key"], "x", "weight")
    ) == sort_nulls_first(expected)


def test_volatility_windows_share_one_scan_with_column_pruning_and_pushdown(
    spark, data_dir, capsys
):
    plan = get_query_plan(volatility.volatility_metrics(spark, data_dir), capsys)
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == ["sku", "ean", "price", "observed_at"]
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(observed_at", plan)


def test_product_pages_scan_prices_once(spark, data_dir, capsys):
    products, prices = (
        read_table(spark, data_dir, table) for table in (PRODUCTS, PRICES)
    )
    paths = create_local_relation(
        spark, [], "sku string, ean string, category_path string"
    )
    plan = get_query_plan(
        build_product_pages(products, prices, paths, START_TIME), capsys
    )
    assert len(re.findall(r"ReadSchema: .*observed_at", plan)) == 1


def test_items_are_partially_aggregated_before_shuffle(spark, data_dir, capsys):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(offers.latest_prices(spark, data_dir), capsys),
    )
    plan = get_query_plan(build_change_log(read_table(spark, data_dir, PRICES)), capsys)
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan and "list_price" not in plan


@pytest.mark.parametrize(
    "query", [collection.extract_item_offers, collection.lookup_products]
)
def test_response_body_is_parsed_once_and_never_shuffled(
    spark, data_dir, capsys, query
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert plan.count("parseJson") == 1
    assert not re.search(r"\) Exchange\nInput .*body#", plan)
    assert "Python" not in plan


def test_sitemap_bodies_are_never_shuffled(spark, data_dir, capsys):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(
            sitemaps.extract_sitemap_product_ids(
                read_table(spark, data_dir, SITEMAP_RESPONSES), SITEMAP_NAMESPACE
            ),
            capsys,
        )
    assert "body#" in plan and not re.search(r"\) Exchange\nInput .*body#", plan)


def test_status_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    filters = re.findall(
        r"PushedFilters: .*",
        get_query_plan(collection.search_page_products(spark, data_dir), capsys),
    )
    assert filters and all("EqualTo(status,200)" in pushed for pushed in filters)


def test_collect_catalog_parses_each_body_once(spark, data_dir, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)
    original_parse = feed._with_products
    counting_udf = udf(
        lambda body: parse_count.add(1) or body, "string"
    ).asNondeterministic()
    monkeypatch.setattr(
        feed,
        "_with_products",
        lambda pages: original_parse(pages.withColumn("body", counting_udf("body"))),
    )
    collection.collect_catalog(spark, data_dir)
    assert (
        parse_count.value
        == run_sql(
            data_dir, "SELECT * FROM search_responses WHERE status = 200"
        ).num_rows
    )


def get_price_scan_lineage(df: DataFrame, capsys) -> list[str]:
    """Return the physical plan's only price history scan, followed by each operator downstream of it."""
    df.explain()
    nodes = [
        re.match(r"([ :+-]*)(.*)", line).groups()
        for line in capsys.readouterr().out.splitlines()
    ]
    (scan_index,) = (
        i
        for i, (_, node) in enumerate(nodes)
        if re.match(r"FileScan parquet \[[^]]*observed_at", node)
    )
    lineage = [nodes[scan_index]]
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < len(lineage[-1][0]):
            lineage.append((indent, node))
    return [node for _, node in lineage]


@pytest.mark.parametrize(
    "query",
    [
        search.search_products,
        search.search_result_pages,
        volatility.item_volatility,
        history.price_at_request,
    ],
)
def test_prices_are_filtered_by_broadcast_semi_join_before_first_shuffle(
    spark, data_dir, capsys, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lineage = get_price_scan_lineage(query(spark, data_dir), capsys)
    assert re.match(
        "BroadcastHashJoin .* LeftSemi",
        next(node for node in lineage if re.search("Join|Exchange", node)),
    )


def test_recent_changes_push_down_time_filter(spark, data_dir, capsys, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda self: plans.append(get_query_plan(self, capsys))
        or original_checkpoint(self),
    )
    lineage = get_price_scan_lineage(
        changes.recent_price_changes(spark, data_dir), capsys
    )
    filters = re.findall(r"PushedFilters: .*", "".join(plans))
    assert filters and all(
        "GreaterThanOrEqual(observed_at" in pushed for pushed in filters
    )
    assert re.match(
        "BroadcastHashJoin .* LeftSemi",
        next(node for node in lineage if re.search("Join|Exchange", node)),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    match_condition = "key IS NULL OR key % 10 = 0"
    candidates, unmatched = joins.split_by_bloom_filter(
        df, df.where(match_condition), ["key"]
    )
    assert candidates.where(match_condition).count() == 10_000
    assert 100_000 - unmatched.count() == candidates.count() < 10_100


def test_bloom_filter_broadcast_uses_at_most_four_bytes_per_key(spark, monkeypatch):
    page_counts, original_broadcast = [], broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda pages: page_counts.append(pages.count()) or original_broadcast(pages),
    )
    candidates, _ = joins.split_by_bloom_filter(
        spark.range(600_000), spark.range(200_000), ["id"]
    )
    assert 0 < sum(page_counts) * joins.CELLS_PER_PAGE * 8 <= 4 * 200_000
    assert candidates.where("id < 200000").count() == 200_000
    assert candidates.count() < 210_000


def generate_observations(
    spark, num_rows: int, sku_expr: str, hour_expr: str, price_expr: str
) -> DataFrame:
    """Generate observations whose sku, hour and price are SQL expressions over the `id` column."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id",
        f"string({sku_expr}) AS sku",
        f"concat('e', {sku_expr}) AS ean",
        f"timestamp_seconds(3600 * ({hour_expr})) AS observed_at",
        f"cast({price_expr} AS decimal(18,4)) AS price",
        "id AS run_id",
    )


def test_outlier_detection_does_not_shuffle_price_history(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    prices = generate_observations(
        spark,
        10_000,
        "if(id % 2 = 0, 0, id % 50)",
        "id",
        "if(id % 1001 = 0, 900, 10 + id % 3)",
    )
    with settings(spark, LARGE_DATA_CONF):
        outliers = find_price_outliers(prices)
        inliers = drop_price_outliers(prices)
        assert (
            count_shuffled_rows(outliers) < 100 and count_shuffled_rows(inliers) < 100
        )
        assert values(outliers, "id") == list(range(0, 10_000, 1001))
        assert values(inliers, "id") == [i for i in range(10_000) if i % 1001]


def test_days_are_expanded_into_windows_after_shuffle(spark):
    assert (
        count_shuffled_rows(
            aggregate_window_moments(
                generate_observations(spark, 4800, "id % 10", "id div 10", "id")
            )
        )
        < 3 * 10 * 20
    )


def test_window_sums_are_exact_for_prices_of_any_magnitude(spark):
    units = [
        0,
        1,
        103_900,
        -(10**9) - 1,
        10**9,
        123_456_789_987_654_321,
        10**18 - 1,
        1 - 10**18,
    ] * 20
    price_expr = f"array({', '.join(f'{unit}E-4BD' for unit in units[:8])})[id % 8]"
    windows = rows(
        aggregate_window_moments(
            generate_observations(spark, len(units), "1", "0", price_expr)
        ),
        *MOMENT_COLUMNS,
    )
    sums = [
        (count, int(total), int(squares_low) + int(squares_high) * 10**12)
        for count, total, squares_low, squares_high in windows
    ]
    assert sums == [(len(units), sum(units), sum(unit**2 for unit in units))] * 7


def test_change_log_shuffles_rows_once_and_pre_aggregates_hot_key(spark):
    prices = generate_observations(
        spark,
        35_000,
        "if(id < 5000, id % 100, -1)",
        "nullif(id div 100 % 45, 3)",
        "nullif(id % 7, 0)",
    )
    change_log = build_change_log(prices)
    assert count_shuffled_rows(change_log) < 5500
    assert_same_table(
        change_log,
        detect_price_changes(deduplicate_observations(prices), Timeline.of(prices)),
    )
