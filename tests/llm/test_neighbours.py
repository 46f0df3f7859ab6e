import math
from collections import defaultdict

import numpy as np
import pytest

from shelfpulse.llm import neighbours, queries
from shelfpulse.llm.descent import NeighbourIndex, build_index
from shelfpulse.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import read_input_rows, table
from tests.support import rows, collect_scan_metrics

EMBEDDINGS_DDL = "vec_id long, embedding array<float>"
RESULT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def validate_and_compute_recall(
    result: list[tuple], vectors: dict[int, list], query_vectors: dict[int, list]
) -> float:
    """Assert that all scores are exact and sorted, then return recall@10 against brute-force search."""
    retrieved, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in result:
        assert score == pytest.approx(
            math.dist(query_vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        retrieved[query_id].append((score, vec_id))
        assert rank == len(retrieved[query_id]) <= 10 and retrieved[query_id] == sorted(
            retrieved[query_id]
        )
    for query_id, query in query_vectors.items():
        ground_truth = sorted(
            (math.dist(query, vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )[:10]
        hits += len({n for _, n in ground_truth} & {n for _, n in retrieved[query_id]})
    return hits / (10 * len(query_vectors))


def test_recall_for_unindexed_queries_on_separated_clusters(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(0, 20, (6, 8))[rng.integers(6, size=2040)]
        + rng.normal(size=(2040, 8))
    ).astype(np.float32)
    records = list(enumerate(points.tolist()))
    vectors = records[:2000]
    query_vectors = records[2000:]
    index = build_index(table(spark, vectors, EMBEDDINGS_DDL), degree=10)
    result = find_nearest_neighbours(
        index, table(spark, query_vectors, EMBEDDINGS_DDL), beam=24, min_recall=0
    )
    recall = validate_and_compute_recall(
        rows(result, *RESULT_COLUMNS), dict(vectors), dict(query_vectors)
    )
    assert index.graph.count() == 2000
    assert recall >= 0.95 and result.first().probe_recall == pytest.approx(recall)


def test_search_step_fetches_only_visited_nodes_without_shuffling_graph(
    spark, monkeypatch
):
    vectors = list(
        enumerate(
            np.random.default_rng(2).normal(size=(3000, 3)).astype(np.float32).tolist()
        )
    )
    index = build_index(table(spark, vectors, EMBEDDINGS_DDL), degree=10)
    fetched_dfs = []
    original_fetch = NeighbourIndex.fetch
    monkeypatch.setattr(
        NeighbourIndex,
        "fetch",
        lambda self, nodes: fetched_dfs.append(original_fetch(self, nodes))
        or fetched_dfs[-1],
    )
    result = find_nearest_neighbours(
        index, table(spark, vectors[:1], EMBEDDINGS_DDL), beam=16, min_recall=0
    )
    assert (
        validate_and_compute_recall(
            rows(result, *RESULT_COLUMNS), dict(vectors), dict(vectors[:1])
        )
        >= 0.9
    )
    assert len(fetched_dfs) > 1 and all(df.count() < 3000 / 8 for df in fetched_dfs)
    graph_dir = index.graph.inputFiles()[0].split("/")[-3]
    assert [
        scan.shuffled for scan in collect_scan_metrics(fetched_dfs[1], graph_dir)
    ] == [False]


def test_brute_force_candidate_count_is_independent_of_partition_count(
    spark, monkeypatch
):
    graph = spark.range(400, numPartitions=8).selectExpr(
        "id AS node", "array(double(id)) AS vector"
    )
    index = NeighbourIndex(
        graph,
        graph.selectExpr("node", "node AS vec_id"),
        nodes=400,
        dimension=1,
        degree=2,
    )
    query_df = graph.where("node = 0").selectExpr(
        "node AS walker", "node AS query_id", "vector"
    )
    candidate_counts = []
    original_rank = neighbours._ranked
    monkeypatch.setattr(
        neighbours,
        "_ranked",
        lambda *args: candidate_counts.append(args[2].count()) or original_rank(*args),
    )
    assert rows(neighbours._brute_force_search(index, query_df, 3, 1), "vec_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert candidate_counts == [4]


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    duplicates = [(n, [9.0, 9.0]) for n in range(100, 600)]
    valid_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [1.0, 2.0]),
        (None, [1.0, 1.5]),
        *duplicates,
    ]
    embeddings = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_DDL
    )
    query_df = embeddings.where("vec_id IN (1, 101) OR vec_id BETWEEN 10 AND 19")
    result = find_nearest_neighbours(build_index(embeddings), query_df, k=3)
    assert rows(result, *RESULT_COLUMNS) == [
        *[(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 100, math.sqrt(128))],
        *[(101, 1, 100, 0.0), (101, 2, 102, 0.0), (101, 3, 103, 0.0)],
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_no_candidates_returns_empty_result(spark, vectors):
    embeddings = table(spark, vectors, EMBEDDINGS_DDL)
    assert find_nearest_neighbours(build_index(embeddings), embeddings).isEmpty()


def test_neighbour_search_query_recall(spark, data_dir):
    vectors = {
        n: vector
        for n, vector in read_input_rows(data_dir, "embeddings", "vec_id", "embedding")
        if vector
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 100 == 0}
    assert (
        validate_and_compute_recall(
            rows(queries.neighbour_search(spark, data_dir), *RESULT_COLUMNS),
            vectors,
            query_vectors,
        )
        >= 0.95
    )
