"""Approximate nearest neighbours by greedy beam search over an NN-descent graph.

All queries advance in lockstep, and each keeps a beam of the nearest nodes seen so far. In every iteration a query
visits the neighbours of its newest beam entries, and it stops when none of them enters the beam. Queries are shuffled
to the blocks into which those nodes are fetched, and only nodes that could improve a beam are shuffled back. An
iteration shuffles only the nodes it visits, and the graph is never broadcast or collected.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    first,
    flatten,
    get,
    inline,
    lit,
    row_number,
    size,
    struct,
    xxhash64,
)

from shelfpulse.llm.characters import find_run_starts
from shelfpulse.llm.descent import NeighbourIndex
from shelfpulse.llm.frames import ddl_to_arrow_schema, materialize_for_join, materialize
from shelfpulse.llm.vectors import (
    VALUES_PER_BLOCK,
    compute_block_count,
    block_id_for_key,
    group_by_block,
    euclidean_distances,
    split_list_column,
    flatten_list_column,
    to_matrix,
    filter_valid_vectors,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.session import run_concurrently

log = logging.getLogger(__name__)

MIN_BLOCK_SIZE = 64

BEAMS_DDL = "walker long, beam array<long>, scores array<double>"
BEAM_CANDIDATES_DDL = f"{BEAMS_DDL}, links array<array<long>>"
SEARCH_STATE_DDL = f"{BEAMS_DDL}, frontier array<struct<block: long, nodes: array<long>>>, vector array<double>"


def find_nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = 256,
    min_recall: float = 0.93,
    probes: int = 100,
) -> DataFrame:
    """Return the `k` nearest rows found for each query, as `query_id`, one-based `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `embedding`. The score is the Euclidean distance in double precision; ties are broken
    by the lower id, and a query never matches its own id. Queries with invalid vectors return no rows. Queries with the
    same id are deduplicated by keeping the lowest vector, and queries with the same vector share a single search.

    Recall is measured against brute force on up to `probes` query vectors and returned as `probe_recall`. While it
    is below `min_recall`, the search is repeated with twice the beam width.
    """
    valid_queries = filter_valid_vectors(queries).where(
        size("vector") == index.dimension
    )
    deduplicated_queries = valid_queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )
    deduplicated_queries = materialize(
        deduplicated_queries.withColumn("walker", xxhash64("vector")), "queries"
    )
    query_vectors = deduplicated_queries.groupBy("walker").agg(
        F.min("query_id").alias("query_id"), first("vector").alias("vector")
    )
    query_vectors = materialize(query_vectors, "walkers")

    def search() -> DataFrame:
        return materialize(
            _ranked(
                index,
                deduplicated_queries,
                _top_k_from_beams(
                    _beam_search(index, query_vectors, max(beam, k + 1)), k
                ),
                k,
            ),
            "neighbours",
        )

    results, ground_truth = run_concurrently(
        queries.sparkSession,
        search,
        lambda: materialize(
            _brute_force_search(index, query_vectors, k, probes), "true-neighbours"
        ),
    )
    while (
        measured_recall := recall(results, ground_truth)
    ) < min_recall and beam < index.nodes:
        log.info(
            "recall is %.3f with a beam of %d; searching again", measured_recall, beam
        )
        beam *= 2
        results = search()
    return results.withColumn("probe_recall", lit(measured_recall))


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the true neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    truth_with_hits = ground_truth.join(
        results.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return truth_with_hits.agg(
        coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))
    ).first()[0]


def _brute_force_search(
    index: NeighbourIndex, query_vectors: DataFrame, k: int, probes: int
) -> DataFrame:
    """Return the exact neighbours of at most `probes` queries, which are sent to every task of a single scan.

    The tasks' candidates are merged first, so the number of node lookups does not grow with the number of tasks.
    """
    sample = query_vectors.orderBy("walker").limit(probes).toArrow()
    dimension = index.dimension
    query_hashes = sample["walker"].to_numpy()
    vectors = to_matrix(sample["vector"], dimension)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            node_vectors = to_matrix(batch["vector"], dimension)
            for query_hash, vector in zip(query_hashes, vectors):
                scores = euclidean_distances(vector, node_vectors)
                top_indices = np.flatnonzero(scores <= np.sort(scores)[: k + 1][-1])
                yield pa.record_batch(
                    {
                        "walker": [query_hash] * len(top_indices),
                        "node": nodes[top_indices],
                        "score": scores[top_indices],
                    }
                )

    candidates = index.graph.select("node", "vector").mapInArrow(
        scan, "walker long, node long, score double"
    )
    ranked_candidates = candidates.withColumn(
        "place", F.rank().over(Window.partitionBy("walker").orderBy("score"))
    )
    return _ranked(
        index,
        query_vectors,
        ranked_candidates.where(col("place") <= k + 1).drop("place"),
        k,
    )


def _beam_search(
    index: NeighbourIndex, query_vectors: DataFrame, beam_width: int
) -> DataFrame:
    """Return the final beams. Each search starts from a random block of nodes and, if its vector is indexed, that node."""
    query_count = query_vectors.count()
    dimension = index.dimension
    visits_per_query = beam_width * 2 * index.degree
    # A block receives each query at most once per iteration, so queries need extra blocks only if they do not all fit in one.
    query_copies = (
        query_count * visits_per_query
        if query_count * dimension > VALUES_PER_BLOCK
        else 0
    )
    num_node_blocks = compute_block_count(
        query_vectors, (index.nodes + query_copies) * (dimension + 4 * index.degree)
    )
    num_node_blocks = min(
        num_node_blocks, math.ceil(max(index.nodes, 1) / MIN_BLOCK_SIZE)
    )
    num_query_blocks = min(
        compute_block_count(query_vectors, query_count * visits_per_query * 8),
        max(query_count, 1),
    )
    candidate_schema = ddl_to_arrow_schema(BEAM_CANDIDATES_DDL)
    state_schema = ddl_to_arrow_schema(SEARCH_STATE_DDL)

    def score_block(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(
                _generate_candidates(
                    requests, nodes.sort_by("node"), dimension, beam_width
                )
            ),
            candidate_schema,
        )

    def update_states(states: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_advance_beams(states, candidates, beam_width, num_node_blocks)),
            state_schema,
        )

    self_entry = struct(
        block_id_for_key(col("walker"), num_node_blocks), array("walker").alias("nodes")
    )
    random_block_entry = struct(
        block_id_for_key(xxhash64("walker"), num_node_blocks),
        array().cast("array<long>").alias("nodes"),
    )
    states = query_vectors.withColumns(
        {
            "beam": array(),
            "scores": array(),
            "frontier": array(self_entry, random_block_entry),
        }
    )
    states = states.select(
        struct(*state_schema.names).cast(f"struct<{SEARCH_STATE_DDL}>").alias("walk")
    ).select("walk.*")

    entry_blocks = materialize_for_join(
        query_vectors.select(random_block_entry["block"].alias("block")).distinct(),
        "entry-blocks",
    )
    entry_nodes = lookup_join(
        index.graph.select("node", block_id_for_key(col("node"), num_node_blocks)),
        entry_blocks,
        ["block"],
        "left_semi",
    )
    finished = states.limit(0)
    nodes_to_fetch = entry_nodes.select("node").union(query_vectors.select("walker"))
    while not states.isEmpty():
        score_threshold = coalesce(get("scores", beam_width - 1), lit(math.inf)).alias(
            "to_beat"
        )
        requests = group_by_block(
            states.select("walker", "vector", score_threshold, inline("frontier")),
            "block",
            num_node_blocks,
        )
        fetched_nodes = group_by_block(
            index.fetch(nodes_to_fetch), "node", num_node_blocks
        )
        candidates = group_by_block(
            requests.cogroup(fetched_nodes).applyInArrow(
                score_block, BEAM_CANDIDATES_DDL
            ),
            "walker",
            num_query_blocks,
        )
        next_states = materialize(
            group_by_block(states, "walker", num_query_blocks)
            .cogroup(candidates)
            .applyInArrow(update_states, SEARCH_STATE_DDL),
            "walks",
        )
        finished, states = finished.union(
            next_states.where("size(frontier) = 0")
        ), next_states.where("size(frontier) > 0")
        nodes_to_fetch = states.select(explode(flatten("frontier.nodes")).alias("node"))
    return finished


def _generate_candidates(
    requests: pa.Table, nodes: pa.Table, dimension: int, beam_width: int
) -> Iterator[dict]:
    """For each query sent to a block, yield the requested nodes that could enter its beam. An empty request means all nodes."""
    node_ids = nodes["node"].to_numpy()
    node_vectors = to_matrix(nodes["vector"], dimension)
    links = split_list_column(nodes["links"])
    request_columns = (
        requests["walker"].to_pylist(),
        requests["to_beat"].to_pylist(),
        split_list_column(requests["vector"]),
    )
    for query_hash, score_threshold, vector, requested_ids in zip(
        *request_columns, split_list_column(requests["nodes"])
    ):
        rows = node_ids.searchsorted(requested_ids)
        rows = (
            rows[node_ids.searchsorted(requested_ids, "right") > rows]
            if len(requested_ids)
            else np.arange(len(node_ids))
        )
        scores = euclidean_distances(vector, node_vectors[rows])
        top_indices = scores.argsort(kind="stable")[
            : min(beam_width, (scores <= score_threshold).sum())
        ]
        if len(rows := rows[top_indices]):
            yield {
                "walker": query_hash,
                "beam": node_ids[rows],
                "scores": scores[top_indices],
                "links": [links[row] for row in rows],
            }


def _advance_beams(
    states: pa.Table, candidates: pa.Table, beam_width: int, num_node_blocks: int
) -> Iterator[dict]:
    """Merge the best candidates into the beams. An evicted node can never re-enter a beam, so the search terminates."""
    (candidate_ids, offsets), (distances, _) = flatten_list_column(
        candidates["beam"]
    ), flatten_list_column(candidates["scores"])
    links = split_list_column(candidates["links"].combine_chunks().flatten())
    positions_by_query = defaultdict(list)
    for query_hash, start, end in zip(
        candidates["walker"].to_pylist(), offsets, offsets[1:]
    ):
        positions_by_query[query_hash] += range(start, end)
    state_columns = (
        split_list_column(states[name]) for name in ("vector", "beam", "scores")
    )
    for query_hash, vector, beam, scores in zip(
        states["walker"].to_pylist(), *state_columns
    ):
        positions = positions_by_query[query_hash]
        seen_ids, first_indices = np.unique(
            np.concatenate([beam, candidate_ids[positions]]), return_index=True
        )
        scores = np.concatenate([scores, distances[positions]])[first_indices]
        top_indices = scores.argsort(kind="stable")[:beam_width]
        new_links = [
            links[positions[i - len(beam)]]
            for i in first_indices[top_indices]
            if i >= len(beam)
        ]
        frontier = _group_nodes_by_block(
            np.setdiff1d(np.concatenate([seen_ids[:0], *new_links]), seen_ids),
            num_node_blocks,
        )
        yield {
            "walker": query_hash,
            "beam": seen_ids[top_indices],
            "scores": scores[top_indices],
            "frontier": frontier,
            "vector": vector,
        }


def _group_nodes_by_block(nodes: np.ndarray, num_blocks: int) -> list[dict]:
    nodes = nodes[(nodes % num_blocks).argsort()]
    return [
        {"block": block_nodes[0] % num_blocks, "nodes": block_nodes}
        for block_nodes in np.split(nodes, find_run_starts(nodes % num_blocks))[1:]
    ]


def _top_k_from_beams(beams: DataFrame, k: int) -> DataFrame:
    """Return the `k + 1` nearest nodes in each beam, including ties."""
    entry = inline(arrays_zip("beam", "scores")).alias("node", "score")
    return beams.select("walker", get("scores", k).alias("cut"), entry).where(
        "cut IS NULL OR score <= cut"
    )


def _ranked(
    index: NeighbourIndex, asked: DataFrame, met: DataFrame, k: int
) -> DataFrame:
    """Expand nodes to their member rows and keep the top `k` per query. Only a node's `k + 1` lowest ids can qualify."""
    member_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    eligible_members = index.members.withColumn("place", member_rank).where(
        col("place") <= k + 1
    )
    candidates = lookup_join(
        asked, lookup_join(met, eligible_members, ["node"]), ["walker"]
    ).where("vec_id <> query_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
