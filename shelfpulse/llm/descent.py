"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011).

The graph is initialised from random groups. In each iteration, every node is the *hub* of its neighbours and reverse
neighbours. A join co-locates their vectors and they are compared pairwise (the local join), so each node gets its
neighbours' neighbours as candidates. Hubs are processed in blocks of bounded size, and a vector is sent once to each
block that needs it, so an iteration shuffles at most `2 * degree + 1` copies of the data and task size stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    get,
    inline,
    lit,
    mode,
    pmod,
    reverse,
    row_number,
    size,
    when,
    xxhash64,
)

from shelfpulse.llm.frames import materialize
from shelfpulse.llm.vectors import (
    compute_block_count,
    block_id_for_key,
    group_by_block,
    split_list_column,
    flatten_list_column,
    to_matrix,
    select_top_k_neighbours,
    filter_valid_vectors,
)
from shelfpulse.schemas import Table
from shelfpulse.session import new_work_path
from shelfpulse.sources.buckets import read_buckets, write_buckets

CANDIDATES_DDL = "node long, neighbours array<long>, distances array<float>"
GRAPH_DDL = f"{CANDIDATES_DDL}, fresh array<boolean>"

INITIAL_GROUPINGS = 2
INITIAL_GROUP_SIZE_FACTOR = 4
NUM_SHORTCUT_LINKS = 2


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour graph over deduplicated vectors.

    Identical vectors share one node, so duplicates neither fill each other's neighbour lists nor skew a task.
    `graph` holds each `node` with its `vector` and `links`, in files bucketed by node; `members` maps each node to
    its `vec_id`s.
    """

    graph: DataFrame
    members: DataFrame
    nodes: int
    dimension: int
    degree: int

    def fetch(self, node_ids: DataFrame) -> DataFrame:
        """Return the graph rows whose `node` is in `node_ids`. Only the distinct ids are shuffled, not the graph."""
        return self.graph.join(
            node_ids.select("node").distinct().hint("shuffle_hash"), "node", "left_semi"
        )


def build_index(
    embeddings: DataFrame, degree: int = 32, convergence_threshold: float = 0.1
) -> NeighbourIndex:
    """Index rows of `vec_id` and `embedding`, iterating until the fraction of new links is at most the threshold.

    Rows are skipped if the id is null, or if the vector is null, empty or zero, contains a null or non-finite value,
    or differs from the most common length. Duplicate rows count once. The index is stored in the shared work directory.
    """
    valid_rows = filter_valid_vectors(embeddings)
    dimension = valid_rows.agg(mode(size("vector"), True)).first()[0] or 1
    rows = valid_rows.where(size("vector") == dimension).withColumn(
        "node", xxhash64("vector")
    )
    vectors = materialize(
        rows.groupBy("node").agg(first("vector").alias("vector")), "index-vectors"
    )
    num_nodes = vectors.count()
    descent = _NNDescent(
        vectors,
        dimension,
        degree,
        compute_block_count(vectors, num_nodes * 2 * degree * dimension),
    )

    graph = initial_graph = materialize(
        descent.first_pass(num_nodes), "neighbour-graph"
    )
    while (
        graph.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0
    ) > convergence_threshold * num_nodes * degree:
        graph = materialize(descent.next_pass(graph), "neighbour-graph")

    # Keep a few of the initial random links so that a search can move between clusters that share no neighbours.
    shortcuts = initial_graph.select(
        "node", F.slice(reverse("neighbours"), 1, NUM_SHORTCUT_LINKS).alias("shortcuts")
    )
    links = array_except(concat("members", "shortcuts"), array("node")).alias("links")
    adjacency = (
        descent.neighbourhoods(graph)
        .withColumnRenamed("hub", "node")
        .join(shortcuts, "node")
    )
    return NeighbourIndex(
        _write_bucketed_graph(
            adjacency.join(vectors, "node").select("node", "vector", links)
        ),
        materialize(rows.select("node", "vec_id").distinct(), "index-members"),
        num_nodes,
        dimension,
        degree,
    )


def _write_bucketed_graph(graph: DataFrame) -> DataFrame:
    """Write the graph to the shared work directory with one bucket per shuffle partition, and read it back."""
    spark = graph.sparkSession
    table = Table(
        "neighbour_graph", ", ".join(map(" ".join, graph.dtypes)), bucketed_by=("node",)
    )
    path = f"{new_work_path(spark, 'index-graph')}/nodes"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_buckets(table, graph, path, num_buckets)
    return read_buckets(spark, table, [path], num_buckets).select(table.columns)


@dataclass(frozen=True)
class _NNDescent:
    vectors: DataFrame
    dimension: int
    degree: int
    blocks: int

    def first_pass(self, num_nodes: int) -> DataFrame:
        groups = max(num_nodes // (INITIAL_GROUP_SIZE_FACTOR * self.degree), 1)
        hub_ids = [
            pmod(xxhash64("node", lit(seed)), lit(groups)) + seed * groups
            for seed in range(INITIAL_GROUPINGS)
        ]
        assignments = self.vectors.select("node", explode(array(*hub_ids)).alias("hub"))
        groups = assignments.groupBy("hub").agg(collect_list("node").alias("members"))
        element_types = {"neighbours": "long", "distances": "float", "fresh": "boolean"}
        empty_graph = self.vectors.select(
            "node",
            *(
                array().cast(f"array<{dtype}>").alias(name)
                for name, dtype in element_types.items()
            ),
        )
        return self._improved(
            empty_graph, groups.withColumn("newcomers", col("members"))
        )

    def next_pass(self, graph: DataFrame) -> DataFrame:
        return self._improved(
            graph, self.neighbourhoods(graph).where("size(newcomers) > 0")
        )

    def neighbourhoods(self, graph: DataFrame) -> DataFrame:
        """Return each `hub` with its `members`: itself, its neighbours and its `degree` nearest reverse neighbours.

        Spark also applies the rank limit before the shuffle, so nodes with a high in-degree do not cause skew.
        """
        link = inline(arrays_zip("neighbours", "distances", "fresh")).alias(
            "other", "distance", "fresh"
        )
        links = graph.select("node", link)
        rank = row_number().over(
            Window.partitionBy("other").orderBy("distance", "node")
        )
        incoming = (
            links.withColumn("rank", rank)
            .where(col("rank") <= self.degree)
            .groupBy("other")
        )
        incoming = incoming.agg(
            collect_list("node").alias("sources"),
            collect_list(when(col("fresh"), col("node"))).alias("new"),
        )
        graph_with_incoming = graph.join(
            incoming.withColumnRenamed("other", "node"), "node", "left"
        )
        new_neighbours = F.filter("neighbours", lambda _, index: col("fresh")[index])
        members = concat(array("node"), "neighbours", coalesce("sources", array()))
        return graph_with_incoming.select(
            col("node").alias("hub"),
            array_distinct(members).alias("members"),
            concat(new_neighbours, coalesce("new", array())).alias("newcomers"),
        )

    def _improved(self, graph: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
        dimension, degree = self.dimension, self.degree
        hubs = materialize(
            neighbourhoods.select(block_id_for_key(col("hub"), self.blocks), "*"),
            "neighbourhoods",
        )
        radius = coalesce(get("distances", degree - 1), lit(float("inf"))).alias(
            "radius"
        )
        node_vectors = graph.select("node", radius).join(self.vectors, "node")
        node_blocks = hubs.select("block", explode("members").alias("node"))
        node_blocks = node_blocks.groupBy("node").agg(
            collect_set("block").alias("blocks")
        )
        block_vectors = node_blocks.join(node_vectors, "node").select(
            explode("blocks").alias("block"), *node_vectors.columns
        )

        def generate_candidates(hubs: pa.Table, members: pa.Table) -> pa.Table:
            return _local_join(
                hubs.sort_by("hub"), members.sort_by("node"), dimension, degree
            )

        def merge_candidates(
            neighbour_lists: pa.Table, candidates: pa.Table
        ) -> pa.Table:
            return _merge_neighbour_lists(neighbour_lists, candidates, degree)

        hubs, block_vectors = (
            group_by_block(df, "block", self.blocks) for df in (hubs, block_vectors)
        )
        candidates = group_by_block(
            hubs.cogroup(block_vectors).applyInArrow(
                generate_candidates, CANDIDATES_DDL
            ),
            "node",
            self.blocks,
        )
        return (
            group_by_block(graph, "node", self.blocks)
            .cogroup(candidates)
            .applyInArrow(merge_candidates, GRAPH_DDL)
        )


def _local_join(
    hubs: pa.Table, members: pa.Table, dimension: int, degree: int
) -> pa.Table:
    """For each node in a block, find the nearest members of its hubs that are closer than its farthest neighbour.

    Pairs in which neither member is new are skipped, because an earlier iteration already compared them.
    """
    ids = members["node"].to_numpy()
    radii = members["radius"].to_numpy()
    vectors = to_matrix(members["vector"], dimension)
    candidate_links = []
    for member_ids, new_member_ids in zip(
        split_list_column(hubs["members"]), split_list_column(hubs["newcomers"])
    ):
        rows = ids.searchsorted(np.sort(member_ids))
        points = vectors[rows].astype(np.float64)
        points -= points.mean(axis=0)
        dot_products = points @ points.T
        distances = np.sqrt(
            np.maximum(
                dot_products.diagonal()[:, None]
                + dot_products.diagonal()
                - 2 * dot_products,
                0,
            )
        )
        np.fill_diagonal(distances, np.inf)
        is_new = np.zeros(len(rows), bool)
        is_new[ids[rows].searchsorted(new_member_ids)] = True
        is_candidate = (distances < radii[rows, None]) & (is_new[:, None] | is_new)
        if is_candidate.sum(axis=1).max() > degree:
            is_candidate &= (
                distances <= np.partition(distances, degree - 1)[:, degree - 1, None]
            )
        src, dst = is_candidate.nonzero()
        candidate_links.append(
            (rows[src], rows[dst], distances[is_candidate].astype(np.float32))
        )
    src, dst, distances = map(np.concatenate, zip(*candidate_links))
    return _build_neighbour_lists(ids[src], ids[dst], distances, degree)


def _merge_neighbour_lists(
    neighbour_lists: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Keep the `degree` nearest of each node's current neighbours and candidates, flagging new ones as `fresh`."""
    columns = ["node", "neighbours", "distances"]
    combined = pa.concat_tables(
        [
            neighbour_lists.select(columns),
            candidates.select(columns).cast(neighbour_lists.select(columns).schema),
        ]
    )
    (neighbours, offsets), (distances, _) = flatten_list_column(
        combined["neighbours"]
    ), flatten_list_column(combined["distances"])
    nodes = np.repeat(combined["node"].to_numpy(), np.diff(offsets))
    merged = _build_neighbour_lists(
        nodes,
        neighbours,
        distances,
        degree,
        fresh=np.arange(len(nodes)) >= offsets[len(neighbour_lists)],
    )
    isolated_nodes = neighbour_lists.filter(
        ~np.isin(neighbour_lists["node"].to_numpy(), merged["node"].to_numpy())
    )
    return pa.concat_tables(
        [merged, isolated_nodes.select(merged.column_names).cast(merged.schema)]
    )


def _build_neighbour_lists(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    degree: int,
    **extra_columns: np.ndarray,
) -> pa.Table:
    top_k_indices, offsets = select_top_k_neighbours(
        nodes, neighbours, distances, degree
    )
    columns = {"neighbours": neighbours, "distances": distances, **extra_columns}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[top_k_indices])
        for name, values in columns.items()
    }
    return pa.table({"node": nodes[top_k_indices[offsets[:-1]]], **list_columns})
