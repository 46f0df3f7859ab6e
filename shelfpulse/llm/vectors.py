"""Helpers for vectors and neighbour lists: validation, block partitioning and Arrow-to-NumPy conversion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, lit, pmod

from shelfpulse.llm.characters import find_run_starts
from shelfpulse.operators.joins import repartition_without_coalescing

VALUES_PER_BLOCK = 1 << 23
BLOCKS_PER_CORE = 4


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero `embedding`."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )


def compute_block_count(df: DataFrame, num_values: int) -> int:
    """Return enough blocks to keep all cores busy and to hold `num_values` with at most `VALUES_PER_BLOCK` each."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(BLOCKS_PER_CORE * cores, math.ceil(num_values / VALUES_PER_BLOCK))


def block_id_for_key(key: Column, num_blocks: int) -> Column:
    """Map a key to its block. Keys are hashes or sequential ids, so the modulo distributes them evenly."""
    return pmod(key, lit(num_blocks)).alias("block")


def group_by_block(df: DataFrame, key: str, num_blocks: int) -> GroupedData:
    """Group one side of a cogroup by block. Columns are re-aliased, as shared lineage makes them ambiguous to Spark."""
    with_block = df.withColumn("block", block_id_for_key(col(key), num_blocks))
    return repartition_without_coalescing(
        with_block.toDF(*with_block.columns), ["block"]
    ).groupBy("block")


def flatten_list_column(
    lists: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and its offsets: the start of each row, then the end of the last."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), np.append(
        0, lists.value_lengths().to_numpy().cumsum()
    )


def split_list_column(lists: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    values, offsets = flatten_list_column(lists)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def to_matrix(vectors: pa.ChunkedArray | pa.Array, dimension: int) -> np.ndarray:
    return flatten_list_column(vectors)[0].reshape(-1, dimension)


def euclidean_distances(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from `vector` to each row of `others`, in double precision."""
    return np.sqrt(np.square(others - vector.astype(np.float64)).sum(axis=1))


def select_top_k_neighbours(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of the edges to each node's `k` nearest distinct neighbours, and the per-node list offsets.

    For duplicate edges, the first occurrence is kept.
    """
    dense_ids = [np.unique(ids, return_inverse=True)[1] for ids in (nodes, neighbours)]
    _, edge_indices = np.unique(dense_ids[0] << 32 | dense_ids[1], return_index=True)
    edge_indices = edge_indices[
        np.lexsort([distances[edge_indices], dense_ids[0][edge_indices]])
    ]
    starts = find_run_starts(nodes[edge_indices])
    sizes = np.diff(starts, append=len(edge_indices))
    return edge_indices[
        np.arange(len(edge_indices)) - np.repeat(starts, sizes) < k
    ], np.append(0, np.minimum(sizes, k).cumsum())
