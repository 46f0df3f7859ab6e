"""Link all 64-bit fingerprints within a given Hamming distance, using a vantage-point tree.

Each node splits its *primary* points at the median distance from a vantage point (Yianilos, SODA 1993). By the triangle
inequality, if two fingerprints are within `max_distance` of each other, their distances to the vantage point differ by
at most `max_distance`. Only points near the boundary therefore need to be copied to the other branch, as *replicas*.
The top of the tree partitions fingerprints into shards, and each task builds the rest of the tree over its own shard.
The result is exact regardless of the shape of the tree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfpulse.llm.frames import uniform
from shelfpulse.operators.joins import repartition_without_coalescing

MIN_SHARD_SIZE = 256
SAMPLES_PER_SHARD = 32
MAX_REPLICAS_PER_PRIMARY = 8

LEAF_SIZE = 128
COMPARISON_BATCH_SIZE = 1 << 17
EDGE_BATCH_SIZE = 1 << 20


class Branch(NamedTuple):
    """The points of a subtree. Primaries (`residents`) are compared with each other and with replicas (`visitors`)."""

    residents: np.ndarray
    visitors: np.ndarray


class VantageSplit(NamedTuple):
    vantage: np.uint64
    radius: int

    @classmethod
    def halving(cls, points: np.ndarray) -> VantageSplit:
        """Build a median split of two or more distinct points, using the candidate with the most distance variance."""
        sample = points[:: max(len(points) // 128, 1)]
        candidates = sample[:: max(len(sample) // 8, 1)]
        vantage = candidates[
            np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
        ]
        cumulative_counts = np.bincount(np.bitwise_count(points ^ vantage)).cumsum()[
            :-1
        ]
        return cls(vantage, int(np.abs(2 * cumulative_counts - len(points)).argmin()))

    def apply(self, branch: Branch, max_distance: int) -> tuple[Branch, Branch]:
        """Return the inner and outer branches. Of two primaries on opposite sides, only the outer one is replicated."""
        primaries, replicas = branch
        primary_margin, replica_margin = (
            np.bitwise_count(points ^ self.vantage).astype(np.int16) - self.radius
            for points in branch
        )
        new_replicas = primaries[
            (primary_margin > 0) & (primary_margin <= max_distance)
        ]
        inner = Branch(
            primaries[primary_margin <= 0],
            np.concatenate([replicas[replica_margin <= max_distance], new_replicas]),
        )
        return inner, Branch(
            primaries[primary_margin > 0], replicas[replica_margin > -max_distance]
        )


class Shard(NamedTuple):
    """A leaf of the partition tree. Its replicas are split across `slices` tasks, each of which gets all primaries."""

    number: int
    slices: int


class InternalNode(NamedTuple):
    split: VantageSplit
    children: list[InternalNode | Shard]


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 1 << 17,
    sample_size: int = 1 << 20,
) -> DataFrame:
    """Return (`node`, `lower`) edges with the same connected components as the graph of pairs within `max_distance`.

    `fingerprints` must hold distinct `fingerprint` values and is scanned three times. Each task returns a spanning
    forest of the pairs it finds, so a dense cluster produces a linear number of edges. Shards target `shard_size`
    primaries, or fewer if needed to use all cores. Shard boundaries come from a sample of at most `sample_size`
    fingerprints, which affects only load balance.
    """
    fingerprints = fingerprints.select("fingerprint")
    total = fingerprints.count()
    cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    target_shard_size = min(shard_size, max(total // (2 * cores), MIN_SHARD_SIZE))
    fraction = min(SAMPLES_PER_SHARD / target_shard_size, sample_size / max(total, 1))
    sample = np.sort(
        _fingerprints_to_numpy(
            fingerprints.where(uniform("fingerprint") < fraction)
            .limit(sample_size)
            .toArrow()
        )
    )
    tree = _build_partition_tree(
        Branch(sample, sample[:0]), max_distance, itertools.count()
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in map(_fingerprints_to_numpy, batches):
            yield from _route_to_shards(tree, Branch(points, points[:0]), max_distance)

    def build_shard_edges(shard: pa.Table) -> pa.Table:
        points = _fingerprints_to_numpy(shard)
        is_primary = shard["resident"].to_numpy()
        node, lower = build_spanning_forest(
            points,
            find_close_pairs(
                Branch(points[is_primary], points[~is_primary]), max_distance
            ),
        )
        return pa.table({"node": node, "lower": lower})

    sharded = fingerprints.mapInArrow(
        assign_shards, "shard long, slice long, resident boolean, fingerprint long"
    )
    return (
        repartition_without_coalescing(sharded, ["shard", "slice"])
        .groupBy("shard", "slice")
        .applyInArrow(build_shard_edges, "node long, lower long")
    )


def find_close_pairs(branch: Branch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays pairing each primary with every other fingerprint of the branch within `max_distance`."""
    stack = [branch]
    while stack:
        primaries, replicas = branch = stack.pop()
        if len(primaries) > LEAF_SIZE:
            stack += VantageSplit.halving(primaries).apply(branch, max_distance)
            continue
        candidates = np.concatenate([primaries, replicas])
        for block in np.array_split(
            candidates, 1 + len(primaries) * len(candidates) // COMPARISON_BATCH_SIZE
        ):
            matches = np.flatnonzero(
                np.bitwise_count(primaries[:, None] ^ block) <= max_distance
            )
            pairs = np.stack(
                [primaries[matches // len(block)], block[matches % len(block)]]
            )
            yield pairs[:, pairs[0] != pairs[1]]


def build_spanning_forest(
    points: np.ndarray, pairs: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root point to the minimum of its connected component, as signed integers."""
    points = np.sort(points.view(np.int64))
    roots = np.arange(len(points))
    pending_edges = [np.empty((2, 0), np.intp)]
    pending_count = 0
    for batch in pairs:
        pending_edges.append(points.searchsorted(batch.view(np.int64)))
        if (pending_count := pending_count + batch.shape[1]) >= EDGE_BATCH_SIZE:
            roots = _union_components(roots, np.hstack(pending_edges))
            pending_edges = pending_edges[:1]
            pending_count = 0
    component_min = points[_union_components(roots, np.hstack(pending_edges))]
    return points[component_min < points], component_min[component_min < points]


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _fingerprints_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_partition_tree(
    sample: Branch, max_distance: int, shard_ids: Iterator[int]
) -> InternalNode | Shard:
    if len(sample.residents) <= SAMPLES_PER_SHARD:
        return Shard(
            next(shard_ids),
            1 + len(sample.visitors) // (MAX_REPLICAS_PER_PRIMARY * SAMPLES_PER_SHARD),
        )
    split = VantageSplit.halving(sample.residents)
    return InternalNode(
        split,
        [
            _build_partition_tree(branch, max_distance, shard_ids)
            for branch in split.apply(sample, max_distance)
        ],
    )


def _route_to_shards(
    tree: InternalNode | Shard, branch: Branch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    primaries, replicas = branch
    if not len(primaries) and not len(replicas):
        return
    if isinstance(tree, InternalNode):
        for child, child_branch in zip(
            tree.children, tree.split.apply(branch, max_distance)
        ):
            yield from _route_to_shards(child, child_branch, max_distance)
        return
    points = np.concatenate([np.repeat(primaries, tree.slices), replicas]).view(
        np.int64
    )
    # The value modulo a large prime depends on all bits, so a cluster of similar replicas is distributed evenly.
    slice_keys = np.concatenate(
        [
            np.tile(np.arange(tree.slices), len(primaries)),
            replicas.view(np.int64) % 1_000_003,
        ]
    )
    yield pa.record_batch(
        {
            "shard": np.full(len(points), tree.number),
            "slice": slice_keys % tree.slices,
            "resident": np.arange(len(points)) < len(primaries) * tree.slices,
            "fingerprint": points,
        }
    )
