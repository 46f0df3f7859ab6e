"""Suffix array construction for one shard of bytes, and q-gram minimizers for partitioning windows into shards."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfpulse.llm.characters import MAX_CHUNK_LENGTH, SubstringHasher, find_run_starts

INITIAL_GRAM_LENGTH = 8


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same minimizer. `echoed` flags q-grams that repeat within the chunk."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    echoed: np.ndarray


def build_suffix_buckets(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data` sorted to `depth` bytes, and the start index of each suffix's bucket in it.

    Two suffixes share a bucket if and only if their first `depth` bytes are equal, with zero padding past the end.

    Implements the bucket-pointer refinement of Schuermann and Stoye (Software: Practice and Experience, 2007).
    Suffixes are first bucketed by their leading q-gram. Each bucket with more than one suffix is then sorted by the
    bucket pointers of the suffixes at a given offset, and split. The updated pointers are the sort keys of the next
    pass, so each pass can double the sorted prefix length. Suffixes in singleton buckets are never processed again.
    """
    size = len(data) + depth
    sorted_depth = min(INITIAL_GRAM_LENGTH, depth)
    padded = np.concatenate([data, np.zeros(depth + INITIAL_GRAM_LENGTH, np.uint8)])
    keys = np.ndarray(size, ">u8", padded, strides=1) >> np.uint64(
        8 * (INITIAL_GRAM_LENGTH - sorted_depth)
    )
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    bucket_pointers = np.empty(size, np.int64)
    while True:
        sort_order = keys.argsort()
        suffix_array[tied_indices] = suffixes = suffix_array[tied_indices][sort_order]
        bucket_starts = find_run_starts(keys[sort_order])
        bucket_sizes = np.diff(bucket_starts, append=len(tied_indices))
        bucket_pointers[suffixes] = np.repeat(tied_indices[bucket_starts], bucket_sizes)
        is_tied = np.repeat(bucket_sizes > 1, bucket_sizes)
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        if sorted_depth == depth or not len(tied_indices):
            return suffix_array, bucket_pointers[: len(data)]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = bucket_pointers[suffixes] * size + bucket_pointers.take(
            suffixes + offset, mode="clip"
        )
        sorted_depth += offset


def iter_minimizer_runs(
    data: np.ndarray, window_length: int, num_grams: int, hasher: SubstringHasher
) -> Iterator[MinimizerRuns]:
    """Group all windows of `window_length` bytes into runs by minimizer, the minimum hash of their `num_grams` q-grams.

    The minimizer depends only on a window's bytes, so identical windows get the same anchor regardless of position.
    """
    gram_length = window_length - num_grams + 1
    for chunk_start in range(0, len(data) - window_length + 1, MAX_CHUNK_LENGTH):
        chunk = data[chunk_start : chunk_start + MAX_CHUNK_LENGTH + window_length - 1]
        minimizers = hashes = hasher(
            chunk, slice(len(chunk) - gram_length + 1), slice(gram_length, None)
        ).view(np.int64)
        covered = 1
        while step := min(covered, num_grams - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        run_starts = find_run_starts(minimizers)
        anchors = minimizers[run_starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        is_repeated = (
            candidates.searchsorted(anchors, "right") - candidates.searchsorted(anchors)
            > 1
        )
        yield MinimizerRuns(
            chunk_start + run_starts,
            np.diff(run_starts, append=len(minimizers)),
            anchors,
            is_repeated,
        )
