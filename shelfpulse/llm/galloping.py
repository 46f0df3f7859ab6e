"""Galloping intersection of two sorted arrays of token end offsets (Bentley and Yao, IPL 1976), run inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE_LENGTH = 96


@dataclass(frozen=True)
class Intersection:
    """The result of searching the longer array for each offset in the shorter one.

    `ranks` holds the insertion indices, `common` flags exact matches, and `a_drives` is true if A is the shorter array.
    """

    ranks: np.ndarray
    common: np.ndarray
    a_drives: bool

    @classmethod
    def of(cls, a_ends: np.ndarray, b_ends: np.ndarray) -> Intersection:
        """Intersect two arrays, which must be strictly increasing and end at the same offset."""
        a_is_shorter = len(a_ends) <= len(b_ends)
        shorter, longer = (a_ends, b_ends) if a_is_shorter else (b_ends, a_ends)
        ranks = galloping_search(shorter, longer)
        return cls(ranks, longer[ranks] == shorter, a_is_shorter)

    def cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative token counts of A and B at each shared end offset."""
        match_indices = np.flatnonzero(self.common)
        return self._by_side(match_indices + 1, self.ranks[match_indices] + 1)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B indices of all overlapping token pairs, in text order.

        A token in the shorter array overlaps the tokens from the previous token's rank through its own, excluding
        any that ends at the same offset as the previous token.
        """
        overlap_counts = self.ranks + 1
        overlap_counts[1:] -= self.ranks[:-1] + self.common[:-1]
        shorter_indices = np.repeat(np.arange(len(overlap_counts)), overlap_counts)
        return self._by_side(
            shorter_indices,
            np.arange(len(shorter_indices))
            + (self.ranks + 1 - overlap_counts.cumsum())[shorter_indices],
        )

    def _by_side(
        self, shorter_side: np.ndarray, longer_side: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (shorter_side, longer_side)
            if self.a_drives
            else (longer_side, shorter_side)
        )


def galloping_search(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the first value >= each target. Both arrays must be sorted, and such a value must exist.

    `targets` is split into lanes that are searched in lockstep. Within a lane, each search resumes from the last result.
    """
    lanes = (
        np.pad(targets, (0, -len(targets) % LANE_LENGTH))
        .reshape(-1, LANE_LENGTH)
        .T.copy()
    )
    ranks = np.empty(lanes.shape, np.int64)
    cursors = np.zeros(lanes.shape[1], np.int64)
    for step, step_targets in enumerate(lanes):
        cursors = ranks[step] = _exponential_search(cursors, step_targets, values)
    return ranks.T.ravel()[: len(targets)]


def _exponential_search(
    starts: np.ndarray, targets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Double the stride until each target is reached or passed, then binary search the last interval."""
    low = starts.copy()
    high = starts.copy()
    stride = 1
    galloping_lanes = np.flatnonzero(values[high] < targets)
    while len(galloping_lanes):
        prev_probes = high[galloping_lanes]
        low[galloping_lanes] = prev_probes + 1
        high[galloping_lanes] = probes = np.minimum(
            prev_probes + stride, len(values) - 1
        )
        galloping_lanes = galloping_lanes[values[probes] < targets[galloping_lanes]]
        stride *= 2
    bisecting_lanes = np.flatnonzero(low < high)
    while len(bisecting_lanes):
        lows = low[bisecting_lanes]
        highs = high[bisecting_lanes]
        midpoints = (lows + highs) >> 1
        below_target = values[midpoints] < targets[bisecting_lanes]
        low[bisecting_lanes] = lows = np.where(below_target, midpoints + 1, lows)
        high[bisecting_lanes] = highs = np.where(below_target, highs, midpoints)
        bisecting_lanes = bisecting_lanes[lows < highs]
    return high
