"""Score all candidate tokens in a run of punctuation-delimited segments in one left-to-right pass, on executors.

A run of n segments contains O(n^2) tokens. The automaton is deterministic, so tokens that reach the same state at the
same position have the same remaining cost and are merged into a single *path*. Each path uses sliding-window maxima to
keep only the start positions that can still be optimal. The pass therefore takes one step per character and active
state, regardless of token length.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from shelfpulse.llm.automata import Automaton


class SegmentRun(NamedTuple):
    """Text segments (`pieces`) and their boundary offsets (`edges`).

    As ordinary text, the token spanning segments i to j costs `opening[i] + closing[j]` bits.
    """

    pieces: list[str]
    edges: list[int]
    opening: list[float]
    closing: list[float]


class _MonotonicQueue(deque):
    """Sliding-window maximum over (start, value) pairs, with ascending starts and non-increasing values."""

    def offer(self, start: int, value: float) -> None:
        while self and self[-1][1] < value:
            self.pop()
        self.append((start, value))

    def absorb(self, other: _MonotonicQueue, shift: float) -> None:
        entries = [(start, value + shift) for start, value in other]
        while self and other and self[-1][0] > other[0][0]:
            entries.append(self.pop())
        for start, value in sorted(entries):
            self.offer(start, value)

    def best_from(self, min_start: int) -> tuple[int, float]:
        while self and self[0][0] < min_start:
            self.popleft()
        return self[0] if self else (min_start, -math.inf)


@dataclass(eq=False, slots=True)
class _AutomatonPath:
    """A path's cost in `bits` since its start. Once merged `into` an older path, `bits` is relative to that path."""

    bits: float = 0.0
    into: _AutomatonPath | None = None
    by_score: _MonotonicQueue | None = None
    by_thrift: _MonotonicQueue | None = None

    def followed(self) -> tuple[_AutomatonPath, float]:
        """Return the root path this one was merged into, and the total cost in bits since this path's start."""
        path, bits = self, self.bits
        while path.into:
            path = path.into
            bits += path.bits
        return path, bits

    def leaders(self) -> tuple[_MonotonicQueue, _MonotonicQueue]:
        if self.by_score is None:
            self.by_score, self.by_thrift = _MonotonicQueue(), _MonotonicQueue()
        return self.by_score, self.by_thrift

    def absorb(self, other: _AutomatonPath) -> None:
        other.into, other.bits = self, other.bits - self.bits
        if other.by_score is not None:
            for queue, other_queue in zip(self.leaders(), other.leaders()):
                queue.absorb(other_queue, -other.bits)


def find_best_tokens(
    run: SegmentRun,
    automaton: Automaton,
    lengths: range,
    max_bits_per_char: float,
    min_score: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield the start, end and score of the best valid token ending at each segment boundary, ordered by end.

    A token's score is the number of bits the automaton saves compared with ordinary text. A token is valid if its
    length is in `lengths`, it costs at most `max_bits_per_char` and it scores at least `min_score`. The tokens ending
    at a boundary are scanned linearly only if the top-scoring one exceeds the cost limit while another is within it.
    """
    segments, boundaries, opening, closing = run
    paths = {}
    too_short = deque()
    window = deque()
    window_start = 0
    for index, segment in enumerate(segments):
        too_short.append(_AutomatonPath())
        paths = _advance_paths([*paths.items(), (0, too_short[-1])], automaton, segment)
        end = boundaries[index + 1]
        while (
            too_short
            and end - boundaries[start := window_start + len(window)] >= lengths.start
        ):
            window.append(too_short.popleft())
            path, bits = window[-1].followed()
            if bits < math.inf:
                score_queue, slack_queue = path.leaders()
                score_queue.offer(start, path.bits - bits + opening[start])
                slack_queue.offer(
                    start, path.bits - bits - max_bits_per_char * boundaries[start]
                )
        while window and end - boundaries[window_start] >= lengths.stop:
            window.popleft()
            window_start += 1

        candidates = []
        for state, path in paths.items():
            if not path.by_score:
                continue
            end_cost = automaton.ending(state)
            start, partial_score = path.by_score.best_from(window_start)
            score = partial_score - path.bits - end_cost + closing[index]
            slack = (
                path.by_thrift.best_from(window_start)[1]
                - path.bits
                - end_cost
                + max_bits_per_char * end
            )
            if score < min_score or slack < 0:
                continue
            if opening[start] + closing[index] - score <= max_bits_per_char * (
                end - boundaries[start]
            ):
                candidates.append((score, start))
                continue
            for start, (root, bits) in enumerate(
                map(_AutomatonPath.followed, window), window_start
            ):
                if root is path and bits + end_cost <= max_bits_per_char * (
                    end - boundaries[start]
                ):
                    candidates.append(
                        (opening[start] + closing[index] - bits - end_cost, start)
                    )
        if candidates and (best := max(candidates))[0] >= min_score:
            yield boundaries[best[1]], end, best[0]


def _advance_paths(
    paths: list[tuple[int, _AutomatonPath]], automaton: Automaton, segment: str
) -> dict[int, _AutomatonPath]:
    """Advance paths over `segment` and key them by new state, oldest first. Converging paths merge into the oldest."""
    paths_by_state = {}
    for state, path in paths:
        bits, state = automaton.read(segment, state)
        path.bits += bits
        if bits < math.inf and paths_by_state.setdefault(state, path) is not path:
            paths_by_state[state].absorb(path)
    return paths_by_state
