"""A bidirectional FM-index over a shard of a vocabulary, for use inside tasks.

The words form one cyclic text, each behind a delimiter. A pattern is an interval of suffix ranks in that text and one
of the same size in its reverse, and can grow at either end (Lam et al., BIBM 2009). The searches for one error are the
two-part search scheme of Kucherov, Salikhov and Tsur (CPM 2014). All searches of a block take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

DELIMITER = 0
LEFT, RIGHT = -1, 1
QUERY_BATCH_SIZE = 8192


class _PartialMatches(NamedTuple):
    """Partial matches: their query, the place `at` which it goes on, and their interval on this side and the other."""

    query: np.ndarray
    at: np.ndarray
    start: np.ndarray
    mirrored: np.ndarray
    size: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[_PartialMatches]) -> _PartialMatches:
        return cls(*map(np.concatenate, zip(*parts)))

    def where(self, chosen: np.ndarray) -> _PartialMatches:
        places = np.flatnonzero(chosen)
        return _PartialMatches(*(column[places] for column in self))

    def moved(self, step: int) -> _PartialMatches:
        return self._replace(at=self.at + step)


class _BwtWaveletMatrix:
    """The Burrows-Wheeler transform of a cyclic text as a wavelet matrix, which puts a symbol before a pattern.

    The descent that ranks a symbol also counts the smaller ones, by which the interval of the other side moves.
    """

    def __init__(self, text: np.ndarray) -> None:
        bits = max(int(text.max()).bit_length(), 1)
        symbols = text[_build_suffix_array(text, bits) - 1]
        self._levels = []
        for bit in reversed(range(bits)):
            is_set = symbols >> bit & 1 == 1
            self._levels.append((bit, np.append(0, is_set.cumsum()).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        _, first_places, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._to_rank = counts.cumsum() - counts - first_places

    def extend(self, patterns: _PartialMatches, symbols: np.ndarray) -> _PartialMatches:
        for bit, ones in self._levels:
            patterns = _narrow_intervals(patterns, ones, symbols >> bit & 1)
        return patterns._replace(start=patterns.start + self._to_rank[symbols])

    def branch(self, patterns: _PartialMatches) -> tuple[_PartialMatches, np.ndarray]:
        """Every extension that occurs in the text, and its symbol."""
        symbols = np.zeros(len(patterns.query), np.int32)
        for bit, ones in self._levels:
            both = _PartialMatches.joined(
                [
                    _narrow_intervals(patterns, ones, 0),
                    _narrow_intervals(patterns, ones, 1),
                ]
            )
            patterns = both.where(both.size > 0)
            symbols = np.concatenate([symbols, symbols | 1 << bit])[both.size > 0]
        return patterns._replace(start=patterns.start + self._to_rank[symbols]), symbols


class WordIndex:
    """An index of distinct `words`, which must be given in code point order and be at least one."""

    def __init__(self, words: Sequence[str]) -> None:
        sizes = np.array([len(word) for word in words])
        firsts = (sizes + 1).cumsum() - sizes
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32) + 1
        codes[firsts - 1] = codes[-1] = DELIMITER
        self._text = ((np.bincount(codes) > 0).cumsum() - 1).astype(np.int32)[codes]
        self._middles = firsts + sizes // 2
        self._sides = {
            LEFT: _BwtWaveletMatrix(self._text[:-1]),
            RIGHT: _BwtWaveletMatrix(self._text[:0:-1]),
        }

    def near_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of the places of words, and of words that one replacement or one deletion makes of them.

        An insertion is a deletion from the other word. A pair can come more than once.
        """
        for first in range(0, len(self._middles), QUERY_BATCH_SIZE):
            queries = np.arange(
                first, min(first + QUERY_BATCH_SIZE, len(self._middles))
            )
            for exact_side in (LEFT, RIGHT):
                yield self._search(queries, exact_side)

    def _search(self, queries: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Match from the middle to the delimiter on one side exactly, and then to the other with exactly one error."""
        nowhere = np.zeros(len(queries), np.int64)
        empty = _PartialMatches(
            queries,
            self._from_middle(queries, side),
            nowhere,
            nowhere,
            nowhere + len(self._text) - 1,
        )
        half = self._to_delimiter(empty, side)
        exact = _PartialMatches(
            half.query,
            self._from_middle(half.query, -side),
            half.mirrored,
            half.start,
            half.size,
        )
        erred = []
        while len(exact.query):
            # One suffix of an exact pattern is always the query's own.
            exact = exact.where((exact.size > 1) & (self._text[exact.at] != DELIMITER))
            # Deleting any symbol of a run gives the same word, so only the last is tried.
            erred.append(
                exact.where(self._text[exact.at] != self._text[exact.at - side])
            )
            longer, symbols = self._sides[-side].branch(exact)
            same = symbols == self._text[longer.at]
            erred.append(longer.where(~same & (symbols != DELIMITER)))
            exact = longer.where(same).moved(-side)
        found = self._to_delimiter(_PartialMatches.joined(erred).moved(-side), -side)
        # The suffixes that begin with a delimiter rank first, in the order of their words.
        return found.query, found.start if side == RIGHT else found.mirrored

    def _from_middle(self, queries: np.ndarray, side: int) -> np.ndarray:
        return self._middles[queries] + min(side, 0)

    def _to_delimiter(self, patterns: _PartialMatches, side: int) -> _PartialMatches:
        """Those patterns that the rest of their query on one side, with its delimiter, extends without an error."""
        finished = [patterns.where(patterns.size < 0)]
        while len(patterns.query):
            symbols = self._text[patterns.at]
            patterns = self._sides[side].extend(patterns, symbols).moved(side)
            occurs = patterns.size > 0
            ends = symbols == DELIMITER
            if ends.any():
                finished.append(patterns.where(occurs & ends))
            patterns = patterns.where(occurs & ~ends)
        return _PartialMatches.joined(finished)


def _narrow_intervals(
    patterns: _PartialMatches, ones: np.ndarray, bit: np.ndarray | int
) -> _PartialMatches:
    """Narrow the intervals to the symbols with the given bit. The next level has those without it first."""
    before = ones[patterns.start]
    within = ones[patterns.start + patterns.size] - before
    without = patterns.size - within
    return patterns._replace(
        start=np.where(
            bit, before + (len(ones) - 1 - int(ones[-1])), patterns.start - before
        ),
        mirrored=patterns.mirrored + bit * without,
        size=np.where(bit, within, without),
    )


def _build_suffix_array(text: np.ndarray, bits: int) -> np.ndarray:
    """The suffix array of a cyclic text that is no repetition of a shorter one, by prefix doubling."""
    keys, compared = text.astype(np.int64), 1
    while 2 * compared * bits < 64:
        keys = keys << compared * bits | np.roll(keys, -compared)
        compared *= 2
    while True:
        order = keys.argsort()
        steps = np.append(0, np.diff(keys[order]) != 0).cumsum()
        if steps[-1] == len(text) - 1:
            return order
        ranks = np.empty_like(steps)
        ranks[order] = steps
        keys = ranks * len(text) + np.roll(ranks, -compared)
        compared *= 2
