"""Executor-side helpers for processing texts as code point arrays and hashing their substrings."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np

SPACE = ord(" ")
MAX_CHUNK_LENGTH = 1 << 18

# Any large odd number works as the base; this is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

OTHER, DIGIT, MARK, LETTER = range(4)


def _build_char_type_table() -> np.ndarray:
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_types = np.select(
        [np.char.isalpha(chars), np.char.isdigit(chars)], [LETTER, DIGIT], OTHER
    )
    # The combining marks of all scripts are in the first two Unicode planes.
    char_types[
        [
            code_point
            for code_point in range(0x20000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = MARK
    return char_types.astype(np.uint8)


CHAR_TYPES = _build_char_type_table()


def iter_lowercase_chunks(text: str | None) -> Iterator[np.ndarray]:
    """Yield the lowercased text as space-padded code point arrays of bounded length, split at spaces where possible."""
    start = 0
    while text and start < len(text):
        end = start + MAX_CHUNK_LENGTH
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield np.frombuffer(
            f" {text[start:end].lower()} ".encode("utf-32-le"), np.uint32
        )
        start = end


class SubstringHasher:
    """Computes polynomial hashes of arbitrary substrings, each from the difference of two prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a 64-bit hash of `symbols[start:end]` for each start and end. The high bits are the best mixed."""
        if len(symbols) >= len(self._powers):
            self._powers = np.full(2 * len(symbols) + 1, HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                len(self._powers), pow(HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        hashes = (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
        hashes ^= hashes >> np.uint64(29)
        return hashes * np.uint64(HASH_BASE)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
