"""Secret detection using three fixed regex rules and formats inferred from known credentials.

A probabilistic automaton is fitted for each kind of labelled credential. Every candidate token is then scored by its
log-likelihood ratio against a background model of ordinary text, which detects keys that have no preceding keyword.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, inline

from shelfpulse.llm.automata import Automaton, infer_automaton
from shelfpulse.llm.characters import MAX_CHUNK_LENGTH
from shelfpulse.llm.frames import make_batched_udf, sample_per_label
from shelfpulse.llm.token_sweep import SegmentRun, find_best_tokens

# Each rule is (kind, regex whose first group captures the secret, minimum secret length).
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f][0-9a-f]{31,})", 32),
)
INFERRED_KIND = "inferred"

# Token boundaries never fall between two key characters. Any other character may be part of a token or delimit it.
KEY_CHARACTERS = r"A-Za-z0-9+/_\-"
SEGMENT_PATTERN = re.compile(f"[{KEY_CHARACTERS}]+|.", re.DOTALL)

LENGTH_TOLERANCE = 1.25
BITS_TOLERANCE = 1.1

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, format: string, score: double, lead: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    format: str | None = None
    score: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class SecretFormat:
    """An automaton with limits on token length and bits per character, derived from its training examples."""

    automaton: Automaton
    lengths: range
    most_bits_per_character: float

    @classmethod
    def infer(cls, examples: list[str]) -> SecretFormat:
        automaton = infer_automaton(examples)
        lengths = [len(example) for example in examples]
        p99_bits_per_char = np.quantile(
            [automaton.bits(example) / len(example) for example in examples], 0.99
        )
        allowed_lengths = range(
            math.ceil(min(lengths) / LENGTH_TOLERANCE),
            int(max(lengths) * LENGTH_TOLERANCE) + 1,
        )
        return cls(
            automaton, allowed_lengths, float(p99_bits_per_char) * BITS_TOLERANCE
        )

    def bits(self, token: str) -> float:
        """Return the token's cost in bits under this format, or infinity if it is outside the format's limits."""
        bits = self.automaton.bits(token) if len(token) in self.lengths else math.inf
        return bits if bits <= self.most_bits_per_character * len(token) else math.inf


@dataclass(frozen=True)
class SecretModel:
    """Secret formats by kind, plus a background model giving the cost in bits of each byte bigram in ordinary text."""

    formats: dict[str, SecretFormat]
    ordinary_bits: np.ndarray

    def best_format(self, token: str) -> tuple[str | None, float]:
        """Return the token's most likely format and its log-likelihood ratio, in bits, against the background model."""
        bits, kind = min(
            ((fmt.bits(token), kind) for kind, fmt in self.formats.items()),
            default=(math.inf, None),
        )
        if bits == math.inf:
            return None, -math.inf
        return (
            kind,
            float(self.ordinary_bits[_encode_byte_bigrams(f" {token} ".encode())].sum())
            - bits,
        )

    def likely_tokens(self, text: str, min_score: float) -> Iterator[Span]:
        """Yield accepted tokens scoring at least `min_score` bits, ordered by end offset and including the best per end."""
        for run in self._runs.finditer(text) if self.formats else ():
            segments = SEGMENT_PATTERN.findall(run[0])
            if len(segments) > 1:
                segment_run = self._priced(segments, run.start())
                spans_per_format = (
                    self._swept(segment_run, kind, min_score)
                    for kind in sorted(self.formats)
                )
                yield from heapq.merge(*spans_per_format, key=lambda token: token.end)
            elif (best := self.best_format(run[0]))[1] >= min_score:
                yield Span(INFERRED_KIND, *run.span(), *best)

    def _swept(self, run: SegmentRun, kind: str, min_score: float) -> Iterator[Span]:
        fmt = self.formats[kind]
        tokens = find_best_tokens(
            run, fmt.automaton, fmt.lengths, fmt.most_bits_per_character, min_score
        )
        return (
            Span(INFERRED_KIND, start, end, kind, score) for start, end, score in tokens
        )

    def _priced(self, segments: list[str], start: int) -> SegmentRun:
        data, space = "".join(segments).encode(), ord(" ")
        codes = np.frombuffer(data, np.uint8)
        bigram_bits = self.ordinary_bits.reshape(256, 256)
        cumulative_bits = np.append(
            0, self.ordinary_bits[_encode_byte_bigrams(data)].cumsum(dtype=np.float64)
        )
        offsets = np.cumsum([0, *(len(segment.encode()) for segment in segments)])
        first_offsets = offsets[:-1]
        last_offsets = offsets[1:] - 1
        start_bits = (
            bigram_bits[space, codes[first_offsets]] - cumulative_bits[first_offsets]
        )
        end_bits = (
            cumulative_bits[last_offsets] + bigram_bits[codes[last_offsets], space]
        )
        return SegmentRun(
            segments,
            list(accumulate(map(len, segments), initial=start)),
            start_bits.tolist(),
            end_bits.tolist(),
        )

    @cached_property
    def _runs(self) -> re.Pattern:
        learned_chars = set().union(
            *(state for fmt in self.formats.values() for state in fmt.automaton.steps)
        )
        alphabet = f"[{KEY_CHARACTERS}{re.escape(''.join(sorted(learned_chars)))}]"
        min_length = min(fmt.lengths.start for fmt in self.formats.values())
        return re.compile(f"(?<!{alphabet}){alphabet}{{{min_length},}}")


def extract_rule_credentials(documents: DataFrame) -> DataFrame:
    """Extract labelled credentials from `text` using the fixed rules, one (`kind`, `value`) row per match."""

    def extract_credentials(text: str | None) -> list[tuple[str, str]]:
        return [
            (span.kind, text[span.start : span.end])
            for span in find_rule_spans(text or "")
        ]

    extract_udf = make_batched_udf(
        extract_credentials, "array<struct<kind: string, value: string>>"
    )
    return documents.select(inline(extract_udf("text")))


def fit_secret_formats(
    credentials: DataFrame,
    documents: DataFrame,
    sample_rows: int = 500,
    sample_characters: int = 50_000,
) -> SecretModel:
    """Infer a format for each `kind` of credential from its `value`s, ignoring null and empty values.

    Each automaton is trained on at most `sample_rows` distinct values and `sample_characters` characters in total.
    The background model is fitted on every `text` in `documents`.
    """
    examples = credentials.select("kind", col("value").alias("text")).where(
        "kind IS NOT NULL AND text <> ''"
    )
    sample = sample_per_label(examples, "kind", sample_rows, sample_characters)
    values_by_kind = (
        sample.groupBy("kind").agg(array_sort(collect_list("text"))).collect()
    )
    return SecretModel(
        {kind: SecretFormat.infer(values) for kind, values in values_by_kind},
        _fit_background_model(documents),
    )


def find_secrets(
    documents: DataFrame, model: SecretModel, min_score: float = 20.0
) -> DataFrame:
    """Add or replace a `secrets` column listing the spans detected in each row's full `text`.

    Each span has a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets. Spans are sorted by
    start, then in `SECRET_RULES` order. Spans from different rules may overlap. All other candidate tokens are scored.
    For each end offset and format, the best token becomes an `inferred` span with its `format` and `score` if it
    scores at least `min_score` bits. Overlapping inferred spans are merged, keeping the best format and score, but are
    never extended just to add trailing periods. Null and empty texts have no spans, duplicate rows get identical
    results, and empty input returns an empty result. Texts and punctuated runs within them may be of any length: each
    is scanned once per format.

    A span covers only the secret. The full rule match starts `lead` code points earlier, at an assignment's keyword.
    """

    def scan_text(text: str | None) -> list[Span]:
        text = text or ""
        spans = find_rule_spans(text)
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        inferred_spans = merge_overlapping_spans(
            text, model.likely_tokens(text, min_score)
        )
        spans += [
            span for span in inferred_spans if not covered[span.start : span.end].all()
        ]
        return sorted(spans, key=lambda span: span.start)

    return documents.withColumn(
        "secrets", make_batched_udf(scan_text, SPANS_SCHEMA)("text")
    )


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each group of overlapping `secrets` in `text` with a single mask. Null texts stay null."""

    def redact(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    return scanned.withColumn(
        "text", make_batched_udf(redact, "string")("text", "secrets")
    ).drop("secrets")


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, excluding secrets below the rule's minimum length."""
    return [
        Span(kind, *match.span(1), lead=match.start(1) - match.start())
        for kind, pattern, min_length in SECRET_RULES
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]


def merge_overlapping_spans(text: str, tokens: Iterable[Span]) -> list[Span]:
    """Merge overlapping tokens so that no part of a secret is left unredacted. `tokens` must be sorted by end offset."""
    spans = []
    for token in tokens:
        if (
            spans
            and spans[-1].start <= token.start < spans[-1].end
            and not text[spans[-1].end : token.end].strip(".")
        ):
            continue
        while spans and token.start < spans[-1].end:
            previous = spans.pop()
            best = previous if previous.score >= token.score else token
            token = Span(
                INFERRED_KIND,
                min(previous.start, token.start),
                token.end,
                best.format,
                best.score,
            )
        spans.append(token)
    return spans


def _encode_byte_bigrams(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    return codes[:-1].astype(np.intp) << 8 | codes[1:]


def _fit_background_model(documents: DataFrame) -> np.ndarray:
    """Fit a byte bigram model on all texts, pre-aggregating counts within each partition."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256 * 256, np.int64)
        for batch in batches:
            for text in batch["text"].drop_null():
                data = text.as_py()
                for start in range(0, len(data), MAX_CHUNK_LENGTH):
                    np.add.at(
                        counts,
                        _encode_byte_bigrams(
                            data[start : start + MAX_CHUNK_LENGTH + 1]
                        ),
                        1,
                    )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = documents.select(col("text").cast("binary")).mapInArrow(
        count_bigrams, "pair long, times long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    counts = np.ones((256, 256))
    counts.put(totals["pair"].to_numpy(), 1 + totals["times"].to_numpy())
    return (
        -np.log2(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32).ravel()
    )
