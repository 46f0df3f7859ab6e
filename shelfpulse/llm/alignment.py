"""Align the tokens that two tokenizers, A and B, produce for the same texts, for cross-vocabulary distillation.

Token end offsets (in bytes) shared by both tokenizers split a text into *groups*. A *link* is an A token and a B token
whose byte ranges overlap. Both are computed by a galloping intersection of the two lists of token end offsets.

    corpus = encode_corpus(documents, TokenizerFile.read(teacher_path), TokenizerFile.read(student_path))
    aligned, counts = align_tokens(corpus), count_links(corpus)
    support = compute_link_support(corpus, counts)

Encoding is the expensive step, so the token ids are materialized once. Alignment is cheap and produces several times
as much data, so each consumer recomputes it. Texts and tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    monotonically_increasing_id,
    try_validate_utf8,
)

from shelfpulse.llm.characters import find_run_starts
from shelfpulse.llm.encoders import (
    Encoder,
    TokenizerFile,
    get_token_id_dtype,
    encode_to_packed_ids,
)
from shelfpulse.llm.frames import materialize
from shelfpulse.llm.galloping import Intersection
from shelfpulse.operators.joins import lookup_join

TEXT_BATCH_BYTES = 1 << 24
ID_BATCH_BYTES = 1 << 19
MAX_BUFFERED_PAIRS = 1 << 22
MAX_BROADCAST_PAIRS = 1 << 20


@dataclass(frozen=True)
class EncodedCorpus:
    """A table of `row_id`, `doc_id` and packed token ids, plus the byte length of every token in each vocabulary."""

    table: DataFrame
    token_bytes: tuple[np.ndarray, np.ndarray]

    @property
    def key_ddl(self) -> str:
        return (
            f"row_id long, doc_id {self.table.schema['doc_id'].dataType.simpleString()}"
        )

    def pair(self) -> Column:
        """Combine `a_id` and `b_id` into a single integer key."""
        return (
            col("a_id").cast("long") * len(self.token_bytes[1]) + col("b_id")
        ).alias("pair")


def encode_corpus(
    documents: DataFrame, a: TokenizerFile, b: TokenizerFile
) -> EncodedCorpus:
    """Encode the full `text`, prefixed with a space, with both tokenizers and without special tokens.

    A text gets no tokens if it is null or empty, or if either tokenizer's output does not reproduce its exact bytes.
    Each row is a document with its own `row_id`, so duplicate rows and null or duplicate ids stay distinct. Only
    `doc_id` and `text` are read. Empty input gives empty results in every downstream step. A task holds either one very
    long text or a size-bounded batch of shorter ones in memory at a time.
    """
    tokenizer_files = documents.sparkSession.sparkContext.broadcast(
        [(file.suffix, file.content) for file in (a, b)]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoders = [Encoder(TokenizerFile(*file)) for file in tokenizer_files.value]
        for batch in _rebatch_by_size(batches, "text", TEXT_BATCH_BYTES):
            columns = [batch["doc_id"], *encode_to_packed_ids(batch["text"], encoders)]
            yield pa.record_batch(columns, ["doc_id", "a_tokens", "b_tokens"])
            pa.default_memory_pool().release_unused()

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, a_tokens binary, b_tokens binary"
    encoded_df = documents.select(
        "doc_id", try_validate_utf8("text").alias("text")
    ).mapInArrow(encode_partition, schema)
    table = materialize(
        encoded_df.select(monotonically_increasing_id().alias("row_id"), "*"),
        "token-ids",
    )
    return EncodedCorpus(table, (Encoder(a).token_bytes, Encoder(b).token_bytes))


def align_tokens(corpus: EncodedCorpus) -> DataFrame:
    """Return one row per document with `row_id`, `doc_id`, six alignment arrays and `groups`.

    `a_ids` and `b_ids` hold the token ids. Group g is `a_ids[a_cuts[g - 1]:a_cuts[g]]` plus the corresponding slice of
    `b_ids` by `b_cuts`. A token i is linked to the B tokens from `first_b[i]` to `last_b[i]`, inclusive. Indices are
    zero-based. `groups` serializes the groups as decimal ids, e.g. `a1,a2|b1;a3|b2,b3`. The arrays and `groups` are
    empty for a document without tokens.
    """
    array_columns = ["a_ids", "b_ids", "a_cuts", "b_cuts", "first_b", "last_b"]
    token_bytes = corpus.token_bytes

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialize_groups = _GroupSerializer(max(map(len, token_bytes)))
        for keys, a, b, intersection in _align_batches(batches, token_bytes):
            (a_cuts, b_cuts), (a_indices, b_indices) = (
                intersection.cuts(),
                intersection.links(),
            )
            group_offsets = a_cuts.searchsorted(a.offsets, "right")
            first_links = find_run_starts(a_indices)
            last_links = np.append(first_links, len(a_indices))[1:] - 1
            arrays = [
                _to_list_array(a.offsets, a.ids),
                _to_list_array(b.offsets, b.ids),
                _to_list_array(group_offsets, a_cuts, a.offsets),
                _to_list_array(group_offsets, b_cuts, b.offsets),
                _to_list_array(a.offsets, b_indices[first_links], b.offsets),
                _to_list_array(a.offsets, b_indices[last_links], b.offsets),
                serialize_groups(a, b, a_cuts, b_cuts),
            ]
            yield pa.record_batch(
                [*keys.columns, *arrays], [*keys.column_names, *array_columns, "groups"]
            )

    arrays_ddl = ", ".join(f"{name} array<int>" for name in array_columns)
    return corpus.table.mapInArrow(
        align_partition, f"{corpus.key_ddl}, {arrays_ddl}, groups string"
    )


def count_links(corpus: EncodedCorpus) -> DataFrame:
    """Return each linked (`a_id`, `b_id`) pair with the number of `documents` that contain the link.

    `best` flags the pairs with the highest count for their A id, including ties. Each task pre-aggregates its own
    documents, so even the most frequent pair adds only one row per task to the shuffle.
    """
    token_bytes = corpus.token_bytes
    b_vocab_size = len(corpus.token_bytes[1])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in _align_batches(batches, token_bytes):
            buffer.append(
                np.unique(
                    _count_distinct_links(batch, b_vocab_size).pairs, return_counts=True
                )
            )
            if sum(len(pairs) for pairs, _ in buffer) > MAX_BUFFERED_PAIRS:
                yield _merge_pair_counts(buffer)
                buffer = []
        if buffer:
            yield _merge_pair_counts(buffer)

    partial_counts = corpus.table.mapInArrow(
        count_partition, "pair long, documents long"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("documents").alias("documents"))
    counts = totals.selectExpr(
        f"int(pair div {b_vocab_size}) AS a_id",
        f"int(pair % {b_vocab_size}) AS b_id",
        "documents",
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(
        counts.withColumn("best", col("documents") == max_count), "link-counts"
    )


def compute_link_support(
    corpus: EncodedCorpus,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Measure how common each document's links are in `counts`, the output of `count_links` for this or another corpus.

    Returns one row per `row_id` and `doc_id` with `n_links` (total links), `n_best` (links whose pair is flagged best)
    and `count_sum` (sum of the links' pair counts). Pairs missing from `counts` count as 0, and a document without
    tokens gets all zeros.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast and looked up map-side. Only links of rarer
    pairs go through a shuffle join, which therefore has no hot keys. The limit does not affect the result.
    """
    token_bytes = corpus.token_bytes
    b_vocab_size = len(corpus.token_bytes[1])
    counts = counts.select(
        corpus.pair(), "documents", col("best").cast("long").alias("best")
    )
    is_common = col("documents") >= _find_count_threshold(counts, max_broadcast_pairs)
    common_pairs = counts.where(is_common).toArrow().sort_by("pair")
    # Append a sentinel that matches no pair so that searchsorted always returns a valid index.
    columns = [
        np.append(column.to_numpy(), np.iinfo(np.int64).max)
        for column in common_pairs.columns
    ]
    broadcast_lookup = counts.sparkSession.sparkContext.broadcast(columns)

    def look_up_common_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs, doc_counts, is_best = broadcast_lookup.value
        for batch in _align_batches(batches, token_bytes):
            links, num_rows = _count_distinct_links(batch, b_vocab_size), len(
                batch.keys
            )
            indices = pairs.searchsorted(links.pairs)
            is_matched = pairs[indices] == links.pairs
            matched_counts = links.times * is_matched
            sums = [
                _sum_by_index(links.rows, matched_counts * weight, num_rows)
                for weight in (1, is_best[indices], doc_counts[indices])
            ]
            rare_indices = np.flatnonzero(~is_matched)
            rare_indices = rare_indices[links.rows[rare_indices].argsort(kind="stable")]
            entries = pa.StructArray.from_arrays(
                [links.pairs[rare_indices], links.times[rare_indices]],
                ["pair", "times"],
            )
            rare_links = pa.ListArray.from_arrays(
                links.rows[rare_indices].searchsorted(np.arange(num_rows + 1)), entries
            )
            yield pa.record_batch(
                [*batch.keys.columns, *sums, rare_links],
                [*batch.keys.column_names, *metric_columns, "rare"],
            )

    metric_columns = ["n_links", "n_best", "count_sum"]
    schema = f"{corpus.key_ddl}, n_links long, n_best long, count_sum long, rare array<struct<pair long, times long>>"
    partial_df = materialize(
        corpus.table.mapInArrow(look_up_common_pairs, schema), "link-support"
    )
    rare_df = lookup_join(
        partial_df.select("row_id", "doc_id", inline("rare")),
        counts.where(~is_common),
        ["pair"],
        "left",
    )
    rare_metrics_df = rare_df.selectExpr(
        "row_id", "doc_id", "times", "times * best", "times * documents"
    )
    combined_df = partial_df.drop("rare").union(rare_metrics_df)
    return combined_df.groupBy("row_id", "doc_id").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


class _TokenBatch(NamedTuple):
    """The concatenated token ids of a batch of texts, with the start offset of each text."""

    ids: np.ndarray
    offsets: np.ndarray


class _AlignedBatch(NamedTuple):
    keys: pa.RecordBatch
    a: _TokenBatch
    b: _TokenBatch
    meeting: Intersection


class _LinkCounts(NamedTuple):
    """The distinct linked pairs of each row and their occurrence counts (`times`), sorted by pair."""

    pairs: np.ndarray
    rows: np.ndarray
    times: np.ndarray


class _GroupSerializer:
    """Serializes groups using a lookup table of every token id combined with each of its four possible suffixes."""

    def __init__(self, vocab_size: int) -> None:
        entries = [
            b"%d%s" % (token_id, suffix)
            for token_id in range(vocab_size)
            for suffix in (b",", b"|", b";", b"")
        ]
        self._entries = pa.array(entries, pa.string())

    def __call__(
        self, a: _TokenBatch, b: _TokenBatch, a_cuts: np.ndarray, b_cuts: np.ndarray
    ) -> pa.Array:
        side_ends = np.column_stack(
            [a_cuts + np.append(0, b_cuts)[:-1], a_cuts + b_cuts]
        )
        is_a_token = np.repeat(
            np.tile([True, False], len(a_cuts)), np.diff(side_ends.ravel(), prepend=0)
        )
        entry_indices = np.empty(len(is_a_token), np.int64)
        text_starts = a.offsets + b.offsets
        (
            entry_indices[np.flatnonzero(is_a_token)],
            entry_indices[np.flatnonzero(~is_a_token)],
        ) = (4 * a.ids, 4 * b.ids)
        entry_indices[side_ends - 1] += [1, 2]
        entry_indices[np.unique(text_starts)[1:] - 1] += 1
        return pc.binary_join(
            pa.ListArray.from_arrays(text_starts, self._entries.take(entry_indices)), ""
        )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of data in `column`."""
    for batch in filter(len, batches):
        slice_ids = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().cumsum()
            // target_bytes
        )
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def _align_batches(
    batches: Iterable[pa.RecordBatch], token_bytes: tuple[np.ndarray, ...]
) -> Iterator[_AlignedBatch]:
    """Align each batch as one concatenated text. Texts end at shared offsets, so no group or link spans two texts."""
    for batch in _rebatch_by_size(batches, "a_tokens", ID_BATCH_BYTES):
        token_batches = [
            _unpack_token_ids(batch[name], get_token_id_dtype(lengths))
            for name, lengths in zip(("a_tokens", "b_tokens"), token_bytes)
        ]
        end_offsets = (
            lengths[tokens.ids].cumsum()
            for tokens, lengths in zip(token_batches, token_bytes)
        )
        yield _AlignedBatch(
            batch.select(["row_id", "doc_id"]),
            *token_batches,
            Intersection.of(*end_offsets),
        )


def _unpack_token_ids(packed: pa.Array, dtype: np.dtype) -> _TokenBatch:
    offsets = (
        np.append(0, pc.binary_length(packed).to_numpy().cumsum()) // dtype.itemsize
    )
    return _TokenBatch(
        np.frombuffer(b"".join(packed.to_pylist()), dtype).astype(np.int64), offsets
    )


def _to_list_array(
    offsets: np.ndarray, values: np.ndarray, base_offsets: np.ndarray | None = None
) -> pa.Array:
    """Build one list per text. If given, `base_offsets` converts batch-relative indices to text-relative ones."""
    if base_offsets is not None:
        values = values - np.repeat(base_offsets[:-1], np.diff(offsets))
    return pa.ListArray.from_arrays(offsets, values.astype(np.int32))


def _count_distinct_links(batch: _AlignedBatch, b_vocab_size: int) -> _LinkCounts:
    (a_indices, b_indices), row_bits = (
        batch.meeting.links(),
        len(batch.keys).bit_length(),
    )
    row_indices = np.repeat(
        np.arange(len(batch.keys)), np.diff(a_indices.searchsorted(batch.a.offsets))
    )
    packed_keys = np.sort(
        (batch.a.ids[a_indices] * b_vocab_size + batch.b.ids[b_indices]) << row_bits
        | row_indices
    )
    starts = find_run_starts(packed_keys)
    return _LinkCounts(
        packed_keys[starts] >> row_bits,
        packed_keys[starts] & (1 << row_bits) - 1,
        np.diff(starts, append=len(packed_keys)),
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _merge_pair_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    pairs, doc_counts = map(np.concatenate, zip(*partial_counts))
    unique_pairs, inverse = np.unique(pairs, return_inverse=True)
    return pa.record_batch(
        {
            "pair": unique_pairs,
            "documents": _sum_by_index(inverse, doc_counts, len(unique_pairs)),
        }
    )


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count that at most `max_pairs` pairs reach, using a bit-length histogram."""
    histogram = counts.groupBy(length(F.bin("documents"))).count().collect()
    for bit_length, num_pairs in sorted(histogram, reverse=True):
        max_pairs -= num_pairs
        if max_pairs < 0:
            return 1 << bit_length
    return 1
