"""Exact substring deduplication: use suffix arrays to remove all repeated substrings of a given length.

A single suffix array over the whole corpus would need one row per byte. Instead, suffixes are first bucketed by
a minimizer q-gram, their *anchor*, which is always the same for identical windows:

1. Consecutive windows with the same anchor form a run. A run with a unique anchor cannot be a duplicate, which rules
   out most of the corpus without shuffling its text.
2. The remaining runs are extracted as *segments*. Identical segments are deduplicated, with their count as a weight.
3. Each task suffix-sorts a few complete buckets at a time using bucket-pointer refinement and emits the repeats.
4. Oversized buckets are processed recursively as a smaller corpus, using longer q-grams.

Anchors only determine partitioning. Windows are always compared by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
)

from shelfpulse.llm.characters import SubstringHasher, find_true_runs
from shelfpulse.llm.frames import (
    ddl_to_arrow_schema,
    make_batched_udf,
    materialize_for_join,
    materialize,
)
from shelfpulse.llm.suffixes import (
    MinimizerRuns,
    iter_minimizer_runs,
    build_suffix_buckets,
)
from shelfpulse.operators.joins import lookup_join, repartition_without_coalescing

DIGEST_SIZE = 16
SORT_BATCH_BYTES = 1 << 17
MAX_CACHED_SEGMENTS = 200_000
TEXT_BATCH_SIZE = 256
NARROWING_FACTOR = 8

# Fixed per-segment overhead, so that a bucket with many short segments also counts as oversized.
SEGMENT_BYTES = 4096

SEGMENTS_DDL = (
    "owner binary, weight long, first int, anchor long, segment binary, data binary"
)
SPANS_DDL = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 400, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove from `text` every substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches never span
    documents. Adds or replaces two columns: `removed`, the maximal removed spans as end-exclusive byte offsets, and
    `kept`, the remaining bytes. `kept` is binary because a span boundary may split a character. Null text is treated
    as empty. Ids are ignored, so duplicate rows count as repeats. Empty input returns an empty result. `bucket_bytes`
    limits how much data is sorted at once and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    data = coalesce("text", lit("")).cast("binary")
    text_hash = substring(unhex(sha2(data, 256)), 1, DIGEST_SIZE).alias("owner")
    texts = documents.select(
        text_hash, data.alias("data"), lit(1).cast("long").alias("weight")
    )
    spans = _find_repeated_spans(texts, length, length - length // 4, bucket_bytes)
    merged_spans = _merge_spans_by_owner(spans).toDF("owner", "removed")

    keyed_documents = documents.select(text_hash, struct("*").alias("document"))
    joined = lookup_join(
        keyed_documents,
        materialize_for_join(merged_spans, "repeats"),
        ["owner"],
        "left",
    )
    removed_spans = coalesce("removed", array().cast(SPANS_DDL))
    kept_bytes = make_batched_udf(_remove_spans, "binary")(
        col("document.text").cast("binary"), removed_spans
    )
    cleaned = (
        col("document")
        .withField("removed", removed_spans)
        .withField("kept", kept_bytes)
    )
    return joined.select(cleaned.alias("document")).select("document.*")


def _find_repeated_spans(
    texts: DataFrame, length: int, qgrams_per_window: int, bucket_bytes: int
) -> DataFrame:
    """Return spans (`owner`, `start`, `end`) covering the repeated windows of `data`. A text counts `weight` times."""
    runs = materialize(_runs(texts, length, qgrams_per_window), "anchored-runs")
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("weight").alias("total"))
        .where("total > 1")
        .select("anchor")
    )
    candidates = lookup_join(
        runs,
        materialize_for_join(shared_anchors, "shared-anchors"),
        ["anchor"],
        "left_semi",
    )
    runs_by_owner = candidates.groupBy("owner").agg(
        collect_set(struct("first", "windows", "anchor")).alias("runs")
    )
    occurrences = materialize(
        _split_into_segments(
            lookup_join(
                texts, materialize_for_join(runs_by_owner, "suspect-runs"), ["owner"]
            ),
            length,
        ),
        "cut-segments",
    )

    deduplicated = occurrences.groupBy("anchor", "segment").agg(
        F.max("data").alias("data"), F.sum("weight").alias("weight")
    )
    segments = materialize(
        deduplicated.withColumnRenamed("segment", "owner"), "segments"
    )
    bucket_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("data") + SEGMENT_BYTES).alias("bytes")
    )
    # With one q-gram per window, the anchor already covers the whole window, so the bucket cannot be split further.
    skewed_anchors = materialize_for_join(
        bucket_sizes.where((col("bytes") > bucket_bytes) & lit(qgrams_per_window > 1)),
        "crowded-anchors",
    )
    spans = _find_segment_repeats(
        lookup_join(segments, skewed_anchors, ["anchor"], "left_anti"), length
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = materialize(
            lookup_join(segments, skewed_anchors, ["anchor"], "left_semi").drop(
                "anchor"
            ),
            "crowded-segments",
        )
        spans = spans.union(
            _find_repeated_spans(
                skewed_segments,
                length,
                max(qgrams_per_window // NARROWING_FACTOR, 1),
                bucket_bytes,
            )
        )

    # A split bucket emits many span fragments per segment. Merge them before the join fans them out to every owner.
    spans_by_segment = _merge_spans_by_owner(spans).toDF("segment", "spans")
    owner_spans = lookup_join(
        occurrences.select("owner", "first", "segment"), spans_by_segment, ["segment"]
    )
    owner_spans = owner_spans.select("owner", "first", inline("spans"))
    return owner_spans.selectExpr(
        "owner", "first + start AS start", "first + end AS end"
    )


def _runs(texts: DataFrame, length: int, qgrams_per_window: int) -> DataFrame:
    """Return the minimizer runs of all texts, doubling the weight of runs that may contain an internal repeat."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()
        for batch in batches:
            run_chunks = [
                (np.full(len(runs.first), row_index), *runs)
                for row_index, data in enumerate(batch["data"])
                for runs in iter_minimizer_runs(
                    np.frombuffer(data.as_py(), np.uint8),
                    length,
                    qgrams_per_window,
                    hasher,
                )
            ]
            if run_chunks:
                row_indices, *columns = map(np.concatenate, zip(*run_chunks))
                yield pa.record_batch(
                    [
                        *batch.select(["owner", "weight"]).take(row_indices).columns,
                        *columns,
                    ],
                    names=column_names,
                )

    column_names = ["owner", "weight", *MinimizerRuns._fields]
    runs = texts.mapInArrow(
        extract_runs,
        "owner binary, weight long, first long, windows long, anchor long, echoed boolean",
    )
    return runs.selectExpr(
        "owner",
        "int(first)",
        "int(windows)",
        "anchor",
        "if(echoed, 2 * weight, weight) AS weight",
    )


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per run with its `segment` digest. `data` is null if the task recently emitted that segment."""
    schema = ddl_to_arrow_schema(SEGMENTS_DDL)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_digests = set()
        for chunk in (
            batch.slice(offset, TEXT_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), TEXT_BATCH_SIZE)
        ):
            rows = []
            for text in chunk.to_pylist():
                for run in text["runs"]:
                    data = text["data"][
                        run["first"] : run["first"] + run["windows"] + length - 1
                    ]
                    digest = hashlib.sha256(data).digest()[:DIGEST_SIZE]
                    payload = None if digest in seen_digests else data
                    rows.append(
                        (
                            text["owner"],
                            text["weight"],
                            run["first"],
                            run["anchor"],
                            digest,
                            payload,
                        )
                    )
                    seen_digests.add(digest)
            yield pa.record_batch(list(zip(*rows)), schema=schema)
            if len(seen_digests) > MAX_CACHED_SEGMENTS:
                seen_digests.clear()

    return texts.mapInArrow(extract_segments, SEGMENTS_DDL)


def _find_segment_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans in segments. Each task streams its partition, sorting a few complete buckets at a time."""

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard, shard_bytes = [], 0
        for _, bucket in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["anchor"],
        ):
            for segment in bucket:
                shard.append(segment)
                shard_bytes += len(segment["data"])
            if shard_bytes >= SORT_BATCH_BYTES:
                yield _find_shard_spans(shard, length)
                shard, shard_bytes = [], 0
        if shard:
            yield _find_shard_spans(shard, length)

    sorted_segments = repartition_without_coalescing(
        segments, ["anchor"]
    ).sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        find_partition_spans, "owner binary, start int, end int"
    )


def _find_shard_spans(segments: list[dict], length: int) -> pa.RecordBatch:
    """Find a shard's repeats by summing weights per suffix bucket. Windows that overrun their segment have weight 0."""
    sizes = np.array([len(segment["data"]) + 1 for segment in segments])
    offsets = sizes.cumsum() - sizes
    weights = np.array([(segment["weight"], 0) for segment in segments]).ravel()
    weights = np.repeat(
        weights, np.column_stack([sizes - length, np.full(len(sizes), length)]).ravel()
    )
    _, bucket_pointers = build_suffix_buckets(
        np.frombuffer(b"".join(row["data"] + b"\0" for row in segments), np.uint8),
        length,
    )
    starts, ends = find_true_runs(
        (weights > 0) & (np.bincount(bucket_pointers, weights)[bucket_pointers] > 1)
    )
    segment_indices = offsets.searchsorted(starts, "right") - 1
    return pa.record_batch(
        {
            "owner": pa.array([segment["owner"] for segment in segments]).take(
                segment_indices
            ),
            "start": (starts - offsets[segment_indices]).astype(np.int32),
            "end": (ends - offsets[segment_indices] + length - 1).astype(np.int32),
        }
    )


def _merge_spans_by_owner(spans: DataFrame) -> DataFrame:
    def merge_intervals(spans: list[dict]) -> list[dict]:
        merged = []
        for span in spans:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        return merged

    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("owner").agg(
        make_batched_udf(merge_intervals, SPANS_DDL)(sorted_spans)
    )


def _remove_spans(data: bytes | None, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        None,
    ]
    return b"".join(
        (data or b"")[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
