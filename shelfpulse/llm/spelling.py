"""Group rare spelling variants in a corpus under their more frequent forms.

    vocabulary = count_words(extract_word_occurrences(documents))
    groups = group_spelling_variants(vocabulary)

Two words are *neighbours* if their Levenshtein distance, in code points, is 1. One half of the shorter word is then
unchanged, which is used in two ways. Spark uses the halves as blocking keys, so that neighbours share a bucket. Each
task then builds an FM-index over a few complete buckets at a time and finds neighbours with searches that match one
half exactly. This avoids all-pairs comparison within buckets, and the vocabulary is never collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from shelfpulse.llm.characters import find_run_starts
from shelfpulse.llm.fm_index import WordIndex
from shelfpulse.llm.frames import materialize
from shelfpulse.operators.joins import lookup_join, repartition_without_coalescing

# ASCII letters plus the Latin-1 range that contains the accented letters.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

MAX_WORDS_PER_BUCKET = 4096
SHARD_WORDS = 16_384


def extract_word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one (`doc_id`, `word`) row per match of `pattern` in the full `text`, lowercasing only A-Z.

    Null and empty texts produce no rows, duplicate rows are counted again, and other columns are ignored.
    """
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    return documents.select(
        "doc_id",
        explode(regexp_extract_all(lowercase_text, lit(pattern), 0)).alias("word"),
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_length` code points and `min_count` occurrences."""
    word_counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return word_counts.where(col("n") >= min_count)


def group_spelling_variants(
    vocabulary: DataFrame,
    min_ratio: float = 2,
    bucket_words: int = MAX_WORDS_PER_BUCKET,
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each `word` in a table of words and counts `n`.

    `form` is the most frequent neighbour, with ties broken by code point order, provided it is at least `min_ratio`
    times as frequent as the word; otherwise `form` and `form_n` are null. `root` is the end of the chain of forms, or
    the word itself if it has no form. Counts for duplicate words are summed, treating null as 0. Null words and other
    columns are ignored, words may be of any length, and empty input returns an empty result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    word_counts = (
        vocabulary.where(isnotnull("word"))
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    words = materialize(word_counts.fillna({"n": 0}), "vocabulary")
    pairs = find_similar_word_pairs(words, bucket_words)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    best_neighbour = F.min(struct((-col("near_n")).alias("rank"), "near")).alias("best")
    neighbours = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), best_neighbour
    )

    best_count = -col("best.rank")
    is_variant = (best_count >= min_ratio * col("n")) & (best_count > col("n"))
    word_forms = words.join(neighbours, "word", "left").select(
        "word",
        when(is_variant, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, best_count).alias("form_n"),
    )
    word_forms = materialize(word_forms, "word-forms")
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    words: DataFrame, bucket_words: int = MAX_WORDS_PER_BUCKET
) -> DataFrame:
    """Return each pair at edit distance 1 once, as `word`, `n`, `other` and `other_n`, given distinct words and counts.

    Pairs per word are bounded by word length times alphabet size. `bucket_words` does not affect the result.
    """

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            shard_words = (
                shard.group_by(["word", "n"], use_threads=False)
                .aggregate([])
                .sort_by("word")
            )
            index_pairs = [
                np.sort(indices, axis=0)
                for indices in WordIndex(shard_words["word"].to_pylist()).near_pairs()
            ]
            left, right = np.concatenate(index_pairs, axis=1)
            left, right = np.divmod(
                np.unique(left * len(shard_words) + right), len(shard_words)
            )
            columns = [
                *shard_words.take(left).columns,
                *shard_words.take(right).columns,
            ]
            yield from pa.table(columns, ["word", "n", "other", "other_n"]).to_batches()

    partitioned = repartition_without_coalescing(
        _assign_buckets(words, bucket_words), ["bucket"]
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        find_partition_pairs, "word string, n long, other string, other_n long"
    ).distinct()


def _assign_buckets(words: DataFrame, bucket_words: int) -> DataFrame:
    """Assign each `word` and its count `n` to every `bucket` that could contain one of its neighbours.

    A word is bucketed once per half, both at its own `length` and at one less to match shorter words. Neighbours that
    share a half differ in the `rest`, so oversized buckets are split recursively on the halves of `rest`. A `rest`
    of one code point cannot be split, but the bucket size is then bounded by the alphabet size.
    """
    lengths = explode(array(F.length("word"), F.length("word") - 1)).alias("length")
    pending = words.select("word", "n", col("word").alias("rest"), lengths).where(
        "length >= 0"
    )
    pending = pending.withColumn("bucket", xxhash64("length"))
    assigned = None
    while True:
        halves = pending.select("word", "n", inline(_split_bucket_halves()))
        has_exact_length = F.max(F.length("rest") == col("length")).alias("has_host")
        bucket_stats = halves.groupBy("bucket").agg(
            count("*").alias("size"), has_exact_length, F.min("length").alias("length")
        )
        is_oversized = ((col("size") > bucket_words) & (col("length") > 1)).alias(
            "crowded"
        )
        candidate_buckets = materialize(
            bucket_stats.where("size > 1 AND has_host").select("bucket", is_oversized),
            "word-buckets",
        )
        newly_assigned = lookup_join(
            halves, candidate_buckets.where("NOT crowded"), ["bucket"], "left_semi"
        ).select("bucket", "word", "n")
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        if candidate_buckets.where("crowded").isEmpty():
            return assigned
        pending = materialize(
            lookup_join(
                halves, candidate_buckets.where("crowded"), ["bucket"], "left_semi"
            ),
            "crowded-words",
        )


def _split_bucket_halves() -> Column:
    rest, length = col("rest"), col("length")
    prefix_length = shiftright(length, 1)
    suffix_length = length - prefix_length

    def build_sub_bucket(
        side: str, blocking_key: Column, remainder: Column, remainder_length: Column
    ) -> Column:
        bucket = xxhash64("bucket", lit(side), blocking_key)
        return struct(
            remainder.alias("rest"),
            remainder_length.alias("length"),
            bucket.alias("bucket"),
        )

    return array(
        build_sub_bucket(
            "front",
            F.left(rest, prefix_length),
            substr(rest, prefix_length + 1),
            suffix_length,
        ),
        build_sub_bucket(
            "back",
            F.right(rest, suffix_length),
            F.left(rest, F.length(rest) - suffix_length),
            prefix_length,
        ),
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group rows sorted by bucket into tables of about `SHARD_WORDS` rows, without splitting any bucket."""
    pending = []
    for batch in filter(len, batches):
        last_bucket_start = find_run_starts(batch["bucket"].to_numpy())[-1]
        if (
            last_bucket_start
            and sum(map(len, pending)) + last_bucket_start >= SHARD_WORDS
        ):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
            batch = batch.slice(last_bucket_start)
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` that has a form by pointer jumping. Counts strictly increase, ruling out cycles."""
    pointers = word_forms.where(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = lookup_join(
            pointers, pointers.toDF("root", "further"), ["root"], "left"
        )
        next_pointers = joined.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        next_pointers = materialize(next_pointers, "word-roots")
        pointers = next_pointers.drop("moved")
        if next_pointers.where("moved").isEmpty():
            return pointers
