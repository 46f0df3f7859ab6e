"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector over hashed character n-grams. Spherical k-means fits several
centroids per language, so different scripts, registers and very short texts can each have their own. A prediction is
rejected if the text is further from its nearest centroid than that language's training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, percentile, when

from shelfpulse.llm.characters import (
    CHAR_TYPES,
    LETTER,
    MARK,
    SPACE,
    iter_lowercase_chunks,
    find_run_starts,
)
from shelfpulse.llm.frames import make_batched_udf, sample_per_label

UNDETERMINED_LANGUAGE = "und"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 15
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

KMEANS_ITERATIONS = 10
MIN_TEXTS_PER_RADIUS = 30


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    `centroids` has one 128 KB column per entry in `languages`, regardless of corpus size.
    `radii` maps (language, length band) to the maximum accepted cosine distance; band None is the any-length fallback.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: dict[tuple[str, int | None], float] = field(default_factory=dict)

    def classify(self, text: str | None) -> tuple[str, float, int, bool]:
        """Return the nearest language, its cosine similarity, the text's length band and a rejection flag."""
        buckets, weights = compute_tfidf_vector(text, self.idf)
        if not len(buckets) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0, 0, True
        similarities = weights @ self.centroids.take(buckets, axis=0)
        language = self.languages[similarities.argmax()]
        similarity = min(float(similarities.max()), 1.0)
        length_band = len(buckets).bit_length()
        radius = self.radii.get(
            (language, length_band), self.radii.get((language, None), 1.0)
        )
        return language, similarity, length_band, 1 - similarity > radius


def fit_language_model(
    examples_df: DataFrame,
    centroids_per_language: int = 4,
    acceptance_rate: float = 0.99,
    sample_rows: int = 1_000,
    sample_characters: int = 8_000_000,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows with no language or no letters.

    Document frequencies and rejection radii use all rows; each radius accepts the fraction `acceptance_rate` of its
    texts. Only clustering is sampled, at up to `sample_rows` texts and `sample_characters` characters per language.
    """
    examples_df = examples_df.select("text", "lang").dropna()
    idf = _compute_idf(examples_df)

    def fit_centroids(group: pa.Table) -> pa.Table:
        vectors = [
            compute_tfidf_vector(text, idf)
            for text in sorted(group["text"].to_pylist())
        ]
        centroids = spherical_k_means(
            [vector for vector in vectors if len(vector[0])], centroids_per_language
        )
        return pa.table({"lang": group["lang"][:1], "centroids": [centroids.tobytes()]})

    sample_df = sample_per_label(examples_df, "lang", sample_rows, sample_characters)
    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    languages = [
        lang
        for lang, centroids in centroid_rows
        for _ in range(len(centroids) // (4 * NUM_BUCKETS))
    ]
    centroid_matrix = np.frombuffer(
        b"".join(centroids for _, centroids in centroid_rows), np.float32
    ).reshape(-1, NUM_BUCKETS)
    model = LanguageModel(idf, languages, np.ascontiguousarray(centroid_matrix.T))
    return replace(
        model, radii=_compute_rejection_radii(examples_df, model, acceptance_rate)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row from its full `text` alone, adding or overwriting the following columns.

    - `nearest_lang`: the language of the nearest centroid, with ties broken alphabetically.
    - `lang_score`: the cosine similarity to that centroid, from 0 to 1.
    - `lang_rejected`: whether the distance to that centroid exceeds the rejection radius.
    - `identified_lang`: `nearest_lang`, or `und` if rejected.

    Null texts and texts without letters are rejected as `und` with score 0, as is every text if the model has no
    languages. Duplicate rows get identical results, and empty input produces empty output.
    """
    prediction = _predict_language(model)
    return documents.withColumns(
        {
            "nearest_lang": prediction["language"],
            "lang_score": prediction["cosine"],
            "lang_rejected": prediction["rejected"],
            "identified_lang": when(
                prediction["rejected"], UNDETERMINED_LANGUAGE
            ).otherwise(prediction["language"]),
        }
    )


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram hash buckets and their counts. Runs of non-letters collapse to one space."""
    buckets = counts = np.empty(0, np.int64)
    for code_points in iter_lowercase_chunks(text):
        char_types = CHAR_TYPES.take(code_points)
        if char_types.max() < LETTER:
            continue
        in_word = char_types >= MARK
        code_points = np.where(in_word, code_points, SPACE)[
            in_word | np.concatenate([[True], in_word[:-1]])
        ]
        ngram_hashes = [code_points * NGRAM_HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[length:]) * NGRAM_HASH_MULTIPLIER
            )
        chunk_buckets = np.sort(np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS))
        if len(buckets):
            totals = np.bincount(chunk_buckets, minlength=NUM_BUCKETS)
            totals[buckets] += counts
            buckets = np.flatnonzero(totals)
            counts = totals[totals > 0]
        else:
            run_starts = find_run_starts(chunk_buckets)
            buckets = chunk_buckets[run_starts].astype(np.int64)
            counts = np.diff(run_starts, append=len(chunk_buckets))
    return buckets, counts


def compute_tfidf_vector(
    text: str | None, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalized TF-IDF vector as (buckets, weights), using sublinear TF scaling."""
    buckets, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.sqrt(weights @ weights)


def spherical_k_means(
    vectors: list[tuple[np.ndarray, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Cluster sparse unit vectors and return up to `num_clusters` unit centroids, one per row."""
    assignments = np.arange(len(vectors)) * num_clusters // max(len(vectors), 1)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((num_clusters, NUM_BUCKETS), np.float32)
        for cluster, (buckets, weights) in zip(assignments, vectors):
            sums[cluster, buckets] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        prev_assignments = assignments
        assignments = [
            (centroids[:, buckets] @ weights).argmax() for buckets, weights in vectors
        ]
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids


def _predict_language(model: LanguageModel) -> Column:
    return make_batched_udf(
        model.classify, "language string, cosine double, band int, rejected boolean"
    )("text")


def _compute_idf(examples_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per bucket, pre-aggregating within each partition.

    An extra slot after the last bucket holds the total document count.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                buckets, _ = count_ngrams(text.as_py())
                doc_freqs[buckets] += 1
                doc_freqs[NUM_BUCKETS] += len(buckets) > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = examples_df.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_BUCKETS]) / (1 + doc_freqs[:NUM_BUCKETS]))
    ).astype(np.float32)


def _compute_rejection_radii(
    examples_df: DataFrame, model: LanguageModel, acceptance_rate: float
) -> dict:
    """Compute the `acceptance_rate` quantile of cosine distance for correct predictions, by language and length band.

    Distances are rounded up to three decimals, so each percentile needs at most 1,001 counters for any number of texts.
    """
    predictions_df = examples_df.select(
        "lang", _predict_language(model).alias("verdict")
    ).select("lang", "verdict.*")
    distance = when(
        col("language") == col("lang"), ceil((1 - col("cosine")) * 1000) / 1000
    )
    radii_df = predictions_df.groupingSets(
        [["lang", "band"], ["lang"]], "lang", "band"
    ).agg(
        percentile(distance, acceptance_rate).alias("radius"),
        count(distance).alias("texts"),
    )
    return {
        (row.lang, row.band): row.radius
        for row in radii_df.collect()
        if row.texts >= MIN_TEXTS_PER_RADIUS
    }
