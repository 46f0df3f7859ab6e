"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

A word's vector is the sum of the learned embeddings of several hashes: one of the whole word and one for each prefix
of three to seven letters. The prefixes let the model generalize to unseen inflections.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    floor,
    least,
    lit,
    struct,
)

from shelfpulse.llm.characters import (
    CHAR_TYPES,
    OTHER,
    SubstringHasher,
    iter_lowercase_chunks,
    find_run_starts,
    find_true_runs,
)
from shelfpulse.llm.convolution import (
    UNKNOWN_TOKEN_ID,
    ConvolutionalNet,
    TrainingExample,
    train,
)
from shelfpulse.llm.frames import make_batched_udf, sample_per_label, materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_TEXTS_PER_HASH = 3
SLOTS_PER_HASH = 4

DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 100
MIN_TEXTS_PER_CLASS = 20


@dataclass(frozen=True)
class HashVocabulary:
    """Maps each hash seen in training to its embedding row. Other hashes map to the unknown token to avoid collisions.

    `hashes` is sorted ascending, and `firsts` holds the start index of each bucket of hashes with equal leading bits.
    """

    hashes: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, hashed_texts: Iterable[np.ndarray]) -> HashVocabulary:
        """Build the vocabulary, dropping hashes found in very few texts, which would only memorize their labels."""
        sorted_per_text = (
            np.sort(word_hashes, axis=None) for word_hashes in hashed_texts
        )
        all_hashes, _ = _concatenate_arrays(
            (hashes[find_run_starts(hashes)] for hashes in sorted_per_text), np.uint64
        )
        all_hashes.sort()
        shifted = all_hashes[MIN_TEXTS_PER_HASH - 1 :]
        is_last = np.append(shifted[:-1] != shifted[1:], True)
        hashes = np.append(
            shifted[(shifted == all_hashes[: len(shifted)]) & is_last], ~np.uint64(0)
        )
        bits = (SLOTS_PER_HASH * len(hashes)).bit_length()
        return cls(
            hashes,
            hashes.searchsorted(
                np.arange(1 << bits, dtype=np.uint64) << (64 - bits)
            ).astype(np.int32),
        )

    def rows(self, word_hashes: np.ndarray) -> np.ndarray:
        keys = word_hashes.ravel()
        positions = self.firsts.take(
            (keys >> (65 - len(self.firsts).bit_length())).view(np.int64)
        )
        pending = np.flatnonzero(self.hashes.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes.take(positions[pending]) < keys[pending]]
        return np.where(
            self.hashes.take(positions) == keys, positions + 1, UNKNOWN_TOKEN_ID
        ).reshape(word_hashes.shape)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, about 10 MB at the default sample size. Languages not in `thresholds` use the default."""

    known: HashVocabulary
    net: ConvolutionalNet
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None, hasher: SubstringHasher) -> float:
        return self.net.probability(
            map(self.known.rows, iter_word_hashes(text, hasher))
        )


def fit_toxicity(
    examples: DataFrame,
    sample_rows: int = 2_000,
    sample_characters: int = 8_000_000,
    steps: int = 400,
) -> ToxicityModel:
    """Fit a model on rows of `text`, `lang` and `toxic` (0 or 1). Rows are deduplicated; other labels are ignored.

    Class proportions and thresholds are computed from all rows. The network is trained on a sample of whole texts,
    limited per class to `sample_rows` rows and `sample_characters` total characters. `lang` is used only to calibrate
    thresholds. With no examples, the model rejects nothing.
    """
    labelled = examples.select("text", "lang", col("toxic").cast("int")).where(
        "toxic IN (0, 1) AND text IS NOT NULL"
    )
    examples = materialize(labelled.distinct(), "toxicity-examples")
    class_sizes = np.array(
        examples.agg(*(count_if(col("toxic") == label) for label in (0, 1))).first()
    )
    sample = (
        sample_per_label(examples, "toxic", sample_rows, sample_characters)
        .select("text", "toxic")
        .collect()
    )
    model = train_model(sorted(sample), class_sizes, steps)
    return replace(model, thresholds=_calibrate_thresholds(examples, model))


def train_model(
    sample: Sequence[tuple[str, int]], class_sizes: np.ndarray, steps: int
) -> ToxicityModel:
    """Train the network on (text, label) pairs. Sampling is stratified, so weights restore the true class balance."""
    hasher = SubstringHasher()
    hashes_per_word = 1 + len(STEM_LENGTHS)

    def hash_texts() -> Iterator[np.ndarray]:
        return (
            np.concatenate(
                [
                    np.empty((0, hashes_per_word), np.uint64),
                    *iter_word_hashes(text, hasher),
                ]
            )
            for text, _ in sample
        )

    vocabulary = HashVocabulary.of(hash_texts())
    labels = [label for _, label in sample]
    token_ids, end_offsets = _concatenate_arrays(
        map(vocabulary.rows, hash_texts()), np.int32
    )
    sample_counts = np.bincount([0, 1, *labels])
    class_weights = (
        class_sizes / max(class_sizes.sum(), 1) * sample_counts.sum() / sample_counts
    )
    encoded_texts = zip(
        np.split(token_ids.reshape(-1, hashes_per_word), end_offsets), labels
    )
    examples = [
        TrainingExample(words, label, float(class_weights[label]))
        for words, label in encoded_texts
        if len(words)
    ]
    prior = (class_sizes[1] + 1) / (class_sizes.sum() + 10)
    return ToxicityModel(
        vocabulary, train(examples, len(vocabulary.hashes) + 1, prior, steps)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the following columns, replacing any existing columns with the same names.

    - `toxicity`: a score from 0 to 1, based only on the full `text`. Null and empty texts score as texts with no words.
    - `toxicity_threshold`: the threshold for the row's `lang`; 0.5 for a null, unknown or rarely labelled language.
    - `toxicity_rejected`: whether the score is at or above the threshold.

    Duplicate rows get identical results, and empty input produces empty output.
    """
    hasher = SubstringHasher()
    score = make_batched_udf(lambda text: model.score(text, hasher), "double")("text")
    threshold_map = create_map(
        *(lit(part) for entry in model.thresholds.items() for part in entry)
    )
    threshold = coalesce(
        threshold_map.cast("map<string, double>")[col("lang")], lit(DEFAULT_THRESHOLD)
    )
    return documents.withColumns(
        {
            "toxicity": score,
            "toxicity_threshold": threshold,
            "toxicity_rejected": score >= threshold,
        }
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, leaving all columns unchanged."""
    scored = score_toxicity(
        documents.select("text", "lang", struct("*").alias("document")), model
    )
    return scored.where("NOT toxicity_rejected").select("document.*")


def iter_word_hashes(text: str | None, hasher: SubstringHasher) -> Iterator[np.ndarray]:
    """Yield an array per text chunk, with one row per word holding the hashes of the whole word and of its stems."""
    for codes in iter_lowercase_chunks(text):
        starts, ends = (
            offsets[:, None]
            for offsets in find_true_runs(CHAR_TYPES.take(codes) != OTHER)
        )
        hashes = hasher(
            codes, starts, np.minimum(ends, starts + (len(codes), *STEM_LENGTHS))
        )
        # A distinct odd multiplier per column stops a short word from colliding with an identical stem of a longer one.
        yield hashes * np.arange(1, 2 * hashes.shape[1], 2, dtype=np.uint64)


def find_best_threshold(counts: np.ndarray) -> float:
    """Return the threshold that maximizes F1, given clean and toxic counts per score bin. Ties break towards 0.5."""
    false_positives, true_positives = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    f1 = (2 * true_positives / (false_positives + true_positives + true_positives[0]))[
        1:
    ]
    thresholds = (1 + np.flatnonzero(f1 == f1.max())) / counts.shape[1]
    return float(thresholds[np.abs(thresholds - DEFAULT_THRESHOLD).argmin()])


def _concatenate_arrays(
    arrays: Iterable[np.ndarray], dtype: type
) -> tuple[np.ndarray, list[int]]:
    """Concatenate arrays into one buffer and return it with each array's end offset.

    Unlike many small allocations, one large buffer is returned to the OS when freed.
    """
    buffer, offsets = bytearray(), [0]
    for values in arrays:
        buffer += values.astype(dtype, copy=False).tobytes()
        offsets.append(offsets[-1] + len(values))
    return np.frombuffer(buffer, dtype), offsets[1:]


def _calibrate_thresholds(
    examples: DataFrame, model: ToxicityModel
) -> dict[str, float]:
    """Compute a threshold from the score histogram of each language that has enough examples of both classes."""
    hasher = SubstringHasher()
    score = make_batched_udf(lambda text: model.score(text, hasher), "double")("text")
    score_bin = least(floor(score * SCORE_BINS), lit(SCORE_BINS - 1)).alias("score_bin")
    binned = examples.where("lang IS NOT NULL").select("lang", "toxic", score_bin)
    histograms = defaultdict(lambda: np.zeros((2, SCORE_BINS)))
    for lang, toxic, bin_index, text_count in (
        binned.groupBy(binned.columns).count().collect()
    ):
        histograms[lang][toxic, bin_index] = text_count
    return {
        lang: find_best_threshold(counts)
        for lang, counts in sorted(histograms.items())
        if counts.sum(axis=1).min() >= MIN_TEXTS_PER_CLASS
    }
