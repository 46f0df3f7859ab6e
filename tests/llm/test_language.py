import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfpulse.llm import language, queries
from shelfpulse.llm.characters import MAX_CHUNK_LENGTH
from shelfpulse.llm.frames import sample_per_label
from shelfpulse.llm.language import fit_language_model, count_ngrams, identify_languages
from tests.llm.corpus import SYLLABLES, read_input_rows, random_text, table
from tests.support import rows

LABELLED_DDL = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model whose `mixed` label spans two scripts, which a single centroid would fit poorly."""
    rng = random.Random(1)
    labels = {"en": "en", "de": "mixed", "ru": "mixed"}
    examples = [
        (random_text(rng, 80, lang), labels[lang])
        for lang in SYLLABLES
        for _ in range(100)
    ]
    return fit_language_model(
        table(
            spark,
            [*examples, (None, "en"), ("123", "digits"), (random_text(rng, 9), None)],
            LABELLED_DDL,
        )
    )


def test_identifies_unseen_texts_and_handles_edge_cases(spark, model):
    rng = random.Random(2)
    known_texts = [
        random_text(rng, 80),
        random_text(rng, 80, "de").upper(),
        random_text(rng, 80, "ru"),
        "1 " * 200_000 + random_text(rng, 60_000),
    ]
    texts = [
        *known_texts,
        "aquí la gente habla otra lengua muy distinta",
        None,
        "",
        "12 + 3 \u0301",
    ]
    documents = table(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    result = identify_languages(documents, model)
    assert result.columns[: len(documents.columns)] == documents.columns

    predictions = rows(
        result, "doc_id", "nearest_lang", "identified_lang", "lang_score"
    )
    assert [row[1] for row in predictions[:6]] == [
        "en",
        "en",
        "en",
        "mixed",
        "mixed",
        "en",
    ]
    assert all(1 >= row[3] > 2 * predictions[6][3] > 0 for row in predictions[:6])
    assert predictions[6][1] != "und" and predictions[6][2] == "und"
    assert [row[1:] for row in predictions[7:]] == [("und", "und", 0.0)] * 3


def reference_ngram_counts(text: str) -> Counter:
    def hash_to_bucket(ngram: str) -> int:
        hash_value = 0
        for char in ngram:
            hash_value = (
                (hash_value ^ ord(char)) * int(language.NGRAM_HASH_MULTIPLIER) % 2**32
            )
        return hash_value >> 32 - language.BUCKET_BITS

    normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        hash_to_bucket(normalised[start : start + size])
        for size in (1, 2, 3)
        for start in range(len(normalised) - size + 1)
    )


def test_scores_match_reference_tf_idf_cosine_and_overwrite_existing_columns(spark):
    rng = random.Random(7)
    examples = [
        (f"{random_text(rng, 20, lang)}, 12!", lang)
        for lang in SYLLABLES
        for _ in range(8)
    ]
    doc_freq = Counter(
        bucket for text, _ in examples for bucket in reference_ngram_counts(text)
    )

    def l2_normalise(weights: dict) -> Counter:
        norm = math.hypot(*weights.values())
        return Counter({bucket: weight / norm for bucket, weight in weights.items()})

    def vectorise(text: str) -> Counter:
        idf = {
            bucket: 1 + math.log((1 + len(examples)) / (1 + doc_freq[bucket]))
            for bucket in reference_ngram_counts(text)
        }
        return l2_normalise(
            {
                bucket: (1 + math.log(count)) * idf[bucket]
                for bucket, count in reference_ngram_counts(text).items()
            }
        )

    def cosine_similarity(text: str, lang: str) -> float:
        centroid = l2_normalise(
            sum(
                (vectorise(example) for example, label in examples if label == lang),
                Counter(),
            )
        )
        return sum(
            weight * centroid[bucket] for bucket, weight in vectorise(text).items()
        )

    texts = [
        (random_text(rng, size, lang).title(), "old")
        for lang in SYLLABLES
        for size in (1, 40)
    ]
    documents = table(spark, texts, "text string, nearest_lang string")
    result = identify_languages(
        documents,
        fit_language_model(
            table(spark, examples, LABELLED_DDL), centroids_per_language=1
        ),
    )
    for text, nearest_lang, score in rows(result, "text", "nearest_lang", "lang_score"):
        assert (pytest.approx(score, rel=1e-4), nearest_lang) == max(
            (cosine_similarity(text, lang), lang) for lang in SYLLABLES
        )


def test_rejection_rate_is_low_for_known_language(model):
    rng = random.Random(3)
    assert set(model.languages) == {"en", "mixed"} and len(model.languages) > 2
    assert np.mean([model.classify(random_text(rng, 80))[3] for _ in range(200)]) < 0.15


def test_counts_ngrams_across_all_chunks():
    buckets, counts = count_ngrams("ab " * MAX_CHUNK_LENGTH + "xy")
    assert set(count_ngrams("xy")[0]) <= set(buckets)
    assert sorted(counts)[-2] == MAX_CHUNK_LENGTH


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LABELLED_DDL))
    assert rows(
        identify_languages(table(spark, [(1, "words")]), model), "identified_lang"
    ) == [("und",)]
    assert identify_languages(table(spark, []), model).isEmpty()


def test_sample_per_label_respects_limits_and_deduplicates(spark):
    examples = (
        [(f"text {n:04}", "large") for n in range(2000)]
        + [("copy", "copies")] * 900
        + [("x" * 999, "long")]
    )
    examples += [(str(n) * 40, "wordy") for n in range(9)]
    sample = sample_per_label(
        table(spark, examples, LABELLED_DDL), "lang", rows=10, characters=100
    )
    assert rows(sample.groupBy("lang").count()) == [
        ("copies", 1),
        ("large", 10),
        ("wordy", 2),
    ]


def test_language_id_query_held_out_accuracy(spark, data_dir):
    documents = read_input_rows(data_dir, "documents", "doc_id", "text", "lang")
    expected_langs = {
        doc_id: lang if text else "und" for doc_id, text, lang in documents
    }
    result = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    eval_rows = [row for row in result if row.held_out and expected_langs[row.doc_id]]
    assert (
        np.mean([row.lang_pred == expected_langs[row.doc_id] for row in eval_rows])
        >= 0.98
    )
