import random
from dataclasses import replace

import numpy as np
import pytest

from shelfpulse.llm import convolution, queries
from shelfpulse.llm.characters import SubstringHasher
from shelfpulse.llm.convolution import TrainingExample
from shelfpulse.llm.toxicity import (
    find_best_threshold,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import read_input_rows, random_text, table, words
from tests.support import rows, values

LABELLED_DDL = "text string, lang string, toxic int"
DOCUMENTS_DDL = "doc_id long, text string, lang string"

# These insults are made up for the test.
INSULTS = {"en": ["grobnik", "plonkard"], "de": ["quarzkopf", "dumpfnase"]}


def text(rng: random.Random, lang: str, toxic: bool, length: int = 120) -> str:
    tokens = words(rng, length, lang) + rng.choices(INSULTS[lang], k=int(toxic))
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    examples = [
        (text(rng, lang, n % 5 == 0), lang, int(n % 5 == 0))
        for lang in INSULTS
        for n in range(200)
    ]
    edge_cases = [
        (None, "en", 1),
        ("", "en", 0),
        ("?!", None, 0),
        (random_text(rng, 5), "ru", 0),
        (random_text(rng, 5), "en", None),
    ]
    return fit_toxicity(
        table(spark, examples + edge_cases + examples[:1] * 300, LABELLED_DDL)
    )


def test_drops_unseen_toxic_texts_and_keeps_benign_edge_cases(spark, model):
    rng = random.Random(2)
    unseen = [
        (n, text(rng, lang, n < 20), lang) for n, lang in enumerate(["en", "de"] * 30)
    ]
    long_text = random_text(rng, 70_000)
    edge_cases = [
        (-1, f"{long_text} GROBNIK!", "en"),
        (60, long_text, "en"),
        (61, None, None),
        (62, "", "xx"),
        (None, "fine", "en"),
    ]
    documents_df = table(spark, [*unseen, *edge_cases, edge_cases[-2]], DOCUMENTS_DDL)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id") == [None, *range(20, 63), 62]


def test_predictions_depend_on_embeddings(model):
    rng, hasher = random.Random(3), SubstringHasher()
    ablated_model = replace(
        model, net=replace(model.net, embeddings=np.zeros_like(model.net.embeddings))
    )
    toxic_texts = [text(rng, "en", toxic=True) for _ in range(20)]
    assert (
        min(model.score(doc, hasher) for doc in toxic_texts)
        > 0.5
        > max(ablated_model.score(doc, hasher) for doc in toxic_texts)
    )


def test_only_threshold_depends_on_language(spark, model):
    assert set(model.thresholds) == {"en", "de"}
    model.thresholds["strict"] = 0.0
    scored_df = score_toxicity(
        table(spark, [(1, "words", "strict"), (2, "words", None)], DOCUMENTS_DDL), model
    )
    strict, unknown = rows(
        scored_df, "doc_id", "toxicity", "toxicity_threshold", "toxicity_rejected"
    )
    assert (
        strict[1] == unknown[1]
        and strict[2:] == (0.0, True)
        and unknown[2:] == (0.5, False)
    )


def test_best_threshold_separates_classes_and_is_closest_to_half():
    counts = np.zeros((2, 10))
    counts[0, 0], counts[1, 9] = 90, 10
    assert find_best_threshold(counts) == 0.5
    counts[1, 2] = 5
    assert find_best_threshold(counts) == 0.2
    counts[0, 7] = 60
    assert find_best_threshold(counts) == 0.8


def test_empty_training_set_rejects_nothing(spark):
    model = fit_toxicity(table(spark, [], LABELLED_DDL))
    assert values(
        drop_toxic(table(spark, [(1, "grobnik", "en")], DOCUMENTS_DDL), model), "doc_id"
    ) == [1]
    assert drop_toxic(table(spark, [], DOCUMENTS_DDL), model).isEmpty()


def make_word_order_example(rng: np.random.Generator, label: int) -> TrainingExample:
    """Build an example whose label depends only on the order of two marker words present in both classes."""
    word_ids = rng.integers(3, 30, size=(20, 2))
    position = rng.integers(19)
    word_ids[position], word_ids[position + 1] = 1 + label, 2 - label
    return TrainingExample(word_ids, label, 1.0)


def test_forward_pass_matches_naive_implementation():
    rng = np.random.default_rng(3)
    net = convolution.train(
        [make_word_order_example(rng, n % 2) for n in range(40)],
        embeddings=30,
        prior=0.5,
        steps=10,
    )
    word_ids = make_word_order_example(rng, 1).words
    logit = net.output_bias[0]
    vectors = [
        net.embeddings[first] + net.embeddings[second] for first, second in word_ids
    ]
    for kernel, bias, weights in zip(
        net.filters.reshape(len(net.filters), 3, -1), net.filter_bias, net.output
    ):
        activations = [
            max(bias + sum(map(np.dot, kernel, vectors[position:])), 0)
            for position in range(len(word_ids))
        ]
        logit += sum(map(np.multiply, weights, sorted(activations, reverse=True)))
    assert net.probability([word_ids]) == pytest.approx(
        1 / (1 + np.exp(-logit)), abs=1e-5
    )


def test_wide_filters_learn_word_order_and_span_chunk_boundaries():
    rng = np.random.default_rng(1)
    net = convolution.train(
        [make_word_order_example(rng, n % 2) for n in range(200)],
        embeddings=30,
        prior=0.5,
        steps=150,
    )
    for word_ids, label, _ in (make_word_order_example(rng, n % 2) for n in range(30)):
        assert round(net.probability([word_ids])) == label
        single_word_chunks = [word_ids[n : n + 1] for n in range(20)]
        assert net.probability(single_word_chunks) == pytest.approx(
            net.probability([word_ids]), abs=1e-5
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    net = convolution.train([], embeddings=30, prior=0.5, steps=0)
    example = make_word_order_example(rng, 1)
    net.embeddings, net.filters = rng.normal(
        size=net.embeddings.shape
    ), net.filters.astype(float)
    net.output = rng.normal(0, 0.05, net.output.shape)
    dense_grads, embedding_ids, embedding_grads = net.gradients(example)
    expected = [
        (net.filters, (9, 3), dense_grads[0][9, 3]),
        (
            net.embeddings,
            (embedding_ids[0], 1),
            embedding_grads[embedding_ids == embedding_ids[0], 1].sum(),
        ),
    ]
    for parameters, index, gradient in expected:
        base_loss = -np.log(net.probability([example.words]))
        parameters[index] += 1e-6
        assert (
            -np.log(net.probability([example.words])) - base_loss
        ) / 1e-6 == pytest.approx(gradient, rel=1e-3)


def test_held_out_accuracy_on_input_documents(spark, data_dir):
    labels = dict(read_input_rows(data_dir, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, data_dir).collect()
    assert len(result) == len(read_input_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    held_out_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted == label for predicted, label in held_out_pairs]) >= 0.95
    assert np.mean([predicted for predicted, label in held_out_pairs if label]) > 0.6
