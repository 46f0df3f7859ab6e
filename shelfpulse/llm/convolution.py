"""A small convolutional text classifier in NumPy.

Follows Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014): learned word vectors, filters of
several widths, max pooling over the text, and a logistic output. It uses k-max pooling (Kalchbrenner et al., ACL 2014),
keeping each filter's top k activations, to distinguish a single ambiguous word from several.

A text is an array with one row per word. Each row holds the ids of the embeddings summed to form the word's vector.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The embedding for this id is always zero.
UNKNOWN_TOKEN_ID = 0

EMBEDDING_SIZE = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
POOLING_TOP_K = 4

BATCH_SIZE = 32
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-3


class TrainingExample(NamedTuple):
    words: np.ndarray
    label: int
    weight: float


@dataclass
class ConvolutionalNet:
    """A text CNN. Filters are zero-padded to `MAX_KERNEL_WIDTH` words so that one matrix product applies them all."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, chunks: Iterable[np.ndarray]) -> float:
        """Return the probability of label 1 for a text given as consecutive chunks. Filters span chunk boundaries."""
        pooled = np.zeros((len(self.filters), POOLING_TOP_K), np.float32)
        buffer = self._padding()[:0]
        for words in chunks:
            if len(buffer) >= MAX_KERNEL_WIDTH:
                pooled, _ = self._pooled(_sliding_windows(buffer), pooled)
            buffer = np.concatenate(
                [buffer[1 - MAX_KERNEL_WIDTH :], self._vectors(words)]
            )
        pooled, _ = self._pooled(
            _sliding_windows(np.concatenate([buffer, self._padding()])), pooled
        )
        return self._chance(pooled)

    def gradients(
        self, example: TrainingExample
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the weighted log loss gradients for `dense()`, the affected embedding ids, and their gradients."""
        words = example.words
        windows = _sliding_windows(
            np.concatenate([self._vectors(words), self._padding()])
        )
        pooled, positions = self._pooled(
            windows, np.zeros((len(self.filters), POOLING_TOP_K), np.float32)
        )
        positions[pooled == 0] = 0
        error = example.weight * (self._chance(pooled) - example.label)
        pooled_grads = error * self.output * (pooled > 0)
        word_grads = (pooled_grads[..., None] * self.filters[:, None]).reshape(
            *pooled.shape, MAX_KERNEL_WIDTH, -1
        )
        word_indices = positions[..., None] + np.arange(MAX_KERNEL_WIDTH)
        is_active = (word_indices < len(words)) & word_grads.any(axis=-1)
        dense_grads = [
            (pooled_grads[..., None] * windows[positions]).sum(axis=1),
            pooled_grads.sum(axis=1),
            error * pooled,
            [error],
        ]
        return (
            dense_grads,
            words[word_indices[is_active]].ravel(),
            np.repeat(word_grads[is_active], words.shape[1], axis=0),
        )

    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _vectors(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(words.T, axis=0).sum(axis=0)

    def _padding(self) -> np.ndarray:
        return np.zeros((MAX_KERNEL_WIDTH - 1, EMBEDDING_SIZE), np.float32)

    def _pooled(
        self, windows: np.ndarray, pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top k of `pooled` and the new activations, with positions. Zeros act as a ReLU."""
        activations = np.concatenate(
            [self.filters @ windows.T + self.filter_bias[:, None], pooled], axis=1
        )
        filter_indices = np.arange(len(activations))
        top_values = []
        positions = []
        for _ in range(POOLING_TOP_K):
            positions.append(activations.argmax(axis=1))
            top_values.append(activations[filter_indices, positions[-1]])
            activations[filter_indices, positions[-1]] = -np.inf
        return np.stack(top_values, axis=1), np.stack(positions, axis=1)

    def _chance(self, pooled: np.ndarray) -> float:
        return float(
            0.5
            + 0.5
            * np.tanh(0.5 * float(np.vdot(pooled, self.output) + self.output_bias[0]))
        )


def train(
    examples: Sequence[TrainingExample],
    embeddings: int,
    prior: float,
    steps: int,
    seed: int = 0,
) -> ConvolutionalNet:
    """Train a model with `embeddings` embedding rows on non-empty texts. With no examples, it predicts about `prior`.

    Filters and the output layer use Adam; embeddings use AdaGrad so that rare words also get meaningful updates. Output
    weights are initialized positive, so words that pooling selects by chance receive a gradient from the first step,
    and those that recur under label 1 end up being selected consistently.
    """
    rng = np.random.default_rng(seed)
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
    filter_mask = np.repeat(
        np.arange(MAX_KERNEL_WIDTH) < widths, EMBEDDING_SIZE, axis=1
    )
    model = ConvolutionalNet(
        embeddings=rng.normal(0, 0.01, (embeddings, EMBEDDING_SIZE)).astype(np.float32),
        filters=(
            rng.normal(0, 0.5, filter_mask.shape) * filter_mask / np.sqrt(widths)
        ).astype(np.float32),
        filter_bias=np.zeros(len(widths), np.float32),
        output=np.full((len(widths), POOLING_TOP_K), 0.05, np.float32),
        output_bias=np.array([np.log(prior / (1 - prior))], np.float32),
    )
    model.embeddings[UNKNOWN_TOKEN_ID] = 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.dense()] for _ in range(2)
    )
    squared_grad_sums = np.ones(embeddings)
    for step in range(1, steps + 1 if examples else 0):
        batch = [
            examples[index] for index in rng.integers(len(examples), size=BATCH_SIZE)
        ]
        dense_grads, embedding_ids, embedding_grads = zip(*map(model.gradients, batch))
        _update_embeddings(
            model.embeddings,
            squared_grad_sums,
            np.concatenate(embedding_ids),
            np.concatenate(embedding_grads),
        )
        lr_decay = 1 - step / (steps + 1)
        for param, first_moment, second_moment, grads in zip(
            model.dense(), first_moments, second_moments, zip(*dense_grads)
        ):
            grad = np.mean(grads, axis=0) + WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                LEARNING_RATE
                * lr_decay
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        model.filters *= filter_mask
    return model


def _update_embeddings(
    embeddings: np.ndarray,
    squared_grad_sums: np.ndarray,
    embedding_ids: np.ndarray,
    embedding_grads: np.ndarray,
) -> None:
    """Apply one AdaGrad step in place. `squared_grad_sums` accumulates each embedding's squared gradients."""
    unique_ids, inverse = np.unique(embedding_ids, return_inverse=True)
    grad = np.column_stack(
        [np.bincount(inverse, column, len(unique_ids)) for column in embedding_grads.T]
    )
    grad[unique_ids == UNKNOWN_TOKEN_ID] = 0
    squared_grad_sums[unique_ids] += (grad**2).sum(axis=1)
    embeddings[unique_ids] -= (
        EMBEDDING_LEARNING_RATE * grad / np.sqrt(squared_grad_sums[unique_ids, None])
    )


def _sliding_windows(vectors: np.ndarray) -> np.ndarray:
    """Return one row per sliding window of `MAX_KERNEL_WIDTH` consecutive vectors."""
    num_windows = len(vectors) - MAX_KERNEL_WIDTH + 1
    return np.concatenate(
        [vectors[shift : shift + num_windows] for shift in range(MAX_KERNEL_WIDTH)],
        axis=1,
    )
