"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

Filters of one, two and three words are convolved over a text and max-pooled, and a logistic layer combines the pooled
activations with the text length. Only the window that produced a maximum has a gradient, so updates are sparse.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from helixrisk.llm.texts import iter_letter_blocks

WORD_HASH_BUCKETS = 1 << 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 16
BATCH_SIZE = 32
MIN_STEPS = 300
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-3
# Number of standard errors subtracted from a word's log ratio to discount sampling noise.
NOISE_STDDEVS = 4.0
# A word with no signal of its own may be part of a predictive phrase, so keep it if this many positive texts contain it.
MIN_PHRASE_TEXTS = 40

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING = np.zeros(_MAX_FILTER_WIDTH, np.int32)
# All filters share one matrix; the mask zeroes the trailing window positions of the narrower filters.
_FILTER_MASK = np.repeat(
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.array(FILTER_WIDTHS)[:, None],
    FILTERS_PER_WIDTH,
    0,
)
_WINDOWS_PER_BATCH = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15


def hash_words(texts: Iterable[bytes]) -> list[np.ndarray]:
    """Hash each text's lowercased words (runs of letters) to ids starting at 1; id 0 is reserved for padding."""
    ids_by_row: dict[int, list[np.ndarray]] = {}
    for rows, offsets, codes in iter_letter_blocks(texts):
        is_letter = codes != 0
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        before_word = boundaries[::2]
        word_end = boundaries[1::2]
        powers, inverse_powers = (
            np.full(len(codes), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        prefix_sums = (codes * powers).cumsum()
        hashes = (prefix_sums[word_end] - prefix_sums[before_word]) * inverse_powers[
            before_word
        ]
        word_ids = (
            ((hashes ^ hashes >> 31) * _HASH_BASE >> 32) % (WORD_HASH_BUCKETS - 1) + 1
        ).astype(np.int32)
        for row, segment_ids in zip(
            rows.tolist(),
            np.split(word_ids, np.searchsorted(before_word, offsets[1:-1])),
            strict=True,
        ):
            ids_by_row.setdefault(row, []).append(segment_ids)
    return [np.concatenate(segments) for segments in ids_by_row.values()]


@dataclass
class TextCnn:
    """Model weights. ``output`` holds one weight per filter, then the text length weight, then the bias."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        """Return the window with the highest activation for each filter; long texts are pooled in chunks."""
        if len(windows) > _WINDOWS_PER_BATCH:
            chunks = np.array_split(
                windows, math.ceil(len(windows) / _WINDOWS_PER_BATCH)
            )
            return self._strongest(
                np.concatenate([self._strongest(chunk) for chunk in chunks])
            )
        inputs = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        return windows[(self.filters @ inputs.T).argmax(axis=1)]

    def _forward(
        self, texts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the max-pooled windows, their embeddings, the output layer's features, and the probabilities."""
        windows = np.stack(
            [
                self._strongest(
                    sliding_window_view(np.append(text, _PADDING), _MAX_FILTER_WIDTH)
                )
                for text in texts
            ]
        )
        inputs = self.embeddings.take(windows, axis=0).reshape(
            len(texts), len(self.filters), -1
        )
        pooled = np.maximum(np.vecdot(inputs, self.filters) + self.filter_biases, 0)
        log_lengths = np.log1p([len(text) / 100 for text in texts])
        features = np.column_stack([pooled, log_lengths, np.ones(len(texts))])
        return (
            windows,
            inputs,
            features,
            0.5 + 0.5 * np.tanh(np.vecdot(features, self.output) / 2),
        )

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for texts encoded by :func:`hash_words`."""
        return np.concatenate(
            [
                self._forward(texts[start : start + 256])[-1]
                for start in range(0, len(texts), 256)
            ]
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return mean log loss gradients for filters, biases and output, then active word ids and their gradients."""
        windows, inputs, features, probabilities = self._forward(texts)
        logit_grads = (probabilities - labels) / len(texts)
        conv_grads = logit_grads[:, None] * self.output[:-2] * (features[:, :-2] > 0)
        dense_grads = [
            np.einsum("tf,tfi->fi", conv_grads, inputs) * _FILTER_MASK,
            conv_grads.sum(axis=0),
            logit_grads @ features,
        ]
        word_ids, inverse_indices = np.unique(windows.ravel(), return_inverse=True)
        input_grads = (conv_grads[:, :, None] * self.filters).reshape(-1, EMBEDDING_DIM)
        return (
            dense_grads,
            word_ids,
            np.column_stack(
                [np.bincount(inverse_indices, column) for column in input_grads.T]
            ),
        )


def _initial_embeddings(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Initialize embeddings scaled by each word's log ratio of document frequency by label, discounted for noise."""
    doc_freqs = np.zeros((2, WORD_HASH_BUCKETS), np.float32)
    for text, label in zip(texts, labels, strict=True):
        doc_freqs[label, text] += 1
    priors = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    negative_freqs, positive_freqs = (doc_freqs + priors) / priors
    word_scores = np.maximum(
        np.log(positive_freqs / negative_freqs)
        - NOISE_STDDEVS / np.sqrt(doc_freqs[1] + priors[1]),
        0,
    )
    vocab_ids = np.flatnonzero((word_scores > 0) | (doc_freqs[1] >= MIN_PHRASE_TEXTS))
    embeddings = np.zeros((WORD_HASH_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings[vocab_ids] = rng.normal(size=(len(vocab_ids), EMBEDDING_DIM)) * (
        0.1 + 0.3 * word_scores[vocab_ids, None]
    )
    embeddings[vocab_ids, 0] = word_scores[vocab_ids]
    return embeddings


def train_text_cnn(
    texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int, seed: int
) -> TextCnn:
    """Train the model with Adam, using Adagrad for the embeddings; both labels, 0 and 1, must be present.

    Random embeddings would let the model memorize a few hundred texts by their rare words. Embeddings are therefore
    initialized from each word's association with the label (Li et al., 2017), and rare words with none stay zero.
    """
    rng = np.random.default_rng(seed)
    embeddings = _initial_embeddings(texts, labels, rng)
    is_trainable = embeddings[:, -1] != 0
    filters = (rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32)
    model = TextCnn(
        embeddings, filters, np.zeros(len(filters)), np.zeros(len(filters) + 2)
    )

    weights = [model.filters, model.filter_biases, model.output]
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    adagrad_sums = np.full(WORD_HASH_BUCKETS, 1e-3, np.float32)
    n_steps = max(MIN_STEPS, epochs * len(texts) // BATCH_SIZE)
    sample_order = np.concatenate(
        [
            rng.permutation(len(texts))
            for _ in range(math.ceil(n_steps * BATCH_SIZE / len(texts)))
        ]
    )
    for step, batch_indices in enumerate(
        sample_order[: n_steps * BATCH_SIZE].reshape(n_steps, BATCH_SIZE), 1
    ):
        dense_grads, word_ids, embedding_grads = model.gradients(
            [texts[index] for index in batch_indices], labels[batch_indices]
        )
        lr_scale = min(1.0, 2 * (1 - (step - 1) / n_steps))
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, dense_grads, strict=True
        ):
            gradient += WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= (
                lr_scale
                * LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
        adagrad_sums[word_ids] += (embedding_grads**2).mean(axis=1)
        learning_rates = (
            lr_scale
            * EMBEDDING_LEARNING_RATE
            * is_trainable[word_ids]
            / np.sqrt(adagrad_sums[word_ids])
        )
        embeddings[word_ids] -= learning_rates[:, None] * embedding_grads
    return model
