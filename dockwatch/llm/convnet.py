"""A small convolutional text classifier in NumPy.

Follows Kim, "Convolutional neural networks for sentence classification" (2014): convolutions of
several widths over word vectors, max pooling, and a logistic output layer. A word's vector is the
sum of the embeddings of its hash and its hashed stems, so the model generalises to unseen
inflections. Only hashes seen in training have an embedding row; out-of-vocabulary hashes map to zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from dockwatch.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    distinct,
    mix64,
    concat_ranges,
)
from dockwatch.llm.text import ALPHANUMERIC, Words

STEM_BYTES = (4, 5, 6, 7)
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_TEXTS_PER_MERGE = 256
_EM_STEPS = 10
# Upweight occurrences in negative texts, since a false positive drops a good document.
_NEGATIVE_WEIGHT = 2
# Noisy-OR leak: the probability that a text is labelled positive regardless of its words.
_LEAK_PROBABILITY = 0.01


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def extract_word_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes (one column per lower-cased word) and each text's word count.

    A stem's hash encodes whether the word has a suffix, since the bare stem is often benign.
    """
    words = Words([text.lower() for text in texts], ALPHANUMERIC)
    prefixes = words.heads()
    sizes = words.ends - words.starts
    stems = [
        mix64(prefixes << (64 - 8 * size) | 2 * size | (sizes > size))
        for size in STEM_BYTES
    ]
    return np.stack([words.hashes(), *stems]), words.counts


@dataclass
class ConvNet:
    """Network weights. Narrower filters are zero-padded to the maximum kernel width."""

    vocabulary: HashIndex
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each full text."""
        features, word_counts = extract_word_features(texts)
        feature_ids, offsets = self.padded(self.rows_of(features), word_counts)
        feature_maps = self.filters @ self.windows(feature_ids).T
        return self.head(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[1]

    def rows_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the embedding row index of each feature."""
        return (
            self.vocabulary.find(features.ravel())
            .astype(np.int32)
            .reshape(features.shape)
        )

    def padded(
        self, feature_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad the texts so no window spans two of them, and return the ids and text offsets."""
        offsets = sizes_to_offsets(word_counts + _MAX_KERNEL_WIDTH)
        padded = np.full(
            (len(feature_ids), offsets[-1] + _MAX_KERNEL_WIDTH - 1),
            self.vocabulary.missing,
        )
        padded[:, concat_ranges(offsets[:-1] + _MAX_KERNEL_WIDTH, word_counts)] = (
            feature_ids
        )
        return padded, offsets

    def windows(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors of each sliding window of maximum kernel width."""
        vectors = sum(self.embeddings.take(ids, axis=0) for ids in feature_ids)
        view = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM
        )
        return np.ascontiguousarray(view[::EMBEDDING_DIM])

    def head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ReLU activations and probability from its max-pooled features."""
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return hidden, sigmoid(hidden.astype(np.float64) @ self.weights + self.bias)


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    embedding_learning_rate: float = 0.1,
    seed: int = 0,
) -> ConvNet:
    """Fit all weights to texts labelled 0 or 1, using gradient descent on the log loss."""
    rng = np.random.default_rng(seed)
    network = _init_network(texts, rng)
    _warm_start(network, texts, labels)
    dense_params = [
        network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
    ]
    second_moments = [np.zeros_like(param) for param in dense_params]
    for step in range(steps):
        batch = rng.integers(len(texts), size=batch_size)
        features, word_counts = extract_word_features([texts[i] for i in batch])
        feature_ids = network.rows_of(features)
        dense_grads, active_ids, embedding_grads = compute_gradients(
            network, feature_ids, word_counts, labels[batch]
        )
        decay = 1 - step / steps
        for param, second_moment, grad in zip(
            dense_params, second_moments, dense_grads
        ):
            second_moment += (grad**2 - second_moment) / min(step + 1, 100)
            param -= learning_rate * decay * grad / (np.sqrt(second_moment) + 1e-4)
        # Use plain SGD for embeddings so rare words do not get disproportionately large updates.
        updates = (embedding_learning_rate * decay * embedding_grads).astype(np.float32)
        np.subtract.at(network.embeddings, active_ids, updates)
        network.embeddings[-1] = 0
    return network


def compute_gradients(
    network: ConvNet,
    feature_ids: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
):
    """Compute mean log loss gradients for the dense weights and the active embedding rows."""
    feature_ids, offsets = network.padded(feature_ids, word_counts)
    windows = network.windows(feature_ids)
    feature_maps = network.filters @ windows.T
    max_indices = np.array(
        [a + feature_maps[:, a:b].argmax(axis=1) for a, b in zip(offsets, offsets[1:])]
    )
    hidden, probabilities = network.head(
        np.take_along_axis(feature_maps.T, max_indices, axis=0)
    )
    logit_grads = (probabilities - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * network.weights * (hidden > 0)
    dense_grads = [
        np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]) * _filter_masks(),
        pooled_grads.sum(axis=0),
        logit_grads @ hidden,
        logit_grads.sum(keepdims=True),
    ]
    active_ids = feature_ids[
        :, (max_indices[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)).ravel()
    ]
    embedding_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        -1, EMBEDDING_DIM
    )
    return (
        dense_grads,
        active_ids.ravel(),
        np.tile(embedding_grads, (len(feature_ids), 1)),
    )


def _filter_masks() -> np.ndarray:
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM) < EMBEDDING_DIM * widths[:, None]
    )


def _init_network(texts: Sequence[bytes], rng: np.random.Generator) -> ConvNet:
    """Initialise small random weights, with an embedding per hash found in at least two texts."""
    hashes = _build_vocabulary(texts)
    masks = _filter_masks()
    embeddings = rng.standard_normal((len(hashes) + 1, EMBEDDING_DIM), np.float32)
    embeddings *= 0.01
    embeddings[-1] = 0
    filters = 0.1 * rng.standard_normal(masks.shape, np.float32) * masks
    zeros = np.zeros(len(masks), np.float32), np.zeros(len(masks)), np.zeros(1)
    return ConvNet(HashIndex(hashes), embeddings, filters, *zeros)


def _build_vocabulary(texts: Sequence[bytes]) -> np.ndarray:
    seen = vocabulary = np.empty(0, np.uint64)
    for start in range(0, len(texts), _TEXTS_PER_MERGE):
        batch = texts[start : start + _TEXTS_PER_MERGE]
        seen = np.concatenate(
            [seen, *[distinct(extract_word_features([text])[0]) for text in batch]]
        )
        seen.sort()
        duplicates = np.flatnonzero(seen[1:] == seen[:-1])
        seen, vocabulary = np.delete(seen, duplicates), distinct(
            np.append(vocabulary, seen[duplicates])
        )
    return vocabulary


def _warm_start(network: ConvNet, texts: Sequence[bytes], labels: np.ndarray) -> None:
    """Bias the initial filters towards the words most predictive of a positive label.

    Max pooling backpropagates only through the argmax windows, which under random initialisation
    rarely contain the few informative words among hundreds. To compensate, the first embedding
    dimension is seeded with each feature's probability of causing a positive label. A feature is
    counted once per distinct word that has it in a text, so a stem with many suffixes outweighs a
    repeated word.
    """
    negative_counts = np.zeros(len(network.embeddings))
    positive_features = []
    for text, label in zip(texts, labels):
        features = extract_word_features([text])[0]
        feature_ids = network.rows_of(
            features[:, np.unique(features[0], return_index=True)[1]]
        )
        feature_ids = feature_ids[feature_ids != network.vocabulary.missing]
        if label:
            positive_features.append(feature_ids)
        else:
            np.add.at(negative_counts, feature_ids, 1)
    network.embeddings[:, 0] += _fit_noisy_or(positive_features, negative_counts)
    network.filters[:, 0] += 1
    network.weights += 8 / len(network.weights)
    network.bias -= 4


def _fit_noisy_or(
    positive_features: list[np.ndarray], negative_counts: np.ndarray
) -> np.ndarray:
    """Estimate each feature's noisy-OR probability of causing a positive label on its own.

    ``positive_features`` lists the feature ids in each positive text, and ``negative_counts``
    counts occurrences in negative texts. Expectation-maximisation splits responsibility for a label
    among the text's features, so a word that merely co-occurs with toxic words scores near zero.
    """
    expected_counts = np.zeros(len(negative_counts))
    for feature_ids in positive_features:
        np.add.at(expected_counts, feature_ids, 1)
    trials = expected_counts + _NEGATIVE_WEIGHT * (negative_counts + 1)
    for _ in range(_EM_STEPS):
        feature_probs = expected_counts / trials
        expected_counts = np.zeros(len(negative_counts))
        for feature_ids in positive_features:
            positive_prob = 1 - (1 - _LEAK_PROBABILITY) * np.prod(
                1 - feature_probs[feature_ids]
            )
            np.add.at(
                expected_counts, feature_ids, feature_probs[feature_ids] / positive_prob
            )
    return expected_counts / trials
