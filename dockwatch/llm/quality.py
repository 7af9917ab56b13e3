"""Quality classifier using regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed document-level statistics. Its covariance is
shrunk towards the pooled covariance and the identity, as in Friedman's "Regularized discriminant
analysis" (1989). Spark aggregates the moments over all labelled rows, so no sampling is needed.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    GOLDEN_GAMMA,
    matrix_to_list_array,
    list_array_to_matrix,
    run_offsets,
    segment_sums,
)
from dockwatch.llm.tables import clean_binary_labels
from dockwatch.llm.tasks import map_texts, text_bytes
from dockwatch.llm.text import NOT_LINE_FEED, Words
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_SENTENCE_TERMINATORS = b".!?"
_PROSE_PUNCTUATION = b".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    "white_space": string.whitespace.encode(),
}
STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "byte_entropy",
    "brevity",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "stuttered_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
    "finished_lines",
)


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id`` and ``score`` for each row (``doc_id``, ``text``).

    The score is the probability of label 1 and depends only on the text, which is scanned once.
    Null text is scored as empty, and duplicate rows are each used for training and scored. Null
    and conflicting labels are ignored. If either class has no examples, every score is the smoothed
    prior of label 1, which is 0.5 when there are no labels.
    """
    statistics = write_scratch_table(compute_document_statistics(docs), "statistics")
    return apply_discriminant(
        statistics, fit_discriminant(statistics, labels, label_col)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics`` feature vector, in ``STATISTICS`` order."""

    def extract_features(chunk):
        return {
            "doc_id": chunk["doc_id"],
            "statistics": matrix_to_list_array(
                _compute_text_statistics(chunk["text"].tolist())
            ),
        }

    rows = docs.select(F.col("doc_id").cast("bigint"), text_bytes())
    return map_texts(rows, extract_features, "doc_id bigint, statistics array<double>")


def _compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Compute features, stabilising variance with log for sizes and arcsine-sqrt for ratios."""
    words = Words(texts)
    lines = Words(texts, NOT_LINE_FEED)
    histogram = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes, n_words, n_lines = np.maximum(
        [histogram.sum(axis=1), words.counts, lines.counts], 1
    )
    byte_freqs = histogram / n_bytes[:, None]
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.bounds[:-1][words.counts > 0]] = 0
    repeated_words, top_word_counts = _count_repeats(words, hashes)
    last_bytes = np.frombuffer(lines.data, np.uint8)[lines.ends - 1]
    size_features = [words.counts, n_bytes / n_words, n_words / n_lines]
    entropy = -(byte_freqs * np.log2(np.where(histogram, byte_freqs, 1))).sum(axis=1)
    ratios = [
        1 / n_words,
        *[
            byte_freqs[:, list(byte_class)].sum(axis=1)
            for byte_class in _BYTE_CLASSES.values()
        ],
        segment_sums((word_lengths > 1) & (word_lengths <= 3), words.bounds) / n_words,
        segment_sums(word_lengths > 20, words.bounds) / n_words,
        segment_sums(hashes == previous_hashes, words.bounds) / n_words,
        repeated_words / n_words,
        top_word_counts / n_words,
        _count_repeats(words, previous_hashes * GOLDEN_GAMMA + hashes)[0] / n_words,
        _count_repeats(lines, lines.hashes())[0] / n_lines,
        segment_sums(np.isin(last_bytes, list(_SENTENCE_TERMINATORS)), lines.bounds)
        / n_lines,
    ]
    transformed_ratios = np.arcsin(np.sqrt(np.minimum(ratios, 1)))
    return np.column_stack([*np.log1p(size_features), entropy, *transformed_ratios])


def _count_repeats(tokens: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate tokens and the count of the most frequent token."""
    text_index_bits = len(tokens.counts).bit_length()
    keys = (
        tokens.owners().view(np.uint64) << (64 - text_index_bits)
        | hashes >> text_index_bits
    )
    runs = run_offsets(np.sort(keys))
    first_runs = np.searchsorted(runs, tokens.bounds)
    max_counts = np.zeros_like(tokens.counts)
    non_empty = tokens.counts > 0
    max_counts[non_empty] = np.maximum.reduceat(
        np.diff(runs), first_runs[:-1][non_empty]
    )
    return tokens.counts - np.diff(first_runs), max_counts


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary QDA model storing each class's mean and its covariance's inverse Cholesky factor."""

    means: np.ndarray
    inverse_factors: np.ndarray
    prior_log_odds: float

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of the ``statistics`` matrix."""
        log_likelihood_0, log_likelihood_1 = (
            np.log(np.diag(inverse)).sum()
            - (((statistics - mean) @ inverse.T) ** 2).sum(1) / 2
            for mean, inverse in zip(self.means, self.inverse_factors)
        )
        return np.exp(
            -np.logaddexp(0, log_likelihood_0 - log_likelihood_1 - self.prior_log_odds)
        )


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.02,
    shrinkage: float = 0.05,
) -> QuadraticDiscriminant:
    """Fit the model on all labelled rows from :func:`compute_document_statistics`.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` is
    the weight of the identity matrix, applied after pooling, on statistics scaled to unit variance.
    """
    moments = _compute_class_moments(
        join_summary(statistics, clean_binary_labels(labels, label_col), ["doc_id"])
    )
    class_counts = moments[:, 0, 0]
    n_features = len(STATISTICS)
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QuadraticDiscriminant(
            np.zeros((2, n_features)),
            np.stack([np.eye(n_features)] * 2),
            prior_log_odds,
        )
    means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
    variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    # Floor the variance so a feature that is constant in the training data cannot dominate.
    shrinkage_target = np.diag(np.maximum(variances, 1e-3))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    blended = (1 - pooling) * covariances + pooling * pooled
    cholesky_factors = np.linalg.cholesky(
        (1 - shrinkage) * blended + shrinkage * shrinkage_target
    )
    return QuadraticDiscriminant(means, np.linalg.inv(cholesky_factors), prior_log_odds)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) over each class's examples."""
    shape = 2, len(STATISTICS) + 1, len(STATISTICS) + 1

    def compute_partial_sums(batches):
        sums = np.zeros(shape)
        for batch in filter(len, batches):
            rows = np.insert(list_array_to_matrix(batch["statistics"]), 0, 1, axis=1)
            for label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    labelled = examples.select("label", "statistics")
    partial_sums = labelled.mapInArrow(compute_partial_sums, "cell long, total double")
    moments = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[cell] = total
    return moments


def apply_discriminant(
    statistics: DataFrame, model: QuadraticDiscriminant
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from :func:`compute_document_statistics`."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(list_array_to_matrix(features)))

    return statistics.select("doc_id", score("statistics").alias("score"))
