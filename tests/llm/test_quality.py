"""Test the quality classifier against reference formulas and on held-out data."""

import random
import zlib

import numpy as np
import pytest

from dockwatch.llm import quality, queries
from tests.llm.support import (
    documents,
    make_df,
    random_text,
    sample_rows,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_computes_statistics_for_short_document(spark):
    docs = documents(
        spark, [(1, "Go"), (2, "Go Go on.\nGo Go on.\n$1"), (3, "$1")]
    ).coalesce(1)
    statistics = dict(quality.compute_document_statistics(docs).collect())[2]
    actual = dict(zip(quality.STATISTICS, statistics, strict=True))
    expected_ratios = {
        "upper_case": 4 / 22,
        "symbols": 1 / 22,
        "stuttered_words": 2 / 7,
        "repeated_words": 4 / 7,
        "commonest_word": 4 / 7,
        "repeated_word_pairs": 2 / 7,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {
        name: np.sin(actual[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert np.expm1(actual["words"]) == pytest.approx(7)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(1)
    classes = (np.arange(150) % 3 > 0).astype(int)
    features = rng.normal(
        classes / 5, 1 + classes / 9, (len(quality.STATISTICS), 150)
    ).T.copy()
    statistics = make_df(
        spark, list(enumerate(features)), "doc_id long, statistics array<double>"
    )
    labels = make_df(spark, list(enumerate(classes)), LABELS_SCHEMA)
    model = quality.fit_discriminant(statistics, labels, pooling=0.3, shrinkage=0.2)

    groups = [features[classes == label] for label in (0, 1)]
    densities = []
    pooled_cov = sum(len(group) * np.cov(group.T, bias=True) for group in groups) / len(
        features
    )
    for group in groups:
        blended_cov = 0.7 * np.cov(group.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + 0.2 * np.diag(features.var(0))
        deviations = features - group.mean(0)
        mahalanobis_sq = np.einsum(
            "ni,ij,nj->n", deviations, np.linalg.inv(covariance), deviations
        )
        density = np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(covariance))
        densities.append((len(group) + 1) * density)
    actual = [
        score
        for _, score in sorted(quality.apply_discriminant(statistics, model).collect())
    ]
    assert actual == pytest.approx(densities[1] / sum(densities))


def test_scores_edge_case_rows_with_one_example_per_class(spark):
    rng = random.Random(2)
    rows = with_edge_case_rows(
        [random_text(rng, 90), "buy " * 90, random_text(rng, 80), "now " * 200_000]
    )
    labels = make_df(
        spark,
        [(0, 1), (1, 0), (1, 0), (2, None), (3, 0), (3, 1), (77, 1)],
        LABELS_SCHEMA,
    )
    actual = quality.score_quality(documents(spark, rows), labels).collect()
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    scores = dict(actual)
    assert scores[2] > 0.5 > scores[3] and scores[4] == scores[5]


def test_handles_missing_class_and_empty_table(spark):
    labels = make_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    actual = quality.score_quality(documents(spark, [(1, "a"), (2, None)]), labels)
    assert dict(actual.collect()) == pytest.approx({1: 0.75, 2: 0.75})
    assert quality.score_quality(documents(spark, []), labels).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    results = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_data).collect()
    }
    assert len(results) == len(sample_rows(sample_data, "documents", "doc_id"))
    for doc_id, row in results.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= 0.7)
    training_labels = queries.load_training_labels(spark, sample_data).collect()
    assert training_labels and not any(
        results[row.doc_id].held_out for row in training_labels
    )
    labels = sample_rows(sample_data, "labels", "doc_id", "quality")
    assert (
        np.mean([results[i].predicted == y for i, y in labels if results[i].held_out])
        > 0.97
    )
