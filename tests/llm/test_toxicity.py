"""Test the toxicity classifier's gradients and held-out accuracy."""

import random

import numpy as np
import pytest

from dockwatch.llm import convnet, queries
from dockwatch.llm.toxicity import (
    ToxicityConfig,
    drop_toxic,
    tune_language_thresholds,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    make_df,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Insults made up for the test: one stem with several suffixes.
INSULTS = ["grumblefoot", "grumblefeet", "grumbler"]


def _insert_phrase(rng: random.Random, text: str, phrase: str) -> str:
    words = text.split()
    words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = random.Random(1)
    labels = np.array([0, 1, 1, 0, 1, 0])
    texts = [random_text(rng, 12, 30).encode() for _ in labels]
    network = convnet.train(texts, labels, steps=3)
    weights = [network.filters, network.filter_biases, network.embeddings]
    network.filters, network.filter_biases, network.embeddings = (
        w.astype(float) for w in weights
    )
    features, counts = convnet.extract_word_features(texts)
    rows = network.rows_of(features)
    dense_grads, sparse_indices, sparse_grads = convnet.compute_gradients(
        network, rows, counts, labels
    )

    def estimate_gradient(param: np.ndarray, index: tuple) -> float:
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            param[index] += step
            losses.append(
                -np.log(abs(1 - labels - network.probabilities(texts))).mean()
            )
        return (losses[0] - losses[1]) / 2e-6

    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, sparse_indices, sparse_grads)
    weights = network.filters, network.filter_biases, network.weights, network.bias
    for param, gradient in zip(
        [*weights, network.embeddings], [*dense_grads, embedding_grad[:-1]]
    ):
        max_index = np.unravel_index(abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(param, max_index) == pytest.approx(
            gradient[max_index], rel=1e-4
        )


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(2), np.arange(600) % 2
    phrases = ["lost get", "get lost"]
    texts = [
        _insert_phrase(rng, random_text(rng, 20, 50), phrases[label]).encode()
        for label in labels
    ]
    network = convnet.train(texts[:400], labels[:400])
    assert np.mean((network.probabilities(texts[400:]) > 0.5) == labels[400:]) > 0.9


@pytest.mark.parametrize("seed", range(10, 14))
def test_does_not_overfit_to_words_cooccurring_with_insults(seed):
    rng = random.Random(seed)
    labels = np.arange(250) % 2
    texts = [
        (random_text(rng, 70) + f" {INSULTS[0]}" * int(label)).encode()
        for label in labels
    ]
    network = convnet.train(texts[:50], labels[:50])
    assert (
        (network.probabilities(texts[50:]) >= ToxicityConfig().threshold) == labels[50:]
    ).all()


def test_detects_insults_at_any_position_and_keeps_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 60) for _ in range(200)]
    texts[3::4] = [
        _insert_phrase(rng, text, rng.choice(INSULTS)) for text in texts[3::4]
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 150_000) + " GRUMBLING!"])
    label_rows = [(n, int(n % 4 == 3)) for n in range(160)] + [(200, 1)]
    labels = make_df(
        spark,
        [*label_rows, *label_rows[:9], (170, None), (None, 1), (172, 0), (172, 1)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows)
    toxic_ids = {*range(3, 200, 4), 200}

    actual = score_toxicity(docs, labels).collect()
    assert all(0 <= row.score <= 1 and row.threshold == 0.3 for row in actual)
    decisions = sorted_rows((row.doc_id, row.rejected) for row in actual)
    assert decisions == sorted_rows((doc_id, doc_id in toxic_ids) for doc_id, _ in rows)
    clean_rows = [row for row in docs.collect() if row.doc_id not in toxic_ids]
    assert sorted_rows(drop_toxic(docs, labels)) == sorted_rows(clean_rows)


def test_tunes_threshold_per_language(spark):
    cases = [
        ("high", 0.615, 0),
        ("high", 0.9, 1),
        ("low", 0.01, 0),
        ("low", 0.125, 1),
    ] * 10
    cases += [("plain", 0.0, 0), ("plain", 1.0, 1)] * 10 + [
        ("rare", 0.5, 0),
        ("rare", 0.7, 1),
    ]
    schema = "doc_id long, lang string, score double, label int"
    df = make_df(spark, [(n, *case) for n, case in enumerate(cases)], schema)
    thresholds = tune_language_thresholds(
        df.drop("label"), df.select("doc_id", "label"), ToxicityConfig()
    )
    assert dict(thresholds.collect()) == {"high": 0.62, "low": 0.12, "plain": 0.3}


def test_single_outlier_does_not_change_threshold(spark):
    cases = [(0.01, 0), (0.9, 1)] * 50 + [(0.001, 1)] * 8 + [(0.8, 0)]
    schema = "doc_id long, lang string, score double, label int"
    df = make_df(spark, [(n, "noisy", *case) for n, case in enumerate(cases)], schema)
    thresholds = tune_language_thresholds(
        df.drop("label"), df.select("doc_id", "label"), ToxicityConfig()
    )
    assert thresholds.collect() == [("noisy", 0.3)]


def test_nothing_is_rejected_without_labels(spark):
    actual = score_toxicity(
        documents(spark, [(1, "anything")]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert actual.collect() == [(1, 0.5, 0.3, False)]


def test_empty_table_returns_no_rows(spark):
    assert (
        score_toxicity(
            documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    results = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_data).collect()
    }
    assert len(results) == len(sample_rows(sample_data, "documents", "doc_id"))
    assert all(row.predicted == (row.score >= 0.3) for row in results.values())
    labels = sample_rows(sample_data, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [(y, results[i].predicted) for i, y in labels if results[i].held_out]
    ).T
    assert y_pred[y_true == 1].mean() > 0.8 and y_pred[y_true == 0].mean() < 0.05
