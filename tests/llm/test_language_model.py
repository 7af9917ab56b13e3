"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.llm import queries
from dockwatch.llm.context_tree import with_ngram_log_probabilities
from dockwatch.llm.language_model import BOUNDARY, score_documents
from tests.llm.support import (
    documents,
    ascii_lower,
    random_text,
    sample_rows,
    with_edge_case_rows,
    split_words,
)


def _bits_with_context(text: str | None, depth: int):
    """Yield (bit prefix within the byte, preceding ``depth`` bytes, bit) for each bit of text."""
    data = BOUNDARY * depth + ascii_lower(text).encode() + BOUNDARY
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((bits[:i], data[pos - depth : pos], int(bits[i])) for i in range(8))


def _weighted_model(texts: list, depth: int):
    """Train a recursive context-tree weighting model and return a per-bit log10 scorer.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in texts:
        for tree, context, bit in _bits_with_context(text, depth):
            for start in range(depth + 1):
                counts[tree, context[start:]][bit] += 1
                children[tree, context[start:]].update(
                    [context[start - 1 :]] if start else []
                )

    @cache
    def log_prob(
        tree: str, node: bytes, context: bytes | None = None, bit: int = 0
    ) -> float:
        if context and not context.endswith(node):
            return log_prob(tree, node)
        zeros, ones = np.add(counts[tree, node], (1 - bit, bit) if context else 0)
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) == depth:
            return log_kt
        child_nodes = children[tree, node] | (
            {context[-len(node) - 1 :]} if context else set()
        )
        log_split = sum(log_prob(tree, child, context, bit) for child in child_nodes)
        return np.logaddexp(log_kt, log_split) - math.log(2)

    return lambda tree, *args: (
        log_prob(tree, b"", *args) - log_prob(tree, b"")
    ) / math.log(10)


def _unigram_model(texts: list):
    counts = Counter(
        token for text in texts for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()

    def score(text) -> tuple:
        frequencies = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        return len(frequencies), sum(map(bool, frequencies)), total, base_score

    return score


@pytest.mark.parametrize("depth, shared_keys", [(2, 1 << 20), (4, 60)])
def test_scores_match_reference_models(spark, depth, shared_keys):
    rng = random.Random(depth)
    rows = with_edge_case_rows(
        [random_text(rng, rng.randrange(40), 150).title() for _ in range(30)]
    )
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3 != 2
    ]
    score_bit = _weighted_model(train_texts, depth)
    score_unigrams = _unigram_model(train_texts)
    expected = [
        (
            doc_id,
            *score_unigrams(text),
            sum(score_bit(*args) for args in _bits_with_context(text, depth)),
        )
        for doc_id, text in rows
    ]
    actual = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 != 2, depth, shared_keys
    )
    actual = sorted((row[:6] for row in actual.collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    ngrams_df = spark.range(4 * 256).selectExpr(
        "shiftleft(id % 256, 24) + (id DIV 256) * 40000 AS key",
        "if(id < 768 AND id % 5 = 0, id * id, 0) AS seen",
        "bigint(1) AS uses",
    )
    by_context = with_ngram_log_probabilities(ngrams_df, depth=3).groupBy(
        F.col("key") % (1 << 24)
    )
    totals = [
        total for _, total in by_context.agg(F.expr("sum(pow(10, log10_p))")).collect()
    ]
    assert totals == pytest.approx([1] * 4)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = documents(spark, [(1, "long text " * 100_000)])
    (row,) = score_documents(docs_df, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        200_001,
        0,
        0,
        0,
    )
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_job_matches_unigram_baseline_and_compresses_held_out_text(spark, sample_data):
    texts = dict(sample_rows(sample_data, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    score_unigrams = _unigram_model(
        [texts[doc_id] for doc_id in texts.keys() - held_out]
    )
    actual = sorted(queries.code_lengths(spark, sample_data).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, doc_id in held_out) for doc_id in sorted(texts)
    ]
    assert [row[2:6] for row in actual] == [
        pytest.approx(score_unigrams(texts[row[0]])) for row in actual
    ]
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.6
