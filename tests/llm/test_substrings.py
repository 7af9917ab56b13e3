"""Test substring deduplication against a brute-force n-gram count."""

import hashlib
import random
from collections import Counter

import pytest

from dockwatch.llm import queries
from dockwatch.llm.substrings import remove_repeats
from tests.llm.support import (
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
    split_words,
)


def _expected_deduplicated_rows(rows: list[tuple], min_words: int) -> list[tuple]:
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [" ".join(w[i : i + min_words]) for i in range(len(w) - min_words + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    results = []
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        retained_words, span_end = [], 0
        for i, word in enumerate(words):
            if i < len(ngrams) and counts[ngrams[i]] > 1:
                span_end = i + min_words
            if i >= span_end:
                retained_words.append(word)
        results.append(
            (
                doc_id,
                len(words),
                len(words) - len(retained_words),
                " ".join(retained_words),
            )
        )
    return results


@pytest.mark.parametrize("min_words, group_suffixes", [(1, 1000), (9, 1000), (12, 4)])
def test_matches_brute_force_on_small_vocabulary(spark, min_words, group_suffixes):
    rng = random.Random(min_words)
    texts = [
        random_text(rng, rng.randrange(120), rng.choice([2, 3, 3, 900]))
        for _ in range(70)
    ]
    rows = with_edge_case_rows(
        [*texts, "echo " * 300, "tick\ttock\n" * 40, "one " * min_words]
    )
    actual = remove_repeats(documents(spark, rows), min_words, group_suffixes)
    assert sorted_rows(actual.drop("spans")) == sorted_rows(
        _expected_deduplicated_rows(rows, min_words)
    )


def test_spans_are_maximal_repeats(spark):
    rng = random.Random(3)
    above_min, at_min, below_min, *filler = (
        random_text(rng, size, 10**9) for size in (80, 35, 34, 5, 7, 100_000)
    )
    rows = [
        (1, f"{filler[0]} {above_min} {filler[1]} {at_min} | {below_min}"),
        (2, f"{below_min} {filler[2]} {above_min}".replace(" ", " \n")),
        (3, at_min),
        (4, at_min.upper()),
    ]
    actual = remove_repeats(documents(spark, rows)).select("doc_id", "spans").collect()
    assert dict(actual) == {
        1: [(5, 85), (92, 127)],
        2: [(100_034, 100_114)],
        3: [(0, 35)],
        4: [],
    }


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    rows = _expected_deduplicated_rows(
        sample_rows(sample_data, "documents", "doc_id", "text"), 35
    )
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    assert sorted_rows(queries.repeated_passages(spark, sample_data)) == sorted_rows(
        expected
    )
