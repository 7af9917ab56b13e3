"""Test MinHash deduplication against brute-force pairwise Jaccard similarity of shingle sets."""

import random

import pytest

from dockwatch.llm import queries
from dockwatch.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    documents,
    min_component_ids,
    ascii_lower,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
    split_words,
)


def _expected_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    ids, tokenized = zip(
        *[(doc_id, split_words(ascii_lower(text))) for doc_id, text in rows]
    )
    shingle_sets = [
        {" ".join(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            min_size + max_size - overlap
        )

    roots = min_component_ids(ids, is_near_duplicate)
    return [
        (i, len(shingles), root, i == root)
        for i, shingles, root in zip(ids, shingle_sets, roots)
    ]


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1, 10**9)
    return " ".join(words)


@pytest.mark.parametrize("tile_documents", [384, 6])
def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, tile_documents):
    rng = random.Random(1)
    base_text = random_text(rng, 150)
    chain = [random_text(rng, 100)]
    long_text = random_text(rng, 60_000)
    for _ in range(12):
        chain.append(_apply_random_edits(rng, chain[-1], 1))
    seed_texts = [_apply_random_edits(rng, base_text, 2) for _ in range(4)]
    cluster = [
        _apply_random_edits(rng, rng.choice(seed_texts), rng.randrange(4))
        for _ in range(70)
    ]
    # A Jaccard similarity of 17/20 is exactly at the 85% threshold, and 84/99 is just below it.
    at_threshold = random_text(rng, 24).split()
    below_threshold = random_text(rng, 103).split()
    borderline = map(
        " ".join,
        [at_threshold, at_threshold[:21], below_threshold, below_threshold[:88]],
    )
    texts = [
        *chain,
        *cluster,
        *borderline,
        long_text,
        f"{long_text} more",
        "Two  Words",
        "two\nwords",
        "two",
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    config = MinHashConfig(85, tile_documents=tile_documents)
    result_df = find_near_duplicates(documents(spark, rows), config)
    assert sorted_rows(result_df) == sorted_rows(_expected_duplicate_groups(rows, 85))


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = random_text(random.Random(2), 80)
    expected = [(3, text), (8, None), (8, None), (9, ""), (None, "alone")]
    duplicates = [(3, text), (5, f"{text} too"), (None, text), (None, "alone")]
    result_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert sorted_rows(result_df) == sorted_rows(documents(spark, expected))


def test_min_collisions_is_highest_value_within_false_negative_rate():
    # For X ~ Binomial(4, 0.5), P(X = 0) = 1/16 and P(X <= 1) = 5/16.
    thresholds = [
        MinHashConfig(50, coordinates=4, miss_chance=n / 16).min_collisions
        for n in (1, 4, 5)
    ]
    assert thresholds == [1, 1, 2]
    assert MinHashConfig(100).min_collisions == MinHashConfig().coordinates


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    expected = _expected_duplicate_groups(
        sample_rows(sample_data, "documents", "doc_id", "text"), 85
    )
    assert sorted_rows(
        queries.near_duplicate_documents(spark, sample_data)
    ) == sorted_rows(expected)
