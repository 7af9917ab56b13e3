"""Test source mixing against hand-computed targets and invariants of the shard-splitting tree."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.llm import queries
from dockwatch.llm.mixing import (
    allocate_capped_targets,
    permute_indices,
    plan_mix,
    compute_shard_quotas,
)
from tests.llm.support import (
    documents,
    random_text,
    sample_rows,
    sorted_rows,
    with_edge_case_rows,
    split_words,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    weights, caps = map(
        lambda row: list(map(Fraction, row)), ([5, 2, 1, 0], [10, 55, 900, 900])
    )
    assert allocate_capped_targets(weights, caps, Fraction(100)) == [10, 55, 35, 0]
    assert allocate_capped_targets(weights, caps, Fraction(8)) == [5, 2, 1, 0]
    assert allocate_capped_targets(weights, caps, Fraction(5000)) == [10, 55, 900, 0]


def test_shard_ranges_are_disjoint_and_cover_every_quota():
    quotas = np.array([9000, 0, 1, 2999, 12_000])
    num_shards = 301
    offsets, counts = np.stack(
        [compute_shard_quotas(quotas, num_shards, n, 0) for n in range(num_shards)],
        axis=1,
    )
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert (counts.sum(axis=0) == quotas).all()
    assert set(counts.sum(axis=1)) == {79, 80}
    # With about 80 samples per shard, a source with a 50% share has a variance of about 80 / 4.
    assert counts[:, 4].var() == pytest.approx(20, rel=0.25)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permutes_block_indices(size):
    permuted = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 7)
    ).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 16 or permuted != sorted(permuted)


def _assert_near_targets(usage: list) -> None:
    by_source = defaultdict(list)
    for row in usage:
        by_source[row.source].append(row)
        assert row.taken == row.uses * row.size and row.uses <= 3
    for rows in by_source.values():
        sizes = [row.size for row in rows]
        use_counts = {row.uses for row in rows if row.size}
        assert {row.source_size for row in rows} == {sum(sizes)}
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= max(sizes) / 2
        assert not use_counts or max(use_counts) - min(use_counts) <= 1


def test_mix_of_edge_case_rows_is_deterministic_and_matches_plan(spark):
    rng = random.Random(1)
    sources = ["big"] * 300 + ["small"] * 6 + ["unwanted"] * 9 + [None] * 90
    rows = [
        (100 + n, random_text(rng, rng.randint(1, 40)), "en", name)
        for n, name in enumerate(sources)
    ]
    rows += [*with_edge_case_rows(["a b", "c"]), (99, " ", "en", "blank")]
    docs_df = documents(spark, rows)
    weights = {"big": 1, "small": 5, None: 2, "blank": 9}
    mix = plan_mix(docs_df, weights, shard_words=2500, block_documents=3)
    usage = mix.usage().collect()

    _assert_near_targets(usage)
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows]
    assert sorted_rows(row[:2] for row in usage) == sorted_rows(sizes)
    small_cap = 3 * sum(row.size for row in usage if row.source == "small")
    remaining = sum(row.size for row in usage) - small_cap
    targets = {
        "small": small_cap,
        "big": remaining / 3,
        None: 2 * remaining / 3,
        "blank": 0,
        "unwanted": 0,
    }
    assert {row.source: row.target for row in usage} == pytest.approx(targets)

    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.select("doc_id", "source", F.spark_partition_id()).collect()
    planned_counts = Counter(row.doc_id for row in usage for _ in range(row.uses))
    assert Counter(row.doc_id for row in mixed_rows) == planned_counts
    assert mix.shards == 4 and {
        row[2] for row in mixed_rows if row.source == "big"
    } == {0, 1, 2, 3}

    reversed_df = documents(spark, rows[::-1])
    rerun_df = plan_mix(
        reversed_df, weights, shard_words=2500, block_documents=3
    ).apply(reversed_df)
    assert [row.doc_id for row in rerun_df.collect()] == [
        row.doc_id for row in mixed_rows
    ]


def test_duplicate_rows_are_sampled_like_distinct_documents(spark):
    rows = [(None, "the same")] * 1000 + [(n, f"text {n}") for n in range(2000)]
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, {None: 1}, total_share=0.5, shard_words=750)
    mixed_rows = (
        mix.apply(docs_df).select(F.isnull("doc_id"), F.spark_partition_id()).collect()
    )
    assert len(mixed_rows) == 1500
    for shard in range(4):
        is_duplicate = np.array(
            [flag for flag, partition in mixed_rows if partition == shard]
        )
        duplicate_rates = [half.mean() for half in np.array_split(is_duplicate, 2)]
        assert duplicate_rates == pytest.approx([1 / 3, 1 / 3], abs=0.12)


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    mix = plan_mix(docs_df, queries.source_weights)
    assert mix.usage().collect() == mix.apply(docs_df).collect() == []


def test_oversized_document_does_not_prevent_reaching_source_target(spark):
    rows = [(1, "long " * 300_000), (2, "just five words in all")]
    usage_df = plan_mix(
        documents(spark, rows), {None: 1}, total_share=6 / 300_005
    ).usage()
    assert sorted_rows(usage_df.select("doc_id", "taken")) == [(1, 0), (2, 5)]


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 1 sources"):
        plan_mix(
            documents(spark, [(1, "x", "en", "a"), (2, "y", "en", "b")]),
            {},
            max_sources=1,
        )


def test_job_mixes_entire_sample_dataset(spark, sample_data):
    usage = queries.source_mix(spark, sample_data).collect()
    texts = sample_rows(sample_data, "documents", "doc_id", "text")
    assert sorted_rows(row[:2] for row in usage) == sorted_rows(
        (i, len(split_words(t))) for i, t in texts
    )
    _assert_near_targets(usage)
    sources = sorted({(row.source, row.target, row.source_size) for row in usage})
    assert sum(row[1] for row in sources) == pytest.approx(
        sum(row[2] for row in sources)
    )
    target_per_weight = max(
        target / (5, 2, 1)[n % 3] for n, (_, target, _) in enumerate(sources)
    )
    for n, (_, target, size) in enumerate(sources):
        assert target == pytest.approx(
            min(3 * size, target_per_weight * (5, 2, 1)[n % 3])
        )
