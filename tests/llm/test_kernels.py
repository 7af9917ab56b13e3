"""Test the shared array and text kernels against pure Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dockwatch.llm.arrays import HashIndex, merge_intervals, rolling_hashes
from dockwatch.llm.tasks import map_groups
from dockwatch.llm.text import Words

fast_settings = settings(deadline=None, database=None, max_examples=60)
fragments = st.sampled_from(
    [b"a", b"b", b"\x00", b" ", b"\n", b"\xc3\xa9", b"c" * 8, b"d" * 63]
)
texts = st.lists(st.lists(fragments, max_size=12).map(b"".join), max_size=6)


@fast_settings
@given(texts)
def test_words_match_split_and_hashes_match_only_for_equal_words(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.strings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@fast_settings
@given(st.text("ab", max_size=60), st.integers(1, 13))
def test_rolling_hashes_match_only_for_equal_ngrams(letters, length):
    hashes = rolling_hashes(
        Words([" ".join(letters).encode()]).hashes(), length
    ).tolist()
    ngrams = [
        letters[start : start + length] for start in range(len(letters) - length + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@fast_settings
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), unique=True, max_size=90)
)
def test_hash_index_finds_only_inserted_keys(values):
    keys = np.array(values, np.uint64)
    third = len(values) // 3
    index = HashIndex(keys[:third], capacity=2 * third)
    index.add(keys[third : 2 * third])
    assert index.find(keys).tolist() == [min(i, 2 * third) for i in range(len(keys))]


def test_merges_overlapping_but_not_adjacent_intervals():
    starts, ends = merge_intervals(
        np.array([7, 0, 1, 9, 5]), np.array([10, 5, 2, 12, 6])
    )
    assert list(zip(starts, ends)) == [(0, 5), (5, 6), (7, 12)]


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key")

    def compute_group_sizes(batch, offsets):
        return {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    actual = map_groups(df, "key", compute_group_sizes, "key long, size long").collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]
