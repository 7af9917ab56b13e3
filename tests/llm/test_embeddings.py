"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import itertools

import numpy as np
import pytest

from dockwatch.llm import queries
from dockwatch.llm.embeddings import find_near_duplicates
from dockwatch.llm.spherical_caps import design_filters
from tests.llm.support import (
    make_df,
    min_component_ids,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)


def _make_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _vectors_at_cosine(
    rng: np.random.Generator, unit_vecs: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vecs.shape)
    orthogonal = _l2_normalize(
        noise - unit_vecs * (noise * unit_vecs).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vecs + np.sqrt(1 - cosine**2) * orthogonal


def _expected_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = _l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.95
    roots = min_component_ids(range(len(vectors)), lambda a, b: adjacency[a, b])
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(roots)
    ]


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = design_filters(dimension=20, vectors=140, min_cosine=0.95, recall=0.5)
    unit_vecs = _l2_normalize(np.random.default_rng(1).standard_normal((30, 20)))
    num_codes, num_blocks, _, num_codewords = filters.subcodes.shape
    assert num_blocks == 3
    filter_ids, offsets = filters.decode(unit_vecs)
    for vector, actual in zip(
        unit_vecs @ filters.rotation[:20], np.split(filter_ids, offsets[1:-1])
    ):
        dot_products = np.einsum(
            "cbd,cbdw->cbw", vector[filters.splits], filters.subcodes
        )
        scores = [sum(np.ix_(*dot_products[code])) for code in range(num_codes)]
        assert (
            actual.tolist()
            == np.flatnonzero(np.ravel(scores) >= filters.threshold).tolist()
        )
    assert len(filter_ids) > 30


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    unit_vecs = _l2_normalize(rng.standard_normal((1500, 64)))
    neighbors = [
        *_vectors_at_cosine(rng, unit_vecs[:1000], 0.950001),
        *_vectors_at_cosine(rng, unit_vecs[1000:], 0.949999),
    ]
    df = _make_embeddings_df(spark, list(enumerate([*unit_vecs, *neighbors])))
    actual = sorted(find_near_duplicates(df).collect())
    link_counts = np.array([row.n_links for row in actual]).reshape(2, -1)
    assert (link_counts[0] == link_counts[1]).all() and link_counts.max() == 1
    assert link_counts[0, :1000].mean() >= 0.97 and not link_counts[0, 1000:].any()


@pytest.mark.parametrize("tile_vectors", [768, 25])
def test_dense_and_sparse_clusters_have_exact_link_counts(spark, tile_vectors):
    rng = np.random.default_rng(3)
    centroids = _l2_normalize(rng.standard_normal((2, 1, 32)))
    cluster_specs = itertools.product(
        centroids.repeat(30, axis=1), [1, 0.999, 0.985, 0.97]
    )
    arc = np.pad([[np.cos(n / 4), np.sin(n / 4)] for n in range(12)], [(0, 0), (0, 30)])
    vectors = np.concatenate(
        [arc, *[_vectors_at_cosine(rng, *spec) for spec in cluster_specs]]
    )
    vectors = rng.permutation(vectors * rng.uniform(0.1, 9, (len(vectors), 1)))
    df = _make_embeddings_df(spark, list(enumerate(vectors)))
    result_df = find_near_duplicates(df, recall=1 - 1e-6, tile_vectors=tile_vectors)
    assert sorted_rows(result_df) == sorted_rows(_expected_duplicate_groups(vectors))


def test_compares_only_vectors_of_the_same_dimension(spark):
    rng = np.random.default_rng(4)
    cluster = _vectors_at_cosine(
        rng, _l2_normalize(rng.standard_normal((1, 20))).repeat(40, axis=0), 0.999
    )
    # The zero-padded clusters share a direction, but cosine similarity requires equal dimensions.
    clusters = [np.pad(cluster, [(0, 0), (0, dim - 20)]) for dim in (20, 64, 300)]
    high_dim = _l2_normalize(rng.standard_normal((300, 300)))
    pairs = [high_dim, _vectors_at_cosine(rng, high_dim, 0.950001)]
    unrelated = rng.standard_normal((700, 64))
    df = _make_embeddings_df(
        spark, list(enumerate(itertools.chain(*clusters, *pairs, unrelated)))
    )
    actual = sorted(find_near_duplicates(df).collect())
    assert [row[1:3] for row in actual[:120]] == [(39, n - n % 40) for n in range(120)]
    link_counts = np.array([row.n_links for row in actual[120:]])
    assert (
        link_counts[:600].mean() >= 0.95
        and link_counts.max() == 1
        and not link_counts[600:].any()
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    unmatchable = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]] * 2 + [
        [3, 4, 0]
    ]
    duplicates = [
        (20, [3, 4]),
        (20, [3, 4]),
        (None, [3e300, 4e300]),
        (21, [3e-300, 4e-300]),
    ]
    result_df = find_near_duplicates(
        _make_embeddings_df(
            spark, [*enumerate(unmatchable), *duplicates, (None, [-3, -4])]
        )
    )
    singletons = [(n, 0, n, True) for n in [*range(len(unmatchable)), None]]
    assert sorted_rows(result_df) == sorted_rows(
        singletons + [(n, 3, 20, n == 20) for n, _ in duplicates]
    )
    assert find_near_duplicates(_make_embeddings_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_data):
    rows = sorted(sample_rows(sample_data, "embeddings", "vec_id", "embedding"))
    expected = _expected_duplicate_groups(np.array([vector for _, vector in rows]))
    assert sorted_rows(
        queries.near_duplicate_embeddings(spark, sample_data)
    ) == sorted_rows(expected)
