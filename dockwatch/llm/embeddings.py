"""Near-duplicate detection for embeddings, using a similarity join on spherical-cap filters.

Each vector is added to the bucket of every filter it passes. Vectors that share a bucket are
compared by exact cosine similarity, and a pair is counted only in its lowest shared bucket to avoid
duplicate links. Tasks emit only link counts and a spanning forest.

Hot buckets avoid all-pairs comparison. Vectors within half the threshold angle of a hot bucket's
pivot form a *ball*, whose members are all linked to each other by the triangle inequality.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    list_array_to_matrix,
    run_offsets,
)
from dockwatch.llm.linking import tile_pair_mask, label_components, with_tiles
from dockwatch.llm.spherical_caps import design_filters
from dockwatch.llm.tasks import map_groups, share
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_CROWD = 16
_DECODE_BATCH_SIZE = 1024


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.99,
    tile_vectors: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) with exact cosine similarity of at least ``min_cosine``.

    A pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. There are no false positives. A task compares about ``tile_vectors`` vectors against
    as many others. Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the
    connected component) and ``kept``.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked. All
    others are compared with vectors of the same dimension. The filters are tuned for the most common
    dimension, so recall at the threshold is slightly lower for longer vectors. The output has one
    row per input row, and is empty for empty input. Duplicate rows are linked to each other, and a
    row with a null id is kept only if every id in its component is null.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors = write_scratch_table(
        _with_filters(embeddings, min_cosine, recall, seed), "vectors"
    )
    postings = vectors.selectExpr("node", "explode(filters) AS bucket")
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("members"), F.expr("min_by(node, xxhash64(node)) AS pivot")
    )
    candidates = join_summary(
        postings.hint("merge"), buckets.filter("members > 1"), ["bucket"]
    )
    candidates = write_scratch_table(candidates, "meetings")
    balls = write_scratch_table(
        _assign_to_pivots(candidates, vectors, min_cosine), "balls"
    )
    members = candidates.join(balls, "node", "left").selectExpr(
        "bucket", "node", "nvl(ball, ~node) AS cluster", "1 AS load"
    )
    inter_ball_links = map_groups(
        with_tiles(members, tile_vectors)
        .hint("merge")
        .join(vectors.drop("vec_id"), "node"),
        "tile",
        lambda batch, _: _compare_tiles(batch, min_cosine),
        "node long, root long, links long",
    )
    ball_stats = balls.groupBy("ball").agg(
        F.min("node").alias("root"), F.expr("count(*) - 1 AS links")
    )
    intra_ball_links = join_summary(balls, ball_stats, ["ball"]).drop("ball")
    links = write_scratch_table(inter_ball_links.unionByName(intra_ball_links), "links")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = vectors.join(link_counts, "node", "left").selectExpr(
        "node",
        "node AS row",
        "0 AS tie_break",
        "vec_id",
        "zeroifnull(links) AS n_links",
    )
    return label_components(nodes, links.drop("links"), "vec_id").selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _group_by_dimension(column: pa.Array) -> Iterator[np.ndarray]:
    """Yield the row indices for each vector dimension, skipping null and empty vectors."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        yield np.flatnonzero(lengths == length)


def _l2_normalize(column: pa.Array) -> np.ndarray:
    """Scale vectors of equal dimension to unit length. Invalid vectors become all NaN."""
    matrix = list_array_to_matrix(column).astype(np.float64)
    with np.errstate(invalid="ignore"):
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_filters(
    embeddings: DataFrame, min_cosine: float, recall: float, seed: int
) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with a unique ``node`` id and the matching ``filters``."""
    dimension_counts = embeddings.groupBy(
        F.array_size("embedding").alias("dimension")
    ).count()
    most_common = (
        dimension_counts.filter("dimension > 0")
        .orderBy(F.desc("count"), F.desc("dimension"))
        .first()
    )
    dimension, count = most_common or (1, 0)
    design = design_filters(dimension, count, min_cosine, recall, seed)
    broadcast_design = share(embeddings.sparkSession, design)

    def decode(column: pa.Array) -> pa.Array:
        postings = [np.empty((2, 0), np.int64)]
        for rows in _group_by_dimension(column):
            unit_vectors = _l2_normalize(column.take(rows))
            is_valid = np.isfinite(unit_vectors[:, 0])
            filters, offsets = broadcast_design.value.decode(unit_vectors[is_valid])
            postings.append([rows[is_valid].repeat(np.diff(offsets)), filters])
        row_indices, filters = np.concatenate(postings, axis=1)
        sizes = np.bincount(row_indices, minlength=len(column))
        return to_list_array(
            filters[np.argsort(row_indices, kind="stable")], sizes_to_offsets(sizes)
        )

    @F.arrow_udf("array<long>")
    def assign_filters(column: pa.Array) -> pa.Array:
        starts = range(0, len(column), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [decode(column.slice(start, _DECODE_BATCH_SIZE)) for start in starts]
        )

    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        assign_filters("embedding").alias("filters"),
    ).withColumn("node", F.monotonically_increasing_id())


def _assign_to_pivots(
    candidates: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign each ``node`` close enough to a pivot to a ``ball`` identified by that pivot."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        similarities = np.zeros(len(left))
        for rows in _group_by_dimension(left):
            similarities[rows] = (
                _l2_normalize(left.take(rows)) * _l2_normalize(right.take(rows))
            ).sum(axis=1)
        return pa.array(similarities)

    vectors_with_length = vectors.selectExpr(
        "node", "embedding", "array_size(embedding) AS length"
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    return (
        candidates.filter(F.col("members") > _CROWD)
        .select("node", "pivot")
        .distinct()
        .join(vectors_with_length.toDF("pivot", "centre", "length"), "pivot")
        .join(vectors_with_length, ["node", "length"])
        .filter(cosine_similarity("centre", "embedding") >= half_angle_cosine)
        .groupBy("node")
        .agg(F.expr("min_by(pivot, xxhash64(pivot)) AS ball"))
    )


def _compare_tiles(batch: pa.RecordBatch, min_cosine: float) -> dict:
    """Return each linked node's link count and minimum reachable node within each tile."""
    roots, link_counts = np.zeros((2, len(batch)), np.int64)
    for rows in _group_by_dimension(batch["embedding"]):
        roots[rows], link_counts[rows] = _link_tiles(batch.take(rows), min_cosine)
    has_links = link_counts > 0
    return {
        "node": batch["node"].filter(has_links),
        "root": roots[has_links],
        "links": link_counts[has_links],
    }


def _link_tiles(
    batch: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each tile member's root and link count. Vectors must have the same dimension."""
    unit_vectors = _l2_normalize(batch["embedding"])
    tile_offsets = run_offsets(batch["tile"].to_numpy())
    names = "node", "bucket", "side", "cluster"
    nodes, buckets, sides, clusters = (batch[name].to_numpy() for name in names)
    filters, filter_offsets = from_list_array(batch["filters"])
    row_indices = np.arange(len(batch)).repeat(np.diff(filter_offsets))
    is_lower_bucket = filters < buckets[row_indices]
    filters = filters[is_lower_bucket]
    row_indices = row_indices[is_lower_bucket]
    filter_offsets = np.searchsorted(row_indices, tile_offsets)
    roots = nodes.copy()
    link_counts = np.zeros(len(batch), np.int64)
    for i, (start, end) in enumerate(
        zip(tile_offsets.tolist(), tile_offsets[1:].tolist())
    ):
        tile = slice(start, end)
        filter_slice = slice(*filter_offsets[i : i + 2])
        adjacency = np.triu(unit_vectors[tile] @ unit_vectors[tile].T >= min_cosine, 1)
        if adjacency.any():
            adjacency &= tile_pair_mask(sides[tile], clusters[tile])
            adjacency &= ~_shared_filter_mask(
                row_indices[filter_slice] - start, filters[filter_slice], end - start
            )
        if adjacency.any():
            adjacency = adjacency | adjacency.T
            link_counts[tile], roots[tile] = adjacency.sum(
                axis=1
            ), _min_node_per_component(nodes[tile], adjacency)
    return roots, link_counts


def _shared_filter_mask(
    row_indices: np.ndarray, filters: np.ndarray, n_rows: int
) -> np.ndarray:
    _, inverse, counts = np.unique(filters, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    incidence = np.zeros((n_rows, np.count_nonzero(counts > 1)), np.float32)
    incidence[
        row_indices[is_shared], (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    ] = 1
    return incidence @ incidence.T > 0


def _min_node_per_component(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, given a symmetric adjacency matrix."""
    while True:
        propagated = np.where(adjacency, nodes, nodes[:, None]).min(axis=1)
        if (propagated == nodes).all():
            return nodes
        nodes = propagated
