"""Shared helpers for near-duplicate detection: bounded-size tiling and component labelling."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.operators.components import connected_components
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table


def with_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Assign each ``bucket``'s members to tiles that cover every candidate pair exactly once.

    A candidate pair is two ``node`` values from different clusters, where a ``cluster`` is a set of
    nodes already known to be linked. A bucket whose ``load`` exceeds ``tile_load`` is
    hash-partitioned into chunks of about that load, and each tile holds one or two chunks. Chunks of
    the bucket's largest cluster are never paired with each other, so a large group of duplicates
    costs one pass per chunk of other members, and nothing if there are none.

    Adds ``tile`` and ``side``; see :func:`tile_pair_mask` for the pairs that a tile covers.
    """
    bucket_stats = (
        members.groupBy("bucket", "cluster")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(F.expr("max(struct(load, cluster)) AS core"), F.sum("load").alias("total"))
        .filter("total > core.load")
        .selectExpr(
            "bucket",
            f"if(total > {tile_load}, core.cluster, null) AS core",
            f"if(total > {tile_load}, ceil(core.load / {tile_load}), 0) AS core_chunks",
            f"ceil((total - core.load) / {tile_load}) AS other_chunks",
        )
    )
    chunked = join_summary(members, bucket_stats, ["bucket"]).selectExpr(
        *members.columns,
        "if(cluster = core, other_chunks + pmod(xxhash64(node), core_chunks),"
        " pmod(xxhash64(node), other_chunks)) AS chunk",
        "explode(sequence(0, other_chunks + if(cluster = core, 0, core_chunks) - 1)) AS opposite",
    )
    return chunked.selectExpr(
        *members.columns,
        "xxhash64(bucket, least(chunk, opposite), greatest(chunk, opposite)) AS tile",
        "tinyint(sign(chunk - opposite)) AS side",
    )


def tile_pair_mask(sides: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Return a mask of a tile's cross-cluster pairs, excluding pairs on the same non-zero side."""
    return (sides[:, None] * sides <= 0) & (clusters[:, None] != clusters)


def label_components(df: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id in the connected component of each row's ``node``.

    Also adds ``keeper``, the ``row`` value of the component's single representative. Among rows
    with the minimum id, the one with the lowest ``tie_break`` is chosen.
    """
    with_roots = df.join(connected_components(links), "node", "left")
    with_roots = write_scratch_table(
        with_roots.withColumn("root", F.coalesce("root", "node")), "components"
    )
    representative = F.min(F.struct(F.isnull(id_column), id_column, "tie_break", "row"))
    labels = with_roots.groupBy("root").agg(
        representative[id_column].alias("component_id"),
        representative["row"].alias("keeper"),
    )
    return join_summary(with_roots, labels, ["root"])
