"""Approximate nearest neighbours by cosine similarity, using beam search over a pivot tree.

The tree's levels are increasingly large random subsets of the vectors, and each vector is assigned
to the nearest pivot in the level above. The search keeps the best pivots at each level, and the
beam width is increased until the results for a sample are close enough to its exact matches. Each
step is a join in which tasks compare bounded-size blocks by matrix multiplication and emit only
the top matches, so vectors are never collected or broadcast.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.operators.joins import join_summary
from dockwatch.operators.ranking import with_running_totals
from dockwatch.storage.scratch import write_scratch_table

TUNING_SUCCESS_RATE = 0.97


def find_most_similar(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    seed: int = 0,
    sample_size: int = 400,
    fanout: int = 256,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``k`` neighbours per ``station`` as ``place``, ``similar_station``, ``similarity``.

    ``vectors`` must have one non-zero numeric array, ``vector``, per station. Similarities are
    exact, but neighbour selection is approximate: for nearly all of ``sample_size`` sampled
    stations, the mean similarity is within ``tolerance`` of the optimum. A pivot has up to
    ``fanout`` children on average.
    """
    find_nearest = partial(_find_nearest_neighbours, block_rows=block_rows)
    station_hash = F.xxhash64("station", F.lit(seed))
    normalized = vectors.select(
        "station", _l2_normalize(F.col("vector")).alias("vector")
    )
    vectors = write_scratch_table(normalized.withColumn("cell", F.lit("")), "vectors")
    # Keep at most k + 1 identical vectors: enough for k neighbours plus the query itself.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector").orderBy("station")
    )
    candidates = (
        vectors.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    sort_keys = [station_hash, F.col("station")]
    bucket = F.shiftright(station_hash, 52)
    members = write_scratch_table(
        with_running_totals(candidates, {"rank": F.lit(1)}, sort_keys, (), bucket),
        "members",
    )
    num_members = max(members.count(), 1)
    depth = max(2, math.ceil(math.log(num_members, fanout)))
    level_sizes = [
        max(k + 1, math.ceil(num_members ** (level / depth)))
        for level in range(1, depth)
    ]

    sample = vectors.orderBy(F.xxhash64(station_hash), "station").limit(sample_size)
    ground_truth = write_scratch_table(
        _mean_similarity(find_nearest(sample, members, k), "best"), "sample"
    )
    beam_width = k + 1
    while True:
        queries, cell_members = vectors, members
        for num_pivots in level_sizes:
            is_pivot = F.col("rank") <= num_pivots
            nearest_pivots = write_scratch_table(
                find_nearest(
                    queries, cell_members.where(is_pivot), beam_width, itself=True
                ),
                "pivots",
            )
            queries = vectors.join(nearest_pivots, "station").withColumn(
                "cell", F.col("similar_station")
            )
            parent = F.when(is_pivot, F.col("station")).otherwise(
                F.col("similar_station")
            )
            cell_members = members.join(
                nearest_pivots.where("place = 1"), "station"
            ).withColumn("cell", parent)
        matches = write_scratch_table(find_nearest(queries, cell_members, k), "matches")
        if (
            beam_width >= level_sizes[-1]
            or _success_rate(matches, ground_truth, tolerance) >= TUNING_SUCCESS_RATE
        ):
            return matches
        beam_width *= 3


def _l2_normalize(vector: Column) -> Column:
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + F.pow(x, 2),
        lambda sum_of_squares: F.transform(
            vector, lambda x: x / F.sqrt(sum_of_squares)
        ),
    )


def _mean_similarity(matches: DataFrame, output_col: str) -> DataFrame:
    return matches.groupBy("station").agg(F.avg("similarity").alias(output_col))


def _success_rate(
    matches: DataFrame, ground_truth: DataFrame, tolerance: float
) -> float:
    comparison = _mean_similarity(
        matches.join(ground_truth, "station", "semi"), "reached"
    ).join(ground_truth, "station")
    within_tolerance = F.col("best") - F.col("reached") <= tolerance
    return comparison.agg(F.avg(within_tolerance.cast("int"))).first()[0]


def _find_nearest_neighbours(
    seekers: DataFrame,
    members: DataFrame,
    k: int,
    block_rows: int,
    itself: bool = False,
) -> DataFrame:
    """Return the top ``k`` matches for each query vector in ``seekers``.

    Only ``members`` in the query's cells are searched. Set ``itself`` to include self-matches.
    """
    tagged_cells = seekers.select("cell", F.lit(True).alias("seeks")).union(
        members.select("cell", F.lit(False))
    )
    shard_counts = tagged_cells.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("seeks")) / block_rows).alias("seeker_shards"),
        F.ceil(F.count_if(~F.col("seeks")) / block_rows).alias("member_shards"),
    )
    shard_counts = shard_counts.where(
        F.col("seeker_shards") * F.col("member_shards") > 0
    )

    def group_into_blocks(df: DataFrame, side: str, other_side: str):
        return (
            join_summary(df, shard_counts, ["cell"])
            .withColumn(side, F.pmod(F.xxhash64("station"), f"{side}_shards"))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)),
            )
            .select("station", "vector", "cell", "seeker", "member")
            .groupBy("cell", "seeker", "member")
        )

    def compare_blocks(left, right):
        if left.empty or right.empty:
            return pd.DataFrame()
        similarities = np.stack(left["vector"]) @ np.stack(right["vector"]).T
        num_matches = min(k + 1, len(right))
        top_indices = np.argpartition(-similarities, num_matches - 1, axis=1)[
            :, :num_matches
        ]
        matches = left.loc[left.index.repeat(num_matches), ["station"]].assign(
            similar_station=right["station"].to_numpy()[top_indices.ravel()],
            similarity=np.minimum(
                np.take_along_axis(similarities, top_indices, axis=1).ravel(), 1.0
            ),
        )
        return (
            matches
            if itself
            else matches[matches["station"] != matches["similar_station"]]
        )

    block_pairs = group_into_blocks(seekers, "seeker", "member").cogroup(
        group_into_blocks(members, "member", "seeker")
    )
    window = Window.partitionBy("station").orderBy(
        F.desc("similarity"), "similar_station"
    )
    return (
        block_pairs.applyInPandas(
            compare_blocks, "station string, similar_station string, similarity double"
        )
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= k)
        .select("station", "place", "similar_station", "similarity")
    )
