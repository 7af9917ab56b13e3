"""Ranks, running totals and quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.storage.scratch import materialize


def ranking_order() -> list[Column]:
    """Return the sort order for all station rankings: ``n`` descending, then station name."""
    return [F.desc("n"), F.asc("station")]


def percent(part: str, total: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``.

    The order of operations matters: dividing first determines the last floating-point digit.
    """
    return F.col(part) / F.col(total) * 100


def with_rank(
    counts: DataFrame, within: Sequence[str] = (), *, size_as: str | None = None
) -> DataFrame:
    """Add ``place``, the rank by descending ``n`` within each group, as in SQL ``RANK``.

    Only the distinct counts are sorted. Counts that sum to N take at most sqrt(2N) + 1 values,
    about 1.4 million for a trillion readings. ``size_as`` names a column for the group's size.
    """
    group_window = Window.partitionBy(*within)
    preceding_count = F.sum("tied").over(group_window.orderBy(F.desc("n"))) - F.col(
        "tied"
    )
    size_cols = [F.sum("tied").over(group_window).alias(size_as)] if size_as else []
    ranks = (
        counts.groupBy(*within, "n")
        .agg(F.count("*").alias("tied"))
        .select(*within, "n", (preceding_count + 1).alias("place"), *size_cols)
    )
    added_cols = ranks.columns[len(within) + 1 :]
    return counts.join(ranks, [*within, "n"]).select(*counts.columns, *added_cols)


def with_batch_rank(counts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank like :func:`with_rank`, but in one shuffle, for micro-batches with few groups.

    The distinct counts of all groups, at most sqrt(2N) + 1 each, are coalesced into one partition
    and broadcast.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy(*within).orderBy(F.desc("n"))
    ) - F.col("count")
    ranks = (
        counts.groupBy(*within, "n")
        .count()
        .coalesce(1)
        .withColumn("place", preceding_count + 1)
    )
    return counts.join(F.broadcast(ranks), [*within, "n"]).select(
        *counts.columns, "place"
    )


def top_k(counts: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` stations by ``n`` in each group, with ``place`` from 1 to ``k``.

    Spark applies the limit on both sides of the shuffle, so each task emits ``k`` rows per group.
    """
    if not within:
        counts = counts.orderBy(*ranking_order()).limit(k)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*ranking_order()))
    return counts.withColumn("place", rank).filter(F.col("place") <= k)


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order: Sequence[Column],
    within: Sequence[str] = (),
    section: Column | None = None,
) -> DataFrame:
    """Add running totals up to and including the current row. ``order`` must have no ties.

    Each group is split into sections that are summed in parallel; only the section totals go to a
    single task. ``section`` must be non-decreasing along ``order``. If it is omitted, Spark's range
    partitioner picks evenly sized sections, which are materialized because its sampling is
    non-deterministic.
    """
    if section is None:
        partitioned = df.repartitionByRange(*within, *order)
        sectioned = materialize(
            partitioned.withColumn("_section", F.spark_partition_id())
        )
    else:
        sectioned = df.withColumn("_section", section)
    keys = [*within, "_section"]
    offset_window = Window.partitionBy(*within).orderBy("_section")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sectioned.groupBy(*keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *keys,
            *[
                F.sum(name).over(offset_window).alias(f"_{name}_offset")
                for name in totals
            ],
        )
    )
    running_totals = [
        (F.zeroifnull(f"_{name}_offset") + F.sum(value).over(running_window)).alias(
            name
        )
        for name, value in totals.items()
    ]
    return sectioned.join(offsets, keys).select(*df.columns, *running_totals)


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row count ``n``, ``mean`` and exact percentiles of a discrete column per group.

    The p-th percentile is the smallest value that p percent of the rows do not exceed. Rows are
    first aggregated into a histogram, so the cost per group scales with its distinct values rather
    than its row count.
    """
    group_window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("reached", F.sum("rows").over(group_window.orderBy(value_col)))
        .withColumn("size", F.sum("rows").over(group_window))
    )
    return histogram.groupBy(*keys).agg(
        F.sum("rows").alias("n"),
        (F.sum(F.col(value_col).cast("double") * F.col("rows")) / F.sum("rows")).alias(
            "mean"
        ),
        *[
            F.min(
                F.when(F.col("reached") * 100 >= F.col("size") * p, F.col(value_col))
            ).alias(name)
            for name, p in percentiles.items()
        ],
    )
