"""Join and explode helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary that was grouped by the join keys, letting Spark split a hot key.

    A summary that is small at runtime is broadcast. Otherwise AQE splits a skewed join, but only
    if both sides come directly from a shuffle. The summary is already partitioned by the join keys
    and would skip its shuffle, so the rebalance hint forces one.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def spread_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, even if the input is small."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_counts(counts: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count`` times, adding a 1-based ``copy`` index.

    This numbers duplicate rows without shuffling them into one partition. Copies beyond the first
    ``chunk`` are generated by other tasks, ``chunk`` rows at a time.
    """
    chunks = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "count", F.lit(chunk)))
    )
    repartitioned = chunks.filter("_first = 1").union(
        spread_out(chunks.filter("_first > 1"), "_first")
    )
    copy_indices = F.sequence("_first", F.least("count", F.col("_first") + chunk - 1))
    return repartitioned.withColumn("copy", F.explode(copy_indices)).drop(
        "_first", "count"
    )
