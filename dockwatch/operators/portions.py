"""Split a table of any size into partitions small enough to sort in memory.

These functions scan their input more than once, so pass them a materialized table.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLL_KEY = ["observed_at", "station"]
PORTION_ROWS = 500_000

_MIN_ROWS_PER_TASK = 10_000
# Part file numbers have five digits; beyond this limit, names would not sort in partition order.
_MAX_TASKS = 100_000


def choose_partition_count(df: DataFrame) -> int:
    """Choose a count that bounds partition size and uses all cores unless the input is small."""
    row_count = df.count()
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count / _MIN_ROWS_PER_TASK),
    )
    return min(max(1, parallelism, ceil(row_count / PORTION_ROWS)), _MAX_TASKS)


def repartition_by_range(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by the ``order`` columns. Rows with equal keys share a partition."""
    return df.repartitionByRange(choose_partition_count(df), *order)


def repartition_by_time_range(polls: DataFrame) -> DataFrame:
    """Range-partition by time, ready for grouping by :data:`POLL_KEY` and ``salt``.

    ``salt`` splits timestamps with more than :data:`PORTION_ROWS` rows and is null otherwise. This
    keeps duplicates of one poll from skewing a partition, but the caller must still merge the few
    salted groups.
    """
    salt_counts = polls.groupBy("observed_at").agg(
        F.ceil(F.count("*") / PORTION_ROWS).alias("salts")
    )
    salted = (
        polls.join(
            F.broadcast(salt_counts.filter(F.col("salts") > 1)), "observed_at", "left"
        )
        .withColumn("salt", F.pmod(F.xxhash64(*polls.columns), F.col("salts")))
        .drop("salts")
    )
    return salted.repartitionByRange(choose_partition_count(polls), *POLL_KEY, "salt")
