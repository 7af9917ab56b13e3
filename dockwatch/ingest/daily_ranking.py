"""A daily ranking table, updated incrementally with new and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.analytics.daily import count_by_day
from dockwatch.operators.ranking import with_rank
from dockwatch.operators.readings import runout_readings
from dockwatch.storage.versions import VersionedTable


def get_ranking_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ranking table. ``added`` is the portion of ``n`` from the day's last increment."""
    schema = "obs_date date, station string, n bigint, added bigint, place bigint"
    return VersionedTable(spark, path, schema, "obs_date")


def create_ranking(readings: DataFrame, path: str) -> None:
    """Create the ranking table from ``readings`` if it does not already exist."""
    table = get_ranking_table(readings.sparkSession, path)
    if not table.versions():
        ranked = with_rank(count_by_day(runout_readings(readings)), ["obs_date"])
        table.write(ranked.withColumn("added", F.lit(0).cast("bigint")))


def apply_increment(readings: DataFrame, path: str, increment_id: str) -> None:
    """Merge new readings and re-rank only the affected date partitions.

    Rows are not deduplicated, so idempotency relies solely on ``increment_id``.
    """
    if not increment_id:
        raise ValueError("an increment needs a name")
    counts = count_by_day(runout_readings(readings)).withColumn("added", F.col("n"))
    get_ranking_table(readings.sparkSession, path).merge(
        counts, _merge_and_rank, label=increment_id
    )


def _merge_and_rank(stored: DataFrame, increment: DataFrame) -> DataFrame:
    counts = (
        stored.select("obs_date", "station", "n", F.lit(0).alias("added"))
        .unionByName(increment)
        .groupBy("obs_date", "station")
        .agg(F.sum("n").alias("n"), F.sum("added").alias("added"))
    )
    return with_rank(counts, ["obs_date"])
