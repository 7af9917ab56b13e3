"""Weekly run-out profiles, aggregated by hour-of-week slot (at most 168 per station)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.rankings import count_by_station
from dockwatch.functions.clock import SLOTS_PER_WEEK, slot_index, slot_label
from dockwatch.operators.ranking import percent, top_k
from dockwatch.operators.readings import count_readings


def _count_by_slot_index(runouts: DataFrame) -> DataFrame:
    return count_by_station(runouts, slot_index("observed_at").alias("slot"))


def slot_counts(runouts: DataFrame) -> DataFrame:
    """Return the run-out count ``n`` per ``station`` and ``slot``."""
    return _count_by_slot_index(runouts).select(
        "station", slot_label("slot").alias("slot"), "n"
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add the station's ``total`` and the slot's percentage of it, ``pct``, to slot counts."""
    total = F.sum("n").over(Window.partitionBy("station"))
    return counts.withColumn("total", total).withColumn("pct", percent("n", "total"))


def build_slot_profiles(runouts: DataFrame) -> DataFrame:
    """Return slot counts with each slot's share and rank (``place``) within its station."""
    rank = F.rank().over(Window.partitionBy("station").orderBy(F.desc("n")))
    return with_share(slot_counts(runouts)).withColumn("place", rank)


def compute_network_rates(readings: DataFrame) -> DataFrame:
    """Compute valid readings, run-outs, affected stations and run-out rate for all 168 slots."""
    counts = count_readings(
        readings, slot_index("observed_at").alias("slot"), "station"
    )
    all_slots = readings.sparkSession.range(SLOTS_PER_WEEK, numPartitions=1)
    return (
        counts.select("slot", "valid", "n")
        .union(all_slots.select("id", F.lit(0), F.lit(0)))
        .groupBy("slot")
        .agg(
            F.sum("valid").alias("valid"),
            F.sum("n").alias("n"),
            F.count_if(F.col("n") > 0).alias("stations"),
        )
        .withColumns({"slot": slot_label("slot"), "rate": F.try_divide("n", "valid")})
    )


def find_peak_windows(runouts: DataFrame, k: int = 10, hours: int = 3) -> DataFrame:
    """Find the ``hours`` consecutive slots with the most run-outs for each top-``k`` station.

    A window may wrap from Sunday into Monday. Ties are broken by the earliest start.
    """
    if not 1 <= hours <= SLOTS_PER_WEEK:
        raise ValueError(f"hours must be from 1 to {SLOTS_PER_WEEK}")
    profiles = (
        _count_by_slot_index(runouts)
        .groupBy("station")
        .agg(
            F.sum("n").alias("n"), F.collect_list(F.struct("slot", "n")).alias("slots")
        )
    )
    slots = top_k(profiles, k).select(
        "place", "station", F.col("n").alias("total"), F.inline("slots")
    )
    station_cols = ["place", "station", "total"]
    return (
        slots.withColumn("back", F.explode(F.lit(list(range(hours)))))
        .groupBy(
            *station_cols,
            F.pmod(F.col("slot") - F.col("back"), SLOTS_PER_WEEK).alias("start"),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*station_cols)
        .agg(
            slot_label(F.max_by("start", F.struct("n", -F.col("start")))).alias(
                "first_slot"
            ),
            F.max("n").alias("n"),
        )
        .withColumn("pct", percent("n", "total"))
    )


def top_stations_per_slot(runouts: DataFrame, k: int = 10) -> DataFrame:
    """Return each slot's top ``k`` stations by run-outs, with their percentage of the slot total."""
    counts = _count_by_slot_index(runouts)
    slot_totals = counts.groupBy("slot").agg(F.sum("n").alias("total"))
    return (
        top_k(counts, k, ["slot"])
        .join(F.broadcast(slot_totals), "slot")
        .withColumns({"slot": slot_label("slot"), "pct": percent("n", "total")})
        .select("slot", "place", "station", "n", "pct")
    )
