"""Filters and aggregations over the typed reading history, shared by many reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.clock import POLL_INTERVAL, date_of, floor_to, to_micros
from dockwatch.functions.fields import IN_SERVICE

# Consecutive readings further apart than this count as a gap. One missed poll is tolerated.
MAX_STEP = 2 * POLL_INTERVAL


def has_station_and_time() -> Column:
    """Check that ``station`` and ``observed_at`` are both non-null."""
    return F.col("station").isNotNull() & F.col("observed_at").isNotNull()


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return in-service readings with a station, a timestamp and a non-negative bike count."""
    return readings.filter(
        has_station_and_time() & (F.col("status") == IN_SERVICE) & (F.col("bikes") >= 0)
    )


def runout_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with no bikes."""
    return valid_readings(readings).filter(F.col("bikes") == 0)


def full_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with no free docks."""
    return valid_readings(readings).filter(F.col("docks") == 0)


def count_readings(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the valid readings (``valid``) and the run-outs among them (``n``) per group."""
    return (
        valid_readings(readings)
        .groupBy(*keys)
        .agg(F.count("*").alias("valid"), F.count_if(F.col("bikes") == 0).alias("n"))
    )


def daily_counts(readings: DataFrame) -> DataFrame:
    """Count valid readings (``valid``) and run-outs (``n``) per ``station`` and ``obs_date``."""
    return count_readings(readings, "station", date_of("observed_at").alias("obs_date"))


def stock_levels(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid readings by ``station`` and ``at_us``, keeping the latest ``bikes`` value.

    Partial aggregation collapses any number of duplicates before the shuffle.
    """
    return (
        valid_readings(readings)
        .groupBy(to_micros("observed_at").alias("at_us"), "station")
        .agg(
            *[
                F.max_by(name, "reading_id").alias(name)
                for name in ("bikes", *extra_cols)
            ]
        )
    )


def interval_levels(
    readings: DataFrame, interval_us: Column | None = None
) -> DataFrame:
    """Return each station's latest valid reading (``at_us``, ``bikes``) per ``interval_us``.

    Intervals default to clock-aligned five-minute buckets. This leaves at most 288 rows per station
    and day, regardless of the polling frequency.
    """
    at_us = to_micros("observed_at")
    if interval_us is None:
        interval_us = floor_to(at_us, POLL_INTERVAL)
    return (
        valid_readings(readings)
        .groupBy(interval_us.alias("interval_us"), "station")
        .agg(F.max(F.struct(at_us.alias("at_us"), "reading_id", "bikes")).alias("last"))
        .select("station", "interval_us", "last.at_us", "last.bikes")
    )
