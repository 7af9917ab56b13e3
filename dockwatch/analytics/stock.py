"""Time-series analytics for the number of bikes at each station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    SECOND,
    date_of,
    floor_to,
    from_micros,
    to_micros,
    floor_div,
)
from dockwatch.operators.readings import MAX_STEP, interval_levels, stock_levels
from dockwatch.operators.timeline import runs, split_at_midnight, with_next_level

# A change of at least this many bikes between readings is attributed to a van rather than riders.
BULK_MOVE_THRESHOLD = 5


def sum_rider_moves(delta: Column) -> Column:
    """Sum the positive stock changes below ``BULK_MOVE_THRESHOLD``."""
    return F.sum(F.when(delta.between(1, BULK_MOVE_THRESHOLD - 1), delta).otherwise(0))


def _sum_bulk_moves(delta: Column) -> Column:
    return F.sum(F.when(delta >= BULK_MOVE_THRESHOLD, delta).otherwise(0))


def compute_hourly_flows(readings: DataFrame) -> DataFrame:
    """Count bikes taken, returned and moved in bulk per station and hour.

    Each change between consecutive readings is assigned to the hour of the later reading.
    """
    reading_pairs = with_next_level(stock_levels(readings), MAX_STEP).filter(
        F.col("next_us").isNotNull()
    )
    delta = F.col("next_bikes") - F.col("bikes")
    return (
        reading_pairs.groupBy("station", floor_to("next_us", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("step_count"),
            sum_rider_moves(-delta).alias("taken"),
            sum_rider_moves(delta).alias("returned"),
            _sum_bulk_moves(-delta).alias("bulk_out"),
            _sum_bulk_moves(delta).alias("bulk_in"),
        )
        .withColumn("hour_start", from_micros("hour_start"))
    )


def compute_empty_time(readings: DataFrame) -> DataFrame:
    """Compute covered time, empty time and time-weighted mean stock per station and day.

    Each reading is valid until the next one, capped at one polling interval.
    """
    intervals = with_next_level(stock_levels(readings), POLL_INTERVAL).select(
        "station",
        "bikes",
        F.col("at_us").alias("start_us"),
        F.coalesce("next_us", F.col("at_us") + POLL_INTERVAL).alias("end_us"),
    )
    duration_us = F.col("end_us") - F.col("start_us")
    return (
        split_at_midnight(intervals)
        .groupBy("station", F.col("day_us").alias("obs_date"))
        .agg(
            (F.sum(duration_us) / SECOND).alias("covered_seconds"),
            (F.sum(duration_us * (F.col("bikes") == 0).cast("int")) / SECOND).alias(
                "empty_seconds"
            ),
            (
                F.sum(duration_us * F.col("bikes").cast("double")) / F.sum(duration_us)
            ).alias("mean_bikes"),
        )
        .withColumn("obs_date", date_of(from_micros("obs_date")))
    )


def resample_readings(readings: DataFrame, fill_limit: int = 6) -> DataFrame:
    """Resample each station to a five-minute grid by forward-filling its latest reading.

    Each reading fills at most ``fill_limit`` grid points; the rest of a longer gap has no rows.
    """
    if fill_limit < 1:
        raise ValueError("a reading must serve at least one mark")
    next_grid_us = floor_to(
        to_micros("observed_at") + (POLL_INTERVAL - 1), POLL_INTERVAL
    )
    next_interval_us = F.lead("interval_us").over(
        Window.partitionBy("station").orderBy("interval_us")
    )
    expiry_us = F.col("interval_us") + fill_limit * POLL_INTERVAL
    grid_points = F.sequence(
        "interval_us", F.col("until_us") - 1, F.lit(POLL_INTERVAL).cast("bigint")
    )
    return (
        interval_levels(readings, next_grid_us)
        .withColumn("until_us", F.least(next_interval_us, expiry_us))
        .withColumn("mark_us", F.explode(grid_points))
        .select(
            "station",
            from_micros("mark_us").alias("grid_ts"),
            "bikes",
            from_micros("at_us").alias("observed_at"),
        )
    )


def find_outages(readings: DataFrame, max_gap_us: int | None = None) -> DataFrame:
    """Find runs of zero-bike readings per station. ``next_opening`` is the stock after each run."""
    is_empty = F.col("bikes") == 0
    bikes = F.col("bikes")
    return runs(
        stock_levels(readings), is_empty, opening=bikes, max_gap_us=max_gap_us
    ).filter("value")


def find_refills(readings: DataFrame) -> DataFrame:
    """Return the timestamp and bike count of the first non-empty reading after each outage."""
    return find_outages(readings).select(
        "station",
        from_micros("start_us").alias("start_ts"),
        from_micros("next_us").alias("refilled_ts"),
        F.col("next_opening").alias("bikes_after"),
        floor_div(F.col("next_us") - F.col("start_us"), SECOND).alias("wait_seconds"),
        "n",
    )
