"""Daily run-out time series per station: rolling rates, streaks, trends and outliers.

Readings are aggregated to one row per station and day before any window function is applied.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.rankings import count_by_station
from dockwatch.functions.clock import date_of
from dockwatch.operators.readings import daily_counts


def count_by_day(runouts: DataFrame) -> DataFrame:
    """Return the run-out count ``n`` per ``obs_date`` and ``station``."""
    return count_by_station(runouts, date_of("observed_at").alias("obs_date"))


def compute_rolling_weekly_rates(readings: DataFrame) -> DataFrame:
    """Compute each station's rolling run-out rate over each day and the six calendar days before."""
    week_window = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_counts(readings)
        .select(
            "station",
            "obs_date",
            "n",
            F.count("*").over(week_window).cast("int").alias("days_seen"),
            F.sum("valid").over(week_window).alias("week_valid"),
            F.sum("n").over(week_window).alias("week_n"),
        )
        .withColumn("week_rate", F.col("week_n") / F.col("week_valid"))
    )


def find_streaks(runouts: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive dates on which a station had a run-out."""
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("obs_date"))
    return (
        count_by_day(runouts)
        .withColumn("streak", F.unix_date("obs_date") - row_number)
        .groupBy("station", "streak")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("n").alias("n"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def fit_trends(
    readings: DataFrame, origin: datetime.date, min_readings: int = 6, min_days: int = 3
) -> DataFrame:
    """Fit a least-squares regression line to each station's daily run-out rates.

    ``slope`` is per day and ``intercept`` is the rate at ``origin``. Days with fewer than
    ``min_readings`` valid readings are excluded as too noisy.
    """
    day_offset = F.datediff("obs_date", F.lit(origin))
    rate = F.col("n") / F.col("valid")
    return (
        daily_counts(readings)
        .filter(F.col("valid") >= min_readings)
        .groupBy("station")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope(rate, day_offset).alias("slope"),
            F.regr_intercept(rate, day_offset).alias("intercept"),
            F.avg(rate).alias("mean_rate"),
        )
        .filter(F.col("points") >= min_days)
    )


def find_outlier_days(
    readings: DataFrame, threshold: float = 3, min_days: int = 7
) -> DataFrame:
    """Find days whose run-out count is more than ``threshold`` MADs above the station's median.

    The median absolute deviation (MAD), returned as ``spread``, is robust to outliers. It is
    floored at 1 for scoring, so a station with constant counts is not flagged for one run-out.
    """
    station_window = Window.partitionBy("station")
    deviation = F.col("n") - F.col("usual")
    return (
        daily_counts(readings)
        .withColumns(
            {
                "usual": F.median("n").over(station_window),
                "days": F.count("*").over(station_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(station_window))
        .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
        .filter((F.col("days") >= min_days) & (F.col("score") > threshold))
        .select("station", "obs_date", "n", "usual", "spread", "score")
    )
