"""Day-ahead forecast of each station's mean hourly stock, made at midnight.

The forecast is the station's seasonal baseline for that hour and day type (weekday or weekend),
plus a fraction of its last residual from the previous day. This carry-over coefficient is fitted
per lag in hours, because a surplus persists overnight but disappears after the morning peak.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import HOUR, date_of, floor_to, from_micros, to_micros
from dockwatch.operators.readings import valid_readings
from dockwatch.storage.tables import create_table, write_parquet
from dockwatch.storage.versions import VersionedFolder

# Prior weights, in observed hours, used to shrink a mean towards the next coarser level.
_STATION_WEIGHT = 0.25
_HOUR_WEIGHT = 2.0
# Ridge penalty, in squared bikes, that keeps the carry-over near zero when data is sparse.
_CARRY_OVER_RIDGE = 100.0


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the mean bike count (``actual``) per ``station`` and ``hour_start``."""
    return (
        valid_readings(readings)
        .groupBy(
            "station", floor_to(to_micros("observed_at"), HOUR).alias("hour_start")
        )
        .agg(F.avg("bikes").alias("actual"))
        .withColumn("hour_start", from_micros("hour_start"))
    )


def train(hourly_means: DataFrame, model_dir: str) -> None:
    """Fit the model to :func:`compute_hourly_means` output and save it as the current version.

    The model has two tables: ``stations`` (one row per station) and ``network`` (a single row).
    """
    with VersionedFolder(hourly_means.sparkSession, model_dir).new_version() as path:
        profiles = create_table(_station_profiles(hourly_means), f"{path}/stations")
        fitted = _with_seasonal_baseline(hourly_means, profiles, F.lit(0.0))
        prev_residual = F.col("overnight")
        residual = F.col("actual") - F.col("usual")
        carry_over = F.sum(prev_residual * residual) / (
            F.sum(prev_residual**2) + _CARRY_OVER_RIDGE
        )
        by_lag = (
            _with_previous_day_residual(fitted, fitted)
            .groupBy("lag")
            .agg(
                carry_over.alias("part"),
                F.sum("actual").alias("sum"),
                F.count("*").alias("n"),
            )
        )
        network_params = by_lag.agg(
            F.zeroifnull(F.sum("sum") / F.sum("n")).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("lag", "part"))).alias(
                "carry_over"
            ),
        )
        write_parquet(network_params, f"{path}/network")


def predict(station_hours: DataFrame, history: DataFrame, model_dir: str) -> DataFrame:
    """Add ``baseline`` (the station's overall mean) and ``forecast`` to ``station_hours``.

    ``history`` is the output of :func:`compute_hourly_means`; only the day before each forecast
    day is used. Stations not seen in training fall back to the network mean.
    """
    spark = station_hours.sparkSession
    path = VersionedFolder(spark, model_dir).current()
    profiles = spark.read.parquet(f"{path}/stations")
    network_params = spark.read.parquet(f"{path}/network").first()
    network_mean = F.lit(network_params["level"])
    coefficients = F.lit(
        [network_params["carry_over"].get(lag, 0.0) for lag in range(48)]
    )
    forecast = F.col("usual") + F.get(coefficients, F.col("lag")) * F.col("overnight")
    return _with_previous_day_residual(
        _with_seasonal_baseline(station_hours, profiles, network_mean),
        _with_seasonal_baseline(history, profiles, network_mean),
    ).select(
        *station_hours.columns,
        "baseline",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _is_weekend() -> Column:
    return F.weekday(date_of("hour_start")) >= 5


def _station_profiles(hourly_means: DataFrame) -> DataFrame:
    """Compute each station's mean (``level``) and a map from hour of day to seasonal baselines."""
    weekend_actual = F.when(_is_weekend(), F.col("actual"))
    hourly_totals = hourly_means.groupBy(
        "station", F.hour("hour_start").alias("hour")
    ).agg(
        F.sum("actual").alias("sum"),
        F.count("*").alias("n"),
        F.zeroifnull(F.sum(weekend_actual)).alias("weekend_sum"),
        F.count(weekend_actual).alias("weekend_n"),
    )
    total, n, weekend_total, weekend_n = map(F.col, hourly_totals.columns[2:])
    station_window = Window.partitionBy("station")
    pooled_mean = (total + _STATION_WEIGHT * F.col("level")) / (n + _STATION_WEIGHT)
    weekday_mean = (total - weekend_total + _HOUR_WEIGHT * pooled_mean) / (
        n - weekend_n + _HOUR_WEIGHT
    )
    weekend_mean = (weekend_total + _HOUR_WEIGHT * pooled_mean) / (
        weekend_n + _HOUR_WEIGHT
    )
    entry = F.struct(
        "hour",
        F.struct(weekday_mean.alias("working_day"), weekend_mean.alias("weekend")),
    )
    return (
        hourly_totals.withColumn(
            "level", F.sum(total).over(station_window) / F.sum(n).over(station_window)
        )
        .groupBy("station", "level")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("profile"))
    )


def _with_seasonal_baseline(
    station_hours: DataFrame, profiles: DataFrame, network_mean: Column
) -> DataFrame:
    hour_profile = F.try_element_at("profile", F.hour("hour_start"))
    seasonal_mean = F.when(_is_weekend(), hour_profile["weekend"]).otherwise(
        hour_profile["working_day"]
    )
    baseline = F.coalesce("level", network_mean)
    return station_hours.join(profiles, "station", "left").select(
        *station_hours.columns,
        baseline.alias("baseline"),
        F.coalesce(seasonal_mean, baseline).alias("usual"),
    )


def _with_previous_day_residual(
    station_hours: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the station's last residual of the previous day and its ``lag`` in hours (0 if none)."""
    day = date_of("hour_start")
    hour = F.hour("hour_start")
    last_residuals = history.groupBy("station", F.date_add(day, 1).alias("day")).agg(
        F.max_by(F.col("actual") - F.col("usual"), hour).alias("overnight"),
        F.max(hour).alias("last_hour"),
    )
    return (
        station_hours.withColumn("day", day)
        .join(last_residuals, ["station", "day"], "left")
        .withColumn("lag", 24 + hour - F.col("last_hour"))
        .fillna(0, ["overnight", "lag"])
    )
