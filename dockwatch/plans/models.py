"""Estimation and modelling jobs. Any saved summaries or models are written under ``output``."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.analytics import estimates
from dockwatch.functions.clock import date_of
from dockwatch.models import (
    capacity_effect,
    confidence,
    demand,
    depletion,
    forecast,
    rebalancing,
    refill,
    risk,
    station_types,
)
from dockwatch.operators.readings import runout_readings
from dockwatch.plans.defaults import TRAINING_END, output_path
from dockwatch.sources.dataset import read_table, read_tables
from dockwatch.storage.scratch import materialize
from dockwatch.storage.versions import publish_table


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def approx_empty_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily sketches and estimate distinct run-out stations and intervals per day and week."""
    sketches = estimates.build_daily_sketches(
        runout_readings(_read_readings(spark, data_dir))
    )
    published_sketches = publish_table(
        sketches, output_path(spark, output, "daily_sketches")
    )
    return estimates.estimate_distinct_counts(published_sketches)


def approx_bike_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of stock per station and hour of day."""
    return estimates.compute_bike_quantiles(_read_readings(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles per collector, to set the allowed lateness for reports."""
    return estimates.estimate_delay_quantiles(_read_readings(spark, data_dir))


def approx_heavy_station_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: station slots that each account for at least 0.1% of all run-outs."""
    return estimates.find_heavy_hitter_slots(
        runout_readings(_read_readings(spark, data_dir))
    )


def sampled_slot_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the network's weekly pattern from a random sample, with a margin of error."""
    return estimates.estimate_rates_from_sample(
        _read_readings(spark, data_dir), fraction, seed
    )


def similar_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, find three others with similar hour-of-week run-out profiles."""
    return station_types.find_similar_stations(
        runout_readings(_read_readings(spark, data_dir))
    )


def station_profile_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Group stations into four clusters by run-out hours and save each cluster's profile."""
    table_path = output_path(spark, output, "cluster_profiles")
    return station_types.cluster(
        runout_readings(_read_readings(spark, data_dir)), table_path, seed=seed
    )


def empty_within_hour_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a station with a given stock runs out within an hour."""
    return depletion.estimate_depletion_probability(_read_readings(spark, data_dir))


def refill_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an empty station is still empty, by minutes elapsed."""
    return depletion.estimate_survival_curve(_read_readings(spark, data_dir))


def runout_risk_next_hour(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime.date = TRAINING_END,
) -> DataFrame:
    """Train and save the next-hour risk model, then score the holdout period."""
    model_path = output_path(spark, output, "risk_model")
    examples = materialize(
        risk.build_examples(_read_readings(spark, data_dir)).filter(
            F.col("ran_out").isNotNull()
        )
    )
    is_train = date_of("hour_start") < F.lit(training_end)
    risk.train(examples.filter(is_train), model_path)
    return risk.predict(examples.filter(~is_train), model_path)


def hourly_bikes_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime.date = TRAINING_END,
) -> DataFrame:
    """Train and save the day-ahead stock model, then forecast the holdout period."""
    model_path = output_path(spark, output, "forecast_model")
    hourly_means = materialize(
        forecast.compute_hourly_means(_read_readings(spark, data_dir))
    )
    is_train = date_of("hour_start") < F.lit(training_end)
    forecast.train(hourly_means.filter(is_train), model_path)
    return forecast.predict(hourly_means.filter(~is_train), hourly_means, model_path)


def lost_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals that each station lost while empty, per weekday and hour."""
    return demand.lost_rentals(
        *read_tables(spark, data_dir, "readings", "station_register")
    )


def refill_target_levels(
    spark: SparkSession, data_dir: str, fleet: int | None = None
) -> DataFrame:
    """Recommend morning stock levels per weekday that minimize unmet demand for a fixed fleet."""
    readings, register = read_tables(spark, data_dir, "readings", "station_register")
    return refill.recommend_target_levels(readings, register, fleet)


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the shortest van moves in each district to rebalance evening stock to target levels."""
    tables = read_tables(
        spark, data_dir, "readings", "station_register", "stock_targets"
    )
    return rebalancing.plan_moves(rebalancing.compute_imbalances(*tables))


def ranking_confidence(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate the uncertainty of each station's rank by bootstrapping the observed days."""
    return confidence.bootstrap_rank_confidence(
        runout_readings(_read_readings(spark, data_dir)), seed=seed
    )


def capacity_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station and network run-out rates before and after each capacity change."""
    readings, register = read_tables(spark, data_dir, "readings", "station_register")
    return capacity_effect.estimate_capacity_change_effects(readings, register)
