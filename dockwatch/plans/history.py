"""Reports on historical readings."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from dockwatch.analytics import (
    daily,
    episodes,
    neighbours,
    profiles,
    rankings,
    requests,
    stock,
)
from dockwatch.operators.parsing import parse_timestamped_runouts
from dockwatch.operators.readings import full_readings, runout_readings
from dockwatch.plans.defaults import HISTORY_START
from dockwatch.sources.dataset import read_table


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _read_runouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runout_readings(_read_readings(spark, data_dir))


def _read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_register")


def all_time_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by deduplicated run-out count across history and feed."""
    feed_runouts = parse_timestamped_runouts(
        read_table(spark, data_dir, "feed_lines"), strict=False
    )
    return rankings.top_across_sources(_read_runouts(spark, data_dir), feed_runouts)


def empty_and_full_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by their share of empty readings, which normalizes for polling rate."""
    return rankings.rank_by_empty_rate(_read_readings(spark, data_dir))


def weekly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations per week and compute the week-over-week rank change."""
    return rankings.compute_weekly_rank_changes(_read_runouts(spark, data_dir))


def runout_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of all run-outs by station rank."""
    return rankings.compute_cumulative_share(_read_runouts(spark, data_dir))


def district_runout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up run-out counts by station, point-in-time district and network."""
    return rankings.rollup_by_district(
        _read_readings(spark, data_dir), _read_register(spark, data_dir)
    )


def renamed_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations after resolving former names and known misspellings to current names."""
    aliases = read_table(spark, data_dir, "station_aliases")
    return rankings.rank_by_current_name(_read_runouts(spark, data_dir), aliases)


def all_station_slot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's run-out distribution by hour of week."""
    return profiles.build_slot_profiles(_read_runouts(spark, data_dir))


def network_slot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide run-out rate for each of the week's 168 hours."""
    return profiles.compute_network_rates(_read_readings(spark, data_dir))


def top_station_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak three-hour window of the week for the top ten stations by run-out count."""
    return profiles.find_peak_windows(_read_runouts(spark, data_dir))


def worst_stations_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten stations by run-out count per hour of week, as a refill schedule."""
    return profiles.top_stations_per_slot(_read_runouts(spark, data_dir))


def rolling_week_runouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling run-out rate over the last seven calendar days."""
    return daily.compute_rolling_weekly_rates(_read_readings(spark, data_dir))


def chronic_runout_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that ran out on three or more consecutive days."""
    return daily.find_streaks(_read_runouts(spark, data_dir))


def station_runout_trend(
    spark: SparkSession, data_dir: str, origin: datetime.date = HISTORY_START
) -> DataFrame:
    """Fit a linear trend to each station's daily run-out rate to identify worsening stations."""
    return daily.fit_trends(_read_readings(spark, data_dir), origin)


def unusual_runout_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier days on which a station ran out far more often than usual."""
    return daily.find_outlier_days(_read_readings(spark, data_dir))


def requested_station_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all single-station report requests, each with its own period and episode gap."""
    report_requests = read_table(spark, data_dir, "report_requests")
    return requests.evaluate_requests(report_requests, _read_runouts(spark, data_dir))


def episode_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute episode duration statistics by starting hour of week."""
    return episodes.compute_duration_stats(_read_runouts(spark, data_dir))


def full_station_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the episodes in which a station had no free dock, so riders could not return a bike."""
    return episodes.rank_episodes(full_readings(_read_readings(spark, data_dir)))


def peak_simultaneous_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the number of concurrently empty stations peaked each day."""
    return episodes.find_daily_peaks(_read_runouts(spark, data_dir))


def time_to_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to refill and the number of bikes added for each outage."""
    return stock.find_refills(_read_readings(spark, data_dir))


def daily_empty_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent empty and time-weighted stock per station and day."""
    return stock.compute_empty_time(_read_readings(spark, data_dir))


def hourly_bike_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer hourly rentals, returns and van moves from the changes between readings."""
    return stock.compute_hourly_flows(_read_readings(spark, data_dir))


def five_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stations to five-minute intervals, filling gaps shorter than 30 minutes."""
    return stock.resample_readings(_read_readings(spark, data_dir))


def neighbour_co_runouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stations within walking distance that are empty at the same time."""
    return neighbours.find_concurrently_empty_pairs(
        _read_runouts(spark, data_dir), _read_register(spark, data_dir)
    )


def nearest_stocked_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with bikes for each interval in which a station was empty."""
    return neighbours.find_nearest_stocked(
        _read_readings(spark, data_dir), _read_register(spark, data_dir)
    )


def shortage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently empty stations into zones (connected components by walking distance)."""
    return neighbours.find_shortage_zones(
        _read_readings(spark, data_dir), _read_register(spark, data_dir)
    )
