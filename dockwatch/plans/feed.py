"""Reports on the raw feed. They skip malformed lines, which the archive is known to contain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockwatch import reports
from dockwatch.analytics import profiles, rankings
from dockwatch.functions.clock import POLL_MINUTES
from dockwatch.operators.parsing import (
    parse_lines,
    parse_runout_lines,
    parse_timestamped_runouts,
)
from dockwatch.operators.ranking import top_k
from dockwatch.plans.defaults import HUB_STATION, SELECTED_FILES
from dockwatch.sources.dataset import read_table
from dockwatch.sources.feed import scan_lines
from dockwatch.sources.replay import restore_feed


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _restore_feed_files(spark: SparkSession, data_dir: str) -> str:
    return restore_feed(_read_feed_lines(spark, data_dir))


def _read_runouts(
    spark: SparkSession, data_dir: str, station: str | None = None
) -> DataFrame:
    return parse_runout_lines(_read_feed_lines(spark, data_dir), station, strict=False)


def runout_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by run-out count in the feed's ``.csv`` files."""
    return reports.ranking(
        spark, f"{_restore_feed_files(spark, data_dir)}/*.csv", strict=False
    )


def station_slot_profile(
    spark: SparkSession, data_dir: str, station: str = HUB_STATION
) -> DataFrame:
    """Compute one station's run-out distribution by hour of week from the ``.csv`` files."""
    return reports.profile(
        spark, f"{_restore_feed_files(spark, data_dir)}/*.csv", station, strict=False
    )


def station_runout_episodes(
    spark: SparkSession,
    data_dir: str,
    station: str = HUB_STATION,
    interval_minutes: float = POLL_MINUTES,
) -> DataFrame:
    """List one station's run-out episodes with their reading counts."""
    return reports.episodes(
        spark,
        _restore_feed_files(spark, data_dir),
        station,
        interval_minutes,
        strict=False,
    )


def runout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's run-outs across all feed files, regardless of file name."""
    return reports.counts(spark, _restore_feed_files(spark, data_dir), strict=False)


def scan_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all feed files."""
    return scan_lines(spark, _restore_feed_files(spark, data_dir))


def scan_selected_files(
    spark: SparkSession, data_dir: str, only: Sequence[str] = SELECTED_FILES
) -> DataFrame:
    """Read the raw lines of the named files without scanning the others."""
    return scan_lines(spark, _restore_feed_files(spark, data_dir), only)


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into seven raw string fields."""
    return parse_lines(_read_feed_lines(spark, data_dir), strict=False).drop("line")


def filter_runouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parsed lines where an in-service station has no bikes."""
    return _read_runouts(spark, data_dir).drop("line")


def filter_station(
    spark: SparkSession, data_dir: str, station: str = HUB_STATION
) -> DataFrame:
    """List the parsed run-out lines of one station."""
    return _read_runouts(spark, data_dir, station).drop("line")


def runout_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station of every run-out line, including duplicates."""
    return _read_runouts(spark, data_dir).select("station")


def count_runout_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that ran out at least once."""
    return rankings.count_stations(_read_runouts(spark, data_dir))


def station_total(
    spark: SparkSession, data_dir: str, station: str = HUB_STATION
) -> DataFrame:
    """Count one station's run-outs. The result is empty if it has none."""
    return rankings.count_by_station(_read_runouts(spark, data_dir, station))


def top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by run-out count in the feed, breaking ties by name."""
    counts = rankings.count_by_station(_read_runouts(spark, data_dir))
    return top_k(counts, k).select("place", "station", "n")


def count_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's run-outs per station, weekday and hour."""
    return profiles.slot_counts(
        parse_timestamped_runouts(_read_feed_lines(spark, data_dir), strict=False)
    )


def station_bike_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and average the bikes in each station's in-service lines."""
    return rankings.compute_bike_totals(
        parse_lines(_read_feed_lines(spark, data_dir), strict=False)
    )
