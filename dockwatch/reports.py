"""Standard reports computed directly from a folder or glob of feed files.

Parsing is strict by default: a line without seven fields fails the job. With ``strict=False`` such
lines are skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.analytics.episodes import find_episodes
from dockwatch.analytics.profiles import slot_counts, with_share
from dockwatch.analytics.rankings import count_by_station, rank_stations
from dockwatch.functions.clock import POLL_MINUTES
from dockwatch.operators.parsing import parse_runout_lines, parse_timestamped_runouts
from dockwatch.sources.feed import scan_lines


def counts(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Count run-outs per station. The result is unordered."""
    return count_by_station(parse_runout_lines(scan_lines(spark, path), strict=strict))


def ranking(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Return the rank and run-out count of each station that ran out, highest count first."""
    return rank_stations(parse_runout_lines(scan_lines(spark, path), strict=strict))


def profile(
    spark: SparkSession, path: str, station: str, *, strict: bool = True
) -> DataFrame:
    """Return one station's run-outs per weekday and hour, sorted by descending share.

    In strict mode, an invalid timestamp in one of this station's run-outs also fails the job.
    """
    runouts = parse_timestamped_runouts(scan_lines(spark, path), station, strict=strict)
    return (
        with_share(slot_counts(runouts)).drop("station").orderBy(F.desc("pct"), "slot")
    )


def episodes(
    spark: SparkSession,
    path: str,
    station: str,
    interval_minutes: float = POLL_MINUTES,
    *,
    strict: bool = True,
) -> DataFrame:
    """Group one station's run-outs at most an interval apart into episodes, sorted by start."""
    runouts = parse_timestamped_runouts(scan_lines(spark, path), station, strict=strict)
    return find_episodes(runouts, interval_minutes).orderBy("start_ts")
