"""Batch jobs that write tables under ``output`` and return the written data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.analytics.episodes import rank_episodes
from dockwatch.functions.clock import POLL_MINUTES
from dockwatch.ingest import daily_ranking, feed, history
from dockwatch.ingest.folder import load_folder
from dockwatch.operators import register
from dockwatch.operators.readings import runout_readings
from dockwatch.plans.defaults import FIRST_LOAD_END, output_path
from dockwatch.sources.dataset import read_table
from dockwatch.sources.replay import restore_feed
from dockwatch.storage import filesystem
from dockwatch.storage.versions import publish_table


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine each invalid feed line with the first validation check it failed."""
    lines = read_table(spark, data_dir, "feed_lines")
    return feed.quarantine_invalid_lines(
        lines, output_path(spark, output, "quarantine")
    )


def load_typed_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid feed lines into a typed table partitioned by day."""
    return feed.load_readings(
        read_table(spark, data_dir, "feed_lines"),
        output_path(spark, output, "typed_readings"),
        output_path(spark, output, "quarantine"),
    ).drop("file_name")


def load_feed_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_before: str = "readings_20170501.csv",
) -> DataFrame:
    """Load the earlier feed files, then the whole folder twice, and report each line's outcome."""
    feed_dir = restore_feed(read_table(spark, data_dir, "feed_lines"), in_order=True)
    target = output_path(spark, output, "traced_feed")
    names = map(filesystem.base_name, filesystem.glob(spark, f"{feed_dir}/*"))
    load_folder(
        spark, feed_dir, target, [name for name in names if name < first_load_before]
    )
    load_folder(spark, feed_dir, target)
    return load_folder(spark, feed_dir, target)


def export_runout_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export run-out lines as text, with one folder per observation date."""
    folder = output_path(spark, output, "runout_lines")
    feed.export_runouts(read_table(spark, data_dir, "feed_lines"), folder)
    return feed.read_export(spark, folder)


def upsert_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the history table, upsert the feed into it and return each reading's outcome."""
    table_path = output_path(spark, output, "history")
    history.create_history(read_table(spark, data_dir, "readings"), table_path)
    merged = history.merge_feed(read_table(spark, data_dir, "feed_lines"), table_path)
    return merged.select("station", "observed_at", "status", "bikes", "outcome")


def compact_reading_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history deduplicated by station and time, flagging conflicting duplicates."""
    compacted = history.compact_readings(
        read_table(spark, data_dir, "readings"),
        output_path(spark, output, "compacted"),
        output_path(spark, output, "unidentified"),
    )
    return compacted.drop("obs_date")


def refresh_daily_runouts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_end: datetime.datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Build daily rankings from an initial load, then merge in the readings received later."""
    readings = read_table(spark, data_dir, "readings")
    table_path = output_path(spark, output, "daily_ranking")
    in_first_load = F.col("received_at") < F.lit(first_load_end.isoformat()).cast(
        "timestamp_ntz"
    )
    daily_ranking.create_ranking(readings.filter(in_first_load), table_path)
    daily_ranking.apply_increment(
        readings.filter(~in_first_load), table_path, f"from-{first_load_end:%Y%m%d%H%M}"
    )
    return daily_ranking.get_ranking_table(spark, table_path).read()


def register_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the register as validity periods of unchanged district and capacity (SCD Type 2)."""
    periods = register.periods(read_table(spark, data_dir, "station_register"))
    return publish_table(periods, output_path(spark, output, "register_periods"))


def all_station_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval_minutes: float = POLL_MINUTES,
) -> DataFrame:
    """Write each station's episodes with their length and their rank by length."""
    runouts = runout_readings(read_table(spark, data_dir, "readings"))
    episodes = rank_episodes(runouts, interval_minutes)
    return publish_table(episodes, output_path(spark, output, "episodes"))
