"""Ingest the raw feed into a quarantine table, a typed table and a run-out export.

``lines`` has ``file_name``, ``line`` and a ``line_id`` that is unique within the file. It may be
the feed archive, or a folder as read by :func:`dockwatch.sources.feed.scan_numbered_lines`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of
from dockwatch.operators.parsing import (
    check_lines,
    parse_lines,
    rejected_lines,
    parse_runout_lines,
    with_parsed_timestamp,
)
from dockwatch.sources.feed import scan_lines
from dockwatch.storage.scratch import staged
from dockwatch.storage.tables import append_missing, write_text_folders
from dockwatch.storage.versions import VersionedFolder

LINE_KEY = ["file_name", "line_id"]


def quarantine_invalid_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Append invalid lines to a quarantine table partitioned by file, and return the full table."""
    with staged(rejected_lines(lines)) as rejected:
        return quarantine_validated_lines(rejected, folder)


def quarantine_validated_lines(validated_lines: DataFrame, folder: str) -> DataFrame:
    """Like :func:`quarantine_invalid_lines`, for lines that are already validated and staged."""
    rejected = validated_lines.filter(F.col("reason").isNotNull())
    columns = ["line_id", "file_name", "line", "field_count", "reason"]
    return append_missing(rejected.select(*columns), folder, LINE_KEY, "file_name")


def load_readings(
    lines: DataFrame, table_path: str, quarantine_folder: str
) -> DataFrame:
    """Append valid lines to a typed table partitioned by date, and quarantine invalid lines.

    The input is read and validated once, and previously loaded lines are skipped. Returns the
    full table.
    """
    line_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line"))
    with staged(
        check_lines(lines).withColumn("line", line_if_rejected)
    ) as validated_lines:
        quarantine_validated_lines(validated_lines, quarantine_folder)
        readings = validated_lines.filter(F.col("reason").isNull()).select(
            *(*LINE_KEY, "status", "station", "longitude", "latitude", "observed_at"),
            date_of("observed_at").alias("obs_date"),
            *("bikes", "docks"),
        )
        return append_missing(readings, table_path, LINE_KEY, "obs_date")


def export_runouts(lines: DataFrame, folder: str) -> str:
    """Write the raw run-out lines to one subfolder per day: ``YYYYMMDD`` or ``undated``.

    The export replaces the previous version only once it is complete. Returns the parent path of
    the daily subfolders, which any report can read as a feed folder.
    """
    date_key = F.replace(date_of("observed_at").cast("string"), F.lit("-"))
    runouts = with_parsed_timestamp(parse_runout_lines(lines, strict=False))
    export_lines = runouts.select(
        F.coalesce(date_key, F.lit("undated")).alias("day"), "line"
    )
    with VersionedFolder(lines.sparkSession, folder).new_version() as path:
        write_text_folders(export_lines, path, "day")
    return path


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current export as ``folder``, ``station`` and ``line`` columns."""
    lines = scan_lines(spark, VersionedFolder(spark, folder).current())
    return parse_lines(lines).select(
        F.col("file_name").alias("folder"), "station", "line"
    )
