"""Load a feed folder into a history table with line-level lineage.

The output has three data tables: ``history`` (the current reading per station and timestamp),
``superseded`` (lines replaced by later ones) and ``rejected`` (invalid lines). Lines only move from
``history`` to ``superseded``, and are appended there before being removed from ``history``. Loads
are therefore idempotent, order-independent and safe to retry after an interruption.

A fourth table, ``loaded``, records each file's checksum once its load completes. Every load reads
all input files and merges only those that are new or modified.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of
from dockwatch.ingest.feed import LINE_KEY, quarantine_validated_lines
from dockwatch.operators.parsing import accepted_lines, check_lines
from dockwatch.operators.portions import POLL_KEY, repartition_by_time_range
from dockwatch.sources.feed import scan_numbered_lines
from dockwatch.storage.scratch import scratch_scope, write_scratch_table
from dockwatch.storage.tables import append_missing, in_partitions, partition_values
from dockwatch.storage.versions import VersionedTable

_LOADED_FILES_SCHEMA = "file_name string, lines bigint, checksum decimal(38, 0)"
# Only these columns are shuffled. The other fields are parsed from the raw line at write time.
_CANDIDATE_COLUMNS = [*LINE_KEY, "line", *POLL_KEY]


def get_history_with_lineage(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of current readings with their source file, line number and raw text."""
    schema = (
        "file_name string, line_id bigint, line string, status string, station string, "
        "longitude double, latitude double, observed_at timestamp_ntz, bikes int, docks int, "
        "obs_date date"
    )
    return VersionedTable(spark, f"{output_path}/history", schema, "obs_date")


def load_folder(
    spark: SparkSession,
    path: str,
    output_path: str,
    file_names: list[str] | None = None,
) -> DataFrame:
    """Load a folder or glob of feed files, and return the outcome of every line loaded so far.

    For each station and timestamp, the last line by file name and line number is current. The
    result has ``file_name``, ``line_no``, ``outcome`` and, for valid lines, the parsed reading.
    """
    history = get_history_with_lineage(spark, output_path)
    checksum_table = VersionedTable(
        spark, f"{output_path}/loaded", _LOADED_FILES_SCHEMA
    )
    with scratch_scope():
        lines = scan_numbered_lines(spark, path, file_names)
        loaded_files = checksum_table.read()
        changed_files = write_scratch_table(
            _compute_file_checksums(lines).join(
                loaded_files, loaded_files.columns, "anti"
            ),
            "files",
        )
        new_lines = check_lines(
            lines.join(F.broadcast(changed_files), "file_name", "semi")
        )
        validated_lines = write_scratch_table(
            new_lines.select(*_CANDIDATE_COLUMNS, "field_count", "reason"), "checked"
        )
        rejected = quarantine_validated_lines(
            validated_lines, f"{output_path}/rejected"
        )
        accepted = validated_lines.filter(F.col("reason").isNull()).select(
            *_CANDIDATE_COLUMNS
        )
        superseded = _merge_into_history(accepted, history, f"{output_path}/superseded")
        if not changed_files.isEmpty():
            checksum_table.write(
                loaded_files.join(changed_files, "file_name", "anti").unionByName(
                    changed_files
                )
            )
    return (
        history.read()
        .withColumn("reason", F.lit("current"))
        .unionByName(superseded.withColumn("reason", F.lit("superseded")))
        .unionByName(rejected, allowMissingColumns=True)
        .withColumnsRenamed({"line_id": "line_no", "reason": "outcome"})
        .select(
            "file_name",
            "line_no",
            "outcome",
            "status",
            "station",
            "observed_at",
            "bikes",
        )
    )


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute each file's line count (``lines``) and a ``checksum`` of its line IDs and text."""
    line_hash = F.xxhash64("line_id", "line").cast("decimal(38, 0)")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.sum(line_hash).alias("checksum")
    )


def _merge_into_history(
    accepted: DataFrame, history: VersionedTable, superseded_path: str
) -> DataFrame:
    """Rewrite date partitions that have a new current line, and return all superseded lines."""

    def to_history_schema(lines: DataFrame) -> DataFrame:
        return _with_obs_date(accepted_lines(lines.select(*LINE_KEY, "line"))).select(
            *history.schema.names
        )

    existing = history.read(
        partition_values(_with_obs_date(accepted), "obs_date")
    ).select(*_CANDIDATE_COLUMNS)
    candidates = existing.withColumn("known", F.lit(True)).union(
        accepted.select("*", F.lit(False))
    )
    flagged = _with_obs_date(_flag_latest_lines(candidates))
    current = flagged.filter("is_last")
    outdated = (
        flagged.filter("NOT is_last")
        .join(current, LINE_KEY, "anti")
        .dropDuplicates(LINE_KEY)
    )
    staged_outdated = write_scratch_table(to_history_schema(outdated), "losers")
    superseded = append_missing(staged_outdated, superseded_path, LINE_KEY, "obs_date")
    if changed_dates := partition_values(current.filter("NOT known"), "obs_date"):
        history.write(
            to_history_schema(current.filter(in_partitions("obs_date", changed_dates))),
            clustered=True,
        )
    return superseded


def _flag_latest_lines(candidates: DataFrame) -> DataFrame:
    """Set ``is_last`` on the latest line per station and timestamp, leaving lines in time order.

    All lines are shuffled once. For skewed keys, only the latest line per salt is shuffled again.
    """
    flagged = write_scratch_table(
        _with_is_last(repartition_by_time_range(candidates), "salt"), "rivals"
    )
    is_latest_in_salt = F.col("is_last") & F.col("salt").isNotNull()
    return flagged.filter(~is_latest_in_salt).union(
        write_scratch_table(_with_is_last(flagged.filter(is_latest_in_salt)), "leaders")
    )


def _with_is_last(candidates: DataFrame, *extra_partition_cols: str) -> DataFrame:
    latest_first = map(F.desc, [*LINE_KEY, "known"])
    window = Window.partitionBy(*POLL_KEY, *extra_partition_cols).orderBy(*latest_first)
    return candidates.withColumn("is_last", F.row_number().over(window) == 1)


def _with_obs_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("obs_date", date_of("observed_at"))
