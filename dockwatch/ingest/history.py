"""Maintain a deduplicated history table with one reading per station and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of
from dockwatch.operators.parsing import accepted_lines
from dockwatch.operators.readings import has_station_and_time
from dockwatch.storage.tables import in_partitions
from dockwatch.storage.versions import VersionedTable, publish_table

_KEY = ["observed_at", "station"]
_VALUE_COLUMNS = ["status", "longitude", "latitude", "bikes", "docks"]


def compact_readings(
    readings: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Publish and return a date-partitioned table with the latest version of each reading.

    ``copies`` counts the merged rows, and ``conflict`` flags whether their values differed. Rows
    missing a station or timestamp are written to ``quarantine_path``.
    """
    publish_table(readings.filter(~has_station_and_time()), quarantine_path)
    state_cols = ["status", "bikes", "docks"]
    compacted = (
        readings.filter(has_station_and_time())
        .groupBy(*_KEY)
        .agg(
            F.max(F.struct("reading_id", *state_cols)).alias("last"),
            F.count("*").alias("copies"),
            (F.min(F.struct(*state_cols)) != F.max(F.struct(*state_cols))).alias(
                "conflict"
            ),
        )
        .select("station", "observed_at", "last.*", "copies", "conflict")
        .withColumn("obs_date", date_of("observed_at"))
    )
    return publish_table(compacted, table_path, "obs_date")


def get_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the history table. ``outcome`` is a row's result from its partition's last merge."""
    schema = (
        "station string, observed_at timestamp_ntz, status string, longitude double, "
        "latitude double, bikes int, docks int, outcome string, obs_date date"
    )
    return VersionedTable(spark, path, schema, "obs_date")


def create_history(readings: DataFrame, path: str) -> None:
    """Create the history table from the latest version of each reading, if it does not exist."""
    table = get_history_table(readings.sparkSession, path)
    if not table.versions():
        latest = _get_latest_records(
            readings.filter(has_station_and_time()), "reading_id"
        )
        table.write(latest.withColumn("outcome", F.lit("kept")))


def merge_feed(lines: DataFrame, path: str) -> DataFrame:
    """Upsert valid feed lines into the history table, and return it with each row's ``outcome``.

    Duplicates resolve to the last line by file name and line ID. Only the affected date partitions
    are rewritten, and they are committed atomically, so an interrupted merge is safe to retry.
    """
    table = get_history_table(lines.sparkSession, path)
    affected_dates = table.merge(
        _get_latest_records(accepted_lines(lines), "file_name", "line_id"), _upsert
    )
    outcome = F.when(
        in_partitions("obs_date", affected_dates), F.col("outcome")
    ).otherwise("kept")
    return table.read().withColumn("outcome", outcome)


def _get_latest_records(df: DataFrame, *order_cols: str) -> DataFrame:
    return (
        df.groupBy(*_KEY)
        .agg(F.max(F.struct(*order_cols, *_VALUE_COLUMNS)).alias("last"))
        .select(*_KEY, *[f"last.{name}" for name in _VALUE_COLUMNS])
        .withColumn("obs_date", date_of("observed_at"))
    )


def _upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(
            (old["status"] == new["status"]) & (old["bikes"] == new["bikes"]),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        stored.select(*_KEY, F.struct(*_VALUE_COLUMNS).alias("old"))
        .join(
            changes.select(*_KEY, F.struct(*_VALUE_COLUMNS).alias("new")), _KEY, "full"
        )
        .withColumn("winner", F.coalesce(new, old))
        .select(*_KEY, "winner.*", outcome.alias("outcome"))
        .withColumn("obs_date", date_of("observed_at"))
    )
