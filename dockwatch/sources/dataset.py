"""Readers for datasets: folders with one Parquet file or folder, ``NAME.parquet``, per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feed_lines": "line_id bigint, file_name string, line string",
    "feed_files": "file_name string, arrived_at timestamp_ntz",
    "readings": (
        "reading_id bigint, status string, station string, longitude double, latitude double, "
        "observed_at timestamp_ntz, bikes int, docks int, collector_id bigint, "
        "received_at timestamp_ntz"
    ),
    "station_register": (
        "entry_id bigint, station string, district string, longitude double, latitude double, "
        "capacity int, valid_from timestamp_ntz, remark string"
    ),
    "station_aliases": "old_name string, new_name string, changed_at timestamp_ntz",
    "report_requests": (
        "request_id bigint, station string, first_date date, last_date date, gap_minutes int"
    ),
    "stock_targets": "target_id bigint, station string, plan_date date, bikes int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
