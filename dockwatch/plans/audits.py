"""Data quality checks for the feed and historical readings."""

from pyspark.sql import DataFrame, SparkSession

from dockwatch.analytics import audits
from dockwatch.sources.dataset import read_table, read_tables


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's size, invalid and duplicate lines, stations and time range."""
    return audits.summarize_files(
        *read_tables(spark, data_dir, "feed_lines", "feed_files")
    )


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days have no feed file and how many of their lines arrived in other files."""
    return audits.compute_daily_coverage(
        *read_tables(spark, data_dir, "feed_lines", "feed_files")
    )


def redelivered_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files with overlapping lines, which cause double counting."""
    return audits.find_file_overlaps(read_table(spark, data_dir, "feed_lines"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's reporting gaps of ten minutes or more, with missed poll counts."""
    return audits.find_reporting_gaps(read_table(spark, data_dir, "readings"))


def stuck_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bike counts that did not change for at least a day."""
    return audits.find_stuck_counters(read_table(spark, data_dir, "readings"))


def capacity_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bikes plus free docks with the registered capacity as of each reading, per day."""
    return audits.find_capacity_mismatches(
        *read_tables(spark, data_dir, "readings", "station_register")
    )


def out_of_service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's out-of-service periods and when service resumed."""
    return audits.find_out_of_service_periods(read_table(spark, data_dir, "readings"))


def register_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that are unregistered, registered late, or registered with no readings."""
    return audits.check_registry_coverage(
        *read_tables(spark, data_dir, "readings", "station_register")
    )


def unlisted_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose aliases for misspelt names that still split a station's counts."""
    return audits.find_missing_aliases(
        *read_tables(spark, data_dir, "readings", "station_aliases")
    )
