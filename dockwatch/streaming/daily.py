"""A streaming daily report in which later feed lines supersede earlier ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.clock import date_of
from dockwatch.operators.parsing import accepted_lines, is_runout_line
from dockwatch.operators.portions import (
    POLL_KEY,
    repartition_by_time_range,
    choose_partition_count,
)
from dockwatch.storage.scratch import scratch_scope, write_scratch_table
from dockwatch.storage.tables import partition_values
from dockwatch.storage.versions import MergingTable
from dockwatch.streaming.merging import batch_label, newest_per_key
from dockwatch.streaming.watch import Watch

_STATION_DAY_KEY = ["station", "obs_date"]
_POLLS_SCHEMA = (
    "station string, observed_at timestamp_ntz, standing struct<file_name: string, path: string, "
    "file_block_start: bigint, row: bigint, is_runout: boolean>, ever_runout boolean, obs_date date"
)


def _report_table(spark: SparkSession, folder: str) -> MergingTable:
    schema = "station string, obs_date date, polls bigint, n bigint, withdrawn bigint, batch_id bigint"
    keep_latest = partial(newest_per_key, key=_STATION_DAY_KEY)
    return MergingTable(spark, f"{folder}/report", schema, keep_latest, "obs_date")


def read_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report maintained by :func:`keep_daily_report`."""
    return _report_table(spark, folder).read().drop("batch_id")


def _latest_poll_records(polls: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest record for each poll and whether any of its records was a run-out.

    Repartition the input first: Spark sorts all rows in a task to compute the max of a struct.
    """
    latest_df = polls.groupBy(*POLL_KEY, "obs_date", *extra_keys).agg(
        F.max("standing").alias("standing"), F.max("ever_runout").alias("ever_runout")
    )
    return latest_df.drop(*extra_keys)


def _deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate the pre-aggregated records from each batch to one row per poll."""
    return _latest_poll_records(
        polls.repartition(choose_partition_count(polls), *POLL_KEY)
    )


def keep_daily_report(watch: Watch, folder: str) -> StreamingQuery:
    """Maintain daily counts of ``polls``, run-outs (``n``) and ``withdrawn`` run-outs per station.

    Accepted lines are deduplicated by station and timestamp, keeping the last line of the last file
    by name, regardless of arrival order. Each batch updates only the station-days it contains.
    """
    polls_table = MergingTable(
        watch.spark, f"{folder}/polls", _POLLS_SCHEMA, _deduplicate_polls, "obs_date"
    )
    report_table = _report_table(watch.spark, folder)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        row_id = F.monotonically_increasing_id().alias("row")
        records_df = lines_df.withColumns(
            {
                "standing": F.struct("file_name", "split.*", row_id, "is_runout"),
                "ever_runout": F.col("is_runout"),
                "obs_date": date_of("observed_at"),
            }
        )
        with scratch_scope():
            staged_df = write_scratch_table(
                records_df.select(*polls_table.schema.names), "claims"
            )
            polls_table.add(
                _latest_poll_records(repartition_by_time_range(staged_df), "salt"),
                batch_label(batch_id),
            )
            affected_df = polls_table.read(partition_values(staged_df, "obs_date"))
            counts_df = affected_df.groupBy(*_STATION_DAY_KEY).agg(
                F.count("*").alias("polls"),
                F.expr("count_if(standing.is_runout) AS n"),
                F.expr("count_if(ever_runout AND NOT standing.is_runout) AS withdrawn"),
            )
            counts_df = counts_df.join(
                staged_df.select(*_STATION_DAY_KEY).distinct(), _STATION_DAY_KEY, "semi"
            )
            report_table.add(
                counts_df.withColumn("batch_id", F.lit(batch_id)), batch_label(batch_id)
            )

    accepted_df = accepted_lines(watch.lines()).withColumn(
        "is_runout", is_runout_line()
    )
    stream_df = accepted_df.select(
        "file_name", "split", "station", "observed_at", "is_runout"
    )
    return watch.start(stream_df, process_batch, folder)
