"""Streaming deduplication of run-outs and routing of late lines to a side output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.functions.clock import MINUTE, date_of, from_micros, to_micros
from dockwatch.operators.parsing import parse_timestamped_runouts
from dockwatch.storage import filesystem
from dockwatch.storage.scratch import staged
from dockwatch.storage.tables import append_missing, empty_dataframe
from dockwatch.storage.versions import BatchTable
from dockwatch.streaming.watch import Watch


def distinct_runouts(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated run-outs written so far by :func:`pass_distinct_runouts`."""
    schema = "station string, observed_at timestamp_ntz, obs_date date"
    if not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def pass_distinct_runouts(
    watch: Watch, path: str, *, strict: bool = True
) -> StreamingQuery:
    """Append run-outs to a Parquet table, deduplicated by station and timestamp.

    Each batch is checked against the matching date partitions of the target table. Duplicates are
    dropped no matter how late they arrive, without unbounded streaming state.
    """

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        with staged(
            runouts_df.distinct().withColumn("obs_date", date_of("observed_at"))
        ) as staged_df:
            append_missing(staged_df, path, ["observed_at", "station"], "obs_date")

    stream_df = parse_timestamped_runouts(watch.lines(), strict=strict)
    return watch.start(stream_df.select("station", "observed_at"), process_batch)


def late_line_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the side output table written by :func:`divert_late_lines`."""
    schema = "file_name string, line string, batch_id bigint"
    return BatchTable(spark, f"{folder}/late", schema)


def lateness_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of per-batch counts written by :func:`divert_late_lines`.

    ``newest`` is the maximum run-out event time up to and including that batch.
    """
    schema = "cutoff timestamp_ntz, on_time bigint, late bigint, newest timestamp_ntz, batch_id bigint"
    return BatchTable(spark, f"{folder}/counts", schema)


def divert_late_lines(
    watch: Watch, folder: str, allowed_minutes: float = 60, *, strict: bool = True
) -> StreamingQuery:
    """Route late run-out lines to a side output, and count late and on-time lines per batch.

    A run-out is late if it is more than ``allowed_minutes`` behind the maximum run-out event time
    of all earlier batches. That maximum is stored with each batch's counts, so it survives restarts
    and a replayed batch uses the same cutoff.
    """
    late_table = late_line_table(watch.spark, folder)
    counts_table = lateness_table(watch.spark, folder)

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        prev_row = counts_table.read([batch_id - 1]).select(to_micros("newest")).first()
        prev_max_us = F.lit(prev_row[0] if prev_row else None).cast("bigint")
        cutoff = from_micros(prev_max_us - round(allowed_minutes * MINUTE))
        is_late = F.col("observed_at") < cutoff
        summary_df = runouts_df.agg(
            cutoff.alias("cutoff"),
            (F.count("*") - F.count_if(is_late)).alias("on_time"),
            F.count_if(is_late).alias("late"),
            F.greatest(F.max("observed_at"), from_micros(prev_max_us)).alias("newest"),
        )
        runouts_df.persist()
        try:
            late_table.write(runouts_df.filter(is_late), batch_id)
            counts_table.write(summary_df, batch_id)
        finally:
            runouts_df.unpersist()

    stream_df = parse_timestamped_runouts(watch.lines(), strict=strict)
    return watch.start(
        stream_df.select("file_name", "line", "observed_at"), process_batch, folder
    )
