"""Streaming episodes and alerts, recomputed when late-arriving run-outs affect them."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.analytics.episodes import build_alerts, merge_episodes, find_episodes
from dockwatch.functions.clock import (
    DAY,
    MINUTE,
    POLL_MINUTES,
    date_of,
    floor_to,
    from_micros,
    to_micros,
    floor_div,
)
from dockwatch.operators.parsing import parse_timestamped_runouts
from dockwatch.operators.readings import runout_readings
from dockwatch.storage.scratch import staged
from dockwatch.storage.tables import in_partitions, partition_values
from dockwatch.storage.versions import MergingTable, VersionedTable
from dockwatch.streaming.merging import batch_label, newest_per_key
from dockwatch.streaming.watch import Watch

_STATION_DAY_KEY = ["station", "day"]


def _explode_episode_dates(margin_minutes: float) -> Column:
    """Explode an episode into one row per date, padding both ends by ``margin_minutes``."""
    margin_us = round(margin_minutes * MINUTE)
    bounds = to_micros("start_ts") - margin_us, to_micros("end_ts") + margin_us
    return F.explode(
        F.sequence(*[date_of(from_micros(bound)) for bound in bounds])
    ).alias("day")


def episode_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by :func:`keep_episodes`."""
    schema = "station string, start_ts timestamp_ntz, end_ts timestamp_ntz, n bigint, end_date date"
    return VersionedTable(spark, path, schema, "end_date", prune=True)


def keep_episodes(
    watch: Watch,
    path: str,
    interval_minutes: float = POLL_MINUTES,
    *,
    strict: bool = True,
) -> StreamingQuery:
    """Maintain each station's episodes, including open ones, as feed files arrive.

    Each batch's episodes are merged with the existing ones, so a late line that closes the gap
    between two episodes merges them. Only the partitions for the batch's dates, and for the end
    dates of episodes overlapping those dates, are rewritten.
    """
    table = episode_table(watch.spark, path)

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        if table.labelled(batch_label(batch_id)):
            return
        with staged(find_episodes(runouts_df, interval_minutes)) as staged_df:
            batch_dates = partition_values(
                staged_df.select(_explode_episode_dates(interval_minutes)), "day"
            )
            affected_dates = {*batch_dates, *_later_end_dates(table, batch_dates)}
            combined_df = (
                table.read(affected_dates).drop("end_date").unionByName(staged_df)
            )
            episodes_df = merge_episodes(combined_df, interval_minutes)
            output_df = episodes_df.withColumn("end_date", date_of("end_ts"))
            table.write(output_df, batch_label(batch_id), replacing=affected_dates)

    stream_df = parse_timestamped_runouts(watch.lines(), strict=strict)
    return watch.start(stream_df.select("station", "observed_at"), process_batch, path)


def _later_end_dates(table: VersionedTable, dates: list[str]) -> list[str]:
    """Return the end dates, outside ``dates``, of existing episodes that overlap ``dates``.

    Only late data triggers a scan, and only of partitions after the earliest given date.
    """
    later_dates = {
        date for date in table.partitions() if dates and date > min(dates)
    } - set(dates)
    if not later_dates:
        return []
    multi_day_df = table.read(later_dates).filter(
        date_of("start_ts") < F.col("end_date")
    )
    episode_dates_df = multi_day_df.select("end_date", _explode_episode_dates(0))
    return partition_values(
        episode_dates_df.filter(in_partitions("day", dates)), "end_date"
    )


def _alert_table(spark: SparkSession, folder: str) -> MergingTable:
    """Return the table of most recently computed alerts, keyed by station and episode start day."""
    schema = (
        "station string, alerts array<struct<since_ts: timestamp_ntz, alert_ts: timestamp_ntz>>, "
        "batch_id bigint, day int"
    )
    keep_latest = partial(newest_per_key, key=_STATION_DAY_KEY)
    return MergingTable(spark, f"{folder}/alerts", schema, keep_latest, "day")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`keep_alerts` as ``station``, ``since_ts`` and ``alert_ts``."""
    return _alert_table(spark, folder).read().select("station", F.inline("alerts"))


def keep_alerts(watch: Watch, folder: str, after_minutes: float = 30) -> StreamingQuery:
    """Write one alert per episode as soon as its duration reaches ``after_minutes``.

    A late reading can move an episode's start or merge two episodes, so run-out timestamps are
    stored too. An alert depends only on timestamps near its episode's start, so each batch
    recomputes alerts only for its own stations and the days near its event times.
    """
    schema = "station string, observed_at timestamp_ntz, day int"
    runout_table = MergingTable(
        watch.spark, f"{folder}/runouts", schema, DataFrame.distinct, "day"
    )
    alert_table = _alert_table(watch.spark, folder)
    margin_us = math.ceil((after_minutes + POLL_MINUTES) * MINUTE)

    def explode_station_days(
        df: DataFrame, start_us: Column, end_us: Column
    ) -> DataFrame:
        days = F.sequence(
            _epoch_day(start_us - margin_us), _epoch_day(end_us + margin_us)
        )
        return df.select("station", F.explode(days).alias("day")).distinct()

    def process_batch(runouts_df: DataFrame, batch_id: int) -> None:
        with staged(runouts_df.distinct()) as staged_df:
            runout_table.add(staged_df, batch_label(batch_id))
            affected_keys_df = explode_station_days(
                staged_df, to_micros("observed_at"), to_micros("observed_at")
            )
            lookup_keys_df = explode_station_days(
                affected_keys_df, F.col("day") * DAY, (F.col("day") + 1) * DAY
            )
            history_df = runout_table.read(
                partition_values(lookup_keys_df, "day")
            ).join(lookup_keys_df, _STATION_DAY_KEY, "semi")
            alerts_df = (
                build_alerts(history_df, after_minutes)
                .groupBy("station", _epoch_day(to_micros("since_ts")).alias("day"))
                .agg(F.collect_list(F.struct("since_ts", "alert_ts")).alias("alerts"))
            )
            changes_df = affected_keys_df.join(alerts_df, _STATION_DAY_KEY, "left")
            alert_table.add(
                changes_df.withColumn("batch_id", F.lit(batch_id)),
                batch_label(batch_id),
            )

    day = _epoch_day(to_micros("observed_at")).alias("day")
    stream_df = runout_readings(watch.readings()).select("station", "observed_at", day)
    return watch.start(stream_df, process_batch, folder)


def _epoch_day(timestamp_us: Column) -> Column:
    """Convert epoch microseconds to days since the Unix epoch."""
    return floor_div(floor_to(timestamp_us, DAY), DAY).cast("int")
