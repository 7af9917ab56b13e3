"""Streaming aggregate tables. Final results do not depend on micro-batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch.analytics.profiles import slot_counts, with_share
from dockwatch.functions.clock import HOUR, date_of, floor_to, from_micros, to_micros
from dockwatch.functions.fields import IN_SERVICE
from dockwatch.operators.parsing import parse_timestamped_runouts
from dockwatch.operators.readings import (
    count_readings,
    has_station_and_time,
    runout_readings,
    valid_readings,
)
from dockwatch.operators.register import RegisterLookup, district_or_unknown
from dockwatch.storage.scratch import staged
from dockwatch.storage.versions import MergingTable, VersionedTable
from dockwatch.streaming.merging import add_counts, batch_label
from dockwatch.streaming.watch import Watch


def profile_table(spark: SparkSession, path: str) -> MergingTable:
    """Return the slot profile table maintained by :func:`keep_slot_profiles`."""

    def aggregate_profiles(rows: DataFrame) -> DataFrame:
        return with_share(rows.groupBy("station", "slot").agg(F.sum("n").alias("n")))

    schema = "station string, slot string, n bigint, total bigint, pct double"
    return MergingTable(spark, path, schema, aggregate_profiles)


def keep_slot_profiles(
    watch: Watch, path: str, *, strict: bool = True
) -> StreamingQuery:
    """Update run-out counts and percentages per station and slot as feed files arrive."""
    table = profile_table(watch.spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(with_share(slot_counts(batch_df)), batch_label(batch_id))

    runouts_df = parse_timestamped_runouts(watch.lines(), strict=strict)
    return watch.start(runouts_df.select("station", "observed_at"), process_batch, path)


def window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the :func:`keep_hourly_windows` table, which includes windows with no run-outs."""
    schema = "window_start timestamp_ntz, station string, n bigint, valid bigint, start_date date"
    return VersionedTable(spark, path, schema, "start_date", prune=True)


def keep_hourly_windows(watch: Watch, path: str, hours: int = 2) -> StreamingQuery:
    """Count run-outs and valid readings per station in sliding windows of ``hours`` hours.

    Windows start every hour on the hour. A late-arriving reading updates all windows that
    contain it, regardless of their age.
    """
    if hours < 1:
        raise ValueError("a window must last at least an hour")
    table = window_table(watch.spark, path)
    hour_us = floor_to(to_micros("observed_at"), HOUR).alias("hour_us")
    window_starts = F.array(
        *[from_micros(F.col("hour_us") - i * HOUR) for i in range(hours)]
    )

    def merge_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return add_counts(existing_df, counts_df, ["n", "valid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            count_readings(batch_df, "station", hour_us)
            .select(
                F.explode(window_starts).alias("window_start"), "station", "n", "valid"
            )
            .withColumn("start_date", date_of("window_start"))
        )
        table.merge(counts_df, merge_counts, batch_label(batch_id))

    valid_df = valid_readings(watch.readings())
    return watch.start(
        valid_df.select("status", "station", "observed_at", "bikes"),
        process_batch,
        path,
    )


def _board(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(
        F.struct("observed_at", "reading_id", "status", "bikes", "docks")
    )
    return (
        rows.groupBy("station")
        .agg(
            latest_reading.alias("latest"),
            F.max("last_stocked_at").alias("last_stocked_at"),
        )
        .select("station", "latest.*", "last_stocked_at")
        .withColumn(
            "is_empty", F.col("status").eqNullSafe(IN_SERVICE) & F.expr("bikes <=> 0")
        )
    )


def board_table(spark: SparkSession, path: str) -> MergingTable:
    """Return the station status table maintained by :func:`keep_station_board`."""
    schema = (
        "station string, observed_at timestamp_ntz, status string, bikes int, docks int, "
        "is_empty boolean, last_stocked_at timestamp_ntz, reading_id bigint"
    )
    return MergingTable(spark, path, schema, _board)


def keep_station_board(watch: Watch, path: str) -> StreamingQuery:
    """Upsert each station's latest reading and the last time it was in service with bikes.

    Readings are ordered by event time, so a late-arriving reading never overwrites a newer one.
    """
    table = board_table(watch.spark, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # max(struct) requires a sort but max(timestamp) does not, so find each station's latest
        # timestamp first and sort only the matching rows.
        max_times = [
            F.max(name).alias(name) for name in ("observed_at", "last_stocked_at")
        ]
        with staged(batch_df.groupBy("station").agg(*max_times)) as times_df:
            latest_df = batch_df.drop("last_stocked_at").join(
                times_df, ["station", "observed_at"]
            )
            table.add(_board(latest_df), batch_label(batch_id))

    is_stocked = (F.col("status") == IN_SERVICE) & (F.col("bikes") > 0)
    readings_df = watch.readings().select(
        *("station", "observed_at", "reading_id", "status", "bikes", "docks"),
        F.when(is_stocked, F.col("observed_at")).alias("last_stocked_at"),
    )
    return watch.start(readings_df.filter(has_station_and_time()), process_batch, path)


def district_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the daily totals table maintained by :func:`keep_district_totals`."""
    schema = "district string, obs_date date, n bigint, stations bigint"
    return VersionedTable(spark, f"{folder}/totals", schema, "obs_date", prune=True)


def keep_district_totals(
    watch: Watch, register: DataFrame, folder: str
) -> StreamingQuery:
    """Maintain daily counts of run-outs and affected stations by district at event time.

    Distinct station counts are not additive across batches, so per-station counts are also
    stored. The station register is read once at job startup.
    """
    schema = "district string, station string, n bigint, obs_date date"
    stations_table = VersionedTable(
        watch.spark, f"{folder}/stations", schema, "obs_date", prune=True
    )
    totals_table = district_table(watch.spark, folder)
    district_lookup = RegisterLookup(register, "district")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = district_lookup.count(batch_df).select(
            district_or_unknown("value"),
            "station",
            F.col("rows").alias("n"),
            "obs_date",
        )
        affected_dates = stations_table.merge(
            counts_df, add_counts, batch_label(batch_id)
        )
        totals_table.write(
            stations_table.read(affected_dates)
            .groupBy("district", "obs_date")
            .agg(F.sum("n").alias("n"), F.count("*").alias("stations"))
        )

    runouts_df = runout_readings(watch.readings())
    return watch.start(
        runouts_df.select("station", "observed_at"), process_batch, folder
    )
