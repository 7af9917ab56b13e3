"""Sessionization of run-outs into outage episodes, and reports on those episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    DAY,
    MINUTE,
    POLL_INTERVAL,
    POLL_MINUTES,
    SECOND,
    date_of,
    floor_to,
    from_micros,
    slot_index,
    slot_label,
    to_micros,
    floor_div,
)
from dockwatch.operators.ranking import summarize_distribution
from dockwatch.operators.timeline import as_spans, merge_spans, split_at_midnight


def find_episodes(
    runouts: DataFrame, interval_minutes: float = POLL_MINUTES
) -> DataFrame:
    """Group run-outs at most ``interval_minutes`` apart into episodes.

    The result has the columns ``station``, ``start_ts``, ``end_ts`` and ``n``.
    """
    return _merge_into_episodes(as_spans(runouts), interval_minutes)


def merge_episodes(
    episodes: DataFrame, interval_minutes: float = POLL_MINUTES
) -> DataFrame:
    """Merge episodes from separate batches of run-outs into the episodes of the combined data."""
    bounds = {"start_us": to_micros("start_ts"), "end_us": to_micros("end_ts")}
    return _merge_into_episodes(episodes.withColumns(bounds), interval_minutes)


def _merge_into_episodes(spans: DataFrame, interval_minutes: float) -> DataFrame:
    return merge_spans(spans, round(interval_minutes * MINUTE)).select(
        "station",
        from_micros("start_us").alias("start_ts"),
        from_micros("end_us").alias("end_ts"),
        "n",
    )


def _duration_seconds(interval_minutes: float) -> Column:
    """Return the episode duration in seconds, including one interval for its last run-out."""
    observed_seconds = floor_div(to_micros("end_ts") - to_micros("start_ts"), SECOND)
    return observed_seconds + round(interval_minutes * 60)


def rank_episodes(
    runouts: DataFrame, interval_minutes: float = POLL_MINUTES
) -> DataFrame:
    """Rank each station's episodes, longest first, adding ``length_seconds`` and ``place``."""
    rank_window = Window.partitionBy("station").orderBy(F.desc("length_seconds"))
    return (
        find_episodes(runouts, interval_minutes)
        .withColumn("length_seconds", _duration_seconds(interval_minutes))
        .withColumn("place", F.rank().over(rank_window).cast("bigint"))
    )


def compute_duration_stats(
    runouts: DataFrame, interval_minutes: float = POLL_MINUTES
) -> DataFrame:
    """Compute the episode count, mean duration and exact duration percentiles per start slot."""
    durations = find_episodes(runouts, interval_minutes).select(
        slot_index("start_ts").alias("slot"),
        _duration_seconds(interval_minutes).alias("seconds"),
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90, "max_seconds": 100}
    return summarize_distribution(durations, ["slot"], "seconds", percentiles).select(
        slot_label("slot").alias("slot"),
        F.col("n").alias("episodes"),
        F.col("mean").alias("mean_seconds"),
        *percentiles,
    )


def build_alerts(runouts: DataFrame, after_minutes: float = 30) -> DataFrame:
    """Build one alert for each episode whose run-outs span at least ``after_minutes``.

    ``since_ts`` is the episode start and ``alert_ts`` is its first run-out at least that much later.
    """
    long_episodes = (
        merge_spans(as_spans(runouts), POLL_INTERVAL)
        .withColumn("due_us", F.col("start_us") + round(after_minutes * MINUTE))
        .filter(F.col("end_us") >= F.col("due_us"))
    )
    # Gaps within an episode never exceed the polling interval, so joining two buckets is enough.
    bucket = floor_to("due_us", POLL_INTERVAL)
    at_us = to_micros("observed_at")
    bucketed_runouts = runouts.select(
        "station", "observed_at", floor_to(at_us, POLL_INTERVAL).alias("period")
    )
    return (
        long_episodes.withColumn(
            "period", F.explode(F.array(bucket, bucket + POLL_INTERVAL))
        )
        .join(bucketed_runouts, ["period", "station"])
        .filter(at_us >= F.col("due_us"))
        .groupBy("station", from_micros("start_us").alias("since_ts"))
        .agg(F.min("observed_at").alias("alert_ts"))
    )


def find_daily_peaks(runouts: DataFrame) -> DataFrame:
    """Find each date's peak number of concurrently empty stations and when it was first reached.

    A run-out marks its station as empty for one polling interval. A sweep line over start and end
    events runs within each minute in parallel, and then across the day's 1440 minutes.
    """
    empty_spans = split_at_midnight(
        merge_spans(as_spans(runouts), POLL_INTERVAL).withColumn(
            "end_us", F.col("end_us") + POLL_INTERVAL
        )
    )
    deltas = (
        empty_spans.unpivot("day_us", ["start_us", "end_us"], "edge", "at_us")
        .filter(F.col("at_us") < F.col("day_us") + DAY)
        .groupBy("at_us")
        .agg(
            F.sum(F.when(F.col("edge") == "start_us", 1).otherwise(-1)).alias("change")
        )
    )
    peak_exprs = [
        F.max("level").alias("level"),
        F.max_by("at_us", F.struct("level", -F.col("at_us"))).alias("at_us"),
    ]
    minute_peaks = (
        deltas.withColumn("minute", floor_to("at_us", MINUTE))
        .withColumn(
            "level", F.sum("change").over(Window.partitionBy("minute").orderBy("at_us"))
        )
        .groupBy("minute")
        .agg(F.sum("change").alias("change"), *peak_exprs)
        .withColumn("obs_date", date_of(from_micros("minute")))
    )
    day_window = Window.partitionBy("obs_date").orderBy("minute")
    return (
        minute_peaks.withColumn(
            "level", F.sum("change").over(day_window) - F.col("change") + F.col("level")
        )
        .groupBy("obs_date")
        .agg(*peak_exprs)
        .select(
            "obs_date",
            F.col("level").alias("peak_stations"),
            from_micros("at_us").alias("peak_ts"),
        )
    )
