"""Evaluate a batch of single-station report requests in one pass.

Requests are joined to per-station daily aggregates rather than raw run-outs, which avoids a join
explosion for stations with both many run-outs and many requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    MINUTE,
    POLL_MINUTES,
    date_of,
    floor_to,
    from_micros,
    to_micros,
    floor_div,
)

# Salt the join key by date to spread a skewed station's requests across this many tasks.
_NUM_SALTS = 32


def evaluate_requests(requests: DataFrame, runouts: DataFrame) -> DataFrame:
    """Return run-out count ``n``, ``episodes``, ``first_ts`` and ``last_ts`` per ``request_id``.

    Each request specifies a station, a date range (null bounds are unbounded) and the maximum gap
    within an episode. Requests with no matching run-outs get zero counts and null timestamps.
    """
    max_gap = F.coalesce("gap_minutes", F.lit(POLL_MINUTES))
    in_date_range = F.col("obs_date").between(
        F.coalesce("first_date", "obs_date"), F.coalesce("last_date", "obs_date")
    )
    long_gap_count = F.aggregate(
        F.filter("pauses", lambda gap: gap["minutes"] > max_gap),
        (F.col("first_pause") > max_gap).cast("bigint"),
        lambda acc, gap: acc + gap["count"],
    )
    episode_starts = F.when(max_gap > 0, long_gap_count).otherwise(F.col("times"))
    # The first run-out in the range starts an episode even if the preceding gap is short.
    starts_mid_episode = F.min_by(
        (max_gap > 0) & (F.col("first_pause") <= max_gap), "obs_date"
    ).cast("int")
    results = (
        requests.withColumn("lane", F.explode(_salts_for_period()))
        .join(_summarize_by_day(runouts), ["lane", "station"])
        .filter(in_date_range)
        .withColumn("breaks", episode_starts)
        .groupBy("request_id")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("breaks") + starts_mid_episode).alias("episodes"),
            from_micros(F.min("first_us")).alias("first_ts"),
            from_micros(F.max("last_us")).alias("last_ts"),
        )
    )
    request_ids = requests.select("request_id")
    return request_ids.join(results, "request_id", "left").fillna(0, ["n", "episodes"])


def _salts_for_period() -> Column:
    first_day = F.unix_date("first_date")
    last_day = F.unix_date("last_date")
    days = F.when(
        (last_day - first_day).between(0, _NUM_SALTS - 1),
        F.sequence(first_day, last_day),
    )
    return F.transform(
        F.coalesce(days, F.lit(list(range(_NUM_SALTS)))),
        lambda d: F.pmod(d, _NUM_SALTS),
    )


def _summarize_by_day(runouts: DataFrame) -> DataFrame:
    """Aggregate run-out counts, first and last timestamps, and gaps per station and day.

    Gap thresholds are whole minutes, so ``pauses`` is a histogram of gap lengths rounded up to the
    minute; a day has fewer than 60 distinct lengths. ``first_pause`` is the gap before the day's
    first run-out.
    """
    agg_exprs = [
        F.sum("n").alias("n"),
        F.sum("times").alias("times"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
    ]
    daily_keys = ["obs_date", "station"]
    return (
        runouts.groupBy(to_micros("observed_at").alias("first_us"), "station")
        .agg(F.count("*").alias("n"))
        .withColumns({"last_us": F.col("first_us"), "times": F.lit(1)})
        .groupBy(floor_to("first_us", MINUTE), "station")
        .agg(*agg_exprs)
        .withColumn("obs_date", date_of(from_micros("first_us")))
        .withColumn("minutes", _gap_minutes_before(*daily_keys))
        .groupBy(*daily_keys, "minutes")
        .agg(*agg_exprs, F.count("*").alias("count"))
        .groupBy(*daily_keys)
        .agg(*agg_exprs, F.collect_list(F.struct("minutes", "count")).alias("pauses"))
        .withColumn("first_pause", _gap_minutes_before("station"))
        .withColumn("lane", F.pmod(F.unix_date("obs_date"), _NUM_SALTS))
    )


def _gap_minutes_before(*partition_cols: str) -> Column:
    """Return minutes since the previous row ended, rounded up, or 0 for a partition's first row."""
    prev_end_us = F.lag("last_us").over(
        Window.partitionBy(*partition_cols).orderBy("first_us")
    )
    return F.zeroifnull(
        floor_div(F.col("first_us") - prev_end_us + (MINUTE - 1), MINUTE)
    )
