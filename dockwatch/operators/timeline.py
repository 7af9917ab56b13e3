"""Per-station time series operations.

Readings can be heavily skewed towards one station, so no window here partitions raw rows by
station alone. Rows are first partitioned by station and hour, or pre-aggregated into time buckets.
A station-wide window then sees only a few rows per bucket, regardless of the polling rate.

Partition keys list the hour before the station because Spark sorts fastest on a leading numeric
column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from dockwatch.functions.clock import DAY, HOUR, floor_to, to_micros


def as_spans(events: DataFrame) -> DataFrame:
    """Convert events to zero-length spans: ``station``, ``start_us``, ``end_us`` and ``n`` = 1."""
    at_us = to_micros("observed_at")
    return events.select(
        "station", at_us.alias("start_us"), at_us.alias("end_us"), F.lit(1).alias("n")
    )


def _span_totals() -> list[Column]:
    return [
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("n").alias("n"),
    ]


def merge_spans(spans: DataFrame, gap_us: int) -> DataFrame:
    """Merge a station's spans that overlap or are at most ``gap_us`` apart, summing ``n``.

    Spans that start in the same ``gap_us``-wide bucket always merge, so they are pre-aggregated
    before the shuffle. A five-minute gap leaves at most 288 rows per station per day.
    """
    if gap_us <= 0:
        raise ValueError("the merging interval must be positive")
    buckets = spans.groupBy("station", floor_to("start_us", gap_us)).agg(
        *_span_totals()
    )
    window = Window.partitionBy("station").orderBy("start_us")
    previous_max_end_us = F.max("end_us").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = F.count_if("apart").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        buckets.withColumn("apart", F.col("start_us") - previous_max_end_us > gap_us)
        .withColumn("number", span_id)
        .groupBy("station", "number")
        .agg(*_span_totals())
        .drop("number")
    )


def split_at_midnight(spans: DataFrame) -> DataFrame:
    """Split non-empty spans (``end_us`` exclusive) into one row per day and add ``day_us``."""
    days = F.sequence(floor_to("start_us", DAY), F.col("end_us") - 1, F.lit(DAY))
    return spans.withColumn("day_us", F.explode(days)).withColumns(
        {
            "start_us": F.greatest("start_us", "day_us"),
            "end_us": F.least("end_us", F.col("day_us") + DAY),
        }
    )


def with_next_level(levels: DataFrame, lookahead_us: int) -> DataFrame:
    """Add ``next_us`` and ``next_bikes`` from the station's next row, if within ``lookahead_us``.

    Rows near the start of an hour are replicated into the previous hour's partition, so each hour
    can be processed independently.
    """
    if lookahead_us > HOUR:
        raise ValueError("the reach must not exceed one hour")
    event_hour = floor_to("at_us", HOUR)
    near_hour_start = F.col("at_us") - event_hour < lookahead_us
    hours = F.when(near_hour_start, F.array(event_hour, event_hour - HOUR)).otherwise(
        F.array(event_hour)
    )
    window = Window.partitionBy("_hour", "station").orderBy("at_us")
    within_lookahead = F.lead("at_us").over(window) - F.col("at_us") <= lookahead_us
    lead_cols = {
        "next_us": F.when(within_lookahead, F.lead("at_us").over(window)),
        "next_bikes": F.when(within_lookahead, F.lead("bikes").over(window)),
    }
    return (
        levels.withColumn("_hour", F.explode(hours))
        .withColumns(lead_cols)
        .filter(F.col("_hour") == event_hour)
        .drop("_hour")
    )


def runs(
    df: DataFrame,
    value: Column,
    *,
    opening: Column | None = None,
    max_gap_us: int | None = None,
    min_length_us: int = 0,
) -> DataFrame:
    """Group each station's consecutive rows with the same value into runs (gaps and islands).

    ``df`` must have one row per ``station`` and ``at_us``. Each run has ``station``, ``value``,
    ``start_us``, ``end_us`` and ``n``, plus ``next_us`` (the start of the next run) and
    ``next_opening`` (``opening`` evaluated on the next run's first row). Comparison is null-safe.
    A gap longer than ``max_gap_us`` ends a run; runs shorter than ``min_length_us`` are dropped.

    Runs are first computed per hour. Only the first and last run of an hour can cross its
    boundaries, so only those two go through the station-wide window.
    """
    events = df.select(
        "station",
        "at_us",
        value.alias("value"),
        (F.lit(0) if opening is None else opening).alias("opening"),
    )
    meets_min_length = F.col("end_us") - F.col("start_us") >= min_length_us
    partial_runs = (
        _runs_within_hours(events, max_gap_us)
        .filter(~F.col("enclosed") | meets_min_length)
        .withColumn("lane", F.when(F.col("enclosed"), F.col("hour")))
    )
    return _merge_partial_runs(partial_runs, max_gap_us).filter(meets_min_length)


def _continues_run(window: WindowSpec, gap: Column, max_gap_us: int | None) -> Column:
    """Return whether a row continues the previous row's run, given the ``gap`` between them."""
    same_value = gap.isNotNull() & F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    return same_value if max_gap_us is None else same_value & (gap <= max_gap_us)


def _runs_within_hours(events: DataFrame, max_gap_us: int | None) -> DataFrame:
    """Compute runs split at hour boundaries. ``next_us`` is null for each hour's last run."""
    window = Window.partitionBy("hour", "station").orderBy("at_us")
    previous_us = F.lag("at_us").over(window)
    boundaries = (
        events.withColumn("hour", floor_to("at_us", HOUR))
        .withColumns(
            {
                "position": F.row_number().over(window),
                "previous_us": previous_us,
                "opens": ~_continues_run(
                    window, F.col("at_us") - previous_us, max_gap_us
                ),
                "ends_hour": F.lead("at_us").over(window).isNull(),
            }
        )
        .filter(F.col("opens") | F.col("ends_hour"))
    )
    # A run ends at the next boundary row: exclusive if that row starts a run, otherwise inclusive.
    boundary = F.struct("position", "previous_us", "at_us", "opening", "opens")
    end_boundary = F.col("limit")
    has_next_run = end_boundary["opens"] & ~F.col("ends_hour")
    return (
        boundaries.withColumn(
            "limit", F.coalesce(F.lead(boundary).over(window), boundary)
        )
        .filter("opens")
        .select(
            "hour",
            "station",
            "value",
            "opening",
            F.col("at_us").alias("start_us"),
            F.when(has_next_run, end_boundary["previous_us"])
            .otherwise(end_boundary["at_us"])
            .alias("end_us"),
            (
                end_boundary["position"]
                - F.col("position")
                + (~has_next_run).cast("int")
            ).alias("n"),
            F.when(has_next_run, end_boundary["at_us"]).alias("next_us"),
            F.when(has_next_run, end_boundary["opening"]).alias("next_opening"),
            (has_next_run & (F.col("position") > 1)).alias("enclosed"),
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, max_gap_us: int | None) -> DataFrame:
    """Merge partial runs that continue across hour boundaries, per ``lane`` and ``station``."""
    window = Window.partitionBy("lane", "station").orderBy("start_us")
    gap = F.col("start_us") - F.lag("end_us").over(window)
    previous_is_open = F.lag("next_us").over(window).isNull()
    linked_runs = partial_runs.withColumns(
        {
            "opens": ~(previous_is_open & _continues_run(window, gap, max_gap_us)),
            "next_us": F.coalesce("next_us", F.lead("start_us").over(window)),
            "next_opening": F.nvl2(
                "next_us", "next_opening", F.lead("opening").over(window)
            ),
        }
    )
    run_id = F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        linked_runs.withColumn("number", run_id)
        .groupBy("lane", "station", "number", "value")
        .agg(
            *_span_totals(),
            F.max_by("next_us", "start_us").alias("next_us"),
            F.max_by("next_opening", "start_us").alias("next_opening"),
        )
        .drop("lane", "number")
    )
