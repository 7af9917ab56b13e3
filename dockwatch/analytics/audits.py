"""Data quality checks for delivered feed files and the stored history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    SECOND,
    date_of,
    floor_to,
    from_micros,
    to_micros,
    floor_div,
)
from dockwatch.functions.fields import IN_SERVICE, parse_daily_file_date
from dockwatch.operators.aliases import AliasGroups
from dockwatch.operators.joins import join_summary, spread_out
from dockwatch.operators.parsing import parse_lines, split_lines, with_parsed_timestamp
from dockwatch.operators.readings import (
    has_station_and_time,
    stock_levels,
    valid_readings,
)
from dockwatch.operators.register import RegisterLookup
from dockwatch.operators.timeline import runs
from dockwatch.storage.scratch import materialize

_FILES_PER_BLOCK = 32


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def summarize_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return line, error and station counts and the time range of each listed or delivered file."""
    line_counts = lines.groupBy("file_name", "line").agg(F.count("*").alias("rows"))
    is_well_formed = F.col("station").isNotNull()
    count_exprs = {
        "line_count": F.sum("rows"),
        "malformed": _count_rows_where(~is_well_formed),
        "repeated": F.sum(F.col("rows") - 1),
        "stations": F.count_distinct("station"),
        "bad_times": _count_rows_where(is_well_formed & F.col("observed_at").isNull()),
    }
    summaries = (
        with_parsed_timestamp(split_lines(line_counts))
        .groupBy("file_name")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("observed_at").alias("first_ts"),
            F.max("observed_at").alias("last_ts"),
        )
    )
    return listing.join(summaries, "file_name", "full").fillna(0, list(count_exprs))


def compute_daily_coverage(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Report whether each date has a daily file, and count its lines in that file and in others.

    Dates range from the first daily file to the last.
    """
    file_date = parse_daily_file_date(F.col("file_name"))
    daily_files = listing.select(
        file_date.alias("feed_date"), F.lit(True).alias("has_file")
    )
    date_range = daily_files.agg(
        F.sequence(F.min("feed_date"), F.max("feed_date")).alias("dates")
    )
    date_matches = file_date.eqNullSafe(F.col("feed_date"))
    counts = (
        with_parsed_timestamp(parse_lines(lines, strict=False))
        .groupBy(date_of("observed_at").alias("feed_date"), "file_name")
        .agg(F.count("*").alias("rows"))
        .groupBy("feed_date")
        .agg(
            _count_rows_where(date_matches).alias("in_file"),
            _count_rows_where(~date_matches).alias("elsewhere"),
        )
    )
    return (
        date_range.select(F.explode("dates").alias("feed_date"))
        .join(daily_files, "feed_date", "left")
        .join(counts, "feed_date", "left")
        .fillna({"has_file": False, "in_file": 0, "elsewhere": 0})
    )


def find_file_overlaps(lines: DataFrame) -> DataFrame:
    """Find file pairs that share well-formed lines, and the shared fraction of the smaller file.

    Lines are first counted by the set of files that contain them, which lists each file once even
    if a line repeats. Pairs are generated once per distinct set rather than once per line. Large
    sets, such as all files with a header, are split across tasks to avoid skew.
    """
    file_sets = materialize(
        parse_lines(lines, strict=False)
        .groupBy(F.xxhash64("line"), "line")
        .agg(F.sort_array(F.collect_set("file_name")).alias("files"))
        .groupBy("files")
        .agg(F.count("*").alias("lines"))
    )
    exploded_files = file_sets.select("lines", F.explode("files").alias("file_a"))
    line_counts = exploded_files.groupBy("file_a").agg(F.sum("lines").alias("size_a"))
    block_starts = F.sequence(F.lit(1), F.size("files"), F.lit(_FILES_PER_BLOCK))
    block_files = F.slice("files", "block", _FILES_PER_BLOCK)
    later_files = F.slice(
        "files", F.col("block") + F.col("position") + 1, F.size("files")
    )
    return (
        file_sets.withColumn("block", F.explode(block_starts))
        .transform(spread_out, "block", "files")
        .select("*", F.posexplode(block_files).alias("position", "file_a"))
        .withColumn("file_b", F.explode(later_files))
        .groupBy("file_a", "file_b")
        .agg(F.sum("lines").alias("shared"))
        .join(line_counts, "file_a")
        .join(line_counts.toDF("file_b", "size_b"), "file_b")
        .withColumn("containment", F.col("shared") / F.least("size_a", "size_b"))
        .select("file_a", "file_b", "shared", "containment")
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of at least two polling intervals between a station's readings.

    No such gap fits inside a time bucket of that width, so each bucket is pre-aggregated to its
    first and last timestamp before the shuffle, leaving 144 rows per station and day.
    """
    min_gap_us = 2 * POLL_INTERVAL
    at_us = to_micros("observed_at")
    buckets = (
        readings.filter(has_station_and_time())
        .groupBy("station", floor_to(at_us, min_gap_us))
        .agg(F.min(at_us).alias("first_us"), F.max(at_us).alias("last_us"))
    )
    previous_us = F.lag("last_us").over(
        Window.partitionBy("station").orderBy("first_us")
    )
    gap_us = F.col("first_us") - F.col("previous_us")
    return (
        buckets.withColumn("previous_us", previous_us)
        .filter(gap_us >= min_gap_us)
        .select(
            "station",
            from_micros("previous_us").alias("last_seen"),
            from_micros("first_us").alias("next_seen"),
            floor_div(gap_us, SECOND).alias("gap_seconds"),
            (floor_div(gap_us, POLL_INTERVAL) - 1).alias("missed"),
        )
    )


def filter_stuck_runs(
    levels: DataFrame, min_hours: int = 24, min_readings: int = 12
) -> DataFrame:
    """Return constant-stock runs that span at least ``min_hours`` and ``min_readings``."""
    constant_runs = runs(levels, F.col("bikes"), min_length_us=min_hours * HOUR)
    return constant_runs.filter(F.col("n") >= min_readings)


def find_stuck_counters(
    readings: DataFrame, min_hours: int = 24, min_readings: int = 12
) -> DataFrame:
    """Find long runs of readings in which a station's bike count never changed."""
    return filter_stuck_runs(stock_levels(readings), min_hours, min_readings).select(
        "station",
        from_micros("start_us").alias("start_ts"),
        from_micros("end_us").alias("end_ts"),
        F.col("value").alias("bikes"),
        "n",
    )


def find_capacity_mismatches(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare bikes plus free docks with the capacity as of each reading, per station and day."""
    reported_capacity = (F.col("bikes").cast("bigint") + F.col("docks")).alias(
        "counted"
    )
    eligible_readings = valid_readings(readings).filter(F.col("docks") >= 0)
    capacity = F.col("value")
    return (
        RegisterLookup(registry, "capacity")
        .count(eligible_readings, reported_capacity)
        .groupBy("station", "obs_date")
        .agg(
            F.sum("rows").alias("n"),
            _count_rows_where(capacity.isNull()).alias("unchecked"),
            _count_rows_where(F.col("counted") > capacity).alias("too_many"),
            _count_rows_where(F.col("counted") < capacity).alias("too_few"),
            _count_rows_where(F.col("counted") == capacity).alias("matching"),
        )
    )


def find_out_of_service_periods(readings: DataFrame) -> DataFrame:
    """Find periods in which a station reported itself out of service, so no run-outs were counted.

    ``back_ts`` is the timestamp of its next in-service reading, or null if there is none yet.
    """
    states = (
        readings.filter(has_station_and_time() & F.col("status").isNotNull())
        .groupBy(to_micros("observed_at").alias("at_us"), "station")
        .agg(F.max_by(F.col("status") != IN_SERVICE, "reading_id").alias("down"))
    )
    return (
        runs(states, F.col("down"))
        .filter("value")
        .select(
            "station",
            from_micros("start_us").alias("start_ts"),
            from_micros("end_us").alias("end_ts"),
            from_micros("next_us").alias("back_ts"),
            "n",
        )
    )


def check_registry_coverage(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Report when each station in the readings or the registry was seen and first registered.

    ``finding`` is ``unregistered``, ``never_seen``, ``registered_late`` or ``covered``. The check
    uses ``received_at`` rather than event time, since a station's clock may be off by years.
    """
    reading_stats = (
        readings.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(
            F.count("*").alias("n"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    registrations = registry.groupBy("station").agg(
        F.min("valid_from").alias("registered_from")
    )
    finding = (
        F.when(F.col("registered_from").isNull(), "unregistered")
        .when(F.col("first_received").isNull(), "never_seen")
        .when(F.col("registered_from") > F.col("first_received"), "registered_late")
        .otherwise("covered")
    )
    return (
        reading_stats.join(registrations, "station", "full")
        .fillna(0, ["n"])
        .withColumn("finding", finding)
    )


def find_missing_aliases(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find station names that are variants of a more frequent name but are not aliased to it.

    Variants differ in case, whitespace, apostrophes or Unicode form. Each row suggests one missing
    alias, from ``variant``, which has ``n`` readings, to ``station``.
    """
    trimmed_name = F.trim(F.regexp_replace("station", r"[\t\p{Zs}]+", " "))
    normalized_name = F.collate(F.translate(trimmed_name, "\u2019", "'"), "UNICODE_CI")
    name_counts = materialize(
        readings.filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.count("*").alias("n"))
        .transform(AliasGroups(aliases).with_group, "station")
        .withColumn("plain", normalized_name)
    )
    canonical_names = name_counts.groupBy("plain").agg(
        F.min(F.struct(-F.col("n"), "station", "group")).alias("usual")
    )
    return (
        join_summary(name_counts, canonical_names, ["plain"])
        .filter(F.col("group") != F.col("usual.group"))
        .select(F.col("station").alias("variant"), "usual.station", "n")
    )
