"""Station rankings by run-out count and rate.

A ``runouts`` argument has one row per run-out, from either the feed or the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of, week_start
from dockwatch.functions.fields import IN_SERVICE, parse_count
from dockwatch.operators.aliases import AliasGroups
from dockwatch.operators.ranking import (
    ranking_order,
    percent,
    top_k,
    with_rank,
    with_running_totals,
)
from dockwatch.operators.readings import valid_readings
from dockwatch.operators.register import RegisterLookup, district_or_unknown
from dockwatch.storage.scratch import materialize

_RATE_BUCKETS = 65_536


def count_by_station(runouts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the run-out count ``n`` grouped by station and any additional ``group_cols``."""
    return runouts.groupBy(*group_cols, "station").agg(F.count("*").alias("n"))


def count_stations(runouts: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct ``stations`` that had a run-out."""
    return runouts.agg(F.count_distinct("station").alias("stations"))


def rank_stations(runouts: DataFrame) -> DataFrame:
    """Rank stations by descending run-out count, adding ``place`` and the ``stations`` total."""
    return with_rank(count_by_station(runouts), size_as="stations").orderBy(
        *ranking_order()
    )


def top_across_sources(history: DataFrame, feed: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` stations by distinct run-out timestamps across two overlapping sources."""
    key_cols = ["observed_at", "station"]
    deduplicated = history.select(*key_cols).union(feed.select(*key_cols)).distinct()
    return top_k(count_by_station(deduplicated), k).select("place", "station", "n")


def compute_bike_totals(parsed_lines: DataFrame) -> DataFrame:
    """Compute ``total``, ``n`` and ``mean`` of bike counts per station over in-service feed lines."""
    bikes = parse_count(F.col("bikes"))
    return (
        parsed_lines.filter(F.col("status") == IN_SERVICE)
        .groupBy("station")
        .agg(F.sum(bikes).alias("total"), F.count(bikes).alias("n"))
        .filter(F.col("n") > 0)
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def rank_by_empty_rate(readings: DataFrame, min_readings: int = 100) -> DataFrame:
    """Compute each station's empty and full rates, and rank by descending empty rate.

    ``place`` is null for stations with fewer than ``min_readings`` valid readings.
    """
    counts = (
        valid_readings(readings)
        .groupBy("station")
        .agg(
            F.count("*").alias("valid"),
            F.count_if(F.col("bikes") == 0).alias("empty_n"),
            F.count_if(F.col("docks") == 0).alias("full_n"),
        )
    )
    rates = materialize(counts).withColumns(
        {
            f"{state}_rate": F.col(f"{state}_n") / F.col("valid")
            for state in ("empty", "full")
        }
    )
    is_eligible = F.col("valid") >= min_readings
    cumulative_counts = with_running_totals(
        rates.filter(is_eligible).groupBy("empty_rate").agg(F.count("*").alias("tied")),
        {"reached": F.col("tied")},
        order=[F.desc("empty_rate")],
        section=F.floor(-F.col("empty_rate") * _RATE_BUCKETS),
    )
    rank = F.when(is_eligible, F.col("reached") - F.col("tied") + 1)
    return rates.join(cumulative_counts, "empty_rate", "left").select(
        *rates.columns, rank.alias("place")
    )


def compute_weekly_rank_changes(runouts: DataFrame) -> DataFrame:
    """Rank stations per week, alongside their count and rank in the previous calendar week."""
    weekly_counts = count_by_station(
        runouts, week_start(date_of("observed_at")).alias("week_start")
    )
    station_window = Window.partitionBy("station").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(station_window)) == 7
    )
    previous_week_cols = {
        "previous_n": F.when(is_consecutive, F.lag("n").over(station_window)).otherwise(
            0
        ),
        "previous_place": F.when(is_consecutive, F.lag("place").over(station_window)),
    }
    return (
        with_rank(weekly_counts, ["week_start"])
        .withColumns(previous_week_cols)
        .withColumn("climb", F.col("previous_place") - F.col("place"))
    )


def compute_cumulative_share(runouts: DataFrame) -> DataFrame:
    """Rank all stations, breaking ties by name, with the cumulative count and share of run-outs."""
    counts = materialize(count_by_station(runouts))
    running_totals = with_running_totals(
        counts, {"place": F.lit(1), "running_n": F.col("n")}, order=ranking_order()
    )
    return running_totals.withColumn("total", counts.agg(F.sum("n")).scalar()).select(
        "station",
        "place",
        "n",
        "running_n",
        percent("running_n", "total").alias("running_pct"),
    )


def rollup_by_district(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up valid readings and run-outs to station, district and network level.

    Each reading is attributed to its station's district as of the observation time.
    """
    is_empty = (F.col("bikes") == 0).alias("empty")
    counts = RegisterLookup(registry, "district").count(
        valid_readings(readings), is_empty
    )
    grain = (
        F.when(F.grouping("district") == 1, "network")
        .when(F.grouping("station") == 1, "district")
        .otherwise("station")
    )
    return (
        counts.select(district_or_unknown("value"), "station", "empty", "rows")
        .rollup("district", "station")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("valid"),
            F.sum(F.when(F.col("empty"), F.col("rows")).otherwise(0)).alias("n"),
        )
        .select("grain", "district", "station", "valid", "n")
        .withColumn("rate", F.col("n") / F.col("valid"))
    )


def rank_by_current_name(runouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank stations under their latest name, combining run-outs across all of their aliases."""
    alias_groups = AliasGroups(aliases)
    group_counts = (
        alias_groups.with_group(count_by_station(runouts), "station")
        .groupBy("group")
        .agg(F.count("*").alias("spellings"), F.sum("n").alias("n"))
        .join(alias_groups.current_names(), "group", "left")
        .select(F.coalesce("name", "group").alias("station"), "spellings", "n")
    )
    return with_rank(materialize(group_counts))
