"""Aggregates computed from sketches, histograms and samples, with documented error bounds."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    HOUR,
    POLL_INTERVAL,
    date_of,
    floor_to,
    slot_index,
    slot_label,
    to_micros,
    week_start,
)
from dockwatch.operators.joins import explode_counts
from dockwatch.operators.ranking import summarize_distribution
from dockwatch.operators.readings import valid_readings

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# Number of intermediate groups for merging per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def build_daily_sketches(runouts: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the stations and station intervals with a run-out."""
    interval = floor_to(to_micros("observed_at"), POLL_INTERVAL)
    # Hash the values first, because the sketch would ignore an empty station name.
    items = {
        "stations": F.xxhash64("station"),
        "intervals": F.xxhash64("station", interval),
    }
    return runouts.groupBy(date_of("observed_at").alias("obs_date")).agg(
        *[
            F.hll_sketch_agg(item, _HLL_PRECISION).alias(name)
            for name, item in items.items()
        ]
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly distinct counts from :func:`build_daily_sketches` output alone."""
    periods = sketches.withColumns(
        {"day": F.col("obs_date"), "week": week_start("obs_date")}
    )
    sketch_cols = ["stations", "intervals"]
    return (
        periods.unpivot(sketch_cols, ["day", "week"], "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ]
        )
    )


def compute_bike_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the p10, p50 and p90 bike counts per station and hour of the day.

    A station has few distinct stock levels, so a histogram is smaller and faster to build than a
    quantile sketch, and gives exact results.
    """
    hourly = valid_readings(readings).withColumn("hour_of_day", F.hour("observed_at"))
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    return summarize_distribution(
        hourly, ["station", "hour_of_day"], "bikes", percentiles
    ).drop("mean")


def estimate_delay_quantiles(readings: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate ingestion delay quantiles per collector, in microseconds, on deduplicated readings.

    The KLL sketch stores delays as integers, so each estimate is an observed value. At the default
    size its rank error is at most about 0.04%.
    """
    delay = (to_micros("received_at") - to_micros("observed_at")).alias("delay")
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in quantiles.items()
    }
    return (
        readings.filter(F.col("observed_at").isNotNull())
        .select("reading_id", "collector_id", delay)
        .distinct()
        .groupBy("collector_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("delay") > HOUR).alias("over_hour"),
            F.kll_sketch_agg_bigint("delay", sketch_size).alias("sketch"),
        )
        .withColumns(estimates)
        .drop("sketch")
    )


def find_heavy_hitter_slots(runouts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find station slots with at least ``min_share`` of all run-outs, using single-pass sketches.

    There are no false negatives, no slot below half that share is reported, and the count error is
    under a quarter of that share. Only sketches are shuffled, regardless of key cardinality.
    """
    max_error = min_share / 4
    # The sketch guarantees an error below 3.5 / capacity of the total, in any row order.
    capacity = math.ceil(3.5 / max_error)
    item = F.concat(
        slot_index("observed_at").cast("string"), F.lit(":"), F.col("station")
    )
    partial_sketches = (
        runouts.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", item, F.lit(capacity)).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(capacity)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    max_items = math.ceil(1 / (min_share - 2 * max_error))
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items)
    )
    parts = F.split("item", ":", 2)
    return (
        merged_sketch.select(F.inline(frequent_items), "total")
        .filter(F.col("count") >= F.col("total") * (min_share - max_error))
        .select(
            parts[1].alias("station"),
            slot_label(parts[0].cast("int")).alias("slot"),
            F.col("count").alias("n_estimate"),
            "total",
        )
    )


def estimate_rates_from_sample(
    readings: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the run-out rate per slot by sampling, with a margin of at least five standard errors.

    Each valid row is sampled independently by hashing the seed, its ``reading_id`` and its index
    among that reading's duplicates, so the sample does not depend on partitioning or row order.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    is_empty = (F.col("bikes") == 0).cast("int").alias("empty")
    slot = slot_index("observed_at").alias("slot")
    reading_counts = (
        valid_readings(readings).groupBy("reading_id", slot, is_empty).count()
    )
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "reading_id", "copy"), F.lit(2**32))
    return (
        explode_counts(reading_counts)
        .filter(sample_hash < fraction * 2**32)
        .groupBy("slot")
        .agg(F.count("*").alias("sampled"), F.avg("empty").alias("rate"))
        .withColumns({"slot": slot_label("slot"), "margin": 2.5 / F.sqrt("sampled")})
    )
