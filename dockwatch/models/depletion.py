"""Estimate station depletion probabilities and outage durations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.stock import find_outages
from dockwatch.functions.clock import MINUTE, POLL_INTERVAL, floor_div
from dockwatch.operators.readings import MAX_STEP, interval_levels


def estimate_depletion_probability(
    readings: DataFrame, num_steps: int = 12, max_level: int = 10
) -> DataFrame:
    """Estimate the probability (``chance``) of running empty, per station and starting ``stock``.

    The horizon is ``num_steps`` polling intervals. Each station has its own Markov chain, fitted to
    its transitions (``moves``) between consecutive intervals. Stock is capped at ``max_level`` to
    bound the state space.
    """
    station_window = Window.partitionBy("station").orderBy("interval_us")
    is_consecutive = (
        F.lead("interval_us").over(station_window)
        == F.col("interval_us") + POLL_INTERVAL
    )
    transition_counts = [
        F.count_if(F.col("target") == level) for level in range(max_level + 1)
    ]
    matrix_rows = (
        interval_levels(readings)
        .withColumn("stock", F.least("bikes", F.lit(max_level)))
        .withColumn(
            "target", F.when(is_consecutive, F.lead("stock").over(station_window))
        )
        .filter((F.col("stock") > 0) & F.col("target").isNotNull())
        .groupBy("station", "stock")
        .agg(F.count("*").alias("moves"), F.array(*transition_counts).alias("targets"))
    )
    entry = F.struct("stock", F.struct("moves", "targets"))
    chains = matrix_rows.groupBy("station").agg(
        F.map_from_entries(F.collect_list(entry)).alias("chain")
    )
    probabilities = F.aggregate(
        F.array_repeat(F.lit(0), num_steps),
        F.lit([1.0] + [0.0] * max_level),
        lambda acc, _: _apply_transition(F.col("chain"), acc),
    )
    return (
        chains.withColumn("chances", probabilities)
        .select("station", "chances", F.explode("chain").alias("stock", "row"))
        .select(
            "station",
            "stock",
            "row.moves",
            F.get("chances", F.col("stock")).alias("chance"),
        )
    )


def _apply_transition(chain: Column, probabilities: Column) -> Column:
    """Multiply the transition matrix by ``probabilities``. States with no data are absorbing."""

    def update_probability(current: Column, level: Column) -> Column:
        row = F.try_element_at(chain, level)
        weighted = F.zip_with(
            row["targets"], probabilities, lambda count, prob: count * prob
        )
        updated = (
            F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x) / row["moves"]
        )
        return F.coalesce(updated, current)

    return F.transform(probabilities, update_probability)


def estimate_survival_curve(readings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of outage durations, in whole minutes.

    An outage followed by a gap in the readings is right-censored: it counts as at risk up to its
    last reading, but not as refilled. The unpartitioned windows process only one row per duration.
    """
    is_refilled = F.coalesce(
        F.col("next_us") - F.col("end_us") <= MAX_STEP, F.lit(False)
    )
    end_us = F.when(is_refilled, F.col("next_us")).otherwise(F.col("end_us"))
    duration_counts = (
        find_outages(readings, MAX_STEP)
        .groupBy(floor_div(end_us - F.col("start_us"), MINUTE).alias("length_minutes"))
        .agg(F.count("*").alias("ended"), F.count_if(is_refilled).alias("refilled"))
    )
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("length_minutes")))
    survival = F.product(1 - F.col("refilled") / F.col("at_risk"))
    return (
        duration_counts.select("length_minutes", at_risk.alias("at_risk"), "refilled")
        .filter(F.col("refilled") > 0)
        .withColumn("still_empty", survival.over(Window.orderBy("length_minutes")))
    )
