"""Difference-in-differences analysis of capacity changes, with other stations as the control."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of
from dockwatch.operators.joins import join_summary
from dockwatch.operators.readings import daily_counts
from dockwatch.operators.register import capacity_changes
from dockwatch.storage.scratch import write_scratch_table


def estimate_capacity_change_effects(
    readings: DataFrame, register: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare run-out rates over the ``window_days`` days before and after each capacity change.

    ``effect`` is the change in the station's rate minus the change in the pooled rate of all other
    stations. The day of the change is excluded. A change is dropped unless its station has valid
    readings in both periods.
    """
    counts = write_scratch_table(daily_counts(readings), "days")
    network_totals = counts.groupBy("obs_date").agg(
        F.sum("valid").alias("all_valid"), F.sum("n").alias("all_n")
    )
    changes = capacity_changes(register)
    window_counts = (
        changes.withColumn(
            "step",
            F.explode(F.lit([*range(-window_days, 0), *range(1, window_days + 1)])),
        )
        .withColumn("obs_date", F.date_add(date_of("changed_at"), "step"))
        .join(counts, ["station", "obs_date"], "left")
        .fillna(0, ["valid", "n"])
    )
    return (
        join_summary(window_counts, network_totals, ["obs_date"])
        .groupBy(*changes.columns)
        .agg(
            *_before_after_rates("rate", "n", "valid"),
            *_before_after_rates("others", "all_n - n", "all_valid - valid"),
        )
        .dropna(subset=["rate_before", "rate_after"])
        .withColumn(
            "effect",
            F.expr("(rate_after - rate_before) - (others_after - others_before)"),
        )
    )


def _before_after_rates(
    prefix: str, runouts_expr: str, valid_expr: str
) -> list[Column]:
    def period_rate(in_period: Column) -> Column:
        return F.try_divide(
            *[
                F.sum(F.when(in_period, F.expr(expr)))
                for expr in (runouts_expr, valid_expr)
            ]
        )

    is_before = F.col("step") < 0
    return [
        period_rate(is_before).alias(f"{prefix}_before"),
        period_rate(~is_before).alias(f"{prefix}_after"),
    ]
