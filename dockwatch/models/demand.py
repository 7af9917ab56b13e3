"""Estimate censored demand at empty and full stations.

Rentals are only observable while a station has bikes, and returns while it has free docks. The
observed rates are assumed to hold for the rest of the same slot. A station that is nearly always
empty in a slot has little data there, so its rate is shrunk towards its own rate for that hour and
day type (weekday or weekend), which is in turn shrunk towards the district rate.

Periods with a frozen counter are uninformative and count as neither stocked nor empty.

A rental and a return between the same two readings cancel out, so all estimates are lower bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.analytics.audits import filter_stuck_runs
from dockwatch.analytics.stock import sum_rider_moves
from dockwatch.functions.clock import (
    DAY,
    HOUR,
    floor_to,
    from_micros,
    slot_index,
    weekday_name,
    floor_div,
)
from dockwatch.operators.joins import join_summary
from dockwatch.operators.readings import MAX_STEP, stock_levels
from dockwatch.operators.register import district_or_unknown, get_latest_non_null
from dockwatch.operators.timeline import split_at_midnight, with_next_level
from dockwatch.storage.scratch import materialize

# Prior weight, in observed hours, used to shrink a rate towards the next coarser level.
_PRIOR_HOURS = 1.0
# Maps each rate to its event count and exposure time columns.
_RATES = {
    "rental_rate": ("rentals", "stocked_hours"),
    "return_rate": ("returns", "open_hours"),
}


def compute_hourly_usage(readings: DataFrame) -> DataFrame:
    """Compute rentals, returns, opening stock and time per state by station and ``hour_start``."""
    levels = stock_levels(readings, "docks")
    intervals = with_next_level(levels, MAX_STEP).filter(F.col("next_us").isNotNull())
    intervals = _flag_frozen_counts(intervals, levels)
    not_frozen = ~F.col("frozen")
    delta = F.when(not_frozen, F.col("next_bikes") - F.col("bikes")).otherwise(0)
    is_empty = F.col("bikes") == 0
    is_full = F.col("docks").eqNullSafe(0)
    reported_states = {
        "empty": is_empty,
        "stocked": ~is_empty,
        "full": is_full,
        "open": ~is_full,
    }
    states = {
        state: condition & not_frozen for state, condition in reported_states.items()
    } | {"frozen": ~not_frozen}
    duration_us = F.col("next_us") - F.col("at_us")
    return (
        intervals.groupBy("station", floor_to("at_us", HOUR).alias("hour_start"))
        .agg(
            sum_rider_moves(-delta).alias("rentals"),
            sum_rider_moves(delta).alias("returns"),
            F.min_by("bikes", F.when(not_frozen, F.col("at_us"))).alias(
                "opening_bikes"
            ),
            *[
                (F.sum(duration_us * condition.cast("int")) / HOUR).alias(
                    f"{state}_hours"
                )
                for state, condition in states.items()
            ],
        )
        .withColumn("hour_start", from_micros("hour_start"))
        .withColumn("slot", slot_index("hour_start"))
    )


def _flag_frozen_counts(intervals: DataFrame, levels: DataFrame) -> DataFrame:
    """Flag intervals that start on a ``frozen`` count. At most two frozen runs overlap a day."""
    stuck_runs = filter_stuck_runs(levels).withColumn("end_us", F.col("end_us") + 1)
    daily_runs = split_at_midnight(stuck_runs).selectExpr(
        "station AS stuck", "day_us", "start_us", "end_us"
    )
    same_station_day = (F.col("station") == F.col("stuck")) & (
        floor_to("at_us", DAY) == F.col("day_us")
    )
    joined = intervals.join(
        daily_runs,
        same_station_day & F.expr("start_us <= at_us AND at_us < end_us"),
        "left",
    )
    return joined.select(*intervals.columns, F.col("stuck").isNotNull().alias("frozen"))


def compute_slot_rates(usage: DataFrame, register: DataFrame) -> DataFrame:
    """Sum :func:`compute_hourly_usage` by station and slot, with hourly rental and return rates."""
    rate_input_cols = [name for pair in _RATES.values() for name in pair]
    slots = materialize(
        usage.groupBy("station", "slot")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*rate_input_cols, "empty_hours", "frozen_hours")
            ]
        )
        .join(
            get_latest_non_null(register, F.col("district"), "district"),
            "station",
            "left",
        )
        .withColumns(
            {
                "district": district_or_unknown("district"),
                "hour_of_day": F.col("slot") % 24,
                "weekend": F.col("slot") >= 5 * 24,
            }
        )
    )
    group_keys = ["district", "hour_of_day", "weekend"]
    district_rates = slots.groupBy(*group_keys).agg(
        *[
            F.zeroifnull(F.try_divide(F.sum(events), F.sum(hours))).alias(rate_col)
            for rate_col, (events, hours) in _RATES.items()
        ]
    )
    with_priors = join_summary(slots, district_rates, group_keys)
    return with_priors.withColumns(
        {rate_col: _hierarchical_rate(rate_col) for rate_col in _RATES}
    )


def _hierarchical_rate(rate_col: str) -> Column:
    """Shrink the slot rate towards the station rate, itself shrunk towards the district rate."""
    events, hours = _RATES[rate_col]
    window = Window.partitionBy("station", "hour_of_day", "weekend")
    station_rate = _smoothed_rate(
        F.col(rate_col), F.sum(events).over(window), F.sum(hours).over(window)
    )
    return _smoothed_rate(station_rate, F.col(events), F.col(hours))


def _smoothed_rate(prior: Column, events: Column, hours: Column) -> Column:
    return (events + prior * _PRIOR_HOURS) / (hours + _PRIOR_HOURS)


def lost_rentals(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Estimate lost rentals per station, weekday and hour as empty hours times the rental rate."""
    return compute_slot_rates(compute_hourly_usage(readings), register).select(
        "station",
        weekday_name(floor_div("slot", 24)).alias("weekday"),
        "hour_of_day",
        "district",
        "stocked_hours",
        "empty_hours",
        "frozen_hours",
        "rentals",
        "rental_rate",
        (F.col("rental_rate") * F.col("empty_hours")).alias("lost_rentals"),
    )
