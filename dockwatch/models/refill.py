"""Recommend the morning bike inventory for each station.

The objective is to minimize the riders turned away at empty and full stations. On a given day, the
marginal gain of one more bike in the morning is +1 rider if the station would run empty before it
fills up, -1 if it would fill up first, and 0 otherwise. This gain is non-increasing in the number
of bikes (Raviv and Kolka, "Optimal inventory management of a bike-sharing station", 2013), so
greedily allocating bikes to the docks with the highest mean gain is optimal for the observed days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import (
    DAY,
    HOUR,
    date_of,
    from_micros,
    to_micros,
    weekday_name,
)
from dockwatch.models.demand import compute_hourly_usage, compute_slot_rates
from dockwatch.operators.joins import join_summary
from dockwatch.operators.ranking import with_running_totals
from dockwatch.operators.readings import valid_readings
from dockwatch.operators.register import get_latest_non_null
from dockwatch.storage.scratch import materialize, write_scratch_table

# Weights of an observed day: same weekday, same day type (workday or weekend), and any other day.
_SAME_WEEKDAY, _SAME_KIND, _OTHER_DAY = 20, 8, 1


def recommend_target_levels(
    readings: DataFrame,
    register: DataFrame,
    fleet_size: int | None = None,
    morning_hour: int = 6,
    inactive_days: int = 3,
) -> DataFrame:
    """Recommend a morning inventory per weekday for every station with a valid reading.

    Returns the :func:`allocate_fleet` columns plus ``status``. The fleet is allocated across the
    ``planned`` stations. A ``retired`` station has no valid readings in the last ``inactive_days``
    of the history and gets no bikes. An ``unmeasured`` station has no usable demand data and keeps
    its mean inventory.
    """
    stations = write_scratch_table(
        _station_capacities(readings, register, inactive_days), "stations"
    )
    usage = materialize(compute_hourly_usage(readings))
    daily_balances = _daily_balances(
        usage, compute_slot_rates(usage, register), morning_hour
    )
    active_stations = stations.filter("NOT retired").select("station", "capacity")
    planned = write_scratch_table(
        allocate_fleet(daily_balances.join(active_stations, "station"), fleet_size),
        "targets",
    )
    default_bikes = F.expr("if(retired, 0, least(mean_bikes, capacity))")
    unplanned = stations.join(planned, "station", "anti").select(
        "station",
        F.explode(F.array(*[weekday_name(F.lit(day)) for day in range(7)])).alias(
            "weekday"
        ),
        "capacity",
        default_bikes.alias("usual_bikes"),
        default_bikes.alias("target_bikes"),
        F.lit(0.0).alias("riders_saved"),
        F.expr("if(retired, 'retired', 'unmeasured') AS status"),
    )
    return planned.withColumn("status", F.lit("planned")).unionByName(unplanned)


def _station_capacities(
    readings: DataFrame, register: DataFrame, inactive_days: int
) -> DataFrame:
    """Return each station's latest registered ``capacity``, or else the mode of bikes + docks."""
    observed_capacity = F.col("bikes").cast("bigint") + F.greatest("docks", F.lit(0))
    # Cap the event time at the receipt time to guard against clock skew.
    event_time_us = to_micros(F.least("observed_at", "received_at"))
    capacity_counts = (
        valid_readings(readings)
        .groupBy("station", observed_capacity.alias("size"))
        .agg(
            F.count("*").alias("n"),
            F.sum("bikes").alias("bikes"),
            F.max(event_time_us).alias("at_us"),
        )
    )
    capacity_counts = write_scratch_table(capacity_counts, "sizes")
    inactive_us = capacity_counts.agg(F.max("at_us")).scalar() - F.col("last_us")
    registered_capacity = F.when(F.col("capacity") > 0, F.col("capacity"))
    return (
        capacity_counts.groupBy("station")
        .agg(
            F.expr("max(struct(n, size)).size AS size"),
            F.expr("bigint(rint(sum(bikes) / sum(n))) AS mean_bikes"),
            F.max("at_us").alias("last_us"),
        )
        .join(
            get_latest_non_null(register, registered_capacity, "capacity"),
            "station",
            "left",
        )
        .select(
            *("station", "mean_bikes"),
            F.coalesce("capacity", F.greatest("size", F.lit(1))).alias("capacity"),
            (inactive_us > inactive_days * DAY).alias("retired"),
        )
    )


def _daily_balances(usage: DataFrame, rates: DataFrame, morning_hour: int) -> DataFrame:
    """Compute the hourly running total of returns minus rentals, including censored demand.

    Each day starts at ``morning_hour``.
    """
    returns = F.col("returns") + F.col("return_rate") * F.col("full_hours")
    rentals = F.col("rentals") + F.col("rental_rate") * F.col("empty_hours")
    day_window = Window.partitionBy("station", "day").orderBy("hour_start")
    hourly_balances = F.sort_array(F.collect_list(F.struct("hour_start", "balance")))[
        "balance"
    ]
    return (
        usage.filter(F.col("opening_bikes").isNotNull())
        .join(
            rates.select("station", "slot", "rental_rate", "return_rate"),
            ["station", "slot"],
        )
        .withColumn(
            "day", date_of(from_micros(to_micros("hour_start") - morning_hour * HOUR))
        )
        .withColumn(
            "balance", F.rint(F.sum(returns - rentals).over(day_window)).cast("bigint")
        )
        .groupBy("station", "day")
        .agg(
            hourly_balances.alias("balances"),
            F.min_by("opening_bikes", "hour_start").alias("bikes"),
        )
    )


def allocate_fleet(
    daily_balances: DataFrame, fleet_size: int | None = None
) -> DataFrame:
    """Allocate the fleet across stations, separately for each weekday.

    ``daily_balances`` has, per ``station`` and ``day``, the ``capacity``, the morning's ``bikes``
    and the running ``balances`` of returns minus rentals. ``fleet_size`` defaults to the sum of the
    stations' mean morning inventories, ``usual_bikes``. ``riders_saved`` is the expected daily gain
    from starting with ``target_bikes`` instead; it is negative where a station loses bikes to
    stations with a higher marginal gain.
    """
    mean_bikes = F.avg(F.least("bikes", "capacity")).over(Window.partitionBy("station"))
    daily_balances = write_scratch_table(
        daily_balances.withColumn("usual_bikes", F.rint(mean_bikes).cast("bigint")),
        "days",
    )
    default_fleet_size = (
        daily_balances.select("station", "usual_bikes")
        .distinct()
        .agg(F.sum("usual_bikes"))
    )
    priority = [F.desc("gain"), F.col("station"), F.col("bike")]
    ranked_ranges = with_running_totals(
        _marginal_gain_ranges(daily_balances),
        {"turn": F.col("docks")},
        priority,
        ["weekday"],
    )
    ranked_ranges = write_scratch_table(ranked_ranges, "docks")
    ties = ranked_ranges.groupBy("weekday", "gain").agg(
        F.expr("min(turn - docks) AS ahead"), F.sum("docks").alias("tied")
    )
    # If the fleet runs out among docks of equal gain, prorate the remainder across their ranges.
    remaining_bikes = (
        default_fleet_size.scalar() if fleet_size is None else F.lit(fleet_size)
    ) - F.col("ahead")
    allocated_bikes = F.expr(
        "spare * (turn - ahead) DIV tied - spare * (turn - ahead - docks) DIV tied"
    )
    baseline_bikes = F.expr("least(greatest(usual_bikes - (bike - docks), 0), docks)")
    return (
        join_summary(ranked_ranges, ties, ["weekday", "gain"])
        .withColumn(
            "spare",
            F.least(F.greatest(remaining_bikes, F.lit(0)), "tied").cast("decimal(18)"),
        )
        .groupBy(
            "station",
            weekday_name("weekday").alias("weekday"),
            "capacity",
            "usual_bikes",
        )
        .agg(
            F.sum(allocated_bikes).alias("target_bikes"),
            F.sum((allocated_bikes - baseline_bikes) * F.col("gain")).alias(
                "riders_saved"
            ),
        )
    )


def _marginal_gain_ranges(daily_balances: DataFrame) -> DataFrame:
    """Compute the per-dock ``gain`` by weekday for each range of ``docks`` ending at ``bike``.

    The gain changes only at inventory levels where some balance exactly empties or fills the
    station, so the number of ranges scales with the balances rather than the capacity.
    """
    breakpoints = (
        "transform(balances, balance -> if(balance < 0, -balance, capacity - balance))"
    )
    previous_end = F.lag("bike", default=0).over(
        Window.partitionBy("station").orderBy("bike")
    )
    ranges = (
        daily_balances.selectExpr(
            "*", f"explode(array_append({breakpoints}, bigint(capacity))) AS bike"
        )
        .filter("bike BETWEEN 1 AND capacity")
        .select("station", "bike")
        .distinct()
        .withColumn("docks", F.col("bike") - previous_end)
    )
    keys = ["station", "capacity", "usual_bikes", "bike", "docks"]
    return (
        daily_balances.join(ranges, "station")
        .withColumn("gain", _marginal_gain())
        .groupBy(*keys)
        .agg(F.array(*map(_mean_gain, range(7))).alias("gains"))
        .select(*keys, F.posexplode("gains").alias("weekday", "gain"))
    )


def _marginal_gain() -> Column:
    """Return 1 if this bike is needed first that day, -1 if its dock is needed first, else 0."""
    bike = F.col("bike")
    free_docks = F.col("capacity") - F.col("bike")
    first_crossing = F.get(
        F.filter(
            "balances", lambda balance: (balance <= -bike) | (balance > free_docks)
        ),
        0,
    )
    return F.coalesce(-F.signum(first_crossing).cast("int"), F.lit(0))


def _mean_gain(weekday: int) -> Column:
    observed_weekday = F.weekday("day")
    weight = (
        F.when(observed_weekday == weekday, _SAME_WEEKDAY)
        .when((observed_weekday >= 5) == (weekday >= 5), _SAME_KIND)
        .otherwise(_OTHER_DAY)
    )
    return F.sum(weight * F.col("gain")) / F.sum(weight)
