"""Lookups on the station register, which holds the full history of entries for each station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import DAY, date_of, floor_to, from_micros, to_micros
from dockwatch.operators.ranking import with_running_totals
from dockwatch.operators.timeline import runs
from dockwatch.storage.scratch import materialize, write_scratch_table

UNKNOWN_DISTRICT = "unknown"


def district_or_unknown(district_col: str) -> Column:
    """Return a ``district`` column with nulls replaced by ``UNKNOWN_DISTRICT``."""
    return F.coalesce(district_col, F.lit(UNKNOWN_DISTRICT)).alias("district")


def get_latest_non_null(
    register: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return the latest non-null value of an expression for each station."""
    return (
        register.withColumn(output_col, value)
        .filter(F.col(output_col).isNotNull())
        .groupBy("station")
        .agg(F.max_by(output_col, F.struct("valid_from", "entry_id")).alias(output_col))
    )


def entry_position() -> Column:
    """Return an entry's coordinates as a struct, or null if they are missing or out of range."""
    is_valid = F.col("longitude").between(-180, 180) & F.col("latitude").between(
        -90, 90
    )
    return F.when(is_valid, F.struct("longitude", "latitude"))


def get_latest_positions(register: DataFrame) -> DataFrame:
    """Return the latest valid ``position`` for each station."""
    return get_latest_non_null(register, entry_position(), "position")


def _deduplicate_entries(register: DataFrame, value: Column | str) -> DataFrame:
    """Return the ``value`` with the highest ``entry_id`` per ``station`` and ``at_us``."""
    return register.groupBy(to_micros("valid_from").alias("at_us"), "station").agg(
        F.max_by(value, "entry_id").alias("value")
    )


class RegisterLookup:
    """Point-in-time lookup of one register attribute as of each reading's timestamp.

    The register is reduced to actual value changes and written to a scratch table so the planner
    has size statistics. Readings are joined to changes on station and date, so most have no match.
    Unmatched readings are aggregated per day, then forward-filled with the start-of-day value.
    """

    def __init__(self, register: DataFrame, attribute: str):
        changes = runs(_deduplicate_entries(register, attribute), F.col("value"))
        changes = changes.selectExpr(
            "station AS changed", "start_us", "next_us", "value"
        )
        self._changes = write_scratch_table(changes, "changes")

    def count(self, readings: DataFrame, *group_cols: Column) -> DataFrame:
        """Return partial counts (``rows``) by station, date, ``value`` and ``group_cols``."""
        at_us = to_micros("observed_at")
        change_date = date_of(from_micros("start_us"))
        join_conditions = [
            F.col("station") == F.col("changed"),
            date_of("observed_at") == change_date,
            at_us >= F.col("start_us"),
            F.col("next_us").isNull() | (at_us < F.col("next_us")),
        ]
        matched_value = F.when(F.col("changed").isNotNull(), F.struct("value")).alias(
            "entered"
        )
        counts = (
            readings.join(self._changes, join_conditions, "left")
            .groupBy(
                "station",
                date_of("observed_at").alias("obs_date"),
                matched_value,
                *group_cols
            )
            .agg(F.count("*").alias("rows"))
        )
        end_of_day_values = self._changes.groupBy(
            F.col("changed").alias("station"), change_date.alias("obs_date")
        ).agg(F.max_by(F.struct("value"), "start_us").alias("evening"))
        window = Window.partitionBy("station").orderBy(
            "obs_date", F.isnotnull("evening")
        )
        start_of_day_value = F.last("evening", ignorenulls=True).over(window)
        return (
            counts.unionByName(end_of_day_values, allowMissingColumns=True)
            .withColumn("value", F.coalesce("entered", start_of_day_value)["value"])
            .filter(F.col("rows").isNotNull())
            .drop("entered", "evening")
        )


def capacity_changes(register: DataFrame) -> DataFrame:
    """Return the time, old value and new value of each capacity change, ignoring nulls."""
    capacities = _deduplicate_entries(
        register.filter(F.col("capacity").isNotNull()), "capacity"
    )
    return (
        runs(capacities, F.col("value"), opening=F.col("value"))
        .filter(F.col("next_us").isNotNull())
        .select("station", from_micros("next_us"), "value", "next_opening")
        .toDF("station", "changed_at", "old_capacity", "new_capacity")
    )


def periods(register: DataFrame) -> DataFrame:
    """Return versioned validity periods (SCD Type 2) of each station's district and capacity."""
    attribute_runs = runs(
        _deduplicate_entries(register, F.struct("district", "capacity")), F.col("value")
    )
    versions = with_running_totals(
        materialize(attribute_runs),
        {"version_no": F.lit(1)},
        order=[F.col("start_us")],
        within=["station"],
        section=floor_to("start_us", DAY),
    )
    return versions.select(
        "station",
        from_micros("start_us").alias("valid_from"),
        from_micros("next_us").alias("valid_to"),
        F.col("version_no").cast("int"),
        "value.district",
        "value.capacity",
    )
