"""Spatial analysis of empty stations and their neighbours within walking distance.

Each station's five-minute intervals are packed into 64-bit bitmap *words*, one bit per interval,
so that a single bitwise operation compares 64 intervals between neighbours.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from dockwatch.functions.clock import (
    POLL_INTERVAL,
    floor_to,
    from_micros,
    to_micros,
    floor_div,
)
from dockwatch.operators.joins import join_summary
from dockwatch.operators.proximity import (
    join_within_distance,
    search_radii,
    with_first_radius,
    with_zone,
)
from dockwatch.operators.readings import count_readings, interval_levels
from dockwatch.operators.register import get_latest_positions
from dockwatch.storage.scratch import materialize, write_scratch_table

WALKING_DISTANCE_METRES = 500

_NUM_SALTS = 16
_WORD_BITS = 64
_WORD_US = _WORD_BITS * POLL_INTERVAL


def _bitmap_word_start(at_us: Column) -> Column:
    return floor_to(at_us, _WORD_US).alias("word")


def _bit_index(at_us: Column) -> Column:
    return floor_div(F.pmod(at_us, F.lit(_WORD_US)), POLL_INTERVAL).cast("int")


def _bitmask_where(bit_index: Column, condition: Column) -> Column:
    """Aggregate rows into a bitmask, setting ``bit_index`` for each row that meets ``condition``."""
    return F.bit_or(F.call_function("shiftleft", condition.cast("bigint"), bit_index))


def _first_seen_bits(bitmask: Column, window: WindowSpec) -> Column:
    """Return the bits of ``bitmask`` that are not set in any preceding row of ``window``."""
    seen_bits = F.bit_or(bitmask).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bitmask.bitwiseAND(F.bitwise_not(F.zeroifnull(seen_bits)))


def find_concurrently_empty_pairs(
    runouts: DataFrame, registry: DataFrame, metres: float = WALKING_DISTANCE_METRES
) -> DataFrame:
    """Find pairs of nearby stations that were empty in the same five-minute intervals.

    ``together`` counts those intervals, and ``overlap`` is their share of the intervals in which
    either station was empty (Jaccard similarity).
    """
    at_us = to_micros("observed_at")
    bitmaps = runouts.groupBy("station", _bitmap_word_start(at_us))
    bitmaps = write_scratch_table(
        bitmaps.agg(_bitmask_where(_bit_index(at_us), F.lit(True)).alias("flags")),
        "words",
    )
    interval_counts = bitmaps.groupBy("station").agg(
        F.sum(F.bit_count("flags")).alias("size")
    )
    stations = interval_counts.join(get_latest_positions(registry), "station")
    pairs = join_within_distance(
        stations.withColumn("salt", F.pmod(F.hash("station"), F.lit(_NUM_SALTS))),
        stations.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS))))),
        metres,
        on=["salt"],
    )
    return (
        pairs.filter("a.station < b.station")
        .withColumn("n", F.col("a.size") + F.col("b.size"))
        .selectExpr("a.station AS station_a", "b.station AS station_b", "metres", "n")
        .join(bitmaps.toDF("station_a", "word", "flags_a"), "station_a")
        .join(bitmaps.toDF("station_b", "word", "flags_b"), ["station_b", "word"])
        .groupBy("station_a", "station_b", "metres", "n")
        .agg(F.expr("sum(bit_count(flags_a & flags_b)) AS together"))
        .filter("together > 0")
        .withColumn("overlap", F.expr("together / (n - together)"))
        .drop("n")
    )


def find_nearest_stocked(
    readings: DataFrame,
    registry: DataFrame,
    metres: float = WALKING_DISTANCE_METRES,
    crowd: int = 100,
) -> DataFrame:
    """Find the nearest station with bikes for each five-minute interval that a station ended empty.

    ``nearest``, ``metres`` and ``bikes`` are null if there is none in range. Each search starts
    with a radius covering at most about ``crowd`` positions and expands until it finds a match.
    """
    interval = F.col("interval_us")
    bikes = F.col("bikes")
    positions = write_scratch_table(
        with_first_radius(get_latest_positions(registry), metres, crowd), "places"
    )
    min_radius = positions.agg(F.min("first_radius")).first()[0] or metres
    radii = [radius for radius in search_radii(metres) if radius >= min_radius]
    bitmaps = materialize(
        interval_levels(readings)
        .groupBy(_bitmap_word_start(interval), "station")
        .agg(
            _bitmask_where(_bit_index(interval), bikes == 0).alias("empty"),
            _bitmask_where(_bit_index(interval), bikes > 0).alias("stocked"),
            F.map_from_entries(
                F.collect_list(F.struct(_bit_index(interval), bikes))
            ).alias("levels"),
        )
        .join(positions, "station", "left")
        .fillna({"first_radius": radii[-1]})
    )
    levels = bitmaps.select("word", F.col("station").alias("supplier"), "levels")
    return (
        _find_nearest_by_bitmap_word(bitmaps.drop("levels"), radii)
        # Unmatched rows fall back to their own station to avoid null join keys.
        .withColumn("supplier", F.coalesce("nearest", "station"))
        .join(levels, ["word", "supplier"])
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.bit_get("flags", "bit") == 1)
        .select(
            "station",
            from_micros(F.col("word") + F.col("bit").cast("bigint") * POLL_INTERVAL),
            "nearest",
            "metres",
            F.when(F.col("nearest").isNotNull(), F.try_element_at("levels", "bit")),
        )
        .toDF("station", "interval_start", "nearest", "metres", "bikes")
    )


def _find_nearest_by_bitmap_word(bitmaps: DataFrame, radii: list[float]) -> DataFrame:
    """Return a ``flags`` bitmask of empty intervals per station, word and ``nearest`` neighbour."""
    located = bitmaps.filter(F.col("position").isNotNull())
    # Among co-located stations, only the first by name with bikes can match an interval, so at
    # most 64 candidates remain per word and position.
    position_window = Window.partitionBy("word", "position").orderBy("station")
    key_cols = ["word", "station", "position"]
    candidates = located.select(
        *key_cols, _first_seen_bits(F.col("stocked"), position_window).alias("flags")
    )
    first_batch, *later_batches = (
        bitmaps.filter(F.col("first_radius") == radius).select(
            *key_cols, F.col("empty").alias("flags")
        )
        for radius in radii
    )
    matched_batches = []
    assignments = _assign_intervals_to_nearest(first_batch, candidates, radii[0])
    for batch, radius in zip(later_batches, radii[1:]):
        assignments = write_scratch_table(assignments, "dealt")
        matched_batches.append(assignments.filter(F.col("nearest").isNotNull()))
        unmatched = assignments.filter(F.col("nearest").isNull()).select(*batch.columns)
        assignments = _assign_intervals_to_nearest(
            batch.union(unmatched), candidates, radius
        )
    return reduce(DataFrame.unionByName, matched_batches, assignments)


def _assign_intervals_to_nearest(
    empty_stations: DataFrame, candidates: DataFrame, metres: float
) -> DataFrame:
    """Assign each empty interval to the nearest stocked candidate, or null if none is in range."""
    has_intervals = F.col("flags") != 0
    empty_stations = empty_stations.filter(has_intervals)
    candidate_pairs = join_within_distance(
        empty_stations, candidates.filter(has_intervals), metres, on=["word"]
    ).select(
        "a.word",
        "a.station",
        "a.position",
        F.col("a.flags").bitwiseAND(F.col("b.flags")).alias("flags"),
        F.col("b.station").alias("nearest"),
        "metres",
    )
    # Round distances to the micrometre so that floating-point error does not break ties.
    distance_window = Window.partitionBy("word", "station").orderBy(
        F.rint(F.col("metres") * 1e6).asc_nulls_last(), "nearest"
    )
    return (
        candidate_pairs.filter(has_intervals)
        .unionByName(empty_stations, allowMissingColumns=True)
        .withColumn("flags", _first_seen_bits(F.col("flags"), distance_window))
        .filter(has_intervals)
    )


def find_shortage_zones(
    readings: DataFrame,
    registry: DataFrame,
    metres: float = WALKING_DISTANCE_METRES,
    min_runouts: int = 10,
    min_percent: int = 10,
) -> DataFrame:
    """Cluster frequently empty stations into zones (connected components by walking distance)."""
    is_often_empty = (F.col("n") >= min_runouts) & (
        F.col("n") * 100 >= F.col("valid") * min_percent
    )
    shortage_stations = (
        count_readings(readings, "station")
        .filter(is_often_empty)
        .join(get_latest_positions(registry), "station")
    )
    station_zones = with_zone(materialize(shortage_stations), metres)
    zone_stats = station_zones.groupBy("zone").agg(
        F.min("station").alias("zone_name"),
        F.count("*").alias("zone_stations"),
        F.sum("n").alias("zone_n"),
    )
    return join_summary(
        station_zones.select("zone", "station"), zone_stats, ["zone"]
    ).drop("zone")
