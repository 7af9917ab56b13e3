"""Plan van moves within each district, from stations above their morning target to those below it.

A plan is a set of *legs*: bike counts with a source (``giver``), a destination (``taker``), or
both. Each task re-solves a bounded number of a district's legs exactly as a min-cost flow problem.
Larger districts are partitioned into spatial strips, at a new angle on each iteration, until the
cost converges.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.clock import date_of
from dockwatch.functions.geo import great_circle_metres
from dockwatch.operators.joins import join_summary
from dockwatch.operators.ranking import with_running_totals
from dockwatch.operators.readings import valid_readings
from dockwatch.operators.register import entry_position
from dockwatch.storage.scratch import write_scratch_table

_PLAN_KEY = ["plan_date", "district"]
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))


def compute_imbalances(
    readings: DataFrame, register: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return ``district``, ``position`` and bike ``surplus`` per ``plan_date`` and ``station``.

    A station is excluded unless it has a target, a valid reading on the previous day, and a
    register entry with a district and position from before the plan date.
    """
    join_keys = ["station", "plan_date"]
    target = F.max_by("bikes", "target_id").alias("target")
    latest_targets = targets.filter("bikes >= 0").groupBy(*join_keys).agg(target)
    closing_stock = (
        valid_readings(readings)
        .groupBy("station", F.date_add(date_of("observed_at"), 1).alias("plan_date"))
        .agg(F.expr("max(struct(observed_at, reading_id, bikes)).bikes AS stock"))
    )
    entries = (
        register.withColumn("position", entry_position())
        .dropna(subset=["district", "position"])
        .groupBy("station", F.date_add(date_of("valid_from"), 1).alias("plan_date"))
        .agg(F.expr("max(struct(valid_from, entry_id, district, position)) AS entry"))
    )
    as_of_window = Window.partitionBy("station").orderBy("plan_date")
    return (
        closing_stock.join(latest_targets, join_keys)
        .selectExpr(*join_keys, "bigint(stock) - target AS surplus")
        .unionByName(entries, allowMissingColumns=True)
        .withColumn("entry", F.max("entry").over(as_of_window))
        .filter("surplus != 0 AND entry IS NOT NULL")
        .select(*join_keys, "entry.district", "entry.position", "surplus")
    )


def plan_moves(
    imbalances: DataFrame, legs_per_task: int = 600, tolerance: float = 0.002
) -> DataFrame:
    """Plan moves that rebalance each district as far as possible, given :func:`compute_imbalances`.

    Total cost (``bikes`` times ``metres``) is optimal for districts with up to ``legs_per_task``
    stations. Larger districts iterate until the relative improvement falls below ``tolerance``.
    """
    legs = imbalances.selectExpr(
        *_PLAN_KEY,
        "if(surplus > 0, struct(station, position), null) AS giver",
        "if(surplus < 0, struct(station, position), null) AS taker",
        "abs(surplus) AS bikes",
    )
    metres = great_circle_metres(F.col("giver.position"), F.col("taker.position"))
    legs = write_scratch_table(legs, "legs")
    optimal_legs = []
    cost = math.inf
    for iteration in count():
        strips = _partition_into_strips(legs, iteration * _GOLDEN_ANGLE, legs_per_task)
        solved = strips.groupBy(*_PLAN_KEY, "strip").applyInArrow(
            _optimize_legs, strips.schema
        )
        solved = write_scratch_table(solved, "legs")
        optimal_legs.append(solved.filter("strips = 1"))
        legs = solved.filter("strips > 1")
        move_cost = F.when(
            F.isnotnull("giver") & F.isnotnull("taker"), metres * F.col("bikes")
        )
        district_stats = legs.groupBy(*_PLAN_KEY).agg(
            F.sum(move_cost).alias("cost"),
            F.expr("any(giver IS NULL) AND any(taker IS NULL) AS open"),
        )
        prev_cost, (cost, has_matchable_legs) = (
            cost,
            district_stats.selectExpr("sum(cost)", "any(open)").first(),
        )
        if has_matchable_legs:
            cost = math.inf
        elif not cost or cost > (1 - tolerance) * prev_cost:
            break
    moves = reduce(DataFrame.union, optimal_legs, legs).dropna(
        subset=["giver", "taker"]
    )
    moves = moves.groupBy(*_PLAN_KEY, "giver", "taker").agg(
        F.sum("bikes").alias("bikes")
    )
    return moves.select(
        *_PLAN_KEY,
        F.col("giver.station").alias("from_station"),
        F.col("taker.station").alias("to_station"),
        F.col("bikes").cast("int"),
        metres.alias("metres"),
    )


def _partition_into_strips(
    legs: DataFrame, angle: float, legs_per_task: int
) -> DataFrame:
    """Assign each leg a ``strip``, evenly splitting a district's moves, surpluses and deficits."""
    endpoints = (
        F.coalesce("giver", "taker")["position"],
        F.coalesce("taker", "giver")["position"],
    )
    cos_angle = math.cos(angle)
    sin_angle = math.sin(angle)
    projection = sum(
        point["longitude"] * cos_angle + point["latitude"] * sin_angle
        for point in endpoints
    )
    group_keys = [*_PLAN_KEY, "kind"]
    leg_kind = F.expr("nvl2(giver, 1, 0) + nvl2(taker, 2, 0)")
    legs = legs.drop("strips", "strip").withColumn("kind", leg_kind)
    total_legs = F.sum("count").over(Window.partitionBy(*_PLAN_KEY))
    group_sizes = (
        legs.groupBy(*group_keys)
        .count()
        .withColumn("strips", F.ceil(total_legs / legs_per_task))
    )
    sort_keys = [projection, F.col("giver.station"), F.col("taker.station")]
    ranked = with_running_totals(legs, {"rank": F.lit(1)}, sort_keys, group_keys)
    return join_summary(ranked, group_sizes, group_keys).selectExpr(
        *_PLAN_KEY,
        "giver",
        "taker",
        "bikes",
        "strips",
        "(rank - 1) * strips DIV count AS strip",
    )


def _optimize_legs(legs: pa.Table) -> pa.Table:
    """Re-solve ``legs`` to move as many bikes as possible at minimum cost."""
    rows, sides = legs.to_pylist(), []
    for role in ("giver", "taker"):
        stations, bikes = {}, {}
        for row in filter(lambda row: row[role], rows):
            name = row[role]["station"]
            stations[name], bikes[name] = row[role], bikes.get(name, 0) + row["bikes"]
        names = sorted(stations)
        sides.append(
            (
                [stations[name] for name in names],
                np.array([bikes[n] for n in names], int),
            )
        )
    (sources, supply), (destinations, demand) = sides
    flows = solve_min_cost_flow(
        _great_circle_angles(sources, destinations), supply, demand
    )
    allocations = [
        (sources[i], destinations[j], flows[i, j]) for i, j in zip(*flows.nonzero())
    ]
    allocations += [
        (src, None, remaining)
        for src, remaining in zip(sources, supply - flows.sum(axis=1))
    ]
    allocations += [
        (None, dst, remaining)
        for dst, remaining in zip(destinations, demand - flows.sum(axis=0))
    ]
    new_legs = [
        rows[0] | {"giver": src, "taker": dst, "bikes": bikes}
        for src, dst, bikes in allocations
        if bikes
    ]
    return pa.Table.from_pylist(new_legs, legs.schema)


def _great_circle_angles(sources: list[dict], destinations: list[dict]) -> np.ndarray:
    """Return the pairwise great-circle angles between sources and destinations."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        np.radians(
            [
                [station["position"][axis] for station in stations]
                for axis in ("longitude", "latitude")
            ]
        )
        for stations in (sources, destinations)
    )
    sin_half_dlat = np.sin((lat_a[:, None] - lat_b) / 2)
    sin_half_dlon = np.sin((lon_a[:, None] - lon_b) / 2)
    haversine = (
        sin_half_dlat**2 + np.outer(np.cos(lat_a), np.cos(lat_b)) * sin_half_dlon**2
    )
    return 2 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def solve_min_cost_flow(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the min-cost maximum flow from supply to demand using successive shortest paths."""
    if supply.sum() > demand.sum():
        return solve_min_cost_flow(costs.T, demand, supply).T
    flows = np.zeros(costs.shape, int)
    potentials = np.zeros(len(demand))
    unmet_demand = demand.copy()
    for source, remaining in enumerate(supply):
        while remaining:
            rows, columns = _find_augmenting_path(
                costs, flows, potentials, unmet_demand, source
            )
            amount = min(
                remaining, unmet_demand[columns[0]], *flows[rows[:-1], columns[1:]]
            )
            flows[rows, columns] += amount
            flows[rows[:-1], columns[1:]] -= amount
            unmet_demand[columns[0]] -= amount
            remaining -= amount
    return flows


def _find_augmenting_path(
    costs: np.ndarray,
    flows: np.ndarray,
    potentials: np.ndarray,
    unmet_demand: np.ndarray,
    source: int,
) -> tuple[list[int], list[int]]:
    """Find the shortest augmenting path and update ``potentials`` in place.

    Returns the row and column indices of the cells to add flow to, ordered from a column with unmet
    demand back to ``source``.
    """
    distances = costs[source] - potentials
    parent_row = np.full(len(unmet_demand), source)
    visited = np.zeros(len(unmet_demand), bool)
    parent_column = {source: None}
    while not unmet_demand[column := np.where(visited, np.inf, distances).argmin()]:
        visited[column] = True
        for row in set(np.flatnonzero(flows[:, column])) - parent_column.keys():
            parent_column[row] = column
            new_distances = (
                costs[row]
                - potentials
                + distances[column]
                - costs[row, column]
                + potentials[column]
            )
            is_shorter = (new_distances < distances) & ~visited
            distances[is_shorter], parent_row[is_shorter] = (
                new_distances[is_shorter],
                row,
            )
    potentials[visited] += distances[visited] - distances[column]
    columns = [column]
    while (column := parent_column[parent_row[column]]) is not None:
        columns.append(column)
    return parent_row[columns].tolist(), columns
