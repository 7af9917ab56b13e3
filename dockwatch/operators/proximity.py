"""Proximity search that uses a 3D grid index to avoid comparing all pairs of positions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.geo import chord_metres, great_circle_metres, to_cartesian
from dockwatch.operators.components import connected_components
from dockwatch.operators.joins import join_summary
from dockwatch.storage.scratch import write_scratch_table

_AXES = ("x", "y", "z")
_CELL = [f"_cell_{axis}" for axis in _AXES]
# Floating-point tolerance for checks that use Euclidean instead of great-circle distance.
_SLACK_METRES = 0.001
_POSITIONS_PER_SALT = 1000


def _grid_cell(point: Column, cell_size: float | Column) -> dict[str, Column]:
    return {name: F.floor(point[axis] / cell_size) for name, axis in zip(_CELL, _AXES)}


def _explode_neighbour_cells(
    df: DataFrame, metres: float, cell_size: float
) -> DataFrame:
    """Repeat each row for every cell that may hold a position within ``metres`` of ``_point``."""
    for name, axis in zip(_CELL, _AXES):
        centre = F.col("_point")[axis]
        radius = metres + _SLACK_METRES
        cells = F.sequence(
            F.floor((centre - radius) / cell_size),
            F.floor((centre + radius) / cell_size),
        )
        df = df.withColumn(name, F.explode(cells))
    return df


def _is_within(a: Column, b: Column, metres: float) -> Column:
    """Check whether two positions are at most ``metres`` apart.

    Euclidean distance is tested first because it needs no trigonometry and rejects most candidates.
    """
    offsets = [a["_point"][axis] - b["_point"][axis] for axis in _AXES]
    is_candidate = (
        sum(offset * offset for offset in offsets) <= (metres + _SLACK_METRES) ** 2
    )
    return is_candidate & (great_circle_metres(a["position"], b["position"]) <= metres)


def join_within_distance(
    left: DataFrame, right: DataFrame, metres: float, on: Sequence[str]
) -> DataFrame:
    """Join rows with equal ``on`` columns whose ``position`` values are at most ``metres`` apart.

    Returns the two rows as the structs ``a`` and ``b``, and their distance as ``metres``. The join
    key combines the grid cell with ``on``, which distributes a dense cell across partitions.
    """
    cell_size = 2 * metres
    left, right = (
        side.withColumn("_point", to_cartesian(F.col("position")))
        for side in (left, right)
    )
    left_cells = _explode_neighbour_cells(left, metres, cell_size)
    right_cells = right.withColumns(_grid_cell(F.col("_point"), cell_size))
    join_keys = [*on, *_CELL]
    distance = great_circle_metres(F.col("a.position"), F.col("b.position"))
    return (
        left_cells.select(*join_keys, F.struct(*left.columns).alias("a"))
        .join(
            right_cells.select(*join_keys, F.struct(*right.columns).alias("b")),
            join_keys,
        )
        .filter(_is_within(F.col("a"), F.col("b"), metres))
        .select("a", "b", distance.alias("metres"))
    )


def search_radii(metres: float) -> list[float]:
    """Return increasing radii for a nearest-neighbour search, ending with ``metres``."""
    radii = [float(metres)]
    while radii[0] > 10 * _SLACK_METRES:
        radii.insert(0, radii[0] / 4)
    return radii


def with_first_radius(locations: DataFrame, metres: float, crowd: int) -> DataFrame:
    """Add ``first_radius``, the largest at which a row's cell has at most ``crowd`` positions.

    In dense areas, starting with a small radius usually finds a match without comparing all pairs.
    """
    radii = search_radii(metres)
    cells = (
        locations.select("position")
        .distinct()
        .withColumn("radius", F.explode(F.lit(radii)))
        .withColumns(_grid_cell(to_cartesian(F.col("position")), 2 * F.col("radius")))
    )
    sparse_cells = (
        cells.groupBy("radius", *_CELL).count().filter(F.col("count") <= crowd)
    )
    max_radii = (
        join_summary(cells, sparse_cells, ["radius", *_CELL])
        .groupBy("position")
        .max("radius")
    )
    first_radius = F.coalesce("max(radius)", F.lit(radii[0])).alias("first_radius")
    return join_summary(locations, max_radii, ["position"], "left").select(
        *locations.columns, first_radius
    )


def with_zone(df: DataFrame, metres: float) -> DataFrame:
    """Add ``zone``, the connected component formed by linking rows at most ``metres`` apart.

    Cells are small enough that all positions in a cell are connected. The graph therefore uses
    cells as nodes, and an edge between two cells needs only one matching pair of positions.
    ``df`` is scanned several times, so materialize it if it is expensive to compute.
    """
    cell_size = (chord_metres(metres) - _SLACK_METRES) / math.sqrt(3)
    indexed_df = df.withColumn("_point", to_cartesian(F.col("position"))).withColumn(
        "node", F.concat_ws(",", *_grid_cell(F.col("_point"), cell_size).values())
    )
    sites = indexed_df.select("node", "position", "_point").distinct()
    frontiers = write_scratch_table(
        _boundary_sites(sites, metres, cell_size), "frontiers"
    )
    roots = connected_components(_cell_links(frontiers, metres))
    return indexed_df.join(roots, "node", "left").select(
        *df.columns, F.coalesce("root", "node").alias("zone")
    )


def _boundary_sites(sites: DataFrame, metres: float, cell_size: float) -> DataFrame:
    """Return, per cell pair, each cell's sites within ``metres`` of the other's bounding box."""
    bounding_boxes = sites.groupBy(F.col("node").alias("neighbour")).agg(
        *[
            F.expr(f"{bound}(_point.{a}) AS {bound}_{a}")
            for bound in ("min", "max")
            for a in _AXES
        ]
    )
    offsets = [
        F.expr(f"greatest(min_{a} - _point.{a}, _point.{a} - max_{a}, 0)")
        for a in _AXES
    ]
    candidates = _explode_neighbour_cells(sites, metres, cell_size)
    candidates = candidates.withColumn("neighbour", F.concat_ws(",", *_CELL))
    return (
        join_summary(candidates, bounding_boxes, ["neighbour"])
        .withColumn("gap", F.sqrt(sum(offset * offset for offset in offsets)))
        .filter(
            (F.col("node") != F.col("neighbour"))
            & (F.col("gap") <= metres + _SLACK_METRES)
        )
        .selectExpr(
            *("least(node, neighbour) AS low", "greatest(node, neighbour) AS high"),
            *("node < neighbour AS in_low", "struct(position, _point) AS site", "gap"),
        )
    )


def _cell_links(frontiers: DataFrame, metres: float) -> DataFrame:
    """Return the pairs of cells that have sites at most ``metres`` apart.

    Comparing each cell's closest site to the other's bounding box resolves most pairs. A salted
    semi join checks the rest.
    """
    pair_keys = ["low", "high"]
    is_near = _is_within(F.col("a"), F.col("b"), metres)
    cell_pairs = frontiers.groupBy(*pair_keys).agg(
        F.expr("min_by(site, gap) FILTER (WHERE in_low) AS a"),
        F.expr("min_by(site, gap) FILTER (WHERE NOT in_low) AS b"),
        F.ceil(F.count_if(F.col("in_low")) / _POSITIONS_PER_SALT).alias("salts"),
    )
    unresolved = join_summary(
        frontiers, cell_pairs.filter(~is_near).select(*pair_keys, "salts"), pair_keys
    )
    salted_sites = unresolved.filter("in_low").selectExpr(
        *pair_keys,
        "site AS a",
        "struct(low, high, pmod(xxhash64(site), salts) AS salt) AS share",
    )
    replicated_sites = (
        unresolved.filter("NOT in_low")
        .selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
        .selectExpr("site AS b", "struct(low, high, salt) AS offered")
    )
    matches = salted_sites.hint("merge").join(
        replicated_sites, F.expr("share = offered") & is_near, "semi"
    )
    return (
        cell_pairs.filter(is_near).select(*pair_keys).union(matches.select(*pair_keys))
    )
