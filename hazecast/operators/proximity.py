"""Exact nearest-neighbour search and clustering on the globe, without all-pairs comparisons.

Points are indexed in a 3D grid of cubic cells, which has no discontinuity at the antimeridian or
the poles. Dense cells are subdivided recursively. A search descends these levels, prunes cells by
their bounding boxes, and computes exact distances only to the points in the remaining cells.

Points are rows of `id`, `latitude` and `longitude`, with valid coordinates.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.sphere import to_cartesian, chord_m, great_circle_m
from hazecast.operators.components import connected_components
from hazecast.operators.rows import top_rows, union_by_name
from hazecast.session import truncate_lineage

# Maximum points per cell for origin-to-cell and cell-to-cell comparisons, respectively.
POINTS_PER_SEARCHED_CELL = 256
POINTS_PER_PAIRED_CELL = 64

_AXES = "xyz"
_DIVISIONS = 4
# Padding for distance bounds, well above any floating-point rounding error.
_TOLERANCE_M = 1e-4


@dataclass(frozen=True)
class _Grid:
    """Spatial index: `levels` hold each cell's `box` and `parent`, and `members` its points."""

    levels: list[DataFrame]
    members: DataFrame


def _cell_sql(level: int, indices: list[str]) -> str:
    fields = ", ".join(
        f"{index} AS {axis}" for index, axis in zip(indices, _AXES, strict=True)
    )
    return f"struct({level} AS level, {fields})"


def _build_grid(
    points: DataFrame, top_cell_size_m: float, max_cell_points: int
) -> _Grid:
    bounds = ", ".join(
        f"min({axis}) AS {axis}_min, max({axis}) AS {axis}_max" for axis in _AXES
    )
    box = F.expr(
        f"struct(cell, count(*) AS n_points, min(id) AS lowest_id, {bounds}) AS box"
    )
    extent = " + ".join(f"box.{axis}_max - box.{axis}_min" for axis in _AXES)

    levels, members = [], []
    pending = points.withColumns(to_cartesian())
    for level in itertools.count():
        cell_size_m = top_cell_size_m / _DIVISIONS**level
        cell = F.expr(
            _cell_sql(level, [f"floor({axis} / {cell_size_m}D)" for axis in _AXES])
        )
        indexed = pending.withColumns(
            {"parent": F.col("cell") if level else cell, "cell": cell}
        )
        boxes = truncate_lineage(indexed.groupBy("parent", "cell").agg(box))
        levels.append(boxes)
        members.append(indexed.select("cell", *points.columns))
        dense_cells = boxes.where(
            f"box.n_points > {max_cell_points} AND {extent} > {_TOLERANCE_M}"
        )
        if dense_cells.isEmpty():
            return _Grid(levels, union_by_name(members))
        pending = truncate_lineage(indexed.join(dense_cells, "cell", "left_semi"))


def _expand_child_cells(pairs: DataFrame, box_col: str, level: DataFrame) -> DataFrame:
    """Replace the cell in `box_col` with its child cells, if it was subdivided at `level`."""
    children = level.selectExpr("parent AS _parent", "box AS _part")
    return (
        pairs.join(children, F.expr(f"{box_col}.cell = _parent"), "left")
        .withColumn(box_col, F.coalesce("_part", box_col))
        .drop("_parent", "_part")
    )


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """Add lower and upper bounds on the distance between points in bounding boxes `a` and `b`."""
    gaps = (
        f"pow(greatest(a.{x}_min - b.{x}_max, b.{x}_min - a.{x}_max, 0), 2)"
        for x in _AXES
    )
    spans = (
        f"pow(greatest(a.{x}_max - b.{x}_min, b.{x}_max - a.{x}_min), 2)" for x in _AXES
    )
    return pairs.selectExpr(
        "*",
        f"sqrt({' + '.join(gaps)}) - {_TOLERANCE_M} AS _near",
        f"sqrt({' + '.join(spans)}) + {_TOLERANCE_M} AS _far",
    )


def _prune_distant_cells(pairs: DataFrame, max_chord_m: float, limit: int) -> DataFrame:
    """Drop cells beyond the radius, or beyond a distance guaranteed to contain `limit` points."""
    by_origin = "PARTITION BY origin_id"
    return (
        _with_distance_bounds(pairs)
        .where(f"_near <= {max_chord_m}D")
        .selectExpr(
            "*",
            f"sum(b.n_points) OVER ({by_origin} ORDER BY _far) >= {limit} AS _enough",
        )
        .selectExpr(
            "*", f"min(if(_enough, _far, {max_chord_m}D)) OVER ({by_origin}) AS _reach"
        )
        .where("_near <= _reach")
        .select(*pairs.columns)
    )


def nearest_points(
    origins: DataFrame,
    points: DataFrame,
    radius_m: float,
    limit: int,
    max_cell_points: int = POINTS_PER_SEARCHED_CELL,
) -> DataFrame:
    """Find the `limit` nearest points within `radius_m` of each origin, breaking ties by lowest id.

    Returns `origin_id`, `id`, `distance_m` and `distance_rank`.
    """
    if radius_m <= 0 or limit < 1:
        raise ValueError("the radius and the limit must be positive")
    max_chord_m = chord_m(radius_m)
    # A search sphere no wider than a cell can only intersect the eight cells at its nearest corner.
    cell_size_m = 2 * (max_chord_m + _TOLERANCE_M)
    candidate_cells = (
        _cell_sql(
            0,
            [
                f"floor({axis} / {cell_size_m}D - 0.5D) + {offset}"
                for axis, offset in zip(_AXES, offsets)
            ],
        )
        for offsets in itertools.product((0, 1), repeat=3)
    )
    # Points with identical coordinates tie for every origin, so only the lowest ids can be chosen.
    eligible = top_rows(points, ["latitude", "longitude"], ["id"], limit, "_rank").drop(
        "_rank"
    )
    grid = _build_grid(eligible, cell_size_m, max_cell_points)

    origin_bounds = ", ".join(
        f"{axis} AS {axis}_min, {axis} AS {axis}_max" for axis in _AXES
    )
    pairs = (
        origins.withColumns(to_cartesian())
        .selectExpr(
            "id AS origin_id",
            f"struct(latitude, longitude, {origin_bounds}) AS a",
            f"explode(array({', '.join(candidate_cells)})) AS cell",
        )
        .join(grid.levels[0].selectExpr("cell", "box AS b"), "cell")
        .drop("cell")
    )
    pairs = _prune_distant_cells(pairs, max_chord_m, limit)
    for level in grid.levels[1:]:
        pairs = _prune_distant_cells(
            _expand_child_cells(pairs, "b", level), max_chord_m, limit
        )

    distance = great_circle_m("a.latitude", "a.longitude", "latitude", "longitude")
    within_radius = (
        pairs.join(grid.members, F.expr("b.cell = cell"))
        .select("origin_id", "id", distance.alias("distance_m"))
        .where(F.col("distance_m") <= radius_m)
    )
    return top_rows(
        within_radius, ["origin_id"], ["distance_m", "id"], limit, "distance_rank"
    )


def _closest_cell_pairs(pairs: DataFrame, max_chord_m: float) -> DataFrame:
    """Keep the subcell pairs that may link two top-level cells, or one pair guaranteed to."""
    window = "OVER (PARTITION BY top_a, top_b ORDER BY _far, a.cell, b.cell)"
    return (
        _with_distance_bounds(pairs)
        .where(f"_near <= {max_chord_m}D")
        .selectExpr(
            "*", f"row_number() {window} AS _rank", f"first(_far) {window} AS _best"
        )
        .where(f"_rank = 1 OR _best > {max_chord_m}D")
        .select(*pairs.columns)
    )


def _linked_cells(grid: _Grid, radius_m: float) -> DataFrame:
    """Return edges (`a`, `b`) between top-level cells with a pair of points within the radius.

    Each cell is identified by its lowest point id.
    """
    max_chord_m = chord_m(radius_m)
    offsets = (
        offset
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    neighbour = _cell_sql(
        0, [f"cell.{axis} + step[{index}]" for index, axis in enumerate(_AXES)]
    )
    top_cells = grid.levels[0]
    pairs = (
        top_cells.selectExpr(
            "*",
            f"explode(array({', '.join(f'array{offset}' for offset in offsets)})) step",
        )
        .selectExpr("box AS a", f"{neighbour} AS cell")
        .join(top_cells.selectExpr("cell", "box AS b"), "cell")
        .selectExpr("a.lowest_id AS top_a", "b.lowest_id AS top_b", "a", "b")
    )
    pairs = _closest_cell_pairs(pairs, max_chord_m)
    for level in grid.levels[1:]:
        pairs = _closest_cell_pairs(
            _expand_child_cells(_expand_child_cells(pairs, "a", level), "b", level),
            max_chord_m,
        )

    for side in "ab":
        members = grid.members.selectExpr(
            "cell", f"struct(latitude, longitude) AS at_{side}"
        )
        pairs = pairs.join(members, F.expr(f"{side}.cell = cell")).drop("cell", side)
    distance = great_circle_m(
        "at_a.latitude", "at_a.longitude", "at_b.latitude", "at_b.longitude"
    )
    return pairs.where(distance <= radius_m).selectExpr("top_a AS a", "top_b AS b")


def cluster_by_distance(
    points: DataFrame, radius_m: float, max_cell_points: int = POINTS_PER_PAIRED_CELL
) -> DataFrame:
    """Cluster points by single linkage, connecting any two at most `radius_m` apart.

    Returns `id`, `group_id` (the cluster's lowest id) and `group_size`. Top-level cells are small
    enough that all points in one are within the radius of each other, so only one edge is needed
    per pair of nearby cells, and connected components runs on a small graph of cells.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    cell_size_m = 0.99 * chord_m(radius_m) / math.sqrt(3)
    distinct_points = points.groupBy("latitude", "longitude").agg(
        F.min("id").alias("id")
    )
    grid = _build_grid(distinct_points, cell_size_m, max_cell_points)
    cell = _cell_sql(0, [f"floor({axis} / {cell_size_m}D)" for axis in _AXES])
    indexed = points.withColumns(to_cartesian()).selectExpr("id", f"{cell} AS cell")
    cells = (
        indexed.groupBy("cell")
        .agg(F.min("id").alias("node"), F.count("*").alias("n_points"))
        .join(connected_components(_linked_cells(grid, radius_m)), "node", "left")
        .selectExpr("cell", "n_points", "coalesce(component, node) AS group_id")
    )
    group_sizes = cells.groupBy("group_id").agg(F.sum("n_points").alias("group_size"))
    return indexed.join(cells.join(group_sizes, "group_id"), "cell").select(
        "id", "group_id", "group_size"
    )
