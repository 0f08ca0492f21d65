"""Fixed-radius neighbor searches that scale linearly regardless of point density.

Space is divided into grid cells small enough that all points in a cell are within the radius of each other,
forming a *clique*. Only a bounded number of cliques lie within the radius of any point, so joining points to one
summary row per clique avoids enumerating all pairs in dense regions. A clique's *leader* is its lowest-id point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, min_by, try_divide

from streetloom.functions.geometry import distance
from streetloom.operators.skew import balanced_join
from streetloom.operators.spatial import (
    CELL,
    with_other_prefix,
    cell_size,
    cells_near_boxes,
    point_cell,
)

CLIQUE = ("clique_x", "clique_y")

# Just under 1 / sqrt(2), so that a cell's diagonal is shorter than the radius.
_CELL_SIZE_FACTOR = 0.7
_BBOX_COLUMNS = ("west", "south", "east", "north")


def with_clique(points: DataFrame, radius: Column | float) -> DataFrame:
    """Add the clique key columns. With a radius of zero, each distinct position is its own clique."""
    side_length = lit(radius) * _CELL_SIZE_FACTOR
    return points.withColumns(
        {
            name: coalesce(floor(try_divide(axis, side_length)).cast("double"), axis)
            for name, axis in zip(CLIQUE, "xy")
        }
    )


def summarise_cliques(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate points ``(id, x, y)`` into one row per clique with its ``leader``, leader position and bounding box."""
    return members.groupBy(*by, *CLIQUE).agg(
        F.min("id").alias("leader"),
        min_by("x", "id").alias("leader_x"),
        min_by("y", "id").alias("leader_y"),
        *(
            bound.alias(name)
            for bound, name in zip(
                (F.min("x"), F.min("y"), F.max("x"), F.max("y")), _BBOX_COLUMNS
            )
        ),
    )


def find_candidate_cliques(
    points: DataFrame, cliques: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to the cliques whose bounding box is within ``radius``, including its own.

    Point columns are prefixed with ``other_``. ``reaches_leader`` and ``reaches_all`` flag whether the leader and
    the entire bounding box are within the radius, which can be determined without reading the clique's members.
    """
    size = cell_size(radius)
    clique_cells = cells_near_boxes(cliques, _BBOX_COLUMNS, radius, size)
    query_points = with_other_prefix(points.withColumns(point_cell(size)), [*by, *CELL])
    nearest = (
        expr("greatest(west, least(east, other_x))"),
        expr("greatest(south, least(north, other_y))"),
    )
    farthest = (
        expr("if(2 * other_x > west + east, west, east)"),
        expr("if(2 * other_y > south + north, south, north)"),
    )
    return (
        balanced_join(query_points, clique_cells, [*by, *CELL], few_right=True)
        .filter(distance("other_x", "other_y", *nearest) <= radius)
        .withColumn(
            "reaches_leader",
            distance("other_x", "other_y", "leader_x", "leader_y") <= radius,
        )
        .withColumn("reaches_all", distance("other_x", "other_y", *farthest) <= radius)
        .drop(*CELL, *_BBOX_COLUMNS, "leader_x", "leader_y")
    )


def refine_clique_candidates(
    members: DataFrame, candidates: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each candidate from :func:`find_candidate_cliques` to the members of its clique within ``radius``."""
    return balanced_join(members, candidates, [*by, *CLIQUE]).filter(
        distance("x", "y", "other_x", "other_y") <= radius
    )
