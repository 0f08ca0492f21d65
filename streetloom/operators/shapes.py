"""Route geometry from a GTFS feed's ``shapes`` table.

A shape's points are its rows within the projection's bounds, ordered by sequence number. Sequence numbers can be
duplicated or null, so nulls sort last and latitude and longitude break ties; results never depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from streetloom.functions.geometry import ENDS, length, undirected
from streetloom.functions.projection import Projection
from streetloom.operators.lines import assemble_lines
from streetloom.operators.ordering import scan
from streetloom.operators.skew import Groups, lookup
from streetloom.runtime import materialize

BUS = 3
POINT_ORDER = ("sequence", "lat", "lon")
NULL_SEQUENCE_SENTINEL = 2**31
LAT_LON_END_COLUMNS = ("lat1", "lon1", "lat2", "lon2")


def shape_points(
    shapes: DataFrame, projection: Projection, by: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows as ``(shape_id, sequence, lat, lon)``; a null sequence becomes ``NULL_SEQUENCE_SENTINEL``."""
    points = shapes.select(
        *by,
        "shape_id",
        coalesce(
            col("shape_pt_sequence").cast("long"), lit(NULL_SEQUENCE_SENTINEL)
        ).alias("sequence"),
        col("shape_pt_lat").alias("lat"),
        col("shape_pt_lon").alias("lon"),
    )
    return points.filter(
        col("shape_id").isNotNull() & projection.covers(col("lat"), col("lon"))
    )


def route_lines(
    shapes: DataFrame, projection: Projection, by: Sequence[str] = ()
) -> DataFrame:
    """Build one projected line per shape, keeping duplicate points. ``line_id`` is the shape's id."""
    keys = [*by, "shape_id"]
    vertices = scan(
        shape_points(shapes, projection, by), keys, POINT_ORDER, totals={"pos": lit(1)}
    )
    return assemble_lines(
        projection.apply(vertices, "lat", "lon"), keys
    ).withColumnRenamed("shape_id", "line_id")


def points_with_previous(shapes: DataFrame, projection: Projection) -> DataFrame:
    """Return :func:`shape_points` with a ``previous`` struct column, which is null for a shape's first point."""
    points = shape_points(shapes, projection)
    groups = Groups(points, ["shape_id"])
    return scan(
        groups.gather(points),
        groups,
        POINT_ORDER,
        previous={"previous": struct("sequence", "lat", "lon")},
    )


def differs_from_previous() -> Column:
    """Return whether a point differs from the previous one, or null for a shape's first point."""
    return expr("previous.lat != lat OR previous.lon != lon")


def shape_steps(shapes: DataFrame, projection: Projection) -> DataFrame:
    """Return every pair of consecutive, unequal points as ``(shape_id, lat1, lon1, lat2, lon2)``, in degrees."""
    steps = points_with_previous(shapes, projection).filter(differs_from_previous())
    return steps.select("shape_id", "previous.lat", "previous.lon", "lat", "lon").toDF(
        "shape_id", *LAT_LON_END_COLUMNS
    )


def shape_links(shapes: DataFrame, projection: Projection) -> DataFrame:
    """Deduplicate each shape's steps regardless of direction, putting the smaller endpoint first."""
    return (
        shape_steps(shapes, projection)
        .withColumns(undirected(LAT_LON_END_COLUMNS))
        .distinct()
    )


def project_ends(steps: DataFrame, projection: Projection) -> DataFrame:
    """Add ``x1, y1, x2, y2`` and ``length_m`` to steps or links given in degrees."""
    with_start_xy = projection.apply(steps, *LAT_LON_END_COLUMNS[:2], *ENDS[:2])
    return projection.apply(
        with_start_xy, *LAT_LON_END_COLUMNS[2:], *ENDS[2:]
    ).withColumn("length_m", length())


def route_shapes(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(route_id, shape_id)`` pairs referenced by trips."""
    return (
        trips.select("route_id", "shape_id")
        .filter("route_id IS NOT NULL AND shape_id IS NOT NULL")
        .distinct()
    )


def filter_shapes_by_route_type(
    shapes: DataFrame, trips: DataFrame, routes: DataFrame, route_type: int = BUS
) -> DataFrame:
    """Filter ``shapes`` to those used by at least one trip on a route of the given type."""
    route_ids = (
        routes.filter(col("route_type") == route_type).select("route_id").distinct()
    )
    used_shapes = lookup(
        route_shapes(trips), route_ids, Groups(trips, ["route_id"]), "left_semi"
    )
    return lookup(
        shapes,
        materialize(used_shapes.select("shape_id").distinct()),
        ["shape_id"],
        "left_semi",
    )


def stop_positions(stops: DataFrame, projection: Projection) -> DataFrame:
    """Return one projected ``(stop_id, x, y)`` per stop. Duplicate ids resolve to the smallest ``(lat, lon)``."""
    valid_stops = stops.filter(
        col("stop_id").isNotNull() & projection.covers(col("stop_lat"), col("stop_lon"))
    )
    positions = valid_stops.groupBy("stop_id").agg(
        F.min(struct("stop_lat", "stop_lon")).alias("place")
    )
    return projection.apply(positions, "place.stop_lat", "place.stop_lon").select(
        "stop_id", "x", "y"
    )
