"""Distance joins implemented as equi-joins on a square grid.

Each point is assigned to one cell, and the other side is replicated to every cell within the search radius. Each
candidate pair is therefore produced exactly once, then filtered by exact distance. Skewed cells are spread across
tasks by :func:`~streetloom.operators.skew.balanced_join`, which reads both inputs twice; pass materialized inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, floor, lit, sequence

from streetloom.functions.geometry import (
    ENDS,
    distance,
    distance_to_segment,
    midpoint,
    undirected,
)
from streetloom.operators.ordering import first_by
from streetloom.operators.skew import (
    Groups,
    balanced_join,
    balanced_semi_join,
    limit,
    lookup,
    repartition_by_row_count,
)
from streetloom.runtime import materialize, materialize_and_count

CELL = ("cell_x", "cell_y")
_INNER_CELL = ("inner_x", "inner_y")
_DISTRICT = ("district_x", "district_y")

# About three times the length of a typical street link, so that most links lie in one cell.
SEGMENT_CELL_SIZE = 128.0
_AREA_CELL_SIZE = 2048.0
# Large enough for about twenty consecutive links, and small enough to keep the row count per district low.
_DISTRICT_SIZE = 1024.0
# Ratio of cell size to search radius. At this ratio each point is replicated to about two cells.
_CELLS_PER_REACH = 4
# Added to every search radius, so that floating-point error at a cell boundary cannot drop a pair.
_SLACK = 1e-6
_RELATIVE_SLACK = 1e-14
_REFINEMENT = 64
_SEARCH_GROWTH = 8


def point_cell(size: Column | float, names: Sequence[str] = CELL) -> dict[str, Column]:
    """Return the grid cell columns for a point. A point on a boundary belongs to the cell east or north of it."""
    return {name: floor(col(axis) / size) for name, axis in zip(names, "xy")}


def cell_size(reach: Column | float) -> Column:
    """Return a suitable cell size for a point search with radius ``reach``."""
    return (lit(reach) + _SLACK) * _CELLS_PER_REACH


def cells_near_boxes(
    df: DataFrame,
    bbox: Sequence[str],
    reach: Column | float,
    size: Column | float,
    names: Sequence[str] = CELL,
) -> DataFrame:
    """Replicate each row to every cell within ``reach`` of ``bbox``, given as the columns west, south, east, north."""
    west, south, east, north = map(col, bbox)
    pad = lit(reach) + _SLACK
    for name, low, high in zip(names, (west, south), (east, north)):
        df = df.withColumn(
            name,
            explode(sequence(floor((low - pad) / size), floor((high + pad) / size))),
        )
    return df


def cells_near_segments(segments: DataFrame, reach: float, size: float) -> DataFrame:
    """Replicate each segment once to every cell within ``reach`` of it.

    The segment is traversed one grid column at a time, so the number of copies scales with its length rather
    than with the area of its bounding box.
    """
    for name, (first, last) in zip(CELL, _cell_ranges(reach, size)):
        segments = segments.withColumn(
            name, expr(f"explode(sequence({first}, {last}))")
        )
    return segments


def half_extent() -> Column:
    """Return half the longer side of a segment's bounding box. The full length could overflow."""
    return expr("greatest(abs(x2 / 2 - x1 / 2), abs(y2 / 2 - y1 / 2))")


def replicate_segments_to_cells(
    segments: DataFrame,
    points: DataFrame,
    reach: float,
    size: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`cells_near_segments`, but replicate very long segments only to cells that contain ``points``.

    A long segment starts on a grid coarse enough that it crosses few cells, and each cell is then refined into its
    occupied subcells. This keeps the cost bounded even when a bad coordinate makes a segment extremely long.
    """
    max_cells = limit(segments.sparkSession, "segmentCells")
    is_long = half_extent() > max_cells * size / 2
    longest = (
        segments.filter(is_long)
        .select(half_extent().alias("half"))
        .orderBy(desc("half"))
        .first()
    )
    if longest is None:
        return cells_near_segments(segments, reach, size)

    sizes = [float(size)]
    while longest.half / max_cells > sizes[-1] / 2:
        sizes.append(sizes[-1] * _REFINEMENT)
    # Floating-point error along a segment grows with the magnitude of its farthest endpoint.
    radius = reach + longest.half * _RELATIVE_SLACK
    replicated = cells_near_segments(segments.filter(is_long), radius, sizes[-1])
    for coarse, fine in pairwise(reversed(sizes)):
        subcells = points.withColumns(
            point_cell(coarse) | point_cell(fine, _INNER_CELL)
        ).select(*by, *CELL, *_INNER_CELL)
        pairs = balanced_join(
            materialize(replicated), subcells.distinct(), [*by, *CELL], few_right=True
        )
        is_near = (
            f"{name} BETWEEN {first} AND {last}"
            for name, (first, last) in zip(CELL, _cell_ranges(radius, fine))
        )
        replicated = (
            pairs.drop(*CELL)
            .withColumnsRenamed(dict(zip(_INNER_CELL, CELL)))
            .filter(" AND ".join(is_near))
        )
    return cells_near_segments(segments.filter(~is_long), reach, size).unionByName(
        materialize(replicated)
    )


def points_near_segments(
    points: DataFrame, segments: DataFrame, reach: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return all point-segment pairs in the same ``by`` group at most ``reach`` apart, with their ``distance``."""
    pairs = balanced_join(
        *_assign_grid_cells(points, segments, reach, by), [*by, *CELL]
    )
    return (
        pairs.drop(*CELL)
        .withColumn("distance", distance_to_segment())
        .filter(col("distance") <= reach)
    )


def join_points_within_distance(
    points: DataFrame, others: DataFrame, reach: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return all pairs of points ``x, y`` and ``other_x, other_y`` at most ``reach`` apart, with their ``distance``."""
    size = cell_size(reach)
    replicated = cells_near_boxes(others, ("other_x", "other_y") * 2, reach, size)
    pairs = balanced_join(
        points.withColumns(point_cell(size)), replicated, [*by, *CELL]
    ).drop(*CELL)
    return pairs.withColumn(
        "distance", distance("x", "y", "other_x", "other_y")
    ).filter(col("distance") <= reach)


def with_other_prefix(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns not in ``by`` with ``other_``, for the right side of a self-join."""
    return points.toDF(
        *(name if name in by else f"other_{name}" for name in points.columns)
    )


def distinct_segments(segments: DataFrame) -> DataFrame:
    """Return the distinct segment geometries, ignoring direction."""
    return segments.select(*ENDS).withColumns(undirected()).distinct()


def aggregate_by_spatial_partition(
    agg_func: Callable[[DataFrame, Sequence[str]], DataFrame],
    links: DataFrame,
    by: Sequence[str] = (),
    points: DataFrame | None = None,
) -> DataFrame:
    """Compute ``agg_func(links, by)`` per district. It must only combine links or segments with the same midpoint.

    Adjacent links share endpoints, so they compress well when co-located, and a shuffle by exact key would scatter
    them. Rows are instead shuffled and returned by district, a coarse grid cell. Skewed districts are left to the
    aggregation's own shuffle. To detect them, ``points`` may be a table about as dense as ``links`` and cheaper to read.
    """
    keys = [*by, *_DISTRICT]
    district = point_cell(_DISTRICT_SIZE, _DISTRICT)
    keyed_links = (
        links.withColumns(midpoint())
        .withColumns(district)
        .select(*_DISTRICT, *links.columns)
    )
    districts = Groups(
        keyed_links if points is None else points.withColumns(district), keys
    )
    regular, *skewed = (
        [keyed_links] if districts.hot is None else districts.split(keyed_links)
    )
    results = (
        agg_func(df, keys)
        for df in (repartition_by_row_count(regular, keys, districts.n_rows), *skewed)
    )
    return (
        reduce(DataFrame.unionByName, results)
        .sortWithinPartitions(*keys, "link_id")
        .drop(*_DISTRICT)
    )


def prefilter_segments(
    points: DataFrame, segments: DataFrame, reach: float
) -> DataFrame:
    """Return a materialized superset of the segments within ``reach`` of ``points``, matched on a coarse grid.

    When the points occupy few cells, Spark broadcasts those cells, so a large layer is scanned but not shuffled.
    """
    occupied_cells = materialize(
        points.withColumns(point_cell(_AREA_CELL_SIZE)).select(*CELL).distinct()
    )
    candidates = replicate_segments_to_cells(
        segments, points, reach, _AREA_CELL_SIZE
    ).join(occupied_cells, list(CELL), "left_semi")
    return materialize(distinct_segments(candidates))


def filter_points_near_segments(
    points: DataFrame, segments: DataFrame, reach: float, where: Column | None = None
) -> DataFrame:
    """Filter distinct ``points`` to those that have a segment within ``reach`` satisfying ``where``."""
    is_near = distance_to_segment() <= reach
    matched = balanced_semi_join(
        *_assign_grid_cells(points, segments, reach),
        CELL,
        is_near if where is None else is_near & where,
    )
    return matched.drop(*CELL)


def flag_near_segments(
    points: DataFrame, segments: DataFrame, reach: float, name: str
) -> DataFrame:
    """Add the boolean column ``name``, true if any segment is within ``reach``. Each position is searched once."""
    matched = filter_points_near_segments(
        materialize(points.select("x", "y").distinct()), segments.select(*ENDS), reach
    )
    return lookup(
        points, matched.withColumn(name, lit(True)), ["x", "y"], "left"
    ).fillna(False, [name])


def select_nearest(
    pairs: DataFrame, keys: Sequence[str], tiebreaker: str, tie: float
) -> DataFrame:
    """Return the nearest pair per key, with the key's minimum distance as ``least``.

    Among pairs within ``tie`` of the minimum, the one with the lowest ``tiebreaker`` is selected. Both aggregations
    combine on the map side, so a key may have any number of candidates.
    """
    pairs = materialize(pairs)
    min_distances = pairs.groupBy(*keys).agg(F.min("distance").alias("least"))
    return first_by(
        lookup(pairs, min_distances, keys).filter(
            col("distance") <= col("least") + tie
        ),
        keys,
        tiebreaker,
    )


def find_nearest_unbounded(
    points: DataFrame,
    search: Callable[[DataFrame, float], DataFrame],
    keys: Sequence[str],
    tiebreaker: str,
    tie: float,
    initial_reach: float,
) -> DataFrame:
    """Apply :func:`select_nearest` with no distance limit. Every point must have a match at some distance.

    ``search(points, reach)`` returns the pairs within ``reach``. Each iteration retries only the unmatched points
    with a larger radius, so only isolated points need a wide search.
    """
    matches, reach = [], initial_reach
    while reach < float("inf"):
        nearest = select_nearest(search(points, reach + tie), keys, tiebreaker, tie)
        matches.append(materialize(nearest.filter(col("least") <= reach)))
        points, n_unmatched = materialize_and_count(
            points.join(matches[-1], list(keys), "left_anti")
        )
        if n_unmatched == 0:
            return reduce(DataFrame.unionByName, matches)
        reach *= _SEARCH_GROWTH
    raise ValueError("some points have no partner at any distance")


def z_order(x: str, y: str) -> Column:
    """Return a Z-order sort key that keeps nearby points together by interleaving the bits of their 16 m cells."""
    bits = (
        f"shiftleft(floor({axis} / 16) & {1 << bit}, {bit + offset})"
        for bit in range(22)
        for offset, axis in enumerate((x, y))
    )
    return expr(" | ".join(bits))


def _cell_ranges(reach: float, size: float) -> list[tuple[str, str]]:
    """Return SQL for the first and last grid column near a segment, and the first and last cell in column ``cell_x``."""
    pad = f"{reach + _SLACK!r}D"
    side = f"{float(size)!r}D"

    def interpolate_y(x: str, if_vertical: int) -> str:
        return f"y1 + (y2 - y1) * greatest(0D, least(1D, coalesce(try_divide({x} - x1, x2 - x1), {if_vertical}D)))"

    def cells_between(a: str, b: str) -> tuple[str, str]:
        return (
            f"floor((least({a}, {b}) - {pad}) / {side})",
            f"floor((greatest({a}, {b}) + {pad}) / {side})",
        )

    west_y = interpolate_y(f"cell_x * {side} - {pad}", 0)
    east_y = interpolate_y(f"(cell_x + 1D) * {side} + {pad}", 1)
    return [cells_between("x1", "x2"), cells_between(west_y, east_y)]


def _assign_grid_cells(
    points: DataFrame, segments: DataFrame, reach: float, by: Sequence[str] = ()
) -> list[DataFrame]:
    size = max(SEGMENT_CELL_SIZE, float(_CELLS_PER_REACH * reach))
    return [
        points.withColumns(point_cell(size)),
        replicate_segments_to_cells(segments, points, reach, size, by),
    ]
