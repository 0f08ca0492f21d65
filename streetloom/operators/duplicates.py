"""Detection and removal of exact and near-duplicate links.

Two links are near duplicates if their midpoints are at most twice a given radius apart. The link with the lower
id suppresses the other, even if it is itself suppressed, so the result is independent of processing order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, lit, nullif

from streetloom.functions.geometry import ENDS, distance, midpoint, undirected
from streetloom.operators.cliques import (
    CLIQUE,
    find_candidate_cliques,
    refine_clique_candidates,
    summarise_cliques,
    with_clique,
)
from streetloom.operators.ordering import first_by
from streetloom.operators.skew import Groups, balanced_join
from streetloom.operators.spatial import (
    CELL,
    with_other_prefix,
    cell_size,
    cells_near_boxes,
    point_cell,
)
from streetloom.runtime import materialize

_TILE_COLUMNS = ("patch_x", "patch_y")
# Tile width in search cells. At this size, about one midpoint in eight is replicated to a neighbouring tile.
_CELLS_PER_TILE = 8
# A tile should span several consecutive links of a street, so their shared endpoints compress in the shuffle.
_MIN_TILE_SIZE = 256.0


def drop_copies(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate links by start and end point, keeping the one with the lowest id."""
    return first_by(links, [*by, *ENDS], "link_id").select(*links.columns)


def count_duplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate like :func:`drop_copies`, adding ``n_copies`` and ``n_reversed`` (the opposite-direction count).

    Both directions of a link are counted in one aggregation and then unpivoted into separate rows.
    """
    is_forward = expr("x1 < x2 OR (x1 = x2 AND y1 <= y2)")
    undirected_counts = (
        links.withColumns({"forward": is_forward, **undirected()})
        .groupBy(*ENDS)
        .agg(
            expr("min(link_id) FILTER (WHERE forward) AS forward_id"),
            expr("min(link_id) FILTER (WHERE NOT forward) AS backward_id"),
            expr("count_if(forward) AS n_forward"),
            expr("count_if(NOT forward) AS n_backward"),
        )
    )
    directed_counts = undirected_counts.selectExpr(
        """stack(2, forward_id, x1, y1, x2, y2, n_forward, n_backward,
                    backward_id, x2, y2, x1, y1, n_backward, n_forward)
           AS (link_id, x1, y1, x2, y2, n_copies, n_reversed)"""
    )
    return directed_counts.filter("n_copies > 0")


def link_midpoints(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the midpoint of each link as ``(link_id, x, y)``."""
    return links.withColumns(midpoint()).select(*by, "link_id", "x", "y")


def distinct_midpoints(midpoints: DataFrame) -> DataFrame:
    """Materialize one row per distinct position, with the lowest link id at that position as ``id``."""
    return materialize(midpoints.groupBy("x", "y").agg(F.min("link_id").alias("id")))


def drop_near_duplicates(
    links: DataFrame, radius: Column | float, by: Sequence[str] = ()
) -> DataFrame:
    """Drop links that have a near duplicate with a lower id. ``radius`` may be an expression over the ``by`` columns.

    Each link is compared with the midpoints in its tile until one suppresses it. This can be slow in hot tiles,
    so links in those tiles are deduplicated by clique instead.
    """
    max_distance = lit(radius) * 2
    tile_size = greatest(cell_size(max_distance) * _CELLS_PER_TILE, lit(_MIN_TILE_SIZE))
    tiled_links = cells_near_boxes(
        links.withColumns(midpoint()),
        ("x", "y") * 2,
        max_distance,
        tile_size,
        _TILE_COLUMNS,
    ).drop("x", "y")
    tiles = Groups(tiled_links, [*by, *_TILE_COLUMNS], size="joinKeyRows")
    if tiles.hot is None:
        return _filter_unsuppressed(tiled_links, max_distance, tile_size, by).select(
            *links.columns
        )

    tiled_links, hot_links = tiles.split(tiled_links)
    leaders = (
        _find_unsuppressed_leaders(materialize(hot_links), radius, tiles.by)
        .alias("own")
        .filter(_is_in_primary_tile(tile_size))
    )
    return (
        _filter_unsuppressed(tiled_links, max_distance, tile_size, by)
        .select(*links.columns)
        .union(leaders.select(*links.columns))
    )


def _filter_unsuppressed(
    tiled_links: DataFrame, max_distance: Column, tile_size: Column, by: Sequence[str]
) -> DataFrame:
    """Drop suppressed links with a self anti-join. Replicas in neighbouring tiles match themselves and are dropped too.

    For a single network both sides have identical columns, so Spark reuses one shuffle for both.
    """
    candidates = (
        tiled_links.withColumnsRenamed({key: f"other_{key}" for key in by})
        .hint("merge")
        .alias("rival")
    )
    same_tile = " AND ".join(
        [
            *(f"{key} <=> other_{key}" for key in by),
            *(f"own.{c} = rival.{c}" for c in _TILE_COLUMNS),
        ]
    )
    is_candidate = " AND ".join(
        [*(f"{key} IS NOT NULL" for key in by), "rival.link_id < own.link_id"]
    )
    is_suppressed = expr(is_candidate) & (
        distance(*_midpoint_of("own"), *_midpoint_of("rival")) <= max_distance
    )
    return tiled_links.alias("own").join(
        candidates,
        expr(same_tile) & (is_suppressed | ~_is_in_primary_tile(tile_size)),
        "left_anti",
    )


def _midpoint_of(alias: str) -> list[Column]:
    return [expr(f"({alias}.{axis}1 + {alias}.{axis}2) / 2") for axis in "xy"]


def _is_in_primary_tile(tile_size: Column) -> Column:
    """Check whether the link aliased ``own`` is in the tile containing its midpoint, i.e. is not a replica."""
    x, y = _midpoint_of("own")
    return (col("own.patch_x") == floor(x / tile_size)) & (
        col("own.patch_y") == floor(y / tile_size)
    )


def _find_unsuppressed_leaders(
    links: DataFrame, radius: Column | float, by: Sequence[str]
) -> DataFrame:
    """Return the clique leaders that have no near duplicate with a lower id.

    A leader suppresses the rest of its clique, so only leaders need to be compared with their neighbours.
    """
    max_distance = lit(radius) * 2
    cell_width = cell_size(max_distance)
    leaders = first_by(
        with_clique(links.withColumns(midpoint()), max_distance),
        [*by, *CLIQUE],
        "link_id",
    )
    candidates = with_other_prefix(
        link_midpoints(links, by).withColumns(point_cell(cell_width)), [*by, *CELL]
    )
    return (
        balanced_join(
            candidates,
            cells_near_boxes(leaders, ("x", "y") * 2, max_distance, cell_width),
            [*by, *CELL],
            few_right=True,
        )
        .filter(distance("x", "y", "other_x", "other_y") <= max_distance)
        .groupBy(*links.columns)
        .agg(F.min("other_link_id").alias("lowest"))
        .filter("lowest = link_id")
        .drop("lowest")
    )


def explain_near_duplicates(links: DataFrame, radius: float) -> DataFrame:
    """Return each link's midpoint, a ``kept`` flag, and the lowest suppressing link id as ``suppressed_by``.

    A point can be the lowest match for a clique member only if no point with a lower id is within range of the
    whole clique. This prunes most candidates before they are compared with individual members.
    """
    max_distance = 2 * radius
    midpoints = link_midpoints(links)
    points = distinct_midpoints(midpoints)
    candidates = find_candidate_cliques(
        points, summarise_cliques(with_clique(points, max_distance)), max_distance
    )
    candidates = materialize(candidates.filter("other_id <= leader"))
    bounds = (
        candidates.filter("reaches_all")
        .groupBy(*CLIQUE)
        .agg(F.min("other_id").alias("bound"))
    )
    pruned_candidates = materialize(
        candidates.join(bounds, list(CLIQUE)).filter("other_id <= bound")
    )
    return (
        refine_clique_candidates(
            with_clique(midpoints, max_distance), pruned_candidates, max_distance
        )
        .groupBy("link_id", "x", "y")
        .agg(F.min("other_id").alias("lowest"))
        .withColumns(
            {
                "kept": expr("lowest = link_id"),
                "suppressed_by": nullif("lowest", "link_id"),
            }
        )
        .selectExpr("link_id", "x AS mid_x", "y AS mid_y", "kept", "suppressed_by")
    )
