"""Detect potentially missing junctions in a link layer."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct

from streetloom.functions.geometry import ENDS, distance, undirected
from streetloom.operators.duplicates import drop_copies
from streetloom.operators.skew import balanced_join, limit, lookup
from streetloom.operators.spatial import (
    CELL,
    SEGMENT_CELL_SIZE,
    with_other_prefix,
    cells_near_segments,
    replicate_segments_to_cells,
    select_nearest,
    half_extent,
    points_near_segments,
    filter_points_near_segments,
)
from streetloom.runtime import materialize
from streetloom.settings import MILLIMETRE


def find_dangling_endpoints(links: DataFrame, snap: float, reach: float) -> DataFrame:
    """Return endpoints with no other link within ``snap``, and the distance to the nearest link within ``reach``.

    Zero-length links and duplicates in either direction are ignored. Coincident endpoints cannot be dangling,
    so high-degree points are filtered out first. The nearest-link search runs only on dangling endpoints.
    """
    unique_ids = drop_copies(_to_undirected_links(links)).select("link_id")
    deduped = materialize(links.join(unique_ids, "link_id", "left_semi"))
    endpoints = deduped.selectExpr(
        "link_id", "stack(2, false, x1, y1, true, x2, y2) AS (is_end, x, y)"
    )
    candidates = materialize(
        endpoints.groupBy("x", "y")
        .agg(
            count("*").alias("n"),
            F.min("link_id").alias("own_link_id"),
            F.min("is_end").alias("is_end"),
        )
        .filter("n = 1")
    )
    key = ["own_link_id", "is_end"]
    is_other = col("link_id") != col("own_link_id")
    dangling = materialize(
        candidates.join(
            filter_points_near_segments(candidates, deduped, snap, is_other),
            key,
            "left_anti",
        )
    )
    pairs = (
        points_near_segments(dangling, deduped, reach + MILLIMETRE)
        .filter(is_other)
        .select(*key, "link_id", "distance")
    )
    nearest = select_nearest(pairs, key, "link_id", MILLIMETRE).filter(
        col("least") <= reach
    )
    return dangling.join(nearest, key, "left").selectExpr(
        "own_link_id AS link_id",
        "is_end",
        "x",
        "y",
        "least AS gap_m",
        "link_id AS near_link_id",
    )


def find_unnoded_crossings(links: DataFrame, clearance: float) -> DataFrame:
    """Return link pairs that cross more than ``clearance`` from all four endpoints, with the intersection point.

    Duplicate links are tested once. Links that share an endpoint cannot cross, so links are grouped by their
    higher-degree endpoint (``fan``) and paired only across groups. This avoids a quadratic self-join at hubs.
    """
    undirected_links = _to_undirected_links(links)
    deduped = materialize(
        _with_hub_group(drop_copies(undirected_links)).withColumnRenamed(
            "link_id", "id"
        )
    )
    crossings = reduce(DataFrame.unionByName, _crossings_by_grid(deduped, clearance))

    id_mapping = materialize(
        lookup(undirected_links, deduped, ENDS).select("id", "link_id")
    )
    left_expanded = materialize(balanced_join(crossings, id_mapping, ["id"]))
    return balanced_join(
        left_expanded, with_other_prefix(id_mapping), ["other_id"]
    ).selectExpr(
        "least(link_id, other_link_id) AS link_a",
        "greatest(link_id, other_link_id) AS link_b",
        "x",
        "y",
    )


def _to_undirected_links(links: DataFrame) -> DataFrame:
    return links.filter("x1 != x2 OR y1 != y2").withColumns(undirected())


def _with_hub_group(links: DataFrame) -> DataFrame:
    """Add the hub group key ``fan``. It sorts by hub degree, so lower-degree groups probe higher-degree ones."""
    endpoints = links.selectExpr(
        "*", "explode(array(struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y))) AS end"
    )
    return (
        lookup(endpoints, endpoints.groupBy("end").count(), ["end"])
        .groupBy(*links.columns)
        .agg(F.max(struct("count", "end.x", "end.y")).alias("fan"))
    )


def _crossings_by_grid(links: DataFrame, clearance: float) -> Iterator[DataFrame]:
    """Yield one materialized DataFrame of crossings per grid resolution.

    Each pair is tested on the finest grid that fits its shorter link. A link that is too long for a grid is
    replicated only to cells occupied by shorter links, then processed again on a coarser grid.
    """
    max_cells, cell_size = limit(links.sparkSession, "segmentCells"), SEGMENT_CELL_SIZE
    while True:
        links = links.withColumn("is_long", half_extent() > max_cells * cell_size / 2)
        occupied = cells_near_segments(links.filter("NOT is_long"), 0.0, cell_size)
        centres = occupied.select(
            *(
                ((col(name) + 0.5) * cell_size).alias(axis)
                for name, axis in zip(CELL, "xy")
            )
        )
        (next_half_extent,) = links.filter("is_long").agg(F.min(half_extent())).first()
        cell_links = (
            occupied
            if next_half_extent is None
            else replicate_segments_to_cells(links, centres, 0.0, cell_size)
        )
        others = with_other_prefix(cell_links, CELL)
        probes = balanced_join(
            cell_links, others.select(*CELL, "other_fan").distinct(), CELL
        ).filter("fan < other_fan")
        pairs = balanced_join(materialize(probes), others, [*CELL, "other_fan"])
        yield materialize(
            _filter_crossing_pairs(
                pairs.filter("NOT (is_long AND other_is_long)"), clearance, cell_size
            )
        )
        if next_half_extent is None:
            return
        links, cell_size = (
            materialize(links.filter("is_long")),
            next_half_extent / sqrt(max_cells) * 2,
        )


def _filter_crossing_pairs(
    pairs: DataFrame, clearance: float, cell_size: float
) -> DataFrame:
    """Return pairs that cross. Links can share several cells, so only the intersection's cell emits the pair."""
    cross_product = (
        "(x2 - x1) * (other_y2 - other_y1) - (y2 - y1) * (other_x2 - other_x1)"
    )
    fractions = {
        "t": f"try_divide((other_x1 - x1) * (other_y2 - other_y1) - (other_y1 - y1) * (other_x2 - other_x1), {cross_product})",
        "u": f"try_divide((other_x1 - x1) * (y2 - y1) - (other_y1 - y1) * (x2 - x1), {cross_product})",
    }
    end_distances = (
        distance("x", "y", f"{side}x{end}", f"{side}y{end}")
        for side in ("", "other_")
        for end in "12"
    )
    return (
        pairs.withColumns({name: expr(value) for name, value in fractions.items()})
        .filter("t BETWEEN 0 AND 1 AND u BETWEEN 0 AND 1")
        .withColumns(
            {axis: expr(f"{axis}1 + t * ({axis}2 - {axis}1)") for axis in "xy"}
        )
        .filter(
            f"floor(x / {cell_size!r}D) = cell_x AND floor(y / {cell_size!r}D) = cell_y"
        )
        .filter(least(*end_distances) > clearance)
        .select("id", "other_id", "x", "y")
    )
