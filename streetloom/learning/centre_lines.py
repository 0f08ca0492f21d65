"""Fit one smooth centre line to the offset and noisy traces of each street.

Fixed tolerances only merge traces that almost coincide, so the traces are aligned first: every vertex moves to
the least-squares fit of the nearby traces. This is a mean shift perpendicular to the street and preserves the
position along it. At an intersection, the same fit finds the point where the centre lines meet. The standard
repair steps can then deduplicate the traces, and the result is merged into lines and smoothed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from streetloom.functions.geometry import ENDS, distance, length, undirected
from streetloom.operators.lines import line_links
from streetloom.operators.merging import merged_vertices
from streetloom.operators.nodes import nodes_on_links
from streetloom.operators.ordering import number_rows, scan
from streetloom.operators.skew import Groups, lookup
from streetloom.operators.spatial import (
    point_cell,
    points_near_segments,
    filter_points_near_segments,
)
from streetloom.operators.splitting import split_in_order
from streetloom.runtime import materialize, materialize_and_count, release

_PULLS = 2
# Each split pass brings a trace that shortcuts a bend closer to that bend.
_CUTS = 2
# Regularization that holds a vertex in place, relative to the trace weights. It only matters along the street.
_INERTIA = 0.05
_SMOOTHING = 0.5
# Search radius around a trace and side length of the aggregation cells, as multiples of the spread.
_REACH, _PROBE_SIZE = 1.5, 1 / 3
# A vertex can be a spike only if it is this many times farther from both neighbours than they are from each other.
_SPIKE_RATIO = 3
_PROBE = ("probe_x", "probe_y")


class CentreLines(NamedTuple):
    """The fitted ``vertices (line_id, pos, x, y)``, and the ``spikes (line_id, x, y)`` removed from the input."""

    vertices: DataFrame
    spikes: DataFrame


def fit_centre_lines(
    lines: DataFrame, spread: float, min_spike_length: float = 300.0
) -> CentreLines:
    """Fit centre lines that run from junction to junction.

    Traces count as one street if they lie within about ``spread`` of each other. Each trace is weighted by the
    number of lines that share it. A vertex where a line jumps out by at least ``min_spike_length`` and straight back
    is removed as an outlier unless another line passes nearby.
    """
    links, spikes = _remove_spikes(
        materialize(line_links(lines)), spread, min_spike_length
    )
    traces = _merge_duplicate_traces(links.withColumn("weight", lit(1)))
    for _ in range(_PULLS):
        traces = _apply_vertex_moves(traces, _fit_vertices_to_traces(traces, spread))
    for offset in (0.0, 0.5):
        traces = _apply_vertex_moves(
            traces, _cluster_vertices_by_cell(traces, spread, offset)
        )
    for _ in range(_CUTS):
        traces = _merge_duplicate_traces(_split_at_vertices(traces, spread))
    streets = number_rows(traces, ENDS, "line_id")
    street_lines = streets.selectExpr(
        "line_id", "0L AS part", "array(struct(x1 x, y1 y), struct(x2 x, y2 y)) AS geom"
    )
    return CentreLines(
        _smooth_vertices(materialize(merged_vertices(street_lines)), spread / 4), spikes
    )


def _remove_spikes(
    links: DataFrame, spread: float, min_spike_length: float
) -> tuple[DataFrame, DataFrame]:
    """Remove spike vertices and reconnect their neighbours. Return the cleaned links and the spikes."""
    line_groups = Groups(links, ["line_id"])
    end_point = expr("struct(x2 AS x, y2 AS y)")
    detour = least(length(), distance("x2", "y2", "after.x", "after.y"))
    is_candidate = (detour >= min_spike_length) & (
        detour >= _SPIKE_RATIO * distance("x1", "y1", "after.x", "after.y")
    )
    candidates = scan(
        links, line_groups, ["pos"], following={"after": end_point}
    ).filter(is_candidate)
    candidates = materialize(
        candidates.selectExpr("line_id", "pos", "x2 AS x", "y2 AS y")
    )
    other_links = links.selectExpr("line_id AS other_line", *ENDS)
    supported = filter_points_near_segments(
        candidates, other_links, _REACH * spread, col("line_id") != col("other_line")
    )
    spikes, n_spikes = materialize_and_count(
        candidates.join(supported, ["line_id", "pos"], "left_anti")
    )
    if n_spikes:
        is_valid = col("x").isNull()
        flagged = links.join(spikes, ["line_id", "pos"], "left")
        neighbours = {
            "previous": {"starts_sound": is_valid},
            "following": {"onward": when(is_valid, end_point)},
        }
        valid_links = scan(flagged, line_groups, ["pos"], **neighbours).filter(
            "starts_sound IS NOT FALSE"
        )
        links = valid_links.withColumns(
            {f"{axis}2": expr(f"nvl2(x, onward.{axis}, {axis}2)") for axis in "xy"}
        )
    return links.select(*ENDS), spikes.drop("pos")


def _merge_duplicate_traces(traces: DataFrame) -> DataFrame:
    normalized = traces.filter("x1 != x2 OR y1 != y2").withColumns(undirected())
    return materialize(normalized.groupBy(*ENDS).agg(F.sum("weight").alias("weight")))


def _weighted_vertices(traces: DataFrame) -> DataFrame:
    endpoints = traces.selectExpr("stack(2, x1, y1, x2, y2) AS (x, y)", "weight")
    return endpoints.groupBy("x", "y").agg(F.sum("weight").alias("mass"))


def _apply_vertex_moves(traces: DataFrame, moves: DataFrame) -> DataFrame:
    """Move every trace vertex ``(x, y)`` to its ``(to_x, to_y)``, rounded to a millimetre."""
    moves = materialize(moves.selectExpr("x", "y", "round(to_x, 3)", "round(to_y, 3)"))
    vertex_groups = Groups(
        traces.selectExpr("stack(2, x1, y1, x2, y2) AS (x, y)"), ["x", "y"]
    )
    moved = traces
    for end in "12":
        join_keys = [f"x{end}", f"y{end}"]
        moved = lookup(
            moved,
            moves.toDF(*join_keys, "to_x", "to_y"),
            vertex_groups.renamed(*join_keys),
        ).drop(*join_keys)
        moved = moved.withColumnsRenamed(dict(zip(("to_x", "to_y"), join_keys)))
    moved = _merge_duplicate_traces(moved)
    release(traces, moves)
    return moved


def _fit_vertices_to_traces(traces: DataFrame, spread: float) -> DataFrame:
    """Solve a 2x2 system for each vertex to find the weighted least-squares point on the lines of nearby traces.

    The system's terms are aggregated once per small grid cell, at its centre. A trace crosses a bounded number of
    cells, so the cost is linear rather than quadratic in the number of traces on a street.
    """
    vertices = materialize(_weighted_vertices(traces)).withColumns(
        point_cell(_PROBE_SIZE * spread, _PROBE)
    )
    centre_cols = {
        axis: (col(cell) + 0.5) * _PROBE_SIZE * spread
        for axis, cell in zip("xy", _PROBE)
    }
    cell_centres = vertices.select(*_PROBE).distinct().withColumns(centre_cols)
    normal_cols = {"nx": expr("y1 - y2") / length(), "ny": expr("x2 - x1") / length()}
    weighted_pairs = (
        points_near_segments(cell_centres, traces, _REACH * spread)
        .withColumns(
            {
                **normal_cols,
                "w": col("weight") * exp(-((col("distance") / spread) ** 2)),
            }
        )
        .withColumn("gap", expr("nx * (x1 - x) + ny * (y1 - y)"))
    )
    terms = {
        "xx": "nx * nx",
        "xy": "nx * ny",
        "yy": "ny * ny",
        "gx": "nx * gap",
        "gy": "ny * gap",
        "hold": _INERTIA,
    }
    cell_sums = weighted_pairs.groupBy(
        *_PROBE, col("x").alias("at_x"), col("y").alias("at_y")
    ).agg(*(expr(f"sum(w * {term}) AS {name}") for name, term in terms.items()))
    systems = lookup(vertices, cell_sums, _PROBE).selectExpr(
        *("x", "y", "xy", "xx + hold AS a", "yy + hold AS d"),
        "gx - xx * (x - at_x) - xy * (y - at_y) AS px",
        "gy - xy * (x - at_x) - yy * (y - at_y) AS py",
    )
    return systems.selectExpr(
        "x",
        "y",
        "x + (d * px - xy * py) / (a * d - xy * xy) AS to_x",
        "y + (a * py - xy * px) / (a * d - xy * xy) AS to_y",
    )


def _cluster_vertices_by_cell(
    traces: DataFrame, size: float, offset: float
) -> DataFrame:
    """Map vertices to their grid cell's weighted centroid. Unlike single linkage, this cannot collapse a street."""
    cell_cols = {f"cell_{axis}": floor(col(axis) / size + offset) for axis in "xy"}
    vertices = materialize(_weighted_vertices(traces)).withColumns(cell_cols)
    centroids = vertices.groupBy(*cell_cols).agg(
        *(expr(f"sum({axis} * mass) / sum(mass) AS to_{axis}") for axis in "xy")
    )
    return lookup(vertices, centroids, list(cell_cols))


def _split_at_vertices(traces: DataFrame, snap: float) -> DataFrame:
    """Split the traces at each other's vertices, so that traces of the same street become identical."""
    nodes = _weighted_vertices(traces).withColumn("node_id", struct("x", "y"))
    link_nodes = nodes_on_links(
        nodes,
        traces.withColumn("link_id", struct(*ENDS, length().alias("length"))),
        snap,
    )
    # A vertex beside an endpoint belongs to a side street. A lens-shaped buffer around the trace excludes it.
    is_endpoint = (
        "(x = link_id.x1 AND y = link_id.y1) OR (x = link_id.x2 AND y = link_id.y2)"
    )
    link_nodes = link_nodes.filter(
        f"{is_endpoint} OR distance < least(along, link_id.length - along)"
    )
    return split_in_order(materialize(link_nodes)).withColumn("weight", lit(1))


def _smooth_vertices(vertices: DataFrame, noise_scale: float) -> DataFrame:
    """Move interior vertices towards the chord of their neighbours, preserving real corners far from the chord."""
    point = struct("x", "y")
    with_neighbours = scan(
        vertices,
        ["line_id"],
        ["pos"],
        previous={"before": point},
        following={"after": point},
    )
    chords = with_neighbours.selectExpr(
        "*", "before.x AS x1", "before.y AS y1", "after.x AS x2", "after.y AS y2"
    )
    nx = try_divide(expr("y1 - y2"), length())
    ny = try_divide(expr("x2 - x1"), length())
    chord_offset = nx * expr("x1 - x") + ny * expr("y1 - y")
    shift = _SMOOTHING * chord_offset * exp(-((chord_offset / noise_scale) ** 2))
    smoothed_cols = {
        axis: col(axis) + coalesce(shift * normal, lit(0))
        for axis, normal in zip("xy", (nx, ny))
    }
    return chords.withColumns(smoothed_cols).select("line_id", "pos", "x", "y")
