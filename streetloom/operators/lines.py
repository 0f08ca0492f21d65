"""Assemble ordered vertices into lines, and split lines into two-point links.

A line table has the schema ``(line_id, part, geom)``. A line is normally a single row with ``part`` 0. A line too
long for one row is split into multiple parts, each starting with the last vertex of the previous part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
)

from streetloom.functions.geometry import (
    ENDS,
    line_length,
    vertex_pairs,
    drop_consecutive_duplicates,
)
from streetloom.operators.ordering import running_totals
from streetloom.operators.skew import limit, lookup_small
from streetloom.runtime import materialize


def assemble_lines(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate vertices ``(keys, pos, x, y)`` into ``(keys, part, geom)``. ``pos`` must be consecutive from 0."""
    part_size = limit(vertices.sparkSession, "linePartVertices")
    parts = expr(
        f"explode(sequence(greatest(pos - 1, 0) div {part_size}, pos div {part_size}))"
    )
    geom = expr(
        "transform(sort_array(collect_list(struct(pos, x, y))), v -> struct(v.x AS x, v.y AS y))"
    )
    lines = (
        vertices.withColumn("part", parts)
        .groupBy(*keys, "part")
        .agg(geom.alias("geom"))
    )
    return lines.filter(new_vertex_count() > 0)


def concat_line_parts(lines: DataFrame) -> DataFrame:
    """Concatenate each line's parts into one ``(line_id, geom)`` row, for consumers that do not support parts.

    Row size is unbounded. Only multipart lines are shuffled.
    """
    multipart_ids = lines.filter("part = 1").select(
        "line_id", lit(True).alias("_is_long")
    )
    flagged_lines = lookup_small(lines, multipart_ids, ["line_id"], "left")
    trimmed_part = expr(
        "struct(part, slice(geom, if(part > 0, 2, 1), size(geom)) AS geom)"
    )
    geom = flatten(sort_array(collect_list(trimmed_part))["geom"])
    concatenated = (
        flagged_lines.filter("_is_long").groupBy("line_id").agg(geom.alias("geom"))
    )
    return (
        flagged_lines.filter("_is_long IS NULL")
        .select("line_id", "geom")
        .unionByName(concatenated)
    )


def new_vertex_count() -> Column:
    """Count the vertices in a part, excluding the one shared with the previous part."""
    return expr("bigint(size(geom) - if(part > 0, 1, 0))")


def line_vertices(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode lines into one row per vertex: ``(keys, pos, x, y)``."""
    return (
        _with_first_pos(lines, keys)
        .select(
            *keys, "part", "_first_pos", posexplode("geom").alias("_index", "_vertex")
        )
        .filter("part = 0 OR _index > 0")
        .select(*keys, expr("_first_pos + _index AS pos"), "_vertex.x", "_vertex.y")
    )


def measure_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the vertex count and length of each line: ``(keys, n_points, length_m)``."""
    return lines.groupBy(*keys).agg(
        F.sum(new_vertex_count()).alias("n_points"),
        F.sum(line_length(col("geom"))).alias("length_m"),
    )


def line_links(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair of distinct consecutive vertices, replacing ``part, geom`` with ``pos, x1, y1, x2, y2``."""
    links = _parts_to_links(
        _with_first_pos(drop_degenerate_parts(lines), [*by, "line_id"])
    )
    return links.select(*lines.drop("part", "geom").columns, "pos", *ENDS)


def chop_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Split lines like :func:`line_links`, adding a ``link_id`` ordered by line and position, from 0 per ``by`` group.

    Only the per-part link counts are sorted. Link ids are derived from the running total of those counts.
    """
    parts = drop_degenerate_parts(lines)
    keys = [*by, "line_id", "part"]
    counts = parts.select(*keys, (size("geom") - 1).alias("_n_links"))
    offsets = running_totals(
        counts, ["line_id", "part"], {"_first_id": col("_n_links")}, by
    )
    line_start_id = F.min("_first_id").over(Window.partitionBy(*by, "line_id"))
    offsets = offsets.select(
        *keys, "_first_id", (col("_first_id") - line_start_id).alias("_first_pos")
    )
    links = _parts_to_links(parts.join(offsets, keys))
    return links.select(
        *by, expr("_first_id + _index AS link_id"), "line_id", "pos", *ENDS
    )


def drop_degenerate_parts(lines: DataFrame) -> DataFrame:
    """Drop zero-length parts and remove consecutive duplicate vertices from the rest."""
    has_length = expr("exists(geom, vertex -> vertex != geom[0])")
    return lines.filter(has_length).withColumn(
        "geom", drop_consecutive_duplicates(col("geom"))
    )


def _parts_to_links(parts: DataFrame) -> DataFrame:
    pairs = parts.select(
        "*", posexplode(vertex_pairs(col("geom"))).alias("_index", "_pair")
    )
    endpoint_columns = dict(
        zip(ENDS, map(col, ("_pair.a.x", "_pair.a.y", "_pair.b.x", "_pair.b.y")))
    )
    return pairs.withColumns(
        {"pos": col("_first_pos") + col("_index"), **endpoint_columns}
    )


def _with_first_pos(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_first_pos``, the vertex offset of each part within its line.

    The window runs over part sizes only, which avoids shuffling all of a line's vertices into one partition.
    """
    if parts.filter("part > 0").isEmpty():
        return parts.withColumn("_first_pos", lit(0).cast("long"))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = parts.select(
        *keys,
        "part",
        F.sum(size("geom") - 1).over(preceding_window).alias("_first_pos"),
    )
    return parts.join(
        materialize(offsets.filter("part > 0")), [*keys, "part"], "left"
    ).fillna(0, ["_first_pos"])
