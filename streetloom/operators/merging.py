"""Merge lines end to end wherever exactly two line endpoints meet.

Each line is expanded into two directed lines, each with a pointer to its successor. Pointer jumping then
traverses every chain or ring in a number of passes logarithmic in the length of the longest chain. The traversal
uses only one small row per directed line; the vertices are shuffled once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    posexplode,
    struct,
    when,
)

from streetloom.operators.lines import assemble_lines, drop_degenerate_parts, line_links
from streetloom.operators.skew import lookup
from streetloom.runtime import materialize, materialize_and_count

_JUMPS_PER_PASS = 3


def merge_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge lines and return the result as a line table; see :func:`merged_vertices`."""
    return assemble_lines(merged_vertices(lines, by), [*by, "line_id"])


def merged_vertices(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per vertex of each merged line: ``(line_id, pos, x, y, n_lines)``.

    A merged line inherits the id and direction of its lowest-id input line, and a ring starts where that line starts.
    Crossings and overlaps do not cause lines to be merged or split.
    """
    positions = materialize(compute_chain_positions(lines, by))
    line_counts = positions.groupBy(*by, "merged_id").agg(count("*").alias("n_lines"))
    links = line_links(
        lines.join(
            lookup(positions, line_counts, [*by, "merged_id"]), [*by, "line_id"]
        ),
        by,
    )
    oriented_links = links.selectExpr(
        *by,
        "merged_id AS line_id",
        "n_lines",
        "first_pos + if(reversed, n_links - 1 - pos, pos) AS pos",
        "if(reversed, struct(x2 AS x, y2 AS y), struct(x1 AS x, y1 AS y)) AS start",
        "if(reversed, struct(x1 AS x, y1 AS y), struct(x2 AS x, y2 AS y)) AS end",
    )
    # Emit the end vertex of every link, plus the start vertex of each merged line's first link.
    vertices = oriented_links.select(
        "*", posexplode(array("start", "end")).alias("is_end", "vertex")
    )
    return vertices.filter("is_end = 1 OR pos = 0").selectExpr(
        *by, "line_id", "pos + is_end AS pos", "vertex.x", "vertex.y", "n_lines"
    )


def compute_chain_positions(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each line's ``merged_id``, ``reversed`` flag and link offset (``first_pos``) within the merged line."""
    traversals = _traverse_chains(_build_directed_lines(lines, by), by)
    is_reverse = col("copy.reversed")
    state = struct("lowest", "span", "to_lowest", "is_ring")
    paired_traversals = traversals.groupBy(*by, "copy.line_id", "n_links").agg(
        first(when(~is_reverse, state), ignorenulls=True).alias("ahead"),
        first(when(is_reverse, state), ignorenulls=True).alias("behind"),
    )
    # The traversal towards the start of the merged line gives the number of links preceding this line.
    return (
        paired_traversals.withColumn(
            "reversed",
            expr(
                "if(ahead.lowest.line_id <= behind.lowest.line_id, ahead.lowest.reversed, !behind.lowest.reversed)"
            ),
        )
        .withColumn("back", expr("if(reversed, ahead, behind)"))
        .selectExpr(
            *by,
            "line_id",
            "n_links",
            "least(ahead.lowest.line_id, behind.lowest.line_id) AS merged_id",
            "reversed",
            "if(back.is_ring, back.to_lowest, back.span) - n_links AS first_pos",
        )
    )


def _build_directed_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per line and direction, with its key (``copy``), ``n_links`` and successor (``next``).

    ``next`` is null at the end of a chain.
    """
    line_summaries = (
        drop_degenerate_parts(lines)
        .groupBy(*by, "line_id")
        .agg(
            expr(
                "array(max_by(element_at(geom, -1), part), min_by(geom[0], part)) AS exits"
            ),
            expr("sum(size(geom) - 1) AS n_links"),
        )
    )
    directed_lines = materialize(
        line_summaries.select("*", posexplode("exits").alias("way", "exit")).selectExpr(
            *by,
            "struct(line_id, way = 1 AS reversed) AS copy",
            "n_links",
            "exit.x",
            "exit.y",
        )
    )
    junctions = directed_lines.groupBy(*by, "x", "y").agg(
        count("*").alias("n_ends"),
        F.min("copy").alias("one"),
        F.max("copy").alias("other"),
    )
    successors = (
        junctions.filter("n_ends = 2")
        .selectExpr(*by, "stack(2, one, other, other, one) AS (copy, oncoming)")
        .selectExpr(
            *by,
            "copy",
            "struct(oncoming.line_id, !oncoming.reversed AS reversed) AS next",
        )
    )
    return directed_lines.drop("x", "y").join(successors, [*by, "copy"], "left")


def _traverse_chains(directed_lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Traverse the chain from each directed line, inclusive, using pointer jumping.

    ``span`` counts the links visited, ``lowest`` is the minimum directed line key visited, and ``to_lowest`` counts
    the links up to the end of that line. Reaching ``lowest`` twice means the chain is a ring and is fully traversed.
    """
    n_links = col("n_links")
    initial_state = directed_lines.withColumns(
        {
            "lowest": col("copy"),
            "span": n_links,
            "to_lowest": n_links,
            "is_ring": lit(False),
        }
    )
    is_active = col("next").isNotNull()
    current, n_active = materialize_and_count(initial_state, is_active)
    finished = current.limit(0)
    while n_active:
        targets = finished.unionByName(current).select(
            *by,
            col("copy").alias("next"),
            struct("next", "lowest", "span", "to_lowest", "is_ring").alias("far"),
        )
        finished = finished.unionByName(current.filter(~is_active))
        active = current.filter(is_active)
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, targets, by)
        current, n_active = materialize_and_count(active, is_active)
    return finished.unionByName(current)


def _jump_pointers(
    directed_lines: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Finished rows join on their own key and discard the match, which avoids skew from null join keys.
    keyed = directed_lines.withColumns(
        {"is_open": col("next").isNotNull(), "next": coalesce("next", "copy")}
    )
    joined = keyed.join(targets, [*by, "next"]).withColumn(
        "far", expr("if(is_open, far, NULL)")
    )
    is_ring_sql = "coalesce(is_ring OR far.is_ring OR far.lowest = lowest, false)"
    return joined.selectExpr(
        *by,
        "copy",
        "n_links",
        f"if({is_ring_sql}, NULL, far.next) AS next",
        "least(lowest, far.lowest) AS lowest",
        "span + coalesce(far.span, 0) AS span",
        "if(far.lowest < lowest, span + far.to_lowest, to_lowest) AS to_lowest",
        f"{is_ring_sql} AS is_ring",
    )
