"""Planar geometry as column expressions.

Throughout the library, a point is stored in columns ``x, y``, and a link or segment runs from ``x1, y1`` to
``x2, y2``. Flat double columns keep the hot paths inside whole-stage code generation.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
)

ENDS = ("x1", "y1", "x2", "y2")

_SQUARED_LENGTH = "((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
_DOT = "((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))"
_CROSS = "((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1))"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(*values: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite. Uses range checks to allow Parquet predicate pushdown."""
    columns = map(_to_column, values)
    return reduce(
        operator.and_,
        ((column > -math.inf) & (column < math.inf) for column in columns),
    )


def distance(
    x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str
) -> Column:
    dx = _to_column(x2) - _to_column(x1)
    dy = _to_column(y2) - _to_column(y1)
    return sqrt(dx * dx + dy * dy)


def length() -> Column:
    """Return the length of the row's segment."""
    return expr(f"sqrt({_SQUARED_LENGTH})")


def midpoint() -> dict[str, Column]:
    """Return the midpoint of the row's segment as columns ``x`` and ``y``."""
    return {"x": expr("(x1 + x2) / 2"), "y": expr("(y1 + y2) / 2")}


def undirected(endpoint_cols: tuple[str, str, str, str] = ENDS) -> dict[str, Column]:
    """Normalize ``endpoint_cols`` to put the smaller endpoint first, so a segment and its reverse compare equal."""
    a1, b1, a2, b2 = endpoint_cols
    is_ordered = f"{a1} < {a2} OR ({a1} = {a2} AND {b1} <= {b2})"
    return {
        name: expr(f"if({is_ordered}, {name}, {other})")
        for name, other in zip(endpoint_cols, (a2, b2, a1, b1))
    }


def distance_to_segment() -> Column:
    """Return the shortest distance from the row's point to its segment, which may have zero length."""
    return expr(
        f"""CASE WHEN {_DOT} <= 0 THEN sqrt((x - x1) * (x - x1) + (y - y1) * (y - y1))
                 WHEN {_DOT} >= {_SQUARED_LENGTH} THEN sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2))
                 ELSE abs({_CROSS}) / sqrt({_SQUARED_LENGTH}) END"""
    )


def position_along() -> Column:
    """Return the scalar projection of the row's point onto its segment.

    The result is negative before the segment's start, and 0 for a zero-length segment.
    """
    return expr(f"coalesce(try_divide({_DOT}, sqrt({_SQUARED_LENGTH})), 0D)")


def nearest_position_along() -> Column:
    """Return the position of the row's point along its segment, clamped between 0 and the segment length."""
    return greatest(lit(0.0), least(position_along(), length()))


def drop_consecutive_duplicates(vertices: Column) -> Column:
    """Remove consecutive duplicates from an array of vertices."""
    return F.filter(
        vertices, lambda vertex, index: ~vertex.eqNullSafe(get(vertices, index - 1))
    )


def vertex_pairs(vertices: Column) -> Column:
    """Return the pairs of consecutive vertices as an array of ``(a, b)`` structs."""
    n_pairs = greatest(size(vertices) - 1, lit(0))
    return arrays_zip(
        F.slice(vertices, 1, n_pairs).alias("a"),
        F.slice(vertices, 2, n_pairs).alias("b"),
    )


def line_length(vertices: Column) -> Column:
    """Return the length of a polyline given as an array of ``(x, y)`` vertices."""
    return aggregate(
        vertex_pairs(vertices),
        lit(0.0),
        lambda total, pair: total
        + distance(pair["a"]["x"], pair["a"]["y"], pair["b"]["x"], pair["b"]["y"]),
    )


def is_closed(vertices: Column) -> Column:
    """Return true if a line's first and last vertices are equal."""
    return get(vertices, 0) == get(vertices, size(vertices) - 1)
