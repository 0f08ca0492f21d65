"""Tests for building, splitting and merging lines."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from streetloom.functions.projection import Projection
from streetloom.operators.lines import (
    chop_lines,
    line_links,
    line_vertices,
    measure_lines,
)
from streetloom.operators.merging import merged_vertices
from streetloom.operators.shapes import route_lines
from streetloom.sources.tables import as_lines
from tests.helpers import LINES_SCHEMA, SHAPES_SCHEMA, create_df, collect_sorted

PLANAR = Projection(32618, 32618)


def test_orders_points_by_sequence_then_position_with_nulls_last(either):
    ordered = [
        ("a", *point)
        for point in [(0, 5, -3), (1, 9, 4), (2, 1, 4), (2, 1, 4), (3, 3, 2**31 - 1)]
    ]
    ordered.append(("a", 0, 0, None))
    skipped = [
        ("a", None, 1, 5),
        ("a", math.nan, 1, 6),
        (None, 1, 1, 1),
        ("no points", None, None, 1),
    ]
    lines = route_lines(
        create_df(either, skipped + ordered[::-1] + [("A", 7, 7, 1)], SHAPES_SCHEMA),
        PLANAR,
    )
    expected = [("A", 0, 7, 7)] + [
        ("a", pos, lon, lat) for pos, (_, lat, lon, _) in enumerate(ordered)
    ]
    assert collect_sorted(line_vertices(lines, ["line_id"])) == expected


def test_splits_long_lines_into_parts_without_data_loss(cramped):
    paths = {
        "a": [0, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 6, 7],
        "b": [0, 1, 2, 3, 4],
        "c": [9] * 6 + [8],
        "d": [1],
    }
    shapes = [
        (name, 0, x, i) for name, path in paths.items() for i, x in enumerate(path)
    ]
    lines = route_lines(create_df(cramped, shapes, SHAPES_SCHEMA), PLANAR)
    assert collect_sorted(lines.groupBy("line_id").count()) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("d", 1),
    ]
    assert collect_sorted(measure_lines(lines, ["line_id"])) == [
        ("a", 13, 7),
        ("b", 5, 4),
        ("c", 7, 1),
        ("d", 1, 0),
    ]
    expected_links = [
        (name, pos, *link)
        for name in paths
        for pos, link in enumerate(pairwise(dict.fromkeys(paths[name])))
    ]
    assert collect_sorted(
        chop_lines(lines), "link_id", "line_id", "pos", "x1", "x2"
    ) == [(i, *link) for i, link in enumerate(expected_links)]
    assert (
        collect_sorted(line_links(lines), "line_id", "pos", "x1", "x2")
        == expected_links
    )


def test_skips_invalid_vertices_and_degenerate_lines(spark):
    dirty_vertices = [
        (0, 0),
        None,
        (None, 1),
        (math.inf, 1),
        (math.nan, 1),
        (-0.0, 0),
        (3, 4),
    ]
    lines = as_lines(
        create_df(
            spark,
            [
                (1, None),
                (2, []),
                (3, [(1, 1)]),
                (4, [(1, 1), (1, 1)]),
                (9, dirty_vertices),
            ],
            LINES_SCHEMA,
        )
    )
    assert collect_sorted(chop_lines(lines)) == [(0, 9, 0, 0, 0, 3, 4)]


@pytest.mark.parametrize(
    "schema",
    ["line_id long", "line_id long, geom string", "line_id long, geom array<double>"],
)
def test_rejects_missing_or_mistyped_geometry_column(spark, schema):
    with pytest.raises(ValueError, match="geom"):
        as_lines(create_df(spark, [], schema))


def merged(spark, lines) -> dict:
    result = {}
    for line_id, _, x, y, n_lines in collect_sorted(
        merged_vertices(as_lines(create_df(spark, lines, LINES_SCHEMA)))
    ):
        result.setdefault((line_id, n_lines), []).append((x, y))
    return result


def test_merges_lines_only_where_exactly_two_endpoints_meet(spark):
    pair = [(1, [(0, 0), (1, 0)]), (2, [(2, 0), (1, 0)])]
    fork = [(3, [(0, 5), (1, 5)]), (4, [(2, 5), (1, 5)]), (5, [(1, 5), (1, 6)])]
    ring_with_spur = [(6, [(0, 9), (1, 9), (1, 8), (0, 9)]), (7, [(0, 9), (-1, 9)])]
    ring = [(8, [(5, 5), (6, 5), (6, 6), (5, 5)])]
    unchanged = {
        (line_id, 1): points for line_id, points in fork + ring_with_spur + ring
    }
    assert merged(spark, pair + fork + ring_with_spur + ring) == {
        (1, 2): [(0, 0), (1, 0), (2, 0)],
        **unchanged,
    }


def test_merges_multipart_lines_as_whole_lines(cramped):
    paths = {"a": range(10), "b": range(19, 8, -1)}
    shapes = create_df(
        cramped,
        [(name, 0, x, i) for name in paths for i, x in enumerate(paths[name])],
        SHAPES_SCHEMA,
    )
    assert collect_sorted(merged_vertices(route_lines(shapes, PLANAR))) == [
        ("a", x, x, 0, 2) for x in range(20)
    ]


def test_reassembles_shuffled_chains_and_rings(cramped):
    rng = random.Random(6)
    ids = iter(rng.sample(range(10_000), 1000))
    lines, expected = [], {}
    chains = [(n, False) for n in (150, 2, 17)] + [(n, True) for n in (2, 3, 16, 70)]
    for y, (n, is_ring) in enumerate(chains):
        path = [(x, y) for x in range(2 * n)] + [(0 if is_ring else 2 * n, y)]
        pieces = [(next(ids), i, rng.choice([1, -1])) for i in range(n)]
        lines += [
            (line_id, path[2 * i : 2 * i + 3][::direction])
            for line_id, i, direction in pieces
        ]
        min_line_id, i, direction = min(pieces)
        start = 2 * i + (direction < 0) * 2
        expected[min_line_id, n] = (
            path[start:] + path[1 : start + 1] if is_ring else path
        )[::direction]
    assert merged(cramped, lines) == expected
