"""Tests for shortest paths between stops."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest
from streetloom.operators.routing import shortest_paths
from tests import brute_force
from tests.helpers import create_df, collect_sorted

ENDPOINTS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"


def test_shortest_paths_across_blocks_match_brute_force(cramped):
    rng = random.Random(3)
    coords = {
        10 * y + x: (99 * x + 60 * rng.random(), 99 * y + 60 * rng.random())
        for x in range(8)
        for y in range(5)
    }
    adjacent_pairs = [
        (a, b)
        for a in coords
        for b in (a + 1, a + 10)
        if b in coords and (b - a == 10 or a % 10 != 3 or a > 40)
    ]
    edges = [(a, b, math.dist(coords[a], coords[b])) for a, b in adjacent_pairs]
    query_pairs = [(3, 4), (0, 47), (0, 1), (0, 0), (25, 11), (40, 7)]
    rows = [(a, b, length, *coords[a], *coords[b]) for a, b, length in edges]
    edges_df = create_df(
        cramped, rows, f"a long, b long, length double, {ENDPOINTS_SCHEMA}"
    )
    actual = collect_sorted(
        shortest_paths(
            edges_df, create_df(cramped, query_pairs, "source long, target long")
        )
    )

    assert [row[:2] for row in actual] == sorted(query_pairs)
    segments = {frozenset((coords[a], coords[b])) for a, b in adjacent_pairs}
    for source, target, cost, path in actual:
        polyline = [coords[source], *map(tuple, path)]
        assert cost == pytest.approx(
            brute_force.shortest_path_costs({source: 0}, edges)[target]
        )
        assert cost == pytest.approx(
            sum(math.dist(*segment) for segment in pairwise(polyline))
        )
        assert (
            polyline[-1] == coords[target]
            and set(map(frozenset, pairwise(polyline))) <= segments
        )
