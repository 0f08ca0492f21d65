"""Long paths from a single hub are found without carrying their geometry through the search."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from streetloom.operators import routing
from tests import brute_force
from tests.helpers import create_df, collect_sorted, session_with_limits


def test_search_labels_exclude_geometry_and_paths_keep_all_vertices(spark, monkeypatch):
    rng, node_pairs, materialized_columns, original_materialize = (
        random.Random(5),
        [],
        [],
        routing.materialize,
    )
    coords = {n: (n % 6 * 90.0, n // 6 * 90.0) for n in range(36)}
    for a, b in [
        (a, b)
        for a in coords
        for b in coords
        if a < b and math.dist(coords[a], coords[b]) == 90
    ]:
        mid_node, leaf_node = len(coords), len(coords) + 1
        x, y = (
            (coords[a][axis] + coords[b][axis]) / 2 + 30 * rng.random()
            for axis in (0, 1)
        )
        coords |= {mid_node: (x, y), leaf_node: (x + 5, y + 5)}
        node_pairs += [(a, mid_node), (b, mid_node), (mid_node, leaf_node), (a, b)][
            : rng.randint(2, 4)
        ]
    edges = [(a, b, math.dist(coords[a], coords[b])) for a, b in node_pairs]
    expected_costs = brute_force.shortest_path_costs({14: 0}, edges)
    targets = sorted(expected_costs)[::7]
    monkeypatch.setattr(
        routing,
        "materialize",
        lambda df: materialized_columns.append(set(df.columns))
        or original_materialize(df),
    )

    session = session_with_limits(spark, graphBlockEdges=70)
    schema = "a long, b long, length double, x1 double, y1 double, x2 double, y2 double"
    edges_df = create_df(
        session,
        [(a, b, length, *coords[a], *coords[b]) for a, b, length in edges],
        schema,
    )
    pairs_df = create_df(
        session, [(14, target) for target in targets], "source long, target long"
    )
    actual = collect_sorted(routing.shortest_paths(edges_df, pairs_df))

    assert not any({"sender", "way"} <= columns for columns in materialized_columns)
    assert [row[1] for row in actual] == targets
    for _, target, cost, path in actual:
        line = [coords[14], *map(tuple, path)]
        assert [
            cost,
            sum(math.dist(*segment) for segment in pairwise(line)),
        ] == pytest.approx([expected_costs[target]] * 2)
        assert line[-1] == coords[target]
