"""Tests for connected components across multiple blocks and for edge contraction."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from streetloom.operators.components import connected_components
from streetloom.operators.kernels import contract_edges
from tests import brute_force
from tests.helpers import create_df, collect_sorted

SEGMENTS_SCHEMA = (
    "link_id long, pair_idx long, segment_id string, from_node long, to_node long,"
    " x1 double, y1 double, x2 double, y2 double"
)


def network(spark, node_coords: dict, edges: list):
    """Return the edges as a segments DataFrame and as a list of ``(a, b, length)`` tuples."""
    rows = [
        (i, 1, str(i), a, b, *node_coords[a], *node_coords[b])
        for i, (a, b) in enumerate(edges)
    ]
    return create_df(spark, rows, SEGMENTS_SCHEMA), [
        (a, b, brute_force.distance(node_coords[a], node_coords[b])) for a, b in edges
    ]


def town(spark, grid_size: int):
    """Build a street grid with many tied shortest paths, a few missing streets and one distant, isolated street."""
    rng = random.Random(grid_size)
    node_coords = {
        n: (n % grid_size * 40.0, n // grid_size * 30.0)
        for n in range(grid_size * grid_size)
    } | {900: (5e3, 0.0), 901: (5e3, 9.0)}
    streets = [
        (a, b)
        for a in node_coords
        for b in node_coords
        if a < b and brute_force.distance(node_coords[a], node_coords[b]) <= 40
    ]
    return network(
        spark,
        node_coords,
        [(a, b) for a, b in streets if a == 900 or rng.random() < 0.9],
    )


def test_components_match_brute_force_on_shuffled_chains_and_star(cramped):
    rng = random.Random(9)
    ids = rng.sample(range(5000), 400)
    chains = [
        (a, b, 20.0 * i, 0.0)
        for i, (a, b) in enumerate(pairwise(ids[:300]))
        if i % 120 != 119
    ]
    edges = (
        chains
        + [(ids[300], leaf, -5.0, -5.0) for leaf in ids[301:]]
        + [(7000, 7000, 0.0, 0.0), chains[0]]
    )
    adjacency = defaultdict(list)
    for a, b, *_ in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = connected_components(
        create_df(cramped, edges, "a long, b long, x double, y double")
    )
    assert collect_sorted(labels) == sorted(
        brute_force.lowest_connected(adjacency).items()
    )


def create_street_grid(spark, grid_size: int):
    """Build a grid with one bend per street, dead ends, loops and a single bridge between its two halves."""
    rng = random.Random(grid_size)
    node_coords = {
        n: (n % grid_size * 80.0, n // grid_size * 60.0)
        for n in range(grid_size * grid_size)
    }
    streets = [
        (a, b)
        for a in node_coords
        for b in node_coords
        if a < b and brute_force.distance(node_coords[a], node_coords[b]) <= 80
    ]
    edges = []
    for a, b in streets:
        crosses_midline = b == a + 1 and b % grid_size == grid_size // 2
        if a // grid_size == grid_size // 3 if crosses_midline else rng.random() < 0.9:
            bend, tip, corner = range(len(node_coords), len(node_coords) + 3)
            x, y = (
                (node_coords[a][axis] + node_coords[b][axis]) / 2
                + rng.choice([0, 0, 4])
                for axis in (0, 1)
            )
            node_coords |= {bend: (x, y), tip: (x + 9, y + 7), corner: (x + 2, y + 12)}
            edges += [(a, bend), (bend, b), (bend, tip), (tip, corner), (corner, bend)][
                : rng.choice([2, 2, 3, 4, 5])
            ]
    return network(spark, node_coords, edges)


def test_contract_edges_merges_chains_and_drops_dead_ends_and_loops():
    parallel_paths = [(0, 1), (1, 2), (0, 3), (3, 4), (4, 2)]
    dead_end = [(1, 5), (5, 6), (5, 7)]
    dangling_loop = [(4, 8), (8, 9), (9, 10), (10, 8)]
    ring = [(11, 12), (12, 13), (13, 11)]
    a, b = np.array(parallel_paths + dead_end + dangling_loop + ring).T
    a, b, length = contract_edges(a, b, np.ones(len(a)), np.isin(np.arange(14), [0, 2]))
    assert sorted(zip(np.minimum(a, b), np.maximum(a, b), length)) == [
        (0, 2, 2),
        (0, 2, 3),
    ]
