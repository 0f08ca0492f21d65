"""Check grid joins, near-duplicate detection and clustering against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetloom.analysis import defects, inspection
from streetloom.operators import duplicates
from streetloom.operators.clustering import cluster_points
from streetloom.operators.spatial import points_near_segments
from streetloom.plans.network import NetworkBuild
from streetloom.settings import LAYER_SETTINGS
from tests import brute_force
from tests.helpers import LINKS_SCHEMA, create_df, collect_sorted, generate_links

POINTS_SCHEMA = "id long, x double, y double"

# Generate coordinates on or near grid cell boundaries, where the join is most likely to miss a pair.
coordinates = st.builds(
    lambda cell, eighths: cell * 64.0 + eighths / 8,
    st.integers(-3, 3),
    st.integers(-5, 5),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    points=st.lists(st.tuples(coordinates, coordinates), min_size=30, max_size=60),
    segments=st.lists(st.tuples(*[coordinates] * 4), min_size=30, max_size=60),
    reach=st.sampled_from([0.0, 0.4, 0.5, 70.0]),
)
def test_grid_join_finds_every_pair_once(spark, points, segments, reach):
    pairs_df = points_near_segments(
        create_df(
            spark, [(i, *point) for i, point in enumerate(points)], POINTS_SCHEMA
        ),
        create_df(
            spark,
            [(j, *endpoints) for j, endpoints in enumerate(segments)],
            LINKS_SCHEMA,
        ),
        reach,
    )
    assert collect_sorted(pairs_df, "id", "link_id") == [
        (i, j)
        for i, point in enumerate(points)
        for j, endpoints in enumerate(segments)
        if brute_force.distance_to_segment(point, endpoints) <= reach
    ]


@pytest.mark.parametrize("radius", [0.0, 0.25])
def test_near_duplicates_match_brute_force(either, radius):
    links = generate_links(seed=3, n=300)
    min_neighbour_ids = {
        a: min(neighbours)
        for a, neighbours in brute_force.neighbours(
            brute_force.midpoints(links), 2 * radius
        ).items()
    }
    links_df = create_df(either, links, LINKS_SCHEMA)
    assert collect_sorted(duplicates.drop_near_duplicates(links_df, radius)) == sorted(
        link for link in links if min_neighbour_ids[link[0]] == link[0]
    )
    explained_df = duplicates.explain_near_duplicates(links_df, radius)
    expected = sorted((a, b if b < a else None) for a, b in min_neighbour_ids.items())
    assert collect_sorted(explained_df, "link_id", "suppressed_by") == expected


def test_near_duplicate_groups_are_transitive(cramped):
    links = generate_links(seed=4, n=150)
    group_ids = brute_force.lowest_connected(
        brute_force.neighbours(brute_force.midpoints(links), 0.5)
    )
    sizes = Counter(group_ids.values())
    groups_df = inspection.group_near_duplicates(
        create_df(cramped, links, LINKS_SCHEMA), 0.25
    )
    assert collect_sorted(groups_df, "link_id", "group_id", "group_size") == sorted(
        (a, g, sizes[g]) for a, g in group_ids.items()
    )


@pytest.mark.parametrize("min_points", [2, 5])
def test_clusters_match_brute_force_dbscan(cramped, min_points):
    rng = random.Random(min_points)
    coords = [(rng.randint(-70, 70) / 8, rng.randint(-70, 70) / 8) for _ in range(300)]
    coords += (
        [(30 + rng.random() / 4, 30 + rng.random() / 4) for _ in range(60)]
        + [(50.0, 50.0)] * 2
        + [(60.0, 60.0)]
    )
    points = dict(zip(rng.sample(range(1000), len(coords)), coords))
    clustered_df = cluster_points(
        create_df(cramped, [(i, *p) for i, p in points.items()], POINTS_SCHEMA),
        1.0,
        min_points,
    )
    expected = brute_force.dbscan(points, 1.0, min_points)
    assert collect_sorted(clustered_df, "id", "kind", "cluster_id") == sorted(
        (i, *label) for i, label in expected.items()
    )


def test_cliques_merge_through_non_representative_points(spark):
    points = [
        (1, 0.0, 0.0),
        (3, 0.6, 0.0),
        (4, 1.5, 0.0),
        (2, 2.05, 0.0),
        (5, 10.0, 0.0),
    ]
    clustered_df = cluster_points(create_df(spark, points, POINTS_SCHEMA), 1.0, 2)
    assert collect_sorted(clustered_df, "id", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, None),
    ]


def test_unnoded_crossings_match_brute_force(cramped):
    links = generate_links(seed=5)
    expected = []
    for (a, *p), (b, *q) in combinations(sorted(links), 2):
        (dx, dy), (ex, ey), (gx, gy) = (
            (m[2] - m[0], m[3] - m[1]) for m in (p, q, p[:2] + q[:2])
        )
        if cross_product := Fraction(dx * ey - dy * ex):
            t, u = (
                Fraction(gx * ey - gy * ex) / cross_product,
                Fraction(gx * dy - gy * dx) / cross_product,
            )
            if (
                min(
                    min(f, 1 - f) * brute_force.distance(m[:2], m[2:])
                    for f, m in ((t, p), (u, q))
                )
                > 0.4
            ):
                expected.append((a, b))
    assert (
        collect_sorted(
            defects.find_unnoded_crossings(
                create_df(cramped, links, LINKS_SCHEMA), 0.4
            ),
            "link_a",
            "link_b",
        )
        == expected
    )


def test_finds_crossings_of_links_with_extreme_coordinates(spark):
    long_links = [
        (1, 0, 0, 1e12, 0),
        (2, 5e11, -1e9, 5e11, 1e9),
        (3, 0, -2e11, 8e11, 2e11),
    ]
    short_links = [
        (4, 100, -5, 100, 5),
        (5, 9e11, -5, 9e11, 5),
        (6, 95, 2, 105, 2),
        (7, 300, 1, 300, 9),
    ]
    crossings = collect_sorted(
        defects.find_unnoded_crossings(
            create_df(spark, long_links + short_links, LINKS_SCHEMA), 0.4
        )
    )
    assert [row[:2] for row in crossings] == [(1, 2), (1, 3), (1, 4), (1, 5), (4, 6)]
    assert [row[2] for row in crossings] == pytest.approx([5e11, 4e11, 100, 9e11, 100])


def test_dangling_endpoints_ignore_duplicate_and_zero_length_links(spark):
    links = [
        (1, 0, 0, 10, 0),
        (2, 10, 0, 0, 0),
        (3, 4, 2, 4, 20),
        (4, 4, 20, 4, 20),
        (5, 10.25, 0, 30, 0),
    ]
    dangling_df = defects.find_dangling_endpoints(
        create_df(spark, links, LINKS_SCHEMA), snap=0.4, reach=3.0
    )
    assert collect_sorted(
        dangling_df, "link_id", "is_end", "gap_m", "near_link_id"
    ) == [
        (1, False, None, None),
        (3, False, 2.0, 1),
        (3, True, None, None),
        (5, True, None, None),
    ]


def test_grid_join_and_repair_handle_extreme_coordinates(spark, store):
    links = [
        (1, 0, 0, 1e12, 0),
        (2, 1e9, 1e9, 0, 0),
        (3, 7e11, 0.25, 7e11, 9),
        (4, 5e8, 5e8 + 0.25, 5e8, 5e8 + 9),
    ]
    links += [
        (5, 30, 0.375, 30, 9),
        (6, 60, 0.5, 60, 9),
        (7, -1e12, 20, 10, 20),
        (8, -5, 20.25, -5, 29),
    ]
    points = sorted({point for link in links for point in (link[1:3], link[3:])})
    pairs_df = points_near_segments(
        create_df(spark, points, "x double, y double"),
        create_df(spark, links, LINKS_SCHEMA),
        0.4,
    )
    expected = [
        (*p, link[0])
        for p in points
        for link in links
        if brute_force.distance_to_segment(p, link[1:]) <= 0.4
    ]
    assert (
        collect_sorted(pairs_df, "x", "y", "link_id") == expected
        and len(expected) == 2 * len(links) + 4
    )

    network = NetworkBuild(store, LAYER_SETTINGS).repair(
        create_df(spark, links, LINKS_SCHEMA)
    )
    assert set(collect_sorted(network.segments, "link_id")) == {
        link[:1] for link in links
    }
