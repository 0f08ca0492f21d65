"""Tests for model fitting on small datasets with known results."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import expr

from streetloom.learning import (
    centre_lines,
    route_mode,
    run_times,
    snap_tolerance,
    zones,
)
from streetloom.learning.centre_lines import fit_centre_lines
from streetloom.learning.map_matching import match_lines
from streetloom.sources.tables import as_lines
from tests.helpers import LINES_SCHEMA, LINKS_SCHEMA, create_df, collect_sorted

HOPS_SCHEMA = (
    "trip_id string, stop_sequence int, departure_secs long, from_stop string, to_stop string,"
    " secs long, distance_m double"
)


def test_run_time_prediction_holds_out_target_trip(spark):
    typical = [
        (f"t{i}", 1, 3600 * (i % 2), "a", "b", 60 + 30 * (i % 2), 500)
        for i in range(40)
    ]
    outliers = [("odd", i, 0, "c", "d", 9999, 510) for i in range(50)] + [
        ("far", 1, 0, "e", "f", 7777, 1e5)
    ]
    predicted = dict(
        collect_sorted(
            run_times.predict_run_times(
                create_df(spark, typical + outliers, HOPS_SCHEMA)
            ),
            "trip_id",
            "predicted_secs",
        )
    )
    assert (predicted["t0"], predicted["t1"]) == (60, 90)
    assert 60 <= predicted["odd"] <= 90 and predicted["far"] != 7777
    assert (
        run_times.predict_run_times(create_df(spark, typical[:1], HOPS_SCHEMA))
        .first()
        .predicted_secs
        > 0
    )


def test_classifier_separates_buses_from_slower_and_faster_modes(spark):
    rng = random.Random(12)
    route_types = {i: rng.choice([0, 3, 3, 2]) for i in range(80)}
    speeds = [
        (i, {0: 1, 3: 2, 2: 3}[route_type] + rng.gauss(0, 0.2))
        for i, route_type in route_types.items()
    ]
    features = create_df(spark, speeds, "route_id long, speed double")
    edge_cases = [(100, None), (101, 700), (101, 3), (None, 3)]
    routes = create_df(
        spark, [*route_types.items(), *edge_cases], "route_id long, route_type int"
    )
    scores = route_mode.score_bus_routes(routes, features)
    rows = collect_sorted(scores)
    assert [row[:2] for row in rows[-2:]] == [(100, None), (101, True)]
    assert all(0 <= score <= 1 for *_, score in rows)

    bus_scores, other_scores = (
        [score for _, is_bus, score in rows if is_bus is label]
        for label in (True, False)
    )
    auc = np.mean(
        [
            (bus > other) + (bus == other) / 2
            for bus in bus_scores
            for other in other_scores
        ]
    )
    assert (
        route_mode.evaluate_held_out_auc(scores).first().auc == pytest.approx(auc)
        and auc > 0.9
    )

    relabelled = routes.withColumn(
        "route_type", expr("if(route_id = 0, if(route_type = 3, 0, 3), route_type)")
    )
    assert collect_sorted(route_mode.score_bus_routes(relabelled, features))[0] == (
        0,
        not rows[0][1],
        rows[0][2],
    )


def test_routes_are_scored_even_if_all_are_buses(spark):
    routes = create_df(spark, [(1, 3), (2, 3)], "route_id long, route_type int")
    scores = collect_sorted(
        route_mode.score_bus_routes(
            routes, create_df(spark, [], "route_id long, speed double")
        )
    )
    assert len(scores) == 2 and all(0.5 <= score < 1 for *_, score in scores)


def test_zones_are_converged_non_empty_and_deterministic(spark, cramped):
    rng = random.Random(13)
    points = [
        (5e5 + rng.gauss(0, 3000), 5e6 + rng.gauss(0, 1000)) for _ in range(300)
    ] + [(5e5, 5e6)] * 100
    assignments = collect_sorted(
        zones.assign_zones(create_df(spark, points, "x double, y double"), 6)
    )
    assert (
        collect_sorted(
            zones.assign_zones(
                create_df(cramped, points[::-1], "x double, y double"), 6
            )
        )
        == assignments
    )

    coords, zone_ids, assigned_centroids = np.hsplit(np.array(assignments), [2, 3])
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(coords) == len(points) and set(zone_ids.ravel()) == set(range(6))
    assert (
        ((coords[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == zone_ids.ravel()
    ).all()
    min_inertia = sum(
        coords[zone_ids.ravel() == z].var(axis=0).sum() * (zone_ids == z).sum()
        for z in range(6)
    )
    assert min_inertia >= 0.99 * ((coords - assigned_centroids) ** 2).sum()


def test_assigns_one_zone_per_distinct_point_when_fewer_points_than_zones(spark):
    points = create_df(spark, [(1, 1), (1, 1), (5, 5)], "x double, y double")
    assert collect_sorted(zones.assign_zones(points, 16)) == [
        (1, 1, 0, 1, 1),
        (1, 1, 0, 1, 1),
        (5, 5, 1, 5, 5),
    ]
    assert zones.assign_zones(points.limit(0), 16).collect() == []


def test_snap_threshold_minimises_within_class_variance(either):
    rng = random.Random(14)
    small_gaps = [round(rng.lognormvariate(-2, 0.8), 2) + 0.01 for _ in range(60)]
    gaps = sorted(small_gaps + [rng.uniform(1, 9) for _ in range(25)])
    log_gaps = np.log(gaps)
    n_close = min(
        range(1, len(gaps)),
        key=lambda i: log_gaps[:i].var() * i + log_gaps[i:].var() * (len(gaps) - i),
    )
    row = snap_tolerance.suggest_snap_tolerance(
        create_df(either, [(gap,) for gap in gaps], "gap double")
    ).first()
    assert (row.n_gaps, row.n_close) == (85, n_close) and gaps[
        n_close - 1
    ] <= row.snap_m < gaps[n_close]
    assert (row.close_m, row.far_m) == pytest.approx(
        (math.exp(log_gaps[:n_close].mean()), math.exp(log_gaps[n_close:].mean()))
    )


def test_snap_threshold_is_null_for_single_distinct_gap(spark):
    links = [
        (1, 0, 0, 100, 0),
        (2, 100, 0, 0, 0),
        (3, 30, 2, 30, 50),
        (4, 70, 2, 70, 50),
        (5, 50, 0.001, 50, 50),
    ]
    gaps = snap_tolerance.compute_endpoint_gaps(
        create_df(spark, links, LINKS_SCHEMA), 0.01, 10.0
    )
    assert collect_sorted(snap_tolerance.suggest_snap_tolerance(gaps)) == [
        (2, None, None, None, None)
    ]


def test_map_matching_recovers_paths_from_noisy_lines(either):
    rng = random.Random(15)
    node_coords = {
        10 * y + x: (x * 120.0, y * 120.0) for x in range(8) for y in range(4)
    }
    edges = [
        (a, b)
        for a in node_coords
        for b in (a + 1, a + 10)
        if b in node_coords and (a, b) != (33, 34)
    ]
    streets = create_df(
        either,
        [(f"{a}-{b}", a, b, *node_coords[a], *node_coords[b]) for a, b in edges],
        "segment_id string, from_node long, to_node long, x1 double, y1 double, x2 double, y2 double",
    )
    paths = {
        1: [0, 1, 2, 12, 22, 21, 11, 1, 2, 3],
        2: [7, 6, 5, 15, 25, 15, 5, 4],
        3: list(range(30, 38)),
    }

    def generate_trace(nodes):
        points = [
            p
            for a, b in pairwise(nodes)
            for p in np.linspace(node_coords[a], node_coords[b], 5)[:-1]
        ]
        points.append(node_coords[nodes[-1]])
        return [(x + rng.gauss(0, 2), y + rng.gauss(0, 2)) for x, y in points]

    lines = [(line_id, generate_trace(nodes)) for line_id, nodes in paths.items()] + [
        (4, [(9e3, 0), (9e3, 500)]),
        (5, None),
    ]
    matched = match_lines(
        as_lines(create_df(either, lines, LINES_SCHEMA)), streets, reach=20.0
    )
    expected = [
        (line_id, pos, int(line_id == 3 and a > 33), a, b)
        for line_id, nodes in paths.items()
        for pos, (a, b) in enumerate(
            edge for edge in pairwise(nodes) if edge != (33, 34)
        )
    ]
    assert (
        collect_sorted(
            matched, "line_id", "path_pos", "path_no", "from_node", "to_node"
        )
        == expected
    )


def test_fits_one_centre_line_per_street_despite_noise_and_spike(spark):
    rng = random.Random(16)

    def compute_curve_y(x: float) -> float:
        return 30 * math.sin(x / 150)

    def generate_trace(street_y: float, offset: float):
        xs = [0, *(x + rng.uniform(-8, 8) for x in range(25, 600, 25)), 600][
            :: rng.choice([1, -1])
        ]
        return [
            (x, street_y + compute_curve_y(x) + offset + rng.gauss(0, 0.5)) for x in xs
        ]

    traces = [
        generate_trace(street_y, offset)
        for street_y in (0, 40)
        for offset in (-2.5, -1.5, -0.5, 0.5, 1.5, 2.5)
    ]
    traces[3].insert(10, (2000, 3000))
    vertices, spikes = fit_centre_lines(
        as_lines(create_df(spark, [*enumerate(traces), (99, None)], LINES_SCHEMA)),
        spread=6.0,
    )
    fitted = vertices.toPandas()
    assert collect_sorted(spikes) == [(3, 2000, 3000)]
    assert fitted.line_id.nunique() == 2
    for street_y, (_, line) in zip(
        (0, 40), sorted(fitted.groupby("line_id"), key=lambda item: item[1].y.mean())
    ):
        errors = abs(line.y - line.x.map(compute_curve_y) - street_y)
        assert errors.mean() < 0.4 and errors.max() < 1.2
        assert line.x.min() < 5 and line.x.max() > 595


def test_keeps_shared_dead_end_and_removes_spike_at_part_boundary(spark):
    dead_end = [(0, 0), (100, 0), (100, 400), (100, 0), (200, 0)]
    parts = [
        (1, 0, dead_end),
        (2, 0, dead_end),
        (3, 0, [(0, 0), (90, -900)]),
        (3, 1, [(90, -900), (100, 0)]),
    ]
    lines = as_lines(
        create_df(spark, parts, LINES_SCHEMA.replace("geom", "part long, geom"))
    )
    vertices, spikes = fit_centre_lines(lines, spread=6.0)
    assert collect_sorted(spikes) == [(3, 90, -900)]
    assert set(collect_sorted(vertices, "x", "y")) == set(dead_end)


def test_join_pair_count_scales_linearly_with_trace_count(spark, monkeypatch):
    rng = random.Random(17)
    pair_counts = []
    original_join = centre_lines.points_near_segments

    def join_and_count(*args):
        pairs = original_join(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(centre_lines, "points_near_segments", join_and_count)
    for n_traces in (200, 400):
        traces = [
            [(x + rng.uniform(-10, 10), rng.gauss(0, 1)) for x in range(0, 120, 20)]
            for _ in range(n_traces)
        ]
        links = [(*a, *b, 1) for trace in traces for a, b in pairwise(trace)]
        centre_lines._fit_vertices_to_traces(
            create_df(
                spark, links, "x1 double, y1 double, x2 double, y2 double, weight int"
            ),
            6,
        )
    assert pair_counts[1] < 2.4 * pair_counts[0]


def test_route_features_describe_geometry_and_timetable(spark):
    trips = create_df(
        spark,
        [(1, "t", "bend")] * 2 + [(2, "u")],
        "route_id long, trip_id string, shape_id string",
    )
    lines = as_lines(
        create_df(
            spark,
            [("bend", [(0, 0), (30, 0), (30, 40)])],
            LINES_SCHEMA.replace("long", "string"),
        )
    )
    hops = create_df(
        spark,
        [("t", n, 0, "a", "b", 10, 50) for n in (1, 2)] + [("u", 1, 0, "a", "b", 3, 9)],
        HOPS_SCHEMA,
    )
    with_shape, without_shape = (
        route_mode.build_route_features(trips, lines, hops)
        .orderBy("route_id")
        .collect()
    )
    log_inputs = {
        "length": 71,
        "step": math.sqrt(31 * 41),
        "step_spread": math.sqrt(41 / 31),
    }
    log_inputs |= {"hops": 2, "spacing": 51, "run_time": 11, "speed": 6}
    expected = {"route_id": 1, "straightness": 50 / 70} | {
        name: math.log(value) for name, value in log_inputs.items()
    }
    assert with_shape.asDict() == pytest.approx(expected, abs=1e-6)
    assert (without_shape.length, without_shape.hops, without_shape.speed) == (
        None,
        0,
        pytest.approx(math.log(4), abs=1e-6),
    )
