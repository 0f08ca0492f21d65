"""Tests for timetable, shape, route and stop reports, using small tables with hot keys and edge-case rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, pairwise

import pytest

from streetloom.analysis import feed_quality, routes, timetable, variants
from streetloom.functions.projection import Projection
from streetloom.operators.shapes import route_lines, shape_links
from tests.helpers import SHAPES_SCHEMA, STOP_TIMES_SCHEMA, create_df, collect_sorted

PLANAR = Projection(32618, 32618)
TRIPS_SCHEMA = "route_id long, service_id string, trip_id string, shape_id string"


def create_shapes_df(spark, paths: dict):
    """Create a shapes DataFrame from paths given as x-axis positions or ``(x, y)`` points."""
    points = {
        name: [p if isinstance(p, tuple) else (p, 0) for p in path]
        for name, path in paths.items()
    }
    return create_df(
        spark,
        [(name, y, x, i) for name in points for i, (x, y) in enumerate(points[name])],
        SHAPES_SCHEMA,
    )


def test_missing_arrivals_are_interpolated_evenly_and_rounded_down(either):
    times = [None, "0:00:10", "", "late", "0:00:00", *[None] * 9, "0:01:40", None]
    stop_times = [("t", time, "9:00:00", "s", i * i) for i, time in enumerate(times)]
    edge_case_rows = [
        stop_times[1],
        ("t", "1:00:00", None, "s", 5),
        ("t", "2:00:00", None, "s", 5),
        (None, None, None, "s", 1),
    ]
    actual = collect_sorted(
        timetable.interpolate_arrivals(
            create_df(either, edge_case_rows + stop_times, STOP_TIMES_SCHEMA)
        )
    )
    assert [row[3] for row in actual] == [None, 10, 6, 3, *range(0, 101, 10), None]
    assert [row[4] for row in actual[:3]] == ["unknown", "given", "filled"]


def test_hops_connect_only_consecutive_stops(spark):
    trip = [("a", 0), ("b", 10), ("nowhere", 20), ("a", 30), ("b", 50), ("a", 50)]
    stop_times = create_df(
        spark,
        [("t", *[f"1:00:{s:02}"] * 2, stop, i) for i, (stop, s) in enumerate(trip)],
        STOP_TIMES_SCHEMA,
    )
    positions = create_df(
        spark, [("a", 0, 0), ("b", 90, 120)], "stop_id string, x double, y double"
    )
    assert collect_sorted(
        timetable.compute_hop_speeds(timetable.build_trip_hops(stop_times, positions))
    ) == [("a", "b", 2, 150, 15, 36)]


def test_simultaneous_departures_have_zero_headway(spark):
    departures = {"busy": [0, 0, 10, 40], "tied": [5, 5], "once": [7]}
    stop_times = [
        (f"t{i}", None, f"0:00:{s:02}", stop, 1)
        for stop in departures
        for i, s in enumerate(departures[stop])
    ]
    active_trips = create_df(spark, [(f"t{i}",) for i in range(4)], "trip_id string")
    assert collect_sorted(
        timetable.compute_stop_headways(
            active_trips, create_df(spark, stop_times * 2, STOP_TIMES_SCHEMA)
        )
    ) == [
        ("busy", 4, 0, 40, 30, 12.5),
        ("once", 1, 7, 7, None, None),
        ("tied", 2, 5, 5, 0, None),
    ]


def test_trip_in_two_services_is_counted_once_per_day(spark):
    trips = [(1, "a", "t", "long"), (1, "b", "t", "long"), (1, "b", "t", "short")]
    trips += [(1, "a", "u", None), (None, "a", "v", None)]
    dates = [
        ("a", 20240101, 1),
        ("b", 20240101, 1),
        ("a", 20240102, 1),
        ("b", 20240102, 1),
        ("b", 20240102, 2),
    ]
    service = timetable.compute_daily_route_service(
        create_df(spark, trips * 2, TRIPS_SCHEMA),
        create_df(
            spark,
            [*dates, ("a", 20240230, 1)],
            "service_id string, service_date int, exception_type int",
        ),
        create_df(
            spark, [("long", 100), ("short", 7)], "shape_id string, length_m double"
        ),
    )
    assert collect_sorted(service) == [
        (dt.date(2024, 1, 1), 1, 2, 107),
        (dt.date(2024, 1, 2), 1, 2, 100),
    ]


def test_expand_frequencies_deduplicates_runs_in_overlapping_periods(spark):
    periods = [
        ("t", "0:00:00", "0:01:00", 30),
        ("t", "0:00:30", "0:00:51", 20),
        ("t", "2:00:00", "1:00:00", 5),
    ]
    periods += [
        ("t", "1:00:00", "1:00:00", 5),
        ("t", "1:00:00", "2:00:00", 0),
        ("t", "x", "2:00:00", 5),
    ]
    frequencies = create_df(
        spark,
        periods,
        "trip_id string, start_time string, end_time string, headway_secs int",
    )
    assert collect_sorted(timetable.expand_frequencies(frequencies)) == [
        ("t", 0, 30, 1),
        ("t", 30, 20, 2),
        ("t", 50, 20, 3),
    ]


def test_reports_shape_quality_issues(cramped):
    rows = [("ring", 0, x, i // 2) for i, x in enumerate([0, 0, 3, 3, 9, 9, 0, 0])] + [
        ("ring", None, 0, 9)
    ]
    rows += [("dot", 1, 1, None), ("lost", None, None, 1)]
    assert collect_sorted(
        feed_quality.profile_shape_quality(
            create_df(cramped, rows, SHAPES_SCHEMA), PLANAR
        )
    ) == [
        ("dot", 1, 1, 1, 0, None, False),
        ("lost", 1, 0, 0, 0, None, False),
        ("ring", 9, 8, 4, 4, 9, True),
    ]


def test_finds_duplicate_shapes(cramped):
    street = list(range(12))
    paths = {
        "b": street,
        "a": street[::-1],
        "c": sorted(street * 2),
        "there and back": [0, 1, 0],
        "same": [0, 1, 0],
    }
    paths |= {"ring": [0, 1, 2, 0], "ring from elsewhere": [1, 2, 0, 1], "dot": [4, 4]}
    assert collect_sorted(
        variants.find_duplicate_shapes(create_shapes_df(cramped, paths), PLANAR)
    ) == [
        ("a", "a", 3, False),
        ("b", "a", 3, True),
        ("c", "a", 3, True),
        ("ring", "ring", 1, False),
        ("ring from elsewhere", "ring from elsewhere", 1, False),
        ("same", "same", 2, False),
        ("there and back", "same", 2, False),
    ]


def test_find_similar_shapes_matches_brute_force_jaccard(cramped):
    rng = random.Random(11)
    paths = {
        f"s{i}": list(range(rng.randrange(6), rng.randrange(9, 16)))[
            :: rng.choice([1, -1])
        ]
        for i in range(60)
    }
    links = {name: set(map(frozenset, pairwise(path))) for name, path in paths.items()}
    scores = [
        (a, b, len(links[a] & links[b]) / len(links[a] | links[b]))
        for a, b in combinations(sorted(paths), 2)
    ]
    assert {0.7, 1.0} <= {score for *_, score in scores}
    similar_pairs = variants.find_similar_shapes(
        create_shapes_df(cramped, paths), PLANAR, 0.7
    )
    assert collect_sorted(similar_pairs) == [
        (a, b, score) for a, b, score in scores if score >= 0.7
    ]


def test_route_overlap_ignores_link_direction(cramped):
    links = shape_links(
        create_shapes_df(
            cramped, {"out": [0, 10, 30, 10], "back": [70, 30, 10], "unused": [0, 10]}
        ),
        PLANAR,
    )
    trips = create_df(
        cramped,
        [(1, "s", "t", "out"), (2, "s", "u", "back"), (None, "s", "v", "out")] * 5,
        TRIPS_SCHEMA,
    )
    assert collect_sorted(routes.compute_route_overlap(links, trips, PLANAR)) == [
        (1, 2, 1, 20, 20 / 30, 20 / 60)
    ]
    assert collect_sorted(routes.compute_exclusive_length(links, trips, PLANAR)) == [
        (1, 2, 30, 10, 2),
        (2, 2, 60, 40, 2),
    ]
    stop_times = [
        ("t", "63:59:59", None, "s", 1),
        ("t", "64:00:00", None, "s", 2),
        ("u", "64:30:00", None, "s", 1),
    ]
    hourly_overlap = routes.compute_hourly_overlap(
        links, trips, create_df(cramped, stop_times, STOP_TIMES_SCHEMA), PLANAR
    )
    assert collect_sorted(hourly_overlap) == [
        (63, 1, 2, 30),
        (64, 1, 2, 50),
        (64, 2, 1, 20),
    ]


def test_large_route_is_split_across_multiple_rows(cramped):
    lines = route_lines(
        create_shapes_df(cramped, {"b": list(range(10)), "a": [(0, 5), (0, 7)]}), PLANAR
    )
    chunks = routes.collect_route_lines(
        lines,
        create_df(cramped, [(1, "s", "t", "a"), (1, "s", "u", "b")] * 2, TRIPS_SCHEMA),
    )
    parts = [
        part[:2]
        for _, chunk_parts in collect_sorted(chunks, "sheet", "parts")
        for part in chunk_parts
    ]
    assert chunks.count() > 1 and parts == [("a", 0), ("b", 0), ("b", 1), ("b", 2)]
    assert collect_sorted(routes.summarise_route_lines(chunks)) == [
        (1, 2, 12, 11, 0, 0, 9, 7)
    ]
