"""Routes are counted per link and hour without shuffling a row for each hour."""

from __future__ import annotations

from streetloom.analysis.routes import compute_hourly_overlap
from streetloom.settings import FEED_SETTINGS
from tests.helpers import STOP_TIMES_SCHEMA, create_df, collect_sorted, get_shuffles


def test_hourly_overlap_does_not_reshuffle_links_by_hour(spark):
    links = [(shape, 45.0, -75.0, 45.5, -75.0) for shape in "ab"]
    stop_times = [
        ("early", "8:10:00"),
        ("early", "9:10:00"),
        ("late", "9:30:00"),
        ("late", "10:30:00"),
    ]
    overlap = compute_hourly_overlap(
        create_df(
            spark,
            links,
            "shape_id string, lat1 float, lon1 float, lat2 float, lon2 float",
        ),
        create_df(
            spark,
            [("early", 1, "a"), ("late", 2, "b")],
            "trip_id string, route_id long, shape_id string",
        ),
        create_df(spark, stop_times, STOP_TIMES_SCHEMA),
        FEED_SETTINGS.projection,
    )
    assert [keys for keys, _ in get_shuffles(overlap) if "lat1" in keys] == [
        "lat1, lon1, lat2, lon2"
    ]
    assert collect_sorted(overlap, "service_hour", "n_routes", "n_links") == [
        (8, 1, 1),
        (9, 2, 1),
        (10, 1, 1),
    ]
