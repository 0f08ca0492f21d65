"""Segments that share the same set of shapes are joined to trips only once."""

from __future__ import annotations

from streetloom.analysis import routes
from tests.helpers import create_df, collect_sorted


def test_joins_one_representative_segment_per_corridor(spark, monkeypatch):
    row_counts = []
    original_join = routes.balanced_join
    monkeypatch.setattr(
        routes,
        "balanced_join",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    matches = [(shape, f"{n:02}", float(n)) for n in range(40) for shape in "ab"] + [
        ("unused", "40", 1.0)
    ]
    trips = [
        (1, "t1", "a"),
        (1, "t1", "a"),
        (2, "t2", "a"),
        (1, "t3", "b"),
        (None, "t4", "b"),
    ]
    usage = routes.compute_segment_usage(
        create_df(
            spark, matches, "shape_id string, segment_id string, length_m double"
        ),
        create_df(spark, trips, "route_id long, trip_id string, shape_id string"),
    )
    assert collect_sorted(usage) == [(f"{n:02}", n, 2, 2, 4) for n in range(40)] + [
        ("40", 1, 1, 0, 0)
    ]
    assert row_counts == [3]
