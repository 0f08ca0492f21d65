"""A distance join replicates typical street links to only a few grid cells."""

from __future__ import annotations

import random

from streetloom.operators import spatial
from tests.helpers import LINKS_SCHEMA, create_df, collect_sorted


def test_average_link_replication_factor_is_below_two(spark, monkeypatch):
    rng = random.Random(8)
    row_counts = []
    original_join = spatial.balanced_join

    def spy_join(points, segments, on):
        row_counts.append(segments.count())
        return original_join(points, segments, on)

    monkeypatch.setattr(spatial, "balanced_join", spy_join)
    start_points = [
        (500.0 * n + rng.randrange(256), float(rng.randrange(256))) for n in range(400)
    ]
    links = create_df(
        spark,
        [(n, x, y, x + 32, y + 24) for n, (x, y) in enumerate(start_points)],
        LINKS_SCHEMA,
    )
    pairs = spatial.points_near_segments(
        create_df(spark, start_points, "x double, y double"), links, reach=9.0
    )
    assert collect_sorted(pairs, "link_id", "x", "y") == [
        (n, *point) for n, point in enumerate(start_points)
    ]
    assert row_counts[0] < 2 * len(start_points)
