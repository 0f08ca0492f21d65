"""Lines are matched to segments without shuffling a row for each pair."""

from __future__ import annotations

from streetloom.analysis.routes import match_segments_to_lines
from tests.helpers import create_df, collect_sorted, get_shuffles


def test_shape_segment_pairs_are_generated_after_last_shuffle(either):
    paths = {f"copy {n}": [(0, 0), (100, 0), (200, 0)][:: (-1) ** n] for n in range(9)}
    paths |= {
        "half": [(0, 1), (100, 1)],
        "detour": [(0, 0), (50, 30), (100, 0)],
        "point": [(0, 0)],
    }
    lines = [
        (name, 0, [{"x": x, "y": y} for x, y in points])
        for name, points in paths.items()
    ]
    segments = [("west", 0, 0, 100, 0), ("middle", 50, 0, 150, 0)]
    matches = match_segments_to_lines(
        create_df(
            either,
            lines,
            "line_id string, part long, geom array<struct<x double, y double>>",
        ),
        create_df(
            either,
            segments,
            "segment_id string, x1 double, y1 double, x2 double, y2 double",
        ),
        reach=1.0,
    )
    assert not any(
        "shape_id" in keys or "line_id" in keys for keys, _ in get_shuffles(matches)
    )
    copy_matches = [
        (f"copy {n}", name, 100) for n in range(9) for name in ("middle", "west")
    ]
    assert collect_sorted(matches) == [*copy_matches, ("half", "west", 100)]
