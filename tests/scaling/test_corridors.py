"""Corridors are computed without materializing every (step, segment) pair."""

from __future__ import annotations

from streetloom.learning import map_matching
from tests.helpers import create_df, collect_sorted

ENDPOINTS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"


def test_materialized_corridors_exclude_geometry_columns(spark, monkeypatch):
    materialized_columns = []
    original_materialize = map_matching.materialize
    monkeypatch.setattr(
        map_matching,
        "materialize",
        lambda df: materialized_columns.append(set(df.columns))
        or original_materialize(df),
    )
    line = ("a", 0, [{"x": 10.0 * n, "y": 1.0} for n in range(31)])
    segments = [(str(n), n, n + 1, 50.0 * n, 0.0, 50.0 * n + 50, 0.0) for n in range(6)]
    matched_df = map_matching.match_lines(
        create_df(
            spark,
            [line],
            "line_id string, part long, geom array<struct<x double, y double>>",
        ),
        create_df(
            spark,
            segments,
            f"segment_id string, from_node long, to_node long, {ENDPOINTS_SCHEMA}",
        ),
        reach=20.0,
    )
    assert collect_sorted(matched_df, "path_pos", "segment_id", "offset_m") == [
        (n, str(n), 1.0) for n in range(6)
    ]
    assert not any(
        "offset_m" in columns and columns & {"step", "x1"}
        for columns in materialized_columns
    )
