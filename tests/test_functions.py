"""Tests for column expressions: projection, time parsing and sketches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import col

from streetloom.functions.digests import estimate_distinct
from streetloom.functions.projection import Projection, project_to_local_utm
from streetloom.functions.times import (
    parse_time_interval,
    parse_time_seconds,
    service_day,
)
from streetloom.settings import Settings
from tests.helpers import create_df

# Latitude, longitude, SRID, easting, northing.
CONTROL_POINTS = [
    (0.0, -75.0, 32618, 500000.000, 0.000),
    (45.0, -75.0, 32618, 500000.000, 4982950.400),
    (-45.0, -75.0, 32718, 500000.000, 5017049.600),
    (45.5017, -73.5673, 32618, 611928.712, 5039683.630),
    (43.6532, -79.3832, 32617, 630378.995, 4834625.701),
    (49.2827, -123.1207, 32610, 491221.771, 5458889.980),
]


def test_projects_control_points_with_millimetre_accuracy(spark):
    points = create_df(
        spark, [point[:2] for point in CONTROL_POINTS], "lat double, lon double"
    )
    for row, expected in zip(
        project_to_local_utm(points, "lat", "lon").collect(),
        CONTROL_POINTS,
        strict=True,
    ):
        assert tuple(row) == pytest.approx(expected, abs=0.001, rel=0)


def test_projects_float32_coordinates_without_rounding(spark):
    row = (
        Projection()
        .apply(
            create_df(spark, [(45.5017, -73.5673)], "lat float, lon float"),
            "lat",
            "lon",
        )
        .first()
    )
    assert (row.x, row.y) == pytest.approx((611928.796, 5039683.782), abs=0.001, rel=0)


def test_invalid_points_project_to_null(spark):
    invalid = [
        (None, -75.0),
        (45.0, None),
        (float("nan"), -75.0),
        (45.0, float("inf")),
        (85.0, -75.0),
        (45.0, 180.0),
    ]
    points = create_df(spark, invalid, "lat float, lon float")
    assert {
        row[2:] for row in project_to_local_utm(points, "lat", "lon").collect()
    } == {(None, None, None)}
    assert {row[2:] for row in Projection().apply(points, "lat", "lon").collect()} == {
        (None, None)
    }


def test_margin_allows_points_outside_utm_zone(spark):
    point = create_df(spark, [(45.0, -71.5)], "lat double, lon double")
    assert Projection().apply(point, "lat", "lon").first().x is None
    assert Projection(margin=1).apply(point, "lat", "lon").first().x > 770_000


def test_equal_srids_pass_coordinates_through(spark):
    row = (
        Projection(2154, 2154)
        .apply(
            create_df(spark, [(6.8e6, 6.5e5)], "lat double, lon double"), "lat", "lon"
        )
        .first()
    )
    assert (row.x, row.y) == (6.5e5, 6.8e6)


@pytest.mark.parametrize(
    "srids", [(4326, 3857), (4269, 32618), (4326, 32661), (4326, 32600), (32618, 4326)]
)
def test_rejects_unsupported_srids(srids):
    with pytest.raises(ValueError, match="cannot project"):
        Projection(*srids)


@pytest.mark.parametrize(
    "options",
    [{"snap": -1}, {"split": "halves"}, {"collapse": "all"}, {"tie": float("nan")}],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        Settings(**options)


def test_parses_valid_times_and_returns_null_for_invalid(spark):
    valid = {
        "25:10:00": 90600,
        "5:10:00": 18600,
        " 05:10:09  ": 18609,
        "99:59:59": 359999,
        "0:00:00": 0,
    }
    invalid = [
        "",
        "5:60:00",
        "5:10:60",
        "5:10",
        "105:10:00",
        "-5:10:00",
        "5:1:00",
        "5:10:00\n",
        "noon",
        None,
    ]
    df = create_df(spark, [(text,) for text in [*valid, *invalid]], "text string")
    for text, secs, interval in df.select(
        "text", parse_time_seconds(col("text")), parse_time_interval(col("text"))
    ).collect():
        assert secs == valid.get(text)
        assert interval == (None if secs is None else dt.timedelta(seconds=secs))


def test_service_day_parses_only_valid_yyyymmdd_dates(spark):
    df = create_df(
        spark,
        [(n,) for n in (20240229, 20230229, 20241301, 240214, -20240214, None)],
        "n int",
    )
    assert [row[0] for row in df.select(service_day(col("n"))).collect()] == [
        dt.date(2024, 2, 29)
    ] + [None] * 5


@pytest.mark.parametrize("n", [5_000, 12_000, 100_000])
def test_distinct_estimates_ignore_order_partitioning_and_duplicates(spark, n):
    dfs = (
        spark.range(0, n, 1, 1),
        spark.range(0, 3 * n, 1, 7).select((col("id") * 7 % n).alias("id")),
    )
    first, second = (df.agg(estimate_distinct("id")).first()[0] for df in dfs)
    assert first == second == pytest.approx(n, rel=0.04)
