"""Tests for importing and exporting features. The malformed records are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from streetloom.functions.geometry import ENDS
from streetloom.functions.projection import PerRowUtmProjection, to_degrees
from streetloom.plans.layers import (
    convert_layer,
    export_map_layers,
    export_segments,
    import_layer,
    table_to_network,
)
from streetloom.plans.network import NetworkBuild
from streetloom.settings import LAYER_SETTINGS
from streetloom.sources.tables import as_parts
from tests.helpers import LINKS_SCHEMA, create_df, collect_sorted


def feature(link_id, coordinates, geometry_type: str = "LineString") -> str:
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"link_id": link_id, "name": "x"},
            "geometry": geometry,
        }
    )


LINE = [[0, 0], [3, 4]]
FEATURES = [
    ("wkt", '1,"LINESTRING (0 0, 1 1, 0 0)"', "closed"),
    ("wkt", '1,"linestring Z( 0 0 9 ,3E0  4.0 9)"', "loaded"),
    ("geojson", feature(1, LINE), "repeated_id"),
    ("geojson", feature(2**63 - 1, [[0, 0, 5], [3, 4, 5]]), "loaded"),
    ("wkt", '20,"LINESTRING Z (0 0 NaN, 3 4 -Infinity)"', "loaded"),
    ("geojson", feature(21, [[0, 0, 1, 2, 3], [3, 4, 1, 2, 3]]), "loaded"),
    ("wkt", '22,"LINESTRING (0 0, NaN 4)"', "bad_geometry"),
    ("geojson", feature(None, [[0, 0, 1], [0, 0, 2]]), "closed"),
    *(
        ("geojson", feature(link_id, LINE), "bad_id")
        for link_id in (None, "7", "L-7", 7.5, 2**63, True)
    ),
    *(
        ("wkt", f'{link_id},"LINESTRING(0 0,3 4)"', "bad_id")
        for link_id in ("", "L-7", "7.5", 2**63)
    ),
    *(
        ("geojson", feature(3, points), "bad_geometry")
        for points in ([[0, 0]], [[0, 0], [1]], [[0, 0], None], None)
    ),
    ("geojson", feature(3, [[0, 0], [float("nan"), 1]]), "bad_geometry"),
    ("geojson", feature(3, LINE, "MultiPoint"), "bad_geometry"),
    ("geojson", feature(3, LINE)[:-1], "bad_geometry"),
    ("geojson", feature(3, LINE) + " and more", "bad_geometry"),
    *(
        ("wkt", f'3,"{text}"', "bad_geometry")
        for text in ("POINT(0 0)", "LINESTRING EMPTY", "LINESTRING(0 0,1 1e999)")
    ),
    ("wkt", '3,"LINESTRING(0 0,3 4', "bad_geometry"),
    ("wkt", None, "bad_geometry"),
    ("kml", feature(3, LINE), "bad_geometry"),
    (None, feature(3, LINE), "bad_geometry"),
]


def test_import_assigns_first_matching_status_to_each_feature(spark, store):
    rows = [(feature_no, *record[:2]) for feature_no, record in enumerate(FEATURES)]
    features = create_df(
        spark, rows, "feature_no long, feature_format string, feature_text string"
    )
    validated_df = import_layer(store, features, 2154)
    assert collect_sorted(validated_df, "feature_no", "status") == [
        (feature_no, record[2]) for feature_no, record in enumerate(FEATURES)
    ]
    assert collect_sorted(store.read("links")) == [
        (link_id, [(0, 0), (3, 4)]) for link_id in (1, 20, 21, 2**63 - 1)
    ]
    assert store.info("rejected_features").n_rows == len(FEATURES) - 4
    assert store.info("links").properties["srid"] == 2154


@pytest.mark.parametrize("file_format", ["geojson", "wkt"])
def test_exported_segments_round_trip(spark, store, file_format):
    segments = [
        (-5, 0.1 + 0.2, 1e-9, -10_000_000.5, 5039683.630123457, "-5"),
        (2**62, 1.0, 2.0, 3.0, 4.0, "12-1"),
    ]
    df = create_df(spark, segments, f"{LINKS_SCHEMA}, segment_id string")
    export_segments(store, df.limit(1), 2154, [file_format])
    assert (
        collect_sorted(export_segments(store, df, 32618, [file_format]), *df.columns)
        == segments
    )
    assert store.info(f"segments_{file_format}").properties["srid"] == 32618


def test_convert_layer_reads_cleans_and_writes_features(spark, tmp_path):
    records = {
        "geojson": [feature(20, [[0, 0], [10, 0]]), "junk"],
        "wkt": ['30,"LINESTRING(4 0,4 6)"'] * 2,
    }
    for folder, lines in records.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "layer").write_text("\n".join(lines))
    segments = convert_layer(spark, str(tmp_path / "in"), str(tmp_path / "out"), 32618)
    assert collect_sorted(segments, "segment_id", "source_link_id", *ENDS) == [
        ("0-1", 20, 0, 0, 4, 0),
        ("0-2", 20, 10, 0, 4, 0),
        ("1", 30, 4, 0, 4, 6),
    ]
    lines = "".join(
        path.read_text() for path in Path(tmp_path, "out/nodes_geojson").rglob("part-*")
    ).splitlines()
    assert sorted(json.loads(line)["geometry"]["coordinates"] for line in lines) == [
        [0, 0],
        [4, 0],
        [4, 6],
        [10, 0],
    ]


def test_exports_map_layers_as_feature_collections_with_crs(spark, store):
    links = create_df(
        spark,
        [(1, 500_000, 4_982_950.4, 1_000_000, 4_982_950.4), (2, 0, 0, -0.125, 9)],
        LINKS_SCHEMA,
    )
    features = export_map_layers(
        store, NetworkBuild(store, LAYER_SETTINGS).repair(links), 32618
    )

    def read_collection(name: str) -> dict:
        (path,) = Path(store.folders(name)[0].removeprefix("file:")).glob("part-*.json")
        return json.loads(path.read_text())

    projected = read_collection("segments_32618")
    geographic = read_collection("segments_4326")
    assert projected["crs"] == {
        "type": "name",
        "properties": {"name": "urn:ogc:def:crs:EPSG::32618"},
    }
    assert (projected["type"], len(projected["features"]), list(geographic)) == (
        "FeatureCollection",
        2,
        ["type", "features"],
    )
    (segment,) = geographic["features"]
    assert segment["properties"] == {"link_id": 1, "segment_id": "1"}
    assert segment["geometry"]["coordinates"][0] == pytest.approx([-75, 45], abs=1e-8)
    assert collect_sorted(store.read("nodes_without_degrees")) == [(4,)]
    assert collect_sorted(features.groupBy("layer_name", "srid").count()) == [
        ("nodes", 4326, 3),
        ("nodes", 32618, 4),
        ("segments", 4326, 1),
        ("segments", 32618, 2),
    ]


@pytest.mark.parametrize("srid", [32601, 32618, 32760])
def test_utm_coordinates_round_trip_through_degrees(spark, srid):
    points = [
        (x, y, x, y, srid)
        for x in (0, 433_000, 1_000_000)
        for y in (1_300_000, 5_000_000, 9_300_000)
    ]
    df = to_degrees(
        create_df(
            spark, points, "east double, north double, a double, b double, srid int"
        ),
        "a",
        "b",
        srid,
    )
    for row in PerRowUtmProjection(reach=90).apply(df, "b", "a").collect():
        assert (row.x, row.y) == pytest.approx((row.east, row.north), abs=1e-4)


def test_multilinestrings_without_ids_build_same_network_in_any_row_order(spark, store):
    line_type = "array<struct<x double, y double>>"
    street = [(0, 0), (10, 0)]
    side_street = [(4, 0), (4, 6)]
    rows = [
        ([None, [], [(1, 1)], street, [(20, 0), (30, 0)]],),
        ([side_street],),
        (None,),
        ([side_street],),
    ]
    dfs = [
        create_df(spark, data, f"geom array<{line_type}>")
        for data in (rows, rows[::-1], rows[1:])
    ]
    assert collect_sorted(as_parts(dfs[0])) == collect_sorted(as_parts(dfs[1]))
    assert collect_sorted(as_parts(dfs[2])) == collect_sorted(
        as_parts(create_df(spark, [(side_street,)], f"geom {line_type}"))
    )
    dfs[0].createOrReplaceTempView("drawing")
    segments = table_to_network(store, "drawing", "streets", 32618).selectExpr(
        "part_no", "x1 + x2", "y1 + y2"
    )
    assert collect_sorted(segments) == [(0, 8, 6), (3, 4, 0), (3, 14, 0), (4, 50, 0)]
