"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from streetloom.cli import main
from streetloom.sources.layers import read_export
from tests.helpers import LINKS_SCHEMA, create_df, write_files, collect_sorted


def test_links_command_repairs_and_exports_with_given_options(spark, store, tmp_path):
    create_df(
        spark, [(1, 0, 0, 20, 0), (2, 2, 1, 2, 6), (3, 18, 1, 18, 6)], LINKS_SCHEMA
    ).write.parquet(str(tmp_path / "links"))
    options = "--srid 2154 --snap 1 --split chain --name streets --export wkt"
    main(["links", str(tmp_path / "links"), store.root.uri, *options.split()])
    assert store.info("streets").properties["srid"] == 2154
    assert collect_sorted(read_export(store, "segments_wkt"), "segment_id") == [
        ("1-1",),
        ("1-2",),
        ("1-3",),
        ("2",),
        ("3",),
    ]


def test_feed_command_builds_network_after_schema_override(store, tmp_path):
    # A synthetic feed with string route ids, plus a sibling feed that must be ignored.
    files = {
        "town/shapes.txt": "h\na,45,-75,1\na,45.5,-75,2",
        "town/routes.txt": "h\nX1,3",
        "other/shapes.txt": "h\nx",
    }
    write_files(tmp_path, files)
    command = ["feed", str(tmp_path / "town"), store.root.uri, "--srid", "32618"]
    with pytest.raises(ValueError, match="record 1 of routes.txt is bad: field_count"):
        main(command)
    main([*command, "--schema", "routes", "route_id, route_type int"])
    assert collect_sorted(store.read("routes")) == [("X1", 3)]
    assert collect_sorted(store.read("network"), "x1", "y1") == [
        pytest.approx((500_000, 4_982_950.4), abs=0.001)
    ]


def test_unsupported_projection_fails_fast(tmp_path):
    with pytest.raises(ValueError, match="cannot project"):
        main(["feeds", str(tmp_path / "in"), str(tmp_path / "out"), "--srid", "3857"])
    assert not list(tmp_path.iterdir())
