"""Tests for per-feed UTM zones, city database publishing and the auxiliary tables of a network build."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from streetloom.functions.geometry import ENDS
from streetloom.functions.projection import WGS84, Projection
from streetloom.plans.catalog import describe_database, publish_city
from streetloom.plans.feed import feed_to_network, folders_to_networks
from streetloom.plans.network import NetworkBuild
from streetloom.queries.links import collapse_nodes
from streetloom.runtime import run_concurrently
from streetloom.settings import WORLD_SETTINGS, Settings
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.schemas import DEFAULT_SCHEMAS
from streetloom.sources.store import TableStore
from tests.helpers import (
    SHAPES_SCHEMA,
    STOP_TIMES_SCHEMA,
    create_df,
    write_files,
    collect_sorted,
)


@pytest.fixture
def feed(spark):
    return {
        "shapes": create_df(
            spark,
            [("a", 45, -75, 1), ("a", 45.001, -75, 2), ("a", 0, 0, 3)],
            SHAPES_SCHEMA,
        ),
        "stops": create_df(
            spark, [("s", 45, -75)], "stop_id string, stop_lat float, stop_lon float"
        ),
        "trips": create_df(
            spark,
            [(7, "weekday", "t")],
            "route_id long, service_id string, trip_id string",
        ),
        "stop_times": create_df(
            spark, [("t", "25:00:00", None, "s", 1)], STOP_TIMES_SCHEMA
        ),
    }


def test_each_feed_uses_its_utm_zone_and_matches_standalone_build(
    spark, store, tmp_path
):
    points_by_feed = {
        "west": [(49.25, -123.125), (49.251, -123.125), (49.251, -123.124)],
        "east": [(0, 0), (0, 0), (0, 0), (45.5, -72.001), (45.5, -72.0)],
        "south": [(-33.875, 151.25), (-33.876, 151.25), (33.876, -151.25)],
        "dateline": [
            (-16.8, 180 - 2 / 1024),
            (-16.8, 180 - 1 / 1024),
            (-16.8, 1 / 1024 - 180),
        ],
        "told": [(45.5, -72.001), (45.5, -72.002)],
        "nowhere": [(0, 0), (95, 10)],
    }
    files = {
        f"{feed_name}/shapes.txt": "h\n"
        + "".join(f"a,{lat},{lon},{i}\n" for i, (lat, lon) in enumerate(points))
        for feed_name, points in points_by_feed.items()
    }
    schemas = {table: DEFAULT_SCHEMAS[table] for table in ("shapes", "stops")}
    folders = FeedFolders(
        spark,
        write_files(tmp_path / "feeds", files | {"bad/shapes.txt": "h\nx"}),
        schemas,
    )
    networks_df = folders_to_networks(
        store, folders, "streets", WORLD_SETTINGS, {"told": 32619}
    )
    assert collect_sorted(store.read("feed_zones")) == [
        ("dateline", 32760, 3, 0),
        ("east", 32618, 5, 3),
        ("nowhere", None, 2, 2),
        ("south", 32756, 3, 1),
        ("told", 32619, 2, 0),
        ("west", 32610, 3, 0),
    ]
    assert collect_sorted(store.read("rejected_feeds")) == [("bad",)]
    assert collect_sorted(
        networks_df.filter("feed_name = 'dateline'").selectExpr("round(x2 - x1)")
    ) == [(104,), (208,)]

    def check_feed(feed_name: str, srid: int) -> None:
        shapes_df = create_df(
            spark,
            [("a", *point, i) for i, point in enumerate(points_by_feed[feed_name])],
            SHAPES_SCHEMA,
        )
        build = NetworkBuild(TableStore(spark), Settings(Projection(WGS84, srid)))
        expected = collect_sorted(
            build.network_of(build.route_lines(shapes_df)).segments, "segment_id", *ENDS
        )
        assert (
            collect_sorted(
                networks_df.filter(f"feed_name = '{feed_name}' AND srid = {srid}"),
                "segment_id",
                *ENDS,
            )
            == expected
            != []
        )

    run_concurrently(
        spark,
        [
            lambda: check_feed("west", 32610),
            lambda: check_feed("east", 32618),
            lambda: check_feed("south", 32756),
        ],
    )


def test_published_city_is_visible_across_sessions_and_replaced_on_republish(
    spark, store, feed
):
    publish_city(store, feed, "Exampleton", "first_name", 32618)
    spark.sql("CREATE VIEW exampleton.own AS SELECT 1 AS one")
    publish_city(store, feed, "Exampleton", "streets", 32618)
    other_session = spark.newSession()
    assert collect_sorted(describe_database(other_session, "exampleton")) == [
        ("own", "view", 1, None),
        ("route_lines", "table", 1, 32618),
        ("shapes", "table", 3, 32618),
        ("stop_times", "table", 1, None),
        ("stops", "table", 1, 32618),
        ("streets", "table", 1, 32618),
        ("trip_arrivals", "view", 1, None),
        ("trips", "table", 1, None),
    ]
    other_session.sql("INSERT INTO exampleton.trips VALUES (8, 'sunday', 't')")
    assert collect_sorted(other_session.table("exampleton.trip_arrivals")) == [
        ("t", 7, "weekday", 90000),
        ("t", 8, "sunday", 90000),
    ]
    with pytest.raises(ValueError, match="names"):
        publish_city(store, feed, "../elsewhere", "streets", 32618)


def test_build_stores_auxiliary_tables_with_srid(spark, store, feed):
    feed_to_network(store, feed, WGS84, 32618, "streets")
    for name in (
        "projected_shapes",
        "projected_stops",
        "route_lines",
        "endpoints",
        "node_links",
        "streets",
    ):
        assert store.info(name).properties["srid"] == 32618
    assert collect_sorted(
        store.read("projected_stops").selectExpr("stop_id", "x", "round(y, 1)")
    ) == [("s", 5e5, 4982950.4)]
    assert collect_sorted(store.read("projected_shapes"), "shape_pt_sequence", "x") == [
        (1, 5e5),
        (2, 5e5),
        (3, None),
    ]
    assert collect_sorted(spark.table("endpoint_links"), "link_id") == [(0,), (0,)]
    assert collect_sorted(
        spark.table("endpoint_links"), "endpoint_id"
    ) == collect_sorted(store.read("endpoints"), "endpoint_id")


@pytest.mark.parametrize(
    ("query", "table", "order"),
    [(collapse_nodes, "node_details", ["node_id"])],
)
def test_auxiliary_tables_are_written_sorted(
    spark, store, data_dir, query, table, order
):
    query(spark, data_dir, store.root.uri)
    arrow_table = pq.read_table(
        store.folders(table)[0].removeprefix("file:"), columns=order
    )
    sort_keys = [tuple(row.values()) for row in arrow_table.to_pylist()]
    assert sort_keys == sorted(sort_keys) != []
    assert store.info(table).properties["srid"] == 32618
