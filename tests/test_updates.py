"""Tests for batch and streaming shape updates. Arrival order, duplicates and restarts must not affect results."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from streetloom.functions.geometry import ENDS
from streetloom.operators.updates import apply_updates, get_latest_updates
from streetloom.plans.network import NetworkBuild
from streetloom.plans.updates import RefreshableNetwork, ShapeTable
from streetloom.settings import FEED_SETTINGS
from streetloom.sources.store import TableStore
from streetloom.streaming import shape_updates
from tests.helpers import (
    LINKS_SCHEMA,
    SHAPES_SCHEMA,
    UPDATES_SCHEMA,
    create_df,
    collect_sorted,
)

PLANAR = FEED_SETTINGS.in_srid(32618)
START = dt.datetime(2024, 2, 5)


def update(update_id: int, shape_id: str, minute: int, points, delay: int = 0):
    published_at = START + dt.timedelta(minutes=minute)
    is_withdrawn = points == "withdrawn"
    received_at = published_at + dt.timedelta(minutes=delay)
    return (
        update_id,
        shape_id,
        published_at,
        received_at,
        is_withdrawn,
        None if is_withdrawn else points,
    )


FIRST_BATCH = [
    update(5, "a", 70, "withdrawn"),
    update(2, "b", 10, [(0, 0), (0, 3)]),
    update(7, "c", 59, None),
]
SECOND_BATCH = [
    update(9, "a", 0, [(0, 0), (0, 3), (0, 0), (40, 0)], delay=9000),
    update(3, "b", 10, [(0, 3), (None, 1), (4, 0)], delay=60),
    FIRST_BATCH[1],
]


def test_shape_merge_is_unaffected_by_order_duplicates_or_compaction(spark, store):
    table = ShapeTable(store)
    unchanged_rows = [("d", 1, 1, 1), ("d", 1, 1, 1), (None, 2, 2, None)]
    for batches in (
        [FIRST_BATCH, SECOND_BATCH],
        [SECOND_BATCH, FIRST_BATCH, SECOND_BATCH],
    ):
        table.create(
            create_df(
                spark, [("a", 9, 9, 1), ("c", 9, 9, 1), *unchanged_rows], SHAPES_SCHEMA
            )
        )
        assert table.read().count() == 5
        for batch in batches:
            table.merge(create_df(spark, batch, UPDATES_SCHEMA))
            if batch is FIRST_BATCH:
                table.compact()
        assert collect_sorted(table.read()) == [
            ("b", 0, 3, 1),
            ("b", 4, 0, 3),
            ("b", None, 1, 2),
            *unchanged_rows,
        ]


def test_incremental_refresh_matches_full_rebuild(spark, store):
    rng = random.Random(10)

    def generate_path():
        x = rng.randrange(12) * 16
        y = rng.randrange(3) * 32
        return [
            (y + rng.choice([0, 0, 0.25, -0.375]), x + 8 * i + rng.choice([0, 0, 0, 3]))
            for i in range(4)
        ]

    shapes_df = create_df(
        spark,
        [
            (f"s{n}", *point, i)
            for n in range(60)
            for i, point in enumerate(generate_path())
        ],
        SHAPES_SCHEMA,
    )
    update_rows = [
        update(
            i, f"s{rng.randrange(70)}", i, rng.choice(["withdrawn", generate_path()])
        )
        for i in range(8)
    ]
    updates_df = create_df(
        spark,
        update_rows + [update(99, update_rows[0][1], -5, generate_path())],
        UPDATES_SCHEMA,
    )
    network = RefreshableNetwork(store, PLANAR)
    network.create(shapes_df)
    segments_before = collect_sorted(network.read())
    network.refresh(updates_df.filter("update_id < 99"))

    build = NetworkBuild(TableStore(spark), PLANAR)
    rebuilt = build.network_of(
        build.route_lines(apply_updates(shapes_df, get_latest_updates(updates_df)))
    )
    expected = collect_sorted(
        build.with_origin(rebuilt.segments), "line_id", "pos", "pair_idx", *ENDS
    )
    assert collect_sorted(network.read()) == expected != segments_before

    versions_before = store.info("network").versions
    network.refresh(updates_df)
    assert store.info("network").versions == versions_before


def test_refresh_reads_and_rewrites_only_affected_tile(spark, store, monkeypatch):
    shape_rows = [
        (f"s{n}", 500, 20_000 * n + 500 + 10 * i, i)
        for n in range(60)
        for i in range(2)
    ]
    network = RefreshableNetwork(store, PLANAR)
    loaded_partitions = set()
    original_load = store._load
    network.create(create_df(spark, shape_rows, SHAPES_SCHEMA))
    tables = ("route_lines", "raw_links", "surviving_links", "link_pieces", "network")
    versions_before = {name: set(store.info(name).versions) for name in tables}

    def spy_load(name, info):
        if len(info.versions) < len(versions_before.get(name, ())):
            loaded_partitions.update(
                (name, folder.partition("/")[2]) for folder in info.versions
            )
            return original_load(name, info)
        return original_load(name, info).filter(
            "raise_error('a whole table was read') IS NULL"
        )

    with monkeypatch.context() as patch:
        patch.setattr(store, "_load", spy_load)
        network.refresh(
            create_df(
                spark, [update(1, "s0", 0, [(500, 500), (520, 500)])], UPDATES_SCHEMA
            )
        )
    assert sorted(name for name, _ in loaded_partitions) == sorted(tables)
    assert [
        len(versions_before[name] - set(store.info(name).versions)) for name in tables
    ] == [1] * 5
    segments = collect_sorted(network.read())
    assert (len(segments), segments[0]) == (60, ("s0", 0, 1, 500, 500, 500, 520))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Run a streaming job on two batches, injecting a failure just after the second is stored, then restarting."""

    def run_with_restart(job, table: str, **options):
        def start_job():
            return job(
                store,
                spark.readStream.schema(UPDATES_SCHEMA).parquet(str(tmp_path / "in")),
                **options,
            )

        def finish_and_fail(name, *args):
            TableStore._finish(store, name, *args)
            if name == table:
                raise RuntimeError("power cut")

        create_df(spark, FIRST_BATCH, UPDATES_SCHEMA).write.parquet(
            str(tmp_path / "in")
        )
        start_job()
        create_df(spark, SECOND_BATCH, UPDATES_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(store, "_finish", finish_and_fail)
            start_job()
        return start_job()

    return run_with_restart


def test_stale_late_update_does_not_restore_withdrawn_line(deliver):
    lines_df = deliver(
        shape_updates.track_route_lines,
        "current_route_lines",
        projection=PLANAR.projection,
    )
    assert collect_sorted(
        lines_df,
        "shape_id",
        "update_id",
        "withdrawn",
        "n_updates",
        "n_points",
        "length_m",
    ) == [
        ("a", 5, True, 2, 0, 0),
        ("b", 3, False, 2, 2, 5),
        ("c", 7, False, 1, 0, 0),
    ]


def test_new_links_are_registered_once(spark, deliver):
    known_df = create_df(
        spark, [(0, 3, 4, 0)], "lat1 float, lon1 float, lat2 float, lon2 float"
    )
    links_df = deliver(
        shape_updates.register_new_links,
        "new_links",
        known=known_df,
        projection=PLANAR.projection,
    )
    assert collect_sorted(links_df) == [(0, 0, 0, 3, 2, START), (0, 0, 40, 0, 1, START)]


def test_batch_reads_only_known_link_files_for_its_area(
    spark, store, deliver, monkeypatch
):
    distant_links = [(100 + i, i, 200, 0) for i in range(200)]
    known_df = create_df(
        spark,
        [(0, 3, 4, 0), *distant_links],
        "lat1 float, lon1 float, lat2 float, lon2 float",
    )
    scanned_files = set()
    original_read_keys = store.read_keys

    def spy_read_keys(name, keys):
        df = original_read_keys(name, keys)
        scanned_files.update(
            path for path in df.inputFiles() if "/known_links/" in path
        )
        return df

    monkeypatch.setattr(store, "read_keys", spy_read_keys)
    links_df = deliver(
        shape_updates.register_new_links,
        "new_links",
        known=known_df,
        projection=PLANAR.projection,
    )
    assert collect_sorted(links_df) == [(0, 0, 0, 3, 2, START), (0, 0, 40, 0, 1, START)]
    assert 0 < len(scanned_files) <= len(store.read("known_links").inputFiles()) / 4


def test_late_updates_are_counted_in_event_time_window(deliver):
    windows_df = deliver(
        shape_updates.monitor_updates,
        "update_windows",
        window="1 hour",
        late_after="1 hour",
    )
    assert collect_sorted(windows_df) == [
        (START, 4, 3, 0, 1),
        (START + dt.timedelta(hours=1), 1, 1, 1, 0),
    ]


def test_off_street_update_is_flagged_for_review_once(spark, store, deliver):
    options = {
        "streets": create_df(spark, [(1, 0, 0, 10, 0)], LINKS_SCHEMA),
        "reach": 4.0,
        "max_share": 0.1,
    }
    checks_df = deliver(
        shape_updates.check_against_streets,
        "street_checks",
        projection=PLANAR.projection,
        **options,
    )
    on_street_rows = [
        (2, "b", 2, 0, False),
        (3, "b", 2, 0, False),
        (7, "c", 0, 0, False),
    ]
    assert collect_sorted(checks_df) == [*on_street_rows, (9, "a", 4, 1, True)]
    assert collect_sorted(store.read("updates_to_review"), "update_id") == [(9,)]
