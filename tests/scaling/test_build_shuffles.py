"""A network build co-locates neighbouring links and avoids unnecessary shuffles."""

from __future__ import annotations

import math
import random

from streetloom.operators.duplicates import drop_near_duplicates
from streetloom.plans.network import NetworkBuild
from streetloom.settings import LAYER_SETTINGS
from streetloom.sources.store import TableStore
from tests.helpers import (
    LINES_SCHEMA,
    LINKS_SCHEMA,
    create_df,
    collect_sorted,
    get_shuffles,
)

STREET = [(n, 10.0 * n, 5.0, 10.0 * n + 10, 5.0) for n in range(30)]


def test_near_duplicate_self_join_reuses_exchange(spark, store, capsys):
    deduplicated_df = drop_near_duplicates(
        store.write("links", create_df(spark, STREET, LINKS_SCHEMA)), 0.25
    )
    assert collect_sorted(deduplicated_df) == STREET
    deduplicated_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_links_at_patch_corner_are_deduplicated_once_per_group(either):
    rng = random.Random(9)
    midpoints = [
        (256 + rng.uniform(-1.5, 1.5), -512 + rng.uniform(-1.5, 1.5)) for _ in range(50)
    ]
    links = [(n, x - 1, y, x + 1, y) for n, (x, y) in enumerate(midpoints)]
    expected_ids = [
        n
        for n, point in enumerate(midpoints)
        if all(math.dist(point, earlier) > 0.5 for earlier in midpoints[:n])
    ]
    links_df = create_df(
        either,
        [(town, *link) for town in "ab" for link in links],
        f"town string, {LINKS_SCHEMA}",
    )
    expected = [(town, n) for town in "ab" for n in expected_ids]
    assert (
        collect_sorted(
            drop_near_duplicates(links_df, 0.25, ["town"]), "town", "link_id"
        )
        == expected
    )


def test_links_with_null_group_key_are_not_dropped_or_duplicated_at_patch_corner(spark):
    links = create_df(
        spark,
        [(None, n, -1, 0, 1, 0) for n in range(2)],
        f"town string, {LINKS_SCHEMA}",
    )
    assert collect_sorted(drop_near_duplicates(links, 0.25, ["town"]), "link_id") == [
        (0,),
        (1,),
    ]


def test_distinct_street_links_are_stored_contiguously_in_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [(0, line_id, [(10.0 * n, 5.0) for n in range(31)]) for line_id in range(3)]
    build = NetworkBuild(TableStore(session), LAYER_SETTINGS)
    build.simplify(create_df(session, lines, f"part long, {LINES_SCHEMA}"))
    assert list(map(tuple, build.store.read("distinct_links").collect())) == STREET


def test_segments_are_shuffled_only_by_run_and_district(spark, store):
    segments = (
        NetworkBuild(store, LAYER_SETTINGS)
        .repair(create_df(spark, STREET, LINKS_SCHEMA))
        .segments
    )
    assert [keys for keys, _ in get_shuffles(segments)] == [
        "district_x, district_y",
        "run",
    ]
    assert collect_sorted(segments, "link_id") == [link[:1] for link in STREET]
