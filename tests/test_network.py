"""End-to-end tests for the network build."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from streetloom.functions.geometry import ENDS
from streetloom.plans.layers import lines_to_network
from streetloom.plans.network import BuildStopped, NetworkBuild
from streetloom.settings import LAYER_SETTINGS, Settings
from streetloom.sources.store import TableStore
from tests import brute_force
from tests.helpers import (
    LINES_SCHEMA,
    LINKS_SCHEMA,
    SHAPES_SCHEMA,
    create_df,
    collect_sorted,
    generate_links,
)

# Case name -> (input lines, expected segments ordered by new_id).
CASES = {
    "repeated vertex": ("0 0 10 0 10 0 20 0", "0: 0 0 10 0; 1: 10 0 20 0"),
    "copy and reverse": ("0 0 10 0; 0 0 10 0; 10 0 0 0", "0: 0 0 10 0"),
    "a dropped link still displaces": (
        "0 0 10 0; 0 .375 10 .375; 0 .75 10 .75",
        "0: 0 0 10 0",
    ),
    "parallel and apart": ("0 0 10 0; 0 .75 10 .75", "0: 0 0 10 0; 1: 0 .75 10 .75"),
    "crossing at midpoints": ("0 0 10 0; 5 -5 5 5", "0: 0 0 10 0"),
    "crossing elsewhere": ("0 0 10 0; 3 -2 3 8", "0: 0 0 10 0; 1: 3 -2 3 8"),
    "tee": ("0 0 10 0; 4 0 4 6", "0-1: 0 0 4 0; 0-2: 10 0 4 0; 1: 4 0 4 6"),
    "near tee bends": (
        "0 0 10 0; 4 .375 4 6",
        "0-1: 0 0 4 .375; 0-2: 10 0 4 .375; 1: 4 .375 4 6",
    ),
    "missed tee": ("0 0 10 0; 4 .5 4 6", "0: 0 0 10 0; 1: 4 .5 4 6"),
    "overlap": ("0 0 10 0; 0 0 4 0 10 0", "0-1: 0 0 4 0; 0-2: 10 0 4 0"),
    "gap": (
        "0 0 20 0; 2 0 2 6; 18 0 18 6",
        "0-1: 0 0 2 0; 0-2: 18 0 20 0; 1: 2 0 2 6; 2: 18 0 18 6",
    ),
    "close ends are bridged": (
        "0 0 10 0; 10.25 0 20 0",
        "0-1: 0 0 10 0; 0-2: 10.25 0 10 0; 1-2: 20 0 10.25 0",
    ),
    "open ends": ("0 0 10 0; 10.75 0 20 0", "0: 0 0 10 0; 1: 10.75 0 20 0"),
}

T_JUNCTION = [("a", 0, 0, 1), ("a", 0, 10, 2), ("b", 0.375, 4, 1), ("b", 6, 4, 2)]
PLANAR = LAYER_SETTINGS.in_srid(32618)


def numbers(text: str) -> list[float]:
    return [float(token) for token in text.split()]


def test_builds_spatially_overlapping_cases_as_independent_networks(either):
    lines = [
        (case, 0, line_id, list(zip(numbers(line)[::2], numbers(line)[1::2])))
        for case, (input_lines, _) in CASES.items()
        for line_id, line in enumerate(input_lines.split(";"))
    ]
    expected = [
        (case, new_id, segment_id, *numbers(endpoints))
        for case, (_, segments) in CASES.items()
        for new_id, (segment_id, endpoints) in enumerate(
            re.findall(r"(\S+): ([^;]+)", segments)
        )
    ]
    build = NetworkBuild(TableStore(either), LAYER_SETTINGS, by=["drawing"])
    network = build.from_lines(
        create_df(either, lines, f"drawing string, part long, {LINES_SCHEMA}"),
        "streets",
    )
    assert collect_sorted(network, "drawing", "new_id", "segment_id", *ENDS) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        (Settings(), {}),
        (Settings(split="chain", snap=0.25), {"split": "chain", "snap": 0.25}),
        (
            Settings(collapse="cluster", cluster_radius=0.5, tie=0.001),
            {"cluster_radius": 0.5, "tie": 0.001},
        ),
    ],
    ids=["nearest", "chain", "clustered"],
)
def test_repair_matches_brute_force(either, settings, options):
    links = generate_links(seed=7)
    network = NetworkBuild(TableStore(either), settings).from_links(
        create_df(either, links, LINKS_SCHEMA), "streets"
    )
    expected = brute_force.repair(links, **options)
    assert collect_sorted(network, "segment_id", *ENDS) == expected
    assert collect_sorted(network, "new_id") == [(i,) for i in range(len(expected))]


def test_clustering_merges_nearby_endpoints_and_reports_collapsed_links(spark, store):
    links = create_df(
        spark,
        [(0, 0, 0, 10, 0), (1, 10.75, 0, 20, 0), (2, 50, 0, 50.75, 0)],
        LINKS_SCHEMA,
    )
    network = NetworkBuild(store, Settings(collapse="cluster")).from_links(
        links, "streets"
    )
    assert collect_sorted(network, "segment_id", *ENDS) == [
        ("0", 0, 0, 10.375, 0),
        ("1", 10.375, 0, 20, 0),
    ]
    assert collect_sorted(store.read("dropped_links")) == [(2, 1)]


def test_no_valid_lines_produces_empty_network_with_srid(spark, store):
    create_df(spark, [(1, [(3, 3)])], LINES_SCHEMA).createOrReplaceTempView("one_point")
    settings = Settings(merge=True, collapse="cluster")
    assert (
        lines_to_network(store, "one_point", "streets", 2154, settings).collect() == []
    )
    assert store.info("streets").properties["srid"] == 2154


def test_resumed_build_recomputes_only_missing_or_stale_stages(spark, store):
    def run_build(rows=T_JUNCTION, settings=PLANAR, **options):
        build = NetworkBuild(store, settings, resume=True, **options)
        return collect_sorted(
            build.from_shapes(create_df(spark, rows, SHAPES_SCHEMA), "streets"),
            "segment_id",
        )

    def get_versions():
        return [
            store.info(name).versions[0][-1]
            for name in ("surviving_links", "nodes", "node_links", "streets")
        ]

    with pytest.raises(BuildStopped):
        run_build(stop_after="surviving_links")
    assert store.info("surviving_links").n_rows == 2
    assert store.info("nodes") is None and store.info("streets") is None

    assert run_build() == [("0-1",), ("0-2",), ("1",)]
    assert get_versions() == ["1", "2", "1", "1"]
    assert run_build(T_JUNCTION[::-1]) == [("0-1",), ("0-2",), ("1",)]
    assert get_versions() == ["1", "2", "1", "1"]
    assert run_build(settings=replace(PLANAR, snap=0.25)) == [("0",), ("1",)]
    assert get_versions() == ["1", "2", "2", "2"]
    assert run_build(T_JUNCTION[:2]) == [("0",)]
    assert get_versions() == ["2", "3", "3", "3"]
