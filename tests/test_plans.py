"""Tests that the main jobs' physical plans avoid operators that do not scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from streetloom.queries import feeds, links, networks, routes, shapes

NESTED_LOOP_OR_ROW_UDF = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch, capsys):
    """Return a function that runs a query and captures the physical plans of its result and every table it writes."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    def capture_plans(query) -> str:
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize(
    "query",
    [
        networks.bus_network,
        links.cluster_endpoints,
        feeds.load_feeds,
        routes.route_overlap,
    ],
)
def test_no_nested_loops_row_udfs_or_single_partitions(plans_of, query):
    plans = plans_of(query)
    assert "Exchange" in plans
    assert not NESTED_LOOP_OR_ROW_UDF.search(plans)
    assert "SinglePartition" not in plans


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    plans = plans_of(shapes.bus_route_lines)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(shape_pt_lon,-78.0\)", plans
    )
    assert re.search(r"PushedFilters: .*EqualTo\(route_type,3\)", plans)
    assert "ReadSchema: struct<route_id:bigint,shape_id:string>" in plans
    assert "trip_headsign" not in plans
