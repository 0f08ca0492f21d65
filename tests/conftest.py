"""Shared Spark session and sample table fixtures. ``TEST_DATA_DIR`` is the directory containing ``sf0.001``."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from streetloom.session import build_session
from streetloom.sources.store import TableStore

# Limits low enough for a few rows to exercise every code path for hot keys and large graphs.
TINY_LIMITS = {
    "groupRows": 6,
    "broadcastRows": 2,
    "joinKeyRows": 8,
    "fileSplitBytes": 16,
    "segmentCells": 64,
    "stretchLegs": 4,
    "linePartVertices": 4,
    "linkNodes": 3,
    "shortLineLinks": 3,
    "graphBlockEdges": 25,
    "skeletonEdges": 15,
}


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that forces large-data code paths: tiny limits, several partitions, small Arrow batches."""
    session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        session.conf.set(f"spark.streetloom.{name}", value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request):
    """Parametrize a test over both sessions, which must produce the same results."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection with a view for each sample table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection
