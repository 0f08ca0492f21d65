"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import io
import random
import re
from contextlib import redirect_stdout
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LINKS_SCHEMA = "link_id long, x1 double, y1 double, x2 double, y2 double"
LINES_SCHEMA = "line_id long, geom array<struct<x double, y double>>"
SHAPES_SCHEMA = (
    "shape_id string, shape_pt_lat float, shape_pt_lon float, shape_pt_sequence int"
)
STOP_TIMES_SCHEMA = "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int"
UPDATES_SCHEMA = (
    "update_id long, shape_id string, published_at timestamp_ntz, received_at timestamp_ntz, withdrawn boolean,"
    " shape_points array<struct<lat float, lon float>>"
)


def arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples, which may omit trailing nulls."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow avoids running Python workers on every later read."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def write_files(root: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to ``root``, without newline translation, and return ``root``."""
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]",
        re.sub(r"#\d+L?", "", plan.getvalue()),
    )
    return [(keys, int(n_partitions)) for keys, n_partitions in matches]


def session_with_limits(spark: SparkSession, **limits: int) -> SparkSession:
    """Create a session with custom partitioning limits and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for name, value in limits.items():
        session.conf.set(f"spark.streetloom.{name}", value)
    return session


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles are compared to within 1e-5 (0.01 mm)."""
    assert actual.column_names == expected.column_names
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]

    def to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
        pdf = table.cast(
            pa.schema(field.with_nullable(True) for field in actual.schema)
        ).to_pandas()
        sort_keys = pdf.drop(columns=double_columns).join(pdf[double_columns].round(6))
        return pdf.loc[sort_keys.sort_values(list(sort_keys)).index].reset_index(
            drop=True
        )

    pd.testing.assert_frame_equal(
        to_sorted_pandas(actual), to_sorted_pandas(expected), rtol=1e-12, atol=1e-5
    )


def generate_links(seed: int, n: int = 60) -> list[tuple]:
    """Generate links on a 1/8 m grid, with a hub at the origin and duplicate, reversed, zero-length and long links."""
    rng = random.Random(seed)

    def random_point() -> tuple[float, float]:
        return rng.randint(-40, 40) / 8, rng.randint(-24, 24) / 8

    segments = [(*random_point(), *random_point()) for _ in range(n // 2)]
    segments += [(0.0, 0.0, *random_point()) for _ in range(n // 6)]
    segments += [segments[0]] * (n // 3) + [
        (*segments[1][2:], *segments[1][:2]),
        (20.0, 20.0) * 2,
        random_point() * 2,
    ]
    segments += [(-3000.0, -2000.0, 3000.0, 2000.0), (1500.0, 1000.25, 1500.0, 1100.0)]
    return [
        (link_id, *segment)
        for link_id, segment in zip(
            rng.sample(range(-50, 1000), len(segments)), segments
        )
    ]
