"""Scratch tables are written with Zstandard compression."""

from __future__ import annotations

import pyarrow.parquet as pq

from streetloom.runtime import materialize


def test_scratch_tables_use_zstandard(spark):
    files = materialize(spark.range(100)).inputFiles()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
