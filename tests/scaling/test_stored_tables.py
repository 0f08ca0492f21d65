"""Stored tables are written with Zstandard compression."""

from __future__ import annotations

import pyarrow.parquet as pq


def test_stored_tables_use_zstandard(spark, store):
    files = store.write("numbers", spark.range(100)).inputFiles()
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
