"""Incremental ingestion of feed files.

The stream reads from a manifest, and each run starts by appending newly discovered files to it. The stream therefore
selects exactly the same files as a batch load, and Spark only has to track manifest part files, not every feed file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from streetloom.runtime import materialize_and_count, release, run_concurrently
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.records import FILE_KEY, get_invalid_records, get_valid_rows
from streetloom.sources.store import TableStore
from streetloom.streaming.runner import run_available_now

_FILES_PER_PART = 10_000
_PARTS_PER_BATCH = 100
_REPORT_SCHEMA = (
    "feed_name string, table_name string, n_files long, n_good long, n_bad long"
)


def ingest_new_files(store: TableStore, folders: FeedFolders) -> None:
    """Ingest all new files, appending valid records to their tables and invalid records to ``quarantine``.

    Each file is processed exactly once, so it must be complete when it appears under its final name.
    """

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        validated = folders.checked_records(files)
        outputs = {
            table: get_valid_rows(validated, table, folders.schemas[table])
            for table in folders.tables
        }
        outputs["quarantine"] = get_invalid_records(validated)
        counts = validated.groupBy(*FILE_KEY).agg(
            expr("count_if(reason IS NULL) AS n_good"), expr("count(reason) AS n_bad")
        )
        outputs["ingested_files"] = counts.join(files, list(FILE_KEY), "right").fillna(
            0
        )
        with store.transaction():
            run_concurrently(
                store.spark,
                [
                    partial(store.append, name, df, batch_id)
                    for name, df in outputs.items()
                ],
            )

    run_available_now(
        store, "feed_files", _stream_file_manifest(store, folders), ingest_batch
    )


def ingestion_report(store: TableStore) -> DataFrame:
    """Count the ingested files, loaded records and quarantined records for each feed and table."""
    if not store.info("ingested_files"):
        return store.spark.createDataFrame([], _REPORT_SCHEMA)
    grouped = store.read("ingested_files").groupBy("feed_name", "table_name")
    return grouped.agg(
        count("*").alias("n_files"),
        F.sum("n_good").alias("n_good"),
        F.sum("n_bad").alias("n_bad"),
    )


def _stream_file_manifest(store: TableStore, folders: FeedFolders) -> DataFrame:
    """Append new files to the manifest and return it as a streaming DataFrame."""
    manifest_dir = store.root / "checkpoints" / "landed_files"
    files = folders.files().filter("status = 'load'")
    manifest_dir.make_folder()
    known_files = store.spark.read.schema(files.schema).parquet(manifest_dir.uri)
    new_files, n_new = materialize_and_count(
        files.join(known_files, list(FILE_KEY), "left_anti")
    )
    if n_new:
        new_files.write.mode("append").option(
            "maxRecordsPerFile", _FILES_PER_PART
        ).parquet(manifest_dir.uri)
    release(new_files)
    reader = store.spark.readStream.schema(files.schema).option(
        "maxFilesPerTrigger", _PARTS_PER_BATCH
    )
    return reader.parquet(manifest_dir.uri)
