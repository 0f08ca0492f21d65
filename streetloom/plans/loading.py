"""Load folders of feed files into typed tables.

When multiple feeds are loaded, they share one table per declared schema, with ``feed_name`` and ``file_path`` before
the declared columns. A single job can therefore load thousands of feeds, and downstream jobs process them together.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, expr, lit

from streetloom.runtime import materialize, release, run_concurrently
from streetloom.sources.feed_files import FeedFolders
from streetloom.sources.filesystem import SharedPath
from streetloom.sources.records import FILE_KEY, get_invalid_records, get_valid_rows
from streetloom.sources.schemas import DEFAULT_SCHEMAS, Schemas
from streetloom.sources.store import TableStore

FEED_KEY = ["feed_name"]


def read_feed(
    spark: SparkSession, folder: str, schemas: Schemas = DEFAULT_SCHEMAS
) -> dict[str, DataFrame]:
    """Read every declared table of a single feed. Missing files yield empty tables; invalid records raise an error."""
    parent_uri, _, feed_name = SharedPath.of(spark, folder).uri.rpartition("/")
    records = FeedFolders(
        spark, f"{parent_uri}/", schemas, feeds=[feed_name]
    ).checked_records()
    if (
        invalid := get_invalid_records(records)
        .orderBy("file_path", "record_no")
        .first()
    ):
        location = f" in {invalid.column_name}" if invalid.column_name else ""
        raise ValueError(
            f"record {invalid.record_no} of {invalid.file_path} is bad: {invalid.reason}{location}"
        )
    return {
        table: get_valid_rows(records, table, schema).drop(*FILE_KEY)
        for table, schema in schemas.items()
    }


def load_feeds_atomically(store: TableStore, folders: FeedFolders) -> DataFrame:
    """Load each feed atomically, replacing any stored feed with the same name.

    Every declared table is written, even if empty. A single invalid record rejects its feed; invalid records go
    to ``quarantine``, and files without a schema are listed in ``undeclared_files``. Stored feeds that are not
    in ``folders`` are left unchanged, and all tables are committed in one transaction.

    Returns a load report: ``(feed_name, table_name, loaded, n_files, n_rows)``.
    """
    entries = materialize(folders.entries())
    files = folders.files(entries)
    records = folders.checked_records(files)
    report = materialize(
        _build_load_report(entries, files, records, list(folders.schemas))
    )

    accepted = records.join(
        report.filter("NOT loaded").select(*FEED_KEY), FEED_KEY, "left_anti"
    )
    outputs = {
        table: get_valid_rows(accepted, table, schema)
        for table, schema in folders.schemas.items()
    }
    outputs |= {
        "quarantine": get_invalid_records(records),
        "undeclared_files": files.filter("status = 'undeclared'"),
    }
    with store.transaction():
        run_concurrently(
            store.spark,
            [
                partial(store.merge, name, df, FEED_KEY, report)
                for name, df in outputs.items()
            ],
        )
    release(entries, records)
    store.warn_if_any("quarantine", "bad records caused their feeds to be rejected")
    store.warn_if_any("undeclared_files", "files have no schema and were not read")
    return report


def load_valid_records(
    store: TableStore, folders: FeedFolders, per_feed: bool = False
) -> dict[str, DataFrame]:
    """Write valid records to their tables and invalid records to ``quarantine``, and return the tables by name.

    With ``per_feed``, each data table is partitioned by feed, and each partition can be read as a standalone table.
    """
    records = folders.checked_records()

    def write_table(table: str) -> DataFrame:
        valid_rows = get_valid_rows(records, table, folders.schemas[table])
        if per_feed:
            return store.write(
                table, valid_rows.hint("rebalance", *FEED_KEY), partition_by=FEED_KEY
            )
        return store.write(table, valid_rows)

    jobs = {table: partial(write_table, table) for table in folders.tables}
    jobs["quarantine"] = partial(
        store.write, "quarantine", get_invalid_records(records)
    )
    with store.transaction():
        stored_tables = dict(zip(jobs, run_concurrently(store.spark, jobs.values())))
    release(records)
    store.warn_if_any("quarantine", "bad records were set aside")
    return stored_tables


def _build_load_report(
    entries: DataFrame, files: DataFrame, records: DataFrame, tables: list[str]
) -> DataFrame:
    key = [*FEED_KEY, "table_name"]
    feed_tables = entries.filter("file_path = ''").select(
        *FEED_KEY, explode(lit(tables)).alias("table_name")
    )
    tagged_rows = (
        feed_tables.withColumn("fact", lit("table"))
        .unionByName(
            files.filter("status = 'load'").select(*key, lit("file").alias("fact"))
        )
        .unionByName(
            records.select(*key, expr("if(reason IS NULL, 'good', 'bad') AS fact"))
        )
    )
    count_exprs = (
        count_if(col("fact") == tag).alias(tag) for tag in ("file", "good", "bad")
    )
    counts = tagged_rows.groupBy(*key).agg(*count_exprs)
    load_status = counts.withColumn(
        "loaded", expr("sum(bad) OVER (PARTITION BY feed_name) = 0")
    )
    return load_status.selectExpr(
        *key, "loaded", "file AS n_files", "if(loaded, good, 0L) AS n_rows"
    )
