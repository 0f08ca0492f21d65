"""Loading, storing and auditing feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis import feed_quality
from streetloom.plans import feed, loading
from streetloom.queries.dataset import WORLD_FILES, Dataset
from streetloom.sources.schemas import WEEKLY_CALENDAR_SCHEMAS


def list_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in nested feed folders with their target table and load status."""
    return Dataset(spark, data_dir).feed_folders().files()


def load_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each feed folder atomically into typed tables and return file and row counts."""
    data = Dataset(spark, data_dir, out_dir)
    return loading.load_feeds_atomically(data.store, data.feed_folders())


def load_feeds_custom_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load feed folders using schemas with string route IDs and a weekly calendar."""
    data = Dataset(spark, data_dir, out_dir)
    return loading.load_feeds_atomically(
        data.store, data.feed_folders(WEEKLY_CALENDAR_SCHEMAS)
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid records and return the quarantined records with their rejection reasons."""
    data = Dataset(spark, data_dir, out_dir)
    quarantine = loading.load_valid_records(data.store, data.feed_folders())[
        "quarantine"
    ]
    return quarantine.select("file_path", "record_no", "reason", "column_name")


def read_stop_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all feeds' stop times, with times as seconds after midnight of the service day."""
    data = Dataset(spark, data_dir, out_dir)
    stop_times = loading.load_valid_records(
        data.store, data.feed_folders(only=["stop_times"])
    )["stop_times"]
    time_exprs = (
        f"bigint({event}_time) AS {event}_secs" for event in ("arrival", "departure")
    )
    return stop_times.selectExpr(
        "feed_name", "trip_id", *time_exprs, "stop_id", "stop_sequence"
    )


def append_stop_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append stop files into one table per feed, recording each row's source file."""
    data = Dataset(spark, data_dir, out_dir)
    return loading.load_valid_records(
        data.store, data.feed_folders(only=["stops"]), per_feed=True
    )["stops"]


def feed_srids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the SRID for each feed's network from its shape point coordinates."""
    data = Dataset(spark, data_dir, out_dir)
    shapes = loading.load_valid_records(
        data.store, data.feed_folders(only=["shapes"], archive=WORLD_FILES)
    )["shapes"]
    return feed_quality.count_excluded_points(
        shapes, feed_quality.choose_srids(shapes, loading.FEED_KEY), loading.FEED_KEY
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that differ from the schema, where loading by position would misalign columns."""
    return feed_quality.detect_header_drift(
        Dataset(spark, data_dir).table("feed_files")
    )


def store_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored feed with typed tables sorted for lookups, and return row and null counts."""
    data = Dataset(spark, data_dir, out_dir)
    return feed_quality.count_nulls(feed.store_feed(data.store, data.feed()))


def feed_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys and foreign key violations, which are not checked on load."""
    return feed_quality.audit_keys(Dataset(spark, data_dir).feed())
