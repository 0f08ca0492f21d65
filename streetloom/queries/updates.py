"""Batch and streaming queries over feed updates.

The recorded tables are replayed in arrival order. Each stream is stopped after every input batch and
restarted from its checkpoint, simulating a job that is scheduled every few minutes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streetloom.operators import updates
from streetloom.operators.shapes import LAT_LON_END_COLUMNS
from streetloom.plans.updates import RefreshableNetwork, ShapeTable
from streetloom.queries.dataset import PROJECTION, Dataset
from streetloom.runtime import materialize, new_shared_dir
from streetloom.sources.feed_files import FeedFolders, unpack_files
from streetloom.streaming import feed_files, shape_updates
from streetloom.streaming.runner import split_into_batches, replay

N_MICRO_BATCHES = 3


def upsert_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored shapes table, one batch at a time."""
    dataset = Dataset(spark, data_dir, out_dir)
    table = ShapeTable(dataset.store)
    table.create(dataset.table("shapes"))
    for batch in split_into_batches(
        dataset.table("shape_updates"), "received_at", N_MICRO_BATCHES
    ):
        table.merge(batch)
    table.compact()
    return table.read()


def refresh_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a feed's network, then apply shape updates incrementally, with the same result as a full rebuild."""
    dataset = Dataset(spark, data_dir, out_dir)
    network = RefreshableNetwork(dataset.store)
    network.create(dataset.table("shapes"))
    network.refresh(dataset.table("shape_updates"))
    return network.read()


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added to or removed from the feed by the shape updates."""
    dataset = Dataset(spark, data_dir)
    return updates.link_changes(
        dataset.table("shapes"),
        updates.get_latest_updates(dataset.table("shape_updates")),
        PROJECTION,
    )


def stream_feed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each feed file exactly once as it arrives in the landing directory, and report record counts."""
    dataset = Dataset(spark, data_dir, out_dir)
    folders = FeedFolders(spark, new_shared_dir(spark, "landing"))
    for batch in split_into_batches(
        dataset.table("feed_files"), "arrived_at", N_MICRO_BATCHES
    ):
        unpack_files(batch, folders.root)
        feed_files.ingest_new_files(dataset.store, folders)
    return feed_files.ingestion_report(dataset.store)


def stream_route_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of current route lines from a stream of shape updates."""
    lines = _replay_updates(
        Dataset(spark, data_dir, out_dir),
        shape_updates.track_route_lines,
        projection=PROJECTION,
    )
    return lines.select(
        "shape_id", "update_id", "withdrawn", "n_updates", "n_points", "length_m"
    )


def stream_new_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register links from a stream of shape updates that are not in the base feed."""
    dataset = Dataset(spark, data_dir, out_dir)
    known_links = materialize(
        dataset.shape_links().select(*LAT_LON_END_COLUMNS).distinct()
    )
    return _replay_updates(
        dataset,
        shape_updates.register_new_links,
        known=known_links,
        projection=PROJECTION,
    )


def stream_update_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor hourly shape update volume and late arrivals, to detect when the network needs a refresh."""
    dataset = Dataset(spark, data_dir, out_dir)
    return _replay_updates(
        dataset, shape_updates.monitor_updates, window="1 hour", late_after="1 hour"
    )


def stream_off_street_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag incoming shapes with over 10 percent of their points more than 10 m from any known street."""
    dataset = Dataset(spark, data_dir, out_dir)
    job = shape_updates.check_against_streets
    return _replay_updates(
        dataset,
        job,
        streets=dataset.links,
        projection=PROJECTION,
        reach=10.0,
        max_share=0.1,
    )


def _replay_updates(
    dataset: Dataset, job: Callable[..., DataFrame], **options: object
) -> DataFrame:
    return replay(
        dataset.table("shape_updates"),
        "received_at",
        N_MICRO_BATCHES,
        partial(job, dataset.store, **options),
    )
