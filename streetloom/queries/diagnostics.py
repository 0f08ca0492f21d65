"""Diagnostic queries for evaluating input layers, network builds and tolerance settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis import defects, inspection
from streetloom.functions.geometry import ENDS
from streetloom.queries.dataset import SRID, Dataset
from streetloom.settings import LAYER_SETTINGS
from streetloom.sources.layers import SEGMENT, export_layer, read_export


def snap_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the repaired network at snap tolerances from 10 cm to 2 m."""
    dataset = Dataset(spark, data_dir)
    nodes = dataset.layer_nodes(dense_ids=False)
    return inspection.sweep_snap_tolerance(
        dataset.links, nodes, snaps_cm=(10, 20, 30, 40, 60, 100, 200)
    )


def duplicate_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of a link layer remains after near-duplicate removal at radii up to 2 m."""
    return inspection.sweep_duplicate_radius(
        Dataset(spark, data_dir).links, radii_cm=(0, 10, 25, 50, 100, 200)
    )


def split_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find links whose segments are disconnected after nearest-node splitting."""
    dataset = Dataset(spark, data_dir, out_dir)
    network = dataset.layer_network(dense_ids=False)
    return inspection.find_split_gaps(dataset.links, network.held, network.pieces)


def unnoded_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that intersect away from their endpoints, indicating bridges or missing junctions."""
    return defects.find_unnoded_crossings(
        Dataset(spark, data_dir).links, LAYER_SETTINGS.snap
    )


def dangling_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dangling endpoints, reporting any gap of up to 5 m to distinguish missed junctions from true dead ends."""
    return defects.find_dangling_endpoints(
        Dataset(spark, data_dir).links, LAYER_SETTINGS.snap, reach=5.0
    )


def network_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure how much of each input line is more than one metre from the final network."""
    dataset = Dataset(spark, data_dir, out_dir)
    return inspection.compute_line_coverage(
        dataset.lines, dataset.build().network_of(dataset.lines).segments, reach=1.0
    )


def inspection_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample five links per outcome (kept, split, dropped) in each 2 km tile and export them for visual inspection."""
    dataset = Dataset(spark, data_dir, out_dir)
    _, _, node_links = dataset.build().locate_nodes(dataset.links, dense_ids=False)
    sample = inspection.sample_links(
        dataset.links, node_links, tile_size=2000.0, per_stratum=5
    )
    export_layer(
        dataset.store,
        "inspection_sample",
        sample,
        SEGMENT,
        sample.drop(*ENDS).columns,
        "geojson",
        SRID,
    )
    return read_export(dataset.store, "inspection_sample").drop(*ENDS)
