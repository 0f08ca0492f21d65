"""Individual simplification and topology repair steps, with diagnostic output for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis import inspection
from streetloom.functions.geometry import ENDS
from streetloom.operators import clustering, duplicates, merging, nodes, splitting
from streetloom.queries.dataset import SRID, Dataset
from streetloom.settings import LAYER_SETTINGS


def merge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lines wherever exactly two endpoints meet, and return the vertices of the merged lines."""
    return merging.merged_vertices(Dataset(spark, data_dir).lines)


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from a link layer and count each link's occurrences in both directions."""
    return duplicates.count_duplicate_links(Dataset(spark, data_dir).links)


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-duplicate links by midpoint distance and identify the link that suppresses each."""
    return duplicates.explain_near_duplicates(
        Dataset(spark, data_dir).links, LAYER_SETTINGS.duplicate_radius
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates transitively to show where midpoint deduplication spans a whole lane."""
    return inspection.group_near_duplicates(
        Dataset(spark, data_dir).links, LAYER_SETTINGS.duplicate_radius
    )


def cluster_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster link endpoints by density to find those that belong to the same junction."""
    points = nodes.link_endpoints(Dataset(spark, data_dir).links).withColumnRenamed(
        "endpoint_id", "id"
    )
    clustered = clustering.cluster_points(
        points, LAYER_SETTINGS.cluster_radius, LAYER_SETTINGS.cluster_min_points
    )
    return clustered.selectExpr("id AS endpoint_id", "link_id", "x", "y", "cluster_id")


def endpoints_near_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each endpoint to every link within the snap tolerance."""
    data = Dataset(spark, data_dir, out_dir)
    endpoints, _, link_nodes = data.build().locate_nodes(data.links)
    endpoints = data.store.write("endpoints", endpoints, srid=SRID)
    return data.store.write(
        "endpoints_near_links",
        inspection.links_near_endpoints(endpoints, link_nodes),
        srid=SRID,
    )


def collapse_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collapse coincident endpoints into nodes and write them in ID order with their endpoints and nearby links."""
    data = Dataset(spark, data_dir, out_dir)
    node_details = inspection.describe_nodes(*data.build().locate_nodes(data.links))
    return data.store.write("node_details", node_details.orderBy("node_id"), srid=SRID)


def classify_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the nodes on each link and classify the link as keep, split or drop by node count."""
    data = Dataset(spark, data_dir, out_dir)
    build = data.build()
    _, _, link_nodes = build.locate_nodes(data.links)
    build.report_dropped(nodes.count_nodes(link_nodes))
    return inspection.describe_links(link_nodes)


def split_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split links into node-to-node segments and flag those that duplicate a segment with a lower link ID."""
    segments = splitting.flag_duplicate_segments(
        Dataset(spark, data_dir, out_dir).layer_network().pieces
    )
    segments_with_ids = segments.withColumn("segment_id", splitting.segment_id())
    return segments_with_ids.select(
        "link_id", "pair_idx", "segment_id", "from_node", "to_node", *ENDS, "is_repeat"
    )
