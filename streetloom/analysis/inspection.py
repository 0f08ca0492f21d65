"""Diagnostics for inspecting how a build changed a layer and tuning its tolerances without viewing a map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from streetloom.analysis.structure import segment_ends
from streetloom.functions.geometry import ENDS, distance, length, midpoint
from streetloom.operators.clustering import cluster_single_linkage
from streetloom.operators.duplicates import (
    distinct_midpoints,
    drop_near_duplicates,
    link_midpoints,
)
from streetloom.operators.lines import line_links
from streetloom.operators.nodes import count_nodes, link_outcome, nodes_on_links
from streetloom.operators.ordering import first_by, aggregate_sorted_ids
from streetloom.operators.skew import balanced_join, lookup
from streetloom.operators.spatial import (
    with_other_prefix,
    flag_near_segments,
    point_cell,
)
from streetloom.operators.splitting import drop_repeated_segments, split_at_nearest
from streetloom.runtime import materialize


def links_near_endpoints(endpoints: DataFrame, link_nodes: DataFrame) -> DataFrame:
    """Return one row per endpoint and nearby link: ``(endpoint_id, link_id, own_link_id, x, y)``."""
    renamed_endpoints = endpoints.withColumnRenamed("link_id", "own_link_id")
    pairs = balanced_join(
        renamed_endpoints, link_nodes.select("link_id", "x", "y"), ["x", "y"]
    )
    return pairs.select("endpoint_id", "link_id", "own_link_id", "x", "y")


def describe_nodes(
    endpoints: DataFrame, nodes: DataFrame, link_nodes: DataFrame
) -> DataFrame:
    """Return each node with the ids of the other endpoints at its position and of its nearby links."""
    merged = lookup(endpoints, nodes, ["x", "y"]).filter("endpoint_id != node_id")
    return (
        nodes.join(
            aggregate_sorted_ids(
                merged, ["node_id"], "endpoint_id", "n_others", "other_endpoints"
            ),
            "node_id",
            "left",
        )
        .join(
            aggregate_sorted_ids(
                link_nodes, ["node_id"], "link_id", "n_links", "link_ids"
            ),
            "node_id",
        )
        .fillna("", ["other_endpoints"])
        .drop("n_others")
    )


def describe_links(link_nodes: DataFrame) -> DataFrame:
    """Return each link with its node ids and whether repair will keep, split or drop it."""
    return aggregate_sorted_ids(
        link_nodes, ["link_id"], "node_id", "n_nodes", "node_ids"
    ).withColumn("outcome", link_outcome())


def find_split_gaps(
    links: DataFrame, link_nodes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return links whose own segments do not connect all of their nodes.

    Connecting each node to its nearest neighbour never forms a cycle, so a link's number of connected
    components is its node count minus its segment count.
    """
    segment_stats = segments.groupBy("link_id").agg(
        count("*").alias("n"), F.sum(length()).alias("segments_m")
    )
    gaps = (
        count_nodes(link_nodes)
        .join(segment_stats, "link_id")
        .withColumn("n_pieces", expr("n_nodes - n"))
        .filter("n_pieces > 1")
    )
    return gaps.join(links, "link_id").select(
        "link_id", "n_nodes", "n_pieces", length().alias("link_m"), "segments_m"
    )


def sweep_snap_tolerance(
    links: DataFrame, nodes: DataFrame, snaps_cm: Sequence[int]
) -> DataFrame:
    """Summarise the repaired network at each snap tolerance, reusing one spatial join at the largest tolerance."""
    by = ["snap_cm"]
    snap_col = explode(lit(sorted(set(snaps_cm)))).alias("snap_cm")
    candidates = materialize(nodes_on_links(nodes, links, max(snaps_cm) / 100))
    link_nodes = candidates.select("*", snap_col).filter("distance <= snap_cm / 100D")
    splits = (
        count_nodes(link_nodes, by)
        .groupBy(*by)
        .agg(count_if(col("n_nodes") > 2).alias("n_split"))
    )
    network_stats = (
        segment_ends(drop_repeated_segments(split_at_nearest(link_nodes, by=by), by))
        .groupBy(*by, "node_id")
        .agg(count("*").alias("degree"), F.sum("length").alias("length"))
        .groupBy(*by)
        .agg(
            expr("sum(degree) div 2 AS n_segments"),
            expr("count_if(degree = 1) AS n_dead_ends"),
            expr("count_if(degree > 2) AS n_junctions"),
            expr("sum(length) / 2 AS length_m"),
        )
    )
    return (
        links.sparkSession.range(1)
        .select(snap_col)
        .join(splits, by, "left")
        .join(network_stats, by, "left")
        .fillna(0)
    )


def sweep_duplicate_radius(links: DataFrame, radii_cm: Sequence[int]) -> DataFrame:
    """Return the link count and length remaining after near-duplicate removal at each radius, using a single job."""
    radius_col = explode(lit(sorted(set(radii_cm)))).alias("radius_cm")
    deduped = materialize(
        first_by(links.withColumns(midpoint()), ["x", "y"], "link_id").select(
            "link_id", *ENDS
        )
    )
    retained_stats = (
        drop_near_duplicates(
            deduped.select("*", radius_col), col("radius_cm") / 100, ["radius_cm"]
        )
        .groupBy("radius_cm")
        .agg(count("*").alias("n_kept"), F.sum(length()).alias("kept_m"))
    )
    totals = links.agg(count("*").alias("n_links")).select("n_links", radius_col)
    report = totals.join(retained_stats, "radius_cm", "left").fillna(0)
    return report.selectExpr(
        "radius_cm", "n_kept", "n_links - n_kept AS n_dropped", "kept_m"
    )


def group_near_duplicates(links: DataFrame, radius: float) -> DataFrame:
    """Group near-duplicate links by single-linkage clustering of their midpoints.

    ``drift_m`` is the distance from a link's midpoint to that of the lowest-id link in its cluster.
    """
    midpoints = link_midpoints(links)
    clusters = cluster_single_linkage(distinct_midpoints(midpoints), 2 * radius).drop(
        "id", "is_alone"
    )
    members = materialize(lookup(midpoints, clusters, ["x", "y"]))
    representatives = first_by(
        members, ["cluster_id"], "link_id", count("*").alias("group_size")
    )
    drift = distance("x", "y", "other_x", "other_y")
    return lookup(
        members,
        with_other_prefix(representatives, ["cluster_id", "group_size"]),
        ["cluster_id"],
    ).select(
        "link_id",
        col("cluster_id").alias("group_id"),
        "group_size",
        drift.alias("drift_m"),
    )


def compute_line_coverage(
    lines: DataFrame, segments: DataFrame, reach: float
) -> DataFrame:
    """For each line, return the count and length of links whose midpoint is more than ``reach`` from the network."""
    links = (
        line_links(lines)
        .withColumns({"length_m": length(), **midpoint()})
        .select("line_id", "x", "y", "length_m")
    )
    flagged = flag_near_segments(
        materialize(links), materialize(segments.select(*ENDS)), reach, "covered"
    )
    return flagged.groupBy("line_id").agg(
        count("*").alias("n_links"),
        expr("count_if(NOT covered) AS n_lost"),
        F.sum("length_m").alias("length_m"),
        expr("sum(if(covered, 0D, length_m)) AS lost_m"),
    )


def sample_links(
    links: DataFrame,
    link_nodes: DataFrame,
    tile_size: float,
    per_stratum: int,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible uniform sample of up to ``per_stratum`` links for each tile and outcome.

    Spark applies the rank limit to each stratum before the shuffle, so skewed tiles add no extra cost.
    """
    stratum = ["tile_x", "tile_y", "outcome"]
    tiled = (
        links.withColumns(midpoint())
        .withColumns(point_cell(tile_size, stratum[:2]))
        .drop("x", "y")
    )
    labelled = materialize(
        tiled.join(
            count_nodes(link_nodes).select("link_id", link_outcome().alias("outcome")),
            "link_id",
        )
    )
    sample_window = Window.partitionBy(*stratum).orderBy(
        xxhash64(lit(seed), "link_id"), "link_id"
    )
    sampled = labelled.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_stratum
    )
    stratum_sizes = labelled.groupBy(*stratum).agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, stratum).select(
        "link_id", *stratum, "stratum_size", *ENDS
    )
