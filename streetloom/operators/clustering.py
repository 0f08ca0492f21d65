"""Exact density-based clustering of points (DBSCAN: Ester, Kriegel, Sander and Xu, KDD 1996).

Operates on cliques of points, so row counts grow linearly with the number of points regardless of density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, when

from streetloom.functions.geometry import distance
from streetloom.operators.cliques import (
    CLIQUE,
    find_candidate_cliques,
    summarise_cliques,
    with_clique,
)
from streetloom.operators.components import connected_components
from streetloom.operators.skew import Groups, balanced_semi_join, lookup
from streetloom.operators.spatial import with_other_prefix, join_points_within_distance
from streetloom.runtime import materialize


def cluster_single_linkage(
    points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_id``, the lowest id reachable from each point ``(id, x, y)`` in hops of at most ``radius``.

    ``is_alone`` flags points not connected to any other position. Ids must be unique across all ``by`` groups.

    Two cliques are linked directly if a point in one is within the radius of the other's leader. For the remaining
    candidate pairs, the points near the other clique are compared with a semi join, which stops at each point's
    first match.
    """
    members = with_clique(points, radius)
    clique_groups = Groups(members, [*by, *CLIQUE])
    cliques = materialize(summarise_cliques(members, by))
    points_with_leader = lookup(members, cliques, clique_groups).select(
        *by, "x", "y", "leader"
    )

    candidates = find_candidate_cliques(points_with_leader, cliques, radius, by).filter(
        "leader != other_leader"
    )
    candidates = materialize(
        candidates.withColumns(
            {
                "a": least("leader", "other_leader"),
                "b": greatest("leader", "other_leader"),
            }
        )
    )
    leader_matches = candidates.filter("reaches_leader").select(
        "a", "b", "other_x", "other_y"
    )
    unresolved = candidates.join(
        leader_matches.select("a", "b").distinct(), ["a", "b"], "left_anti"
    )
    b_points = unresolved.filter("leader = a").select("a", "b", "other_x", "other_y")
    a_points = unresolved.filter("leader = b").selectExpr(
        "a", "b", "other_x AS x", "other_y AS y"
    )
    member_matches = balanced_semi_join(
        b_points,
        a_points,
        ["a", "b"],
        distance("x", "y", "other_x", "other_y") <= radius,
    )
    edges = (
        leader_matches.unionByName(member_matches)
        .groupBy("a", "b")
        .agg(F.min("other_x").alias("x"), F.min("other_y").alias("y"))
    )

    labels = cliques.join(
        connected_components(edges).toDF("leader", "component"), "leader", "left"
    )
    labels = labels.selectExpr(
        *clique_groups.by,
        "coalesce(component, leader) AS cluster_id",
        "component IS NULL AND west = east AND south = north AS is_alone",
    )
    return lookup(members, labels, clique_groups).select(
        *points.columns, "cluster_id", "is_alone"
    )


def cluster_positions(
    points: DataFrame, radius: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Run DBSCAN on points ``(id, x, y)``, returning ``(x, y, id, weight, kind, cluster_id)`` per distinct position.

    A point is ``core`` if at least ``min_points`` points, including itself, are within ``radius``. Core points
    within the radius of each other share a cluster, identified by its lowest core id. A ``border`` point is
    within the radius of a core point and is assigned the lowest such cluster id. All other points are ``noise``.
    """
    positions = materialize(
        points.groupBy(*by, "x", "y").agg(
            F.min("id").alias("id"), count("*").alias("weight")
        )
    )
    if min_points <= 2:
        # Any neighbor makes a point core, so neighbor counts are unnecessary and there are no border points.
        is_core = ~col("is_alone") | (col("weight") >= min_points)
        kind = when(is_core, "core").otherwise("noise")
        labels = {"kind": kind, "cluster_id": when(is_core, col("cluster_id"))}
        return (
            cluster_single_linkage(positions, radius, by)
            .withColumns(labels)
            .select(*positions.columns, *labels)
        )

    # Only points in cliques smaller than min_points can be non-core, and few of those are within the radius of any point.
    members = with_clique(positions, radius)
    clique_keys = [*by, *CLIQUE]
    sparse_cliques = (
        members.groupBy(*clique_keys)
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") < min_points)
    )
    non_core_candidates = materialize(
        lookup(members, sparse_cliques, clique_keys, "left_semi").select(
            *positions.columns
        )
    )
    neighbors = materialize(
        join_points_within_distance(
            non_core_candidates, with_other_prefix(positions, by), radius, by
        )
    )
    non_core = neighbors.groupBy(*positions.columns).agg(
        F.sum("other_weight").alias("total")
    )
    non_core = non_core.filter(col("total") < min_points).drop("total")

    core = cluster_single_linkage(
        materialize(positions.join(non_core, "id", "left_anti")), radius, by
    )
    border_and_noise = (
        neighbors.join(non_core, "id", "left_semi")
        .join(core.selectExpr("id AS other_id", "cluster_id"), "other_id", "left")
        .groupBy(*positions.columns)
        .agg(
            expr("if(count(cluster_id) > 0, 'border', 'noise') AS kind"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
    return border_and_noise.unionByName(
        core.withColumn("kind", lit("core")).drop("is_alone")
    )


def cluster_points(
    points: DataFrame, radius: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``kind`` and ``cluster_id`` columns from :func:`cluster_positions` to every point."""
    return lookup(
        points,
        cluster_positions(points, radius, min_points, by).drop("id", "weight"),
        [*by, "x", "y"],
    )
