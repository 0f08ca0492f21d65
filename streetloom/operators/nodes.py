"""Build nodes from link endpoints and match them to nearby links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from streetloom.functions.geometry import ENDS, distance_to_segment, position_along
from streetloom.operators.clustering import cluster_positions
from streetloom.operators.ordering import number_rows
from streetloom.operators.skew import balanced_semi_join, lookup
from streetloom.operators.spatial import point_cell, points_near_segments
from streetloom.runtime import materialize

_TILE_METRES = 0.5
# Two endpoint ids for every possible link id must fit in 64 bits.
_MAX_ID_SPAN = 2**61


def link_endpoints(
    links: DataFrame,
    by: Sequence[str] = (),
    dense: bool = True,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Return both endpoints of every link as ``(endpoint_id, link_id, x, y)``, numbered from 1: starts, then ends.

    With ``dense``, ids are consecutive across all ``by`` groups. Otherwise they are derived directly from the
    link ids, which gives the same order within each group without a sort. ``id_bounds`` optionally provides
    inclusive lower and upper bounds on the link ids, which avoids an aggregation to compute them.
    """
    links = links.select(*by, "link_id", *ENDS)
    min_id, max_id = (
        (None, None)
        if dense
        else id_bounds or links.agg(F.min("link_id"), F.max("link_id")).first()
    )
    if min_id is None or max_id - min_id >= _MAX_ID_SPAN:
        ranked = number_rows(links, [*by, "link_id"], "rank")
        n_ranks = ranked.count()
    else:
        ranked = links.withColumn("rank", col("link_id").cast("long") - min_id)
        n_ranks = max_id - min_id + 1
    endpoints_sql = f"stack(2, rank + 1, x1, y1, rank + {n_ranks + 1}L, x2, y2) AS (endpoint_id, x, y)"
    return ranked.selectExpr(*by, "link_id", endpoints_sql).select(
        *by, "endpoint_id", "link_id", "x", "y"
    )


def collapse_identical(endpoints: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group endpoints by position into nodes ``(node_id, x, y, n_endpoints)``, keyed by their lowest endpoint id."""
    nodes = endpoints.groupBy(*by, "x", "y").agg(
        F.min("endpoint_id").alias("node_id"), count("*").alias("n_endpoints")
    )
    return nodes.select(*by, "node_id", "x", "y", "n_endpoints")


def nodes_on_links(
    nodes: DataFrame, links: DataFrame, snap: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join each link to all nodes within distance ``snap``: ``(link_id, node_id, x, y, along, distance)``.

    Endpoints at the same position have the same nearby links, so this replaces a much larger join between
    links and individual endpoints.
    """
    pairs = points_near_segments(
        nodes.select(*by, "node_id", "x", "y"),
        links.select(*by, "link_id", *ENDS),
        snap,
        by,
    )
    return pairs.select(
        *by, "link_id", "node_id", "x", "y", position_along().alias("along"), "distance"
    )


def cluster_endpoints(
    endpoints: DataFrame, radius: float, min_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Cluster endpoints by density, returning each position with its ``n_endpoints`` and ``node_id``.

    ``node_id`` is the cluster id, or the position's own id for noise points.
    """
    clustered = cluster_positions(
        endpoints.withColumnRenamed("endpoint_id", "id"), radius, min_points, by
    )
    return clustered.selectExpr(
        *by, "coalesce(cluster_id, id) AS node_id", "x", "y", "weight AS n_endpoints"
    )


def collapse_clusters(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each cluster from :func:`cluster_endpoints` into one node at the centroid of its endpoints."""
    centroid_exprs = (
        f"if(min({c}) = max({c}), min({c}), sum({c} * n_endpoints) / sum(n_endpoints)) AS {c}"
        for c in "xy"
    )
    return members.groupBy(*by, "node_id").agg(
        *map(expr, centroid_exprs), F.sum("n_endpoints").alias("n_endpoints")
    )


def clusters_on_links(
    members: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    snap: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each link to the cluster nodes with any of their ``members`` within ``snap``; see :func:`nodes_on_links`.

    Links are first joined to one representative per cluster and tile. The other members are checked only when
    the representative is just out of range, and only until the first match.
    """
    tile_keys = [*by, "node_id", "patch_x", "patch_y"]
    members = members.drop("n_endpoints").withColumns(
        point_cell(_TILE_METRES, tile_keys[-2:])
    )
    representatives = members.groupBy(*tile_keys).agg(
        F.min(struct("x", "y")).alias("place"), count("*").alias("n_members")
    )
    representatives = representatives.select(*tile_keys, "place.*", "n_members")
    pairs = points_near_segments(
        representatives,
        links.select(*by, "link_id", *ENDS),
        snap + 2 * _TILE_METRES,
        by,
    )
    is_near = col("distance") <= snap
    pairs = materialize(pairs.filter(is_near | (col("n_members") > 1)).drop("x", "y"))
    member_matches = balanced_semi_join(
        pairs.filter(~is_near), members, tile_keys, distance_to_segment() <= snap
    )
    matches = materialize(
        pairs.filter(is_near)
        .unionByName(member_matches)
        .select(*by, "link_id", "node_id", *ENDS)
        .distinct()
    )
    link_nodes = lookup(matches, nodes, [*by, "node_id"])
    return link_nodes.select(
        *by, "link_id", "node_id", "x", "y", position_along().alias("along")
    )


def count_nodes(link_nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the nodes matched to each link as ``n_nodes``."""
    return link_nodes.groupBy(*by, "link_id").agg(count("*").alias("n_nodes"))


def link_outcome() -> Column:
    """Return the repair action for a link (split, keep or drop) based on its ``n_nodes``."""
    return expr(
        "CASE WHEN n_nodes > 2 THEN 'split' WHEN n_nodes = 2 THEN 'keep' ELSE 'drop' END"
    )
