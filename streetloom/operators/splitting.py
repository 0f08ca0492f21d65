"""Split links into node-to-node segments.

The input lists the nodes on each link; see :func:`~streetloom.operators.nodes.nodes_on_links`. A
segment is ``(link_id, pair_idx, is_split, from_node, to_node, x1, y1, x2, y2)``, with ``pair_idx`` numbering
the link's segments from 1. Segments use their nodes' coordinates, so a link bends towards a node offset from it.
A link with two nodes yields one segment from the lower node id to the higher, and a link with fewer yields none.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from streetloom.operators.kernels import find_nearest_neighbours
from streetloom.operators.nodes import count_nodes
from streetloom.operators.ordering import first_by, running_totals, scan
from streetloom.operators.skew import Groups, limit, lookup
from streetloom.operators.spatial import (
    with_other_prefix,
    find_nearest_unbounded,
    join_points_within_distance,
)
from streetloom.runtime import observe_counts, materialize

_INITIAL_SEARCH_RADIUS = 1 / 32
# Links with consecutive ids share nodes, so sending runs of this many to the same task improves compression.
_LINKS_PER_RUN = 256
_SEGMENT_COLUMNS = (
    "link_id",
    "bigint(pair_idx) AS pair_idx",
    "is_split",
    "a.node_id AS from_node",
    "b.node_id AS to_node",
    "a.x AS x1",
    "a.y AS y1",
    "b.x AS x2",
    "b.y AS y2",
)


class OutlierLinks:
    """Links with too few nodes to form a segment or too many to split within one row, found in one aggregation."""

    def __init__(self, link_nodes: DataFrame, by: Sequence[str] = ()) -> None:
        is_dense = col("n_nodes") > max(2, limit(link_nodes.sparkSession, "linkNodes"))
        self.is_huge = is_dense & (
            col("n_nodes") > limit(link_nodes.sparkSession, "groupRows")
        )
        outliers = count_nodes(link_nodes, by).filter(is_dense | (col("n_nodes") < 2))
        observed, link_counts = observe_counts(
            outliers, {"crowded": is_dense, "huge": self.is_huge}
        )
        materialized = materialize(observed)
        self.dropped = materialized.filter(~is_dense)
        self.crowded = materialized.filter(is_dense)
        self.n_crowded = link_counts.get["crowded"]
        self.n_huge = link_counts.get["huge"]


def split_at_nearest(
    link_nodes: DataFrame,
    tie: float = 0.0,
    by: Sequence[str] = (),
    outliers: OutlierLinks | None = None,
) -> DataFrame:
    """Connect every node to its nearest neighbour on the same link, in ascending order of node id.

    Among nodes within ``tie`` of the minimum distance, the lowest id is selected. Mutual nearest neighbours
    yield one segment. Nodes clustered at both ends of a link leave a gap between the clusters.

    A link with few nodes is processed within one row, which covers typical streets. A dense link, as in a
    terminal yard, is swept by one task, and a link with too many nodes for one task uses a distributed grid search.
    """
    outliers = outliers or OutlierLinks(link_nodes, by)
    if outliers.n_crowded == 0:
        return _split_in_row(link_nodes, tie, by)

    keys = [*by, "link_id"]
    dense_links = outliers.crowded
    is_huge = outliers.is_huge
    link_groups = Groups(link_nodes, keys, may_be_hot=outliers.n_huge > 0)
    nearest_pairs = _find_nearest_by_sweep(
        link_nodes, dense_links.filter(~is_huge), link_groups, tie
    )
    if outliers.n_huge:
        huge_link_nodes = materialize(
            lookup(link_nodes, dense_links.filter(is_huge), link_groups, "left_semi")
        )
        nearest_pairs = nearest_pairs.unionByName(
            _find_nearest_by_search(huge_link_nodes, tie, keys)
        )
    regular = _split_in_row(
        lookup(link_nodes, dense_links, link_groups, "left_anti"), tie, by
    )
    return regular.unionByName(
        _segments_from_nearest_pairs(
            materialize(nearest_pairs), link_groups
        ).selectExpr(*by, *_SEGMENT_COLUMNS)
    )


def split_in_order(link_nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Connect consecutive nodes along each link's direction, leaving no gaps."""
    node = struct("node_id", "x", "y")
    pairs = scan(
        link_nodes,
        [*by, "link_id"],
        ["along", "node_id"],
        totals={"pair_idx": lit(1)},
        previous={"previous": node},
        following={"next_node": col("node_id")},
    )
    is_split = expr("pair_idx > 1 OR next_node IS NOT NULL")
    keep_order = is_split | expr("previous.node_id < node_id")
    endpoints = {
        "a": when(keep_order, col("previous")).otherwise(node),
        "b": when(keep_order, node).otherwise(col("previous")),
    }
    return (
        pairs.filter("pair_idx > 0")
        .withColumns({"is_split": is_split, **endpoints})
        .selectExpr(*by, *_SEGMENT_COLUMNS)
    )


def drop_repeated_segments(segments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate segments by undirected node pair, keeping the one with the lowest ``link_id``."""
    return first_by(
        _with_node_pair(segments), [*by, "low_node", "high_node"], "link_id"
    ).select(*segments.columns)


def flag_duplicate_segments(segments: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true for the segments that :func:`drop_repeated_segments` removes."""
    paired = _with_node_pair(materialize(segments))
    first_links = paired.groupBy("low_node", "high_node").agg(
        F.min("link_id").alias("first_link")
    )
    return lookup(paired, first_links, ["low_node", "high_node"]).select(
        *segments.columns, expr("link_id > first_link AS is_repeat")
    )


def segment_id() -> Column:
    """Return the segment id, always a string: ``12`` if link 12 is not split, ``12-1`` for its first segment if it is."""
    return expr("concat_ws('-', string(link_id), if(is_split, string(pair_idx), NULL))")


def _with_node_pair(segments: DataFrame) -> DataFrame:
    endpoints = ("from_node", "to_node")
    return segments.withColumns(
        {"low_node": least(*endpoints), "high_node": greatest(*endpoints)}
    )


def _split_in_row(link_nodes: DataFrame, tie: float, by: Sequence[str]) -> DataFrame:
    """Split each link within a single row using array functions.

    ``choice`` holds the index of each node's nearest neighbour. Each node emits a segment to that neighbour, unless
    the neighbour has already emitted the same pair.
    """
    distance = "sqrt(pow(q.x - p.x, 2) + pow(q.y - p.y, 2))"
    distance_matrix = f"transform(nodes, (p, i) -> transform(nodes, (q, j) -> if(i = j, NULL, {distance})))"
    bounds = f"transform(gaps, own -> array_min(own) + {float(tie)!r}D)"
    nearest = f"zip_with(gaps, {bounds}, (own, bound) -> int(array_position(transform(own, d -> d <= bound), true)) - 1)"
    from_indices = "filter(sequence(0, size(nodes) - 1), i -> choice[i] > i OR choice[choice[i]] != i)"
    has_integer_ids = isinstance(link_nodes.schema["link_id"].dataType, IntegralType)
    partition_key = (
        f"link_id div {_LINKS_PER_RUN}" if has_integer_ids else "hash(link_id)"
    )
    return (
        link_nodes.selectExpr(
            *by, f"{partition_key} AS run", "link_id", "node_id", "x", "y"
        )
        .repartition(*by, "run")
        .groupBy(*by, "run", "link_id")
        .agg(sort_array(collect_list(struct("node_id", "x", "y"))).alias("nodes"))
        .filter("size(nodes) > 1")
        .withColumn("gaps", expr(f"if(size(nodes) = 2, NULL, {distance_matrix})"))
        .withColumn("choice", expr(f"coalesce({nearest}, array(1, 0))"))
        .selectExpr("*", f"posexplode({from_indices}) AS (index, giver)")
        .selectExpr(
            *by,
            "link_id",
            "index + 1 AS pair_idx",
            "size(nodes) > 2 AS is_split",
            "nodes[giver] AS a",
            "nodes[choice[giver]] AS b",
        )
        .selectExpr(*by, *_SEGMENT_COLUMNS)
    )


def _find_nearest_by_sweep(
    link_nodes: DataFrame, node_counts: DataFrame, link_groups: Groups, tie: float
) -> DataFrame:
    """Pair each node ``a`` with its nearest neighbour ``b`` on the same link, for the links in ``node_counts``.

    Links are assigned to tasks in batches.
    """
    spark = link_nodes.sparkSession
    keys = link_groups.by
    offsets = running_totals(node_counts, keys, {"start": col("n_nodes")})
    nodes = lookup(link_nodes, offsets, link_groups).selectExpr(
        *keys,
        "struct(node_id, x, y) AS a",
        "along",
        "start",
        f"start div {limit(spark, 'groupRows')} AS bundle",
    )
    by_id = Window.partitionBy("bundle").orderBy("a.node_id")

    def pair_with_nearest(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        nearest = find_nearest_neighbours(
            *(
                batch.flatten()[name].to_numpy()
                for name in ("start", "a.x", "a.y", "along")
            ),
            tie,
        )
        return batch.select([*keys, "a"]).append_column("b", batch["a"].take(nearest))

    batches = nodes.withColumn("rank", row_number().over(by_id)).groupBy("bundle")
    return batches.applyInArrow(
        pair_with_nearest, nodes.selectExpr(*keys, "a", "a AS b").schema
    )


def _find_nearest_by_search(
    link_nodes: DataFrame, tie: float, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`_find_nearest_by_sweep`, but use a grid search that distributes each link across tasks."""
    nodes = link_nodes.select(*keys, "node_id", "x", "y")

    def search(query_nodes: DataFrame, reach: float) -> DataFrame:
        return join_points_within_distance(
            query_nodes, with_other_prefix(nodes, keys), reach, keys
        ).filter("node_id != other_node_id")

    nearest_pairs = find_nearest_unbounded(
        nodes, search, [*keys, "node_id"], "other_node_id", tie, _INITIAL_SEARCH_RADIUS
    )
    return nearest_pairs.selectExpr(
        *keys,
        "struct(node_id, x, y) AS a",
        "struct(other_node_id AS node_id, other_x AS x, other_y AS y) AS b",
    )


def _segments_from_nearest_pairs(
    nearest_pairs: DataFrame, link_groups: Groups
) -> DataFrame:
    pairs = _with_node_pair(
        nearest_pairs.withColumns(
            {"from_node": col("a.node_id"), "to_node": col("b.node_id")}
        )
    )
    deduplicated = first_by(
        link_groups.gather(pairs),
        [*link_groups.by, "low_node", "high_node"],
        "from_node",
    )
    ranked = scan(deduplicated, link_groups, ["from_node"], totals={"index": lit(1)})
    return ranked.withColumns({"pair_idx": col("index") + 1, "is_split": lit(True)})
