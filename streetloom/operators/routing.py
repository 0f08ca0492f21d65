"""Shortest paths between given pairs of nodes, on a network of any size.

Edges are partitioned into blocks as in :mod:`~streetloom.operators.paths`. Most pairs are a few streets apart and are
resolved by a local search within one block. For the rest, each block is contracted to its junction-to-junction runs,
and the runs of neighbouring blocks are grouped into regions of bounded size. A task searches one region for a batch
of sources, and stores a *label* only for the targets and the region's shared nodes: the cost, and the node at which
the path entered the region. Geometry is built last, and only for the label-to-label *legs* that a path actually uses.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count
from math import ceil, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from streetloom.functions.geometry import ENDS, length
from streetloom.operators.ordering import first_by, running_totals
from streetloom.operators.paths import (
    block_members,
    for_each_block,
    number_by_place,
    pack_blocks,
    with_shared_ends,
)
from streetloom.operators.route_search import (
    BBOX_COLUMNS,
    block_runs,
    lower_labels,
    near_paths,
    trace_legs,
)
from streetloom.operators.skew import limit, shuffle_partitions
from streetloom.runtime import materialize, materialize_and_count, release

_PAIR = ["source", "target"]
_PLACE = ["source", "node"]
_TASK = ["block", "batch"]
_LEG = ["block", "entry", "node"]
# A label's estimate is a lower bound on the cost of any path from the source through its node to a target.
_REPORT = "source long, node long, cost double, estimate double, sender long, entry long, is_paused boolean"
_PATH = "source long, target long, cost double, way array<double>"
_RUN = "block long, a long, b long, length double, x1 double, y1 double, x2 double, y2 double, points binary"
# A search that visits more than this fraction of its block is cheaper on the contracted graph.
_NEAR_SHARE = 1 / 128
# Until its targets in other regions are known to be reached, a search pauses after a growing fraction of its region.
_FIRST_SHARE, _GROWTH = 1 / 16, 4
# Bytes of geometry that count as one run when sizing a region.
_BYTES_PER_RUN = 256
_LEGS_PER_SEARCH = 256
_ROUNDING = 1e-9


def shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the shortest path's ``cost`` and ``way`` (points after the source) to distinct ``pairs (source, target)``.

    ``edges`` is undirected, with columns ``(a, b, length, x1, y1, x2, y2)``. An unreachable pair produces no row
    but triggers a search of its source's entire connected component, so filter out such pairs when they are known.
    """
    spark = edges.sparkSession
    block_edges = limit(edges.sparkSession, "graphBlockEdges")
    numbered = number_by_place(
        edges.selectExpr("a", "b", "length", *ENDS, "x1 AS x", "y1 AS y")
    )
    blocks = numbered.withColumn("block", expr(f"number div {block_edges}")).drop(
        "number"
    )
    n_edges, min_rate = blocks.agg(
        F.count("*"), F.min(try_divide("length", length()))
    ).first()
    members = block_members(blocks)
    packed = pack_blocks(blocks)
    pairs = materialize(pairs.select(*_PAIR))

    n_batches = ceil(
        spark.sparkContext.defaultParallelism / max(1, ceil(n_edges / block_edges))
    )
    shared = members.filter("is_shared").select("block", "node")
    interior_pairs = pairs.join(
        members.filter("NOT is_shared").selectExpr("node AS source", "block"), "source"
    )
    exits = shared.withColumn("batch", explode(sequence(lit(0), lit(n_batches - 1))))
    queries = interior_pairs.withColumn(
        "batch", _batch_id(n_batches, "source")
    ).withColumnRenamed("source", "node")
    queries = queries.withColumn("is_exit", lit(False))
    queries = materialize(
        queries.unionByName(
            exits.withColumns({"target": col("node"), "is_exit": lit(True)})
        )
    )
    search = partial(near_paths, patience=block_edges * _NEAR_SHARE)
    paths = materialize(for_each_block(packed, queries, _TASK, search, _PATH))
    subpaths = paths.withColumn("step", lit(0))

    targets, n_targets = materialize_and_count(
        pairs.join(paths, _PAIR, "left_anti").toDF(*_PLACE)
    )
    if n_targets:
        endpoints = members.join(
            targets.select(explode(array(*_PLACE)).alias("node")), "node", "left_semi"
        )
        regions, n_regions = _build_regions(
            packed, materialize(shared.unionByName(endpoints.select("block", "node")))
        )
        rate = (min_rate or 0.0) * (1 - _ROUNDING)
        legs = _backtrack_legs(
            targets, _compute_labels(regions, n_regions, targets, rate)
        )
        subpaths = subpaths.unionByName(
            _with_leg_geometry(legs, regions, n_regions, rate)
        )
    return _assemble_paths(subpaths)


def _batch_id(n_batches: int, *keys: str) -> Column:
    return pmod(F.hash(*keys), lit(n_batches))


def _build_regions(packed: DataFrame, kept: DataFrame) -> tuple[DataFrame, int]:
    """Contract blocks to runs, preserving the ``kept (block, node)`` nodes, and group them into regions.

    Return the materialized runs, with their region id in ``block``, and the number of regions.
    """
    runs = materialize(for_each_block(packed, kept, ["block"], block_runs, _RUN))
    size = expr(f"greatest(count(*), sum(length(points)) div {_BYTES_PER_RUN}) AS size")
    offsets = running_totals(
        runs.groupBy("block").agg(size), ["block"], {"start": col("size")}
    )
    offsets = offsets.selectExpr(
        "block", f"start div {limit(packed.sparkSession, 'skeletonEdges')} AS region"
    )
    regions = materialize(
        runs.join(broadcast(offsets), "block")
        .drop("block")
        .withColumnRenamed("region", "block")
    )
    release(runs, packed)
    return regions, (offsets.agg(F.max("region")).first()[0] or 0) + 1


def _compute_labels(
    regions: DataFrame, n_regions: int, targets: DataFrame, rate: float
) -> DataFrame:
    """Search until the labels converge. ``rate`` is a lower bound on edge cost per unit of straight-line distance."""
    spark = regions.sparkSession
    members = block_members(regions)
    packed = pack_blocks(with_shared_ends(regions.drop("points"), members))
    endpoints = targets.select(explode(array(*_PLACE)).alias("node"))
    interior_endpoints = members.filter("NOT is_shared").join(
        endpoints, "node", "left_semi"
    )
    members = materialize(
        members.filter("is_shared").unionByName(interior_endpoints).drop("is_shared")
    )
    coords = regions.selectExpr(
        "stack(2, a, x1, y1, b, x2, y2) AS (node, x, y)"
    ).dropDuplicates(["node"])
    bbox = (
        side.alias(name)
        for side, name in zip(
            (F.min("x"), F.min("y"), F.max("x"), F.max("y")), BBOX_COLUMNS
        )
    )
    searches = (
        targets.join(coords, "node", "left")
        .groupBy("source")
        .agg(F.count("*").alias("n_targets"), *bbox)
    )
    searches = materialize(searches)
    n_batches = ceil(2 * spark.sparkContext.defaultParallelism / n_regions)

    seed_exprs = (
        "source AS node",
        "0D AS cost",
        "0D AS estimate",
        "-1L AS sender",
        "source AS entry",
    )
    labels = searches.selectExpr("source", *seed_exprs)
    updates = labels.withColumn("is_paused", lit(False))
    converged = []
    for iteration in count():
        active, n_active = materialize_and_count(
            _get_active_searches(updates, labels, targets, members).join(
                searches, "source"
            )
        )
        converged.append(labels.join(active, "source", "left_anti"))
        if n_active == 0:
            break
        labels = labels.join(active.select("source", "bound").distinct(), "source")
        labels = labels.filter(col("estimate") <= col("bound") * (1 + _ROUNDING)).drop(
            "bound"
        )
        known_costs = labels.select(*_PLACE, "cost").unionByName(
            targets.withColumn("cost", lit(inf))
        )
        input_labels = known_costs.join(members, "node").join(
            active, ["source", "block"]
        )
        input_labels = materialize(
            input_labels.withColumn("batch", _batch_id(n_batches, "source"))
        )
        max_expansions = (
            limit(spark, "skeletonEdges") * _FIRST_SHARE * _GROWTH ** min(iteration, 8)
        )
        search = partial(lower_labels, rate=rate, patience=max_expansions)
        results = materialize(
            for_each_block(packed, input_labels, _TASK, search, _REPORT)
        )
        release(input_labels)
        candidates = labels.unionByName(
            results.filter("NOT is_paused"), allowMissingColumns=True
        )
        ranked = candidates.withColumn("rank", struct("cost", "is_paused", "sender"))
        best = materialize(first_by(ranked, _PLACE, "rank").drop("rank"))
        labels = best.drop("is_paused")
        updates = best.filter("NOT is_paused").unionByName(results.filter("is_paused"))
    return materialize(reduce(DataFrame.unionByName, converged))


def _get_active_searches(
    updates: DataFrame, labels: DataFrame, targets: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the searches to rerun in each region, with their current maximum target cost as ``bound``."""
    max_target_cost = F.max(coalesce("cost", lit(inf))).alias("bound")
    bounds = targets.join(labels, _PLACE, "left").groupBy("source").agg(max_target_cost)
    messages = updates.join(members, "node").filter("is_paused = (block = sender)")
    min_estimates = messages.groupBy("source", "block").agg(
        F.min("estimate").alias("estimate")
    )
    return (
        min_estimates.join(bounds, "source").filter("estimate < bound").drop("estimate")
    )


def _backtrack_legs(targets: DataFrame, labels: DataFrame) -> DataFrame:
    """Follow each target's labels back to its source, one leg per iteration. ``step`` increases along the path."""
    labels = labels.withColumnRenamed("sender", "block")
    legs = []
    current = targets.join(labels, _PLACE).withColumn("target", col("node"))
    for step in count(0, -1):
        current = current.select(*_PAIR, "cost", *_LEG, lit(step).alias("step"))
        current, n_incomplete = materialize_and_count(
            current, col("entry") != col("source")
        )
        legs.append(current)
        if n_incomplete == 0:
            break
        current = current.filter("entry != source").selectExpr(
            *_PAIR, "cost", "entry AS node"
        )
        current = current.join(labels.drop("cost"), _PLACE)
    return reduce(DataFrame.unionByName, legs)


def _with_leg_geometry(
    legs: DataFrame, regions: DataFrame, n_regions: int, rate: float
) -> DataFrame:
    """Add each leg's coordinates as ``way``. Legs shared by several paths are traced only once."""
    spark = legs.sparkSession
    n_batches = ceil(
        max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
        / n_regions
    )
    chunk_id = floor(
        row_number().over(Window.partitionBy("block", "entry").orderBy("node"))
        / _LEGS_PER_SEARCH
    )
    queries = (
        legs.filter("entry != node")
        .select(*_LEG)
        .distinct()
        .withColumn("turn", chunk_id)
    )
    queries = materialize(
        queries.withColumn("batch", _batch_id(n_batches, "entry", "turn"))
    )
    schema = "block long, entry long, node long, way array<double>"
    geometries = for_each_block(
        pack_blocks(regions), queries, _TASK, partial(trace_legs, rate=rate), schema
    )
    traced = legs.join(geometries.hint("merge"), _LEG, "left")
    return traced.select(*_PAIR, "cost", coalesce("way", array()).alias("way"), "step")


def _assemble_paths(subpaths: DataFrame) -> DataFrame:
    """Return one row per pair, concatenating its subpaths' coordinates in ``step`` order into an array of points."""
    coords = flatten(sort_array(collect_list(struct("step", "way")))["way"])
    paths = (
        subpaths.repartition(*_PAIR)
        .groupBy(*_PAIR)
        .agg(F.min("cost").alias("cost"), coords.alias("way"))
    )
    points = "transform(slice(way, 1, size(way) div 2), (_, i) -> struct(way[2 * i] AS x, way[2 * i + 1] AS y))"
    return paths.selectExpr(*_PAIR, "cost", f"{points} AS way")
