"""Connected components of a graph, optimized for edges that have a spatial location.

Street graphs have very large diameters, so label propagation would take thousands of shuffles. Instead, edges
are sorted by spatial locality and components are computed locally within bounded-size blocks. Only nodes shared
by several blocks produce edges for the next iteration, so the graph shrinks by a large factor each time until
the remaining edges fit in a single block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from streetloom.operators.kernels import index_nodes, label_components
from streetloom.operators.skew import limit
from streetloom.operators.spatial import z_order
from streetloom.runtime import materialize, materialize_and_count, release

# Fail if the edge count has not decreased over this many iterations.
_MAX_STALLED_ROUNDS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(a, b)``, labelling each component with its minimum node id.

    Node ids are numbers or strings. Optional columns ``x, y`` give any point near the edge and only affect performance.
    """
    id_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {id_type}, label {id_type}, place long"
    max_edges = limit(edges.sparkSession, "graphBlockEdges")
    label_blocks = partial(_label_blocks, max_edges=max_edges)
    spatial_key = z_order("x", "y") if "x" in edges.columns else lit(0).cast("long")
    edges, n_edges = materialize_and_count(
        edges.select("a", "b", spatial_key.alias("place"))
    )
    levels, edge_counts = [], [n_edges]
    while n_edges > max_edges:
        sorted_edges = edges.repartitionByRange("place", "a", "b").sortWithinPartitions(
            "place", "a", "b"
        )
        local_labels = materialize(sorted_edges.mapInArrow(label_blocks, schema))
        parents = materialize(
            local_labels.groupBy("node").agg(
                F.min("label").alias("component"), F.max("label").alias("top")
            )
        )
        levels.append(parents.select("node", "component"))
        boundary_labels = local_labels.join(
            parents.filter("component != top"), "node"
        ).filter("label != component")
        remaining_edges = (
            boundary_labels.groupBy("component", "label")
            .agg(F.min("place"))
            .toDF("a", "b", "place")
        )
        release(edges)
        edges, n_edges = materialize_and_count(remaining_edges)
        release(local_labels)
        edge_counts.append(n_edges)
        if (
            len(edge_counts) > _MAX_STALLED_ROUNDS
            and n_edges >= edge_counts[-1 - _MAX_STALLED_ROUNDS]
        ):
            raise RuntimeError(
                f"the graph has stopped shrinking at {n_edges} edges; raise graphBlockEdges"
            )

    labels = materialize(
        edges.coalesce(1)
        .mapInArrow(label_blocks, schema)
        .selectExpr("node", "label AS component")
    )
    release(edges)
    for level in reversed(levels):
        labels = level.join(
            labels.toDF("component", "coarser"), "component", "left"
        ).selectExpr("node", "coalesce(coarser, component) AS component")
    return labels


def _label_blocks(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_edges:
            yield _label_block(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _label_block(pa.Table.from_batches(buffer))


def _label_block(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the minimum node id in its component, using only the edges in this block."""
    nodes, a, b = index_nodes(edges["a"].to_numpy(), edges["b"].to_numpy())
    spatial_keys = np.empty(len(nodes), np.int64)
    spatial_keys[a] = spatial_keys[b] = edges["place"].to_numpy()
    ids = pa.array(nodes, edges["a"].type)
    return pa.record_batch(
        {
            "node": ids,
            "label": ids.take(label_components(a, b, len(nodes))),
            "place": spatial_keys,
        }
    )
