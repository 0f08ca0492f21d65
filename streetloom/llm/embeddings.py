"""Find near-duplicate vectors with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, as do
their projections onto the leading principal axes. Vectors are sorted by cell in a grid of that width. The sorted
sequence is then recursively self-joined by interval, pruning interval pairs whose bounding boxes are more than
epsilon apart. Spark runs the recursion down to block pairs, and each task continues it down to small ranges.
Within those, an upper bound computed from a few more axes filters out most vectors, and only the remaining
candidates are compared in full. There are no false negatives.

Pruning effectiveness depends on the data. Vectors spread evenly over many dimensions are close on all leading
axes, which makes the work quadratic, though still evenly distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    sequence,
    transform,
)

from streetloom.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    select_representatives,
    with_component_ids,
)
from streetloom.operators.ordering import number_rows
from streetloom.operators.skew import shuffle_partitions
from streetloom.runtime import materialize

_FAN_OUT = 32
_RUN_ROWS = 512
_SKETCH_AXES = 31
# Tolerances that stop rounding error from pruning an interval pair or deciding a match at the threshold.
_SLACK = 1e-9
_SINGLE_PRECISION_SLACK = 1e-4


def cosine_join(
    embeddings: DataFrame,
    threshold: float = 0.95,
    n_axes: int = 12,
    block_rows: int = 8_192,
    sample_rows: int = 4_000,
) -> DataFrame:
    """Link rows of ``(vec_id, embedding)`` whose double-precision cosine similarity is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)``. ``component_id`` is the lowest id in the connected component,
    and ``kept`` marks that vector. Vectors that are null, empty or zero, or that contain a null or non-finite
    element, are never linked, and neither are vectors of different dimensions. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the minimum vector. Other columns are ignored.

    The ``n_axes`` principal axes are fitted on at most ``sample_rows`` vectors, and a task holds two blocks of
    ``block_rows`` rows. These three parameters do not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    members = materialize(
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
        .selectExpr("id", f"if({is_valid}, vector, NULL) AS content")
    )
    representatives = select_representatives(members)
    n_vectors = representatives.count()
    grid = _Grid(
        _principal_axes(
            representatives, n_vectors, max(n_axes, _SKETCH_AXES), sample_rows
        ),
        n_axes,
        threshold,
    )

    projected = representatives.withColumn(
        "place", arrow_udf(grid.places, "array<double>")("content")
    )
    cells = projected.withColumn(
        "cell", transform("place", lambda x: floor(x / grid.epsilon))
    )
    blocks = number_rows(cells, ["cell", "id"], "rank").withColumn(
        "block", expr(f"rank div {block_rows}")
    )
    pair_blocks = _close_blocks(blocks, -(-n_vectors // block_rows), grid).selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS block"
    )
    link_counts = (
        blocks.select("block", "rank", "id", "copies", "content")
        .join(pair_blocks, "block")
        .repartition(shuffle_partitions(embeddings.sparkSession), "a", "b")
        .groupBy("a", "b")
        .applyInArrow(lambda rows: _join_blocks(rows, grid), LINK_COUNTS_SCHEMA)
    )
    components = with_component_ids(members, representatives, link_counts)
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


@dataclass(frozen=True)
class _Grid:
    """An epsilon grid over the first ``n_axes`` columns of ``axes``.

    The columns are orthonormal or zero, so projecting onto them never increases a distance.
    """

    axes: np.ndarray
    n_axes: int
    threshold: float

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.threshold + _SLACK)

    def project(
        self, unit_vectors: np.ndarray, n_axes: int | None = None
    ) -> np.ndarray:
        return (
            unit_vectors[:, : len(self.axes)]
            @ self.axes[: unit_vectors.shape[1], : n_axes or self.n_axes]
        )

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each projection with its residual norm. The dot product of two sketches upper-bounds the cosine."""
        coords = self.project(unit_vectors, _SKETCH_AXES)
        return np.column_stack(
            [coords, np.sqrt(np.maximum(1 - (coords * coords).sum(axis=1), 0))]
        ).astype(np.float32)

    def places(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's projection, prefixed with its dimension so that different dimensions sort separately."""
        coords = np.empty((len(vectors), 1 + self.n_axes))
        for rows, matrix in _scaled_matrices_by_dimension(vectors):
            coords[rows, 0], coords[rows, 1:] = matrix.shape[1], self.project(
                _l2_normalize(matrix)
            )
        return pa.ListArray.from_arrays(
            np.arange(len(coords) + 1) * coords.shape[1], coords.ravel()
        )


class _VectorRange:
    """Consecutive vectors in grid order, with their task-local ``rows`` and the bounding box of their projections."""

    def __init__(
        self,
        rows: np.ndarray,
        vectors: np.ndarray,
        sketches: np.ndarray,
        coords: np.ndarray,
    ) -> None:
        self.rows = rows
        self.vectors = vectors
        self.sketches = sketches
        self._places = coords
        self.low = coords.min(axis=0, initial=np.inf)
        self.high = coords.max(axis=0, initial=-np.inf)

    def part(self, indexer: slice | np.ndarray) -> _VectorRange:
        return _VectorRange(
            self.rows[indexer],
            self.vectors[indexer],
            self.sketches[indexer],
            self._places[indexer],
        )

    @cached_property
    def halves(self) -> tuple[_VectorRange, _VectorRange]:
        middle = len(self.rows) // 2
        return self.part(slice(middle)), self.part(slice(middle, None))


def _principal_axes(
    vectors: DataFrame, n_vectors: int, n_axes: int, sample_rows: int
) -> np.ndarray:
    """Fit the leading principal axes on a sample, using the normalised vectors of its most common dimension."""
    sample = (
        vectors.select("content")
        .sample(min(1.0, sample_rows / max(n_vectors, 1)), seed=0)
        .limit(sample_rows)
    )
    matrices = [
        matrix
        for _, matrix in _scaled_matrices_by_dimension(
            sample.toArrow()["content"].combine_chunks()
        )
    ]
    unit_vectors = _l2_normalize(max(matrices, key=len, default=np.ones((1, 1))))
    axes = np.linalg.svd(
        unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
    ).Vh[:n_axes]
    return np.pad(axes.T, [(0, 0), (0, n_axes - len(axes))])


def _close_blocks(blocks: DataFrame, n_blocks: int, grid: _Grid) -> DataFrame:
    """Return the block pairs ``a <= b`` within epsilon, subdividing only interval pairs that are within epsilon."""
    dims = range(1 + grid.n_axes)

    def aggregate_boxes(
        df: DataFrame, key_expr: str, low_column: str, high_column: str
    ) -> DataFrame:
        return df.groupBy(expr(key_expr).alias("interval")).agg(
            array(*(F.min(col(low_column)[d]) for d in dims)).alias("low"),
            array(*(F.max(col(high_column)[d]) for d in dims)).alias("high"),
        )

    block_boxes = materialize(aggregate_boxes(blocks, "block", "place", "place"))
    squared_dist = " + ".join(
        f"pow(greatest(low_a[{d}] - high_b[{d}], low_b[{d}] - high_a[{d}], 0), 2)"
        for d in dims
    )
    spans = [1]
    while spans[-1] * _FAN_OUT < n_blocks:
        spans.append(spans[-1] * _FAN_OUT)
    pairs = blocks.sparkSession.sql("SELECT 0L AS a, 0L AS b")
    for span in reversed(spans):
        intervals = (
            aggregate_boxes(block_boxes, f"`interval` div {span}", "low", "high")
            if span > 1
            else block_boxes
        )
        for side in "ab":
            children = explode(
                sequence(col(side) * _FAN_OUT, (col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = materialize(
            pairs.filter("a <= b")
            .filter(expr(squared_dist) <= grid.epsilon**2)
            .select("a", "b")
        )
    return pairs


def _join_blocks(rows: pa.Table, grid: _Grid) -> pa.Table:
    rows = rows.sort_by("rank")
    link_counter = LinkCounter(rows)
    is_left = rows["block"].to_numpy() == rows["a"][0].as_py()
    for indexes, matrix in _scaled_matrices_by_dimension(
        rows["content"].combine_chunks()
    ):
        unit_vectors = _l2_normalize(matrix)
        root = _VectorRange(
            indexes, matrix, grid.sketch(unit_vectors), grid.project(unit_vectors)
        )
        sides = (
            (root, root)
            if is_left.all()
            else (root.part(is_left[indexes]), root.part(~is_left[indexes]))
        )
        for a, b in _find_candidate_ranges(*sides, grid.epsilon):
            link_counter.add(*_find_similar_pairs(a, b, grid.threshold))
    return link_counter.table()


def _find_candidate_ranges(
    a: _VectorRange, b: _VectorRange, epsilon: float
) -> Iterator[tuple[_VectorRange, _VectorRange]]:
    if (
        np.linalg.norm(np.maximum(np.maximum(a.low - b.high, b.low - a.high), 0))
        > epsilon
    ):
        return
    if len(a.rows) < len(b.rows):
        a, b = b, a
    if len(a.rows) <= _RUN_ROWS:
        yield a, b
        return
    first, second = a.halves
    for pair in (
        [(first, first), (first, second), (second, second)]
        if a is b
        else [(first, b), (second, b)]
    ):
        yield from _find_candidate_ranges(*pair, epsilon)


def _find_similar_pairs(
    a: _VectorRange, b: _VectorRange, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching row pairs of two ranges. Cosines near the threshold are recomputed deterministically."""
    upper_bounds = a.sketches @ b.sketches.T
    cutoff = threshold - _SINGLE_PRECISION_SLACK
    left = np.flatnonzero(upper_bounds.max(axis=1) >= cutoff)
    if not len(left):
        return left, left
    right = np.flatnonzero(upper_bounds[left].max(axis=0) >= cutoff)
    cosines = (
        _l2_normalize(a.vectors[left]) @ _l2_normalize(b.vectors[right]).T
    ).ravel()
    candidates = np.flatnonzero(cosines >= threshold - _SLACK)
    i = left[candidates // len(right)]
    j = right[candidates % len(right)]
    is_linked = cosines[candidates] >= threshold + _SLACK
    x = a.vectors[i[~is_linked]]
    y = b.vectors[j[~is_linked]]
    is_linked[~is_linked] = (x * y).sum(axis=1) / np.sqrt(
        (x * x).sum(axis=1) * (y * y).sum(axis=1)
    ) >= threshold
    if a is b:
        is_linked &= i < j
    return a.rows[i[is_linked]], b.rows[j[is_linked]]


def _scaled_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes and vectors for each dimension, scaled by powers of two so that squares cannot overflow."""
    lengths = np.asarray(vectors.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = np.asarray(vectors.take(rows).flatten(), np.float64).reshape(
            -1, length
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
