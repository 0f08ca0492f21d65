"""An R-tree over the count vectors of sets (based on Zhang, Wu, Wang and Xing, 2020).

Each set is represented by its member counts per hash bucket. The overlap of two sets is at most the sum of their
element-wise minima. The same sum over the upper corners of two bounding boxes bounds every pair inside them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_FAN_OUT = 8
_PAIRS_PER_BATCH = 256


class _Level(NamedTuple):
    """Bounding boxes for one tree level. Box ``k`` encloses the ``_FAN_OUT`` children starting at ``k * _FAN_OUT``."""

    upper_corner: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray


class CountTree:
    """A packed R-tree of the rows of ``counts``, bulk-loaded by splitting along the widest dimension."""

    def __init__(self, counts: np.ndarray) -> None:
        sizes = counts.sum(axis=1, dtype=np.int64)
        self._rows = _packing_order(
            np.column_stack([counts, sizes]), np.arange(len(counts))
        )
        self._levels = [
            _Level(counts[self._rows], sizes[self._rows], sizes[self._rows])
        ]
        while (n_boxes := len(self._levels[-1].least_size)) > 1:
            offsets = np.arange(0, n_boxes, _FAN_OUT)
            reductions = zip((np.maximum, np.minimum, np.maximum), self._levels[-1])
            self._levels.append(
                _Level(
                    *(ufunc.reduceat(values, offsets) for ufunc, values in reductions)
                )
            )

    def join(
        self,
        other: CountTree,
        predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that satisfy ``predicate(max_overlap, min_size_sum)``.

        Both trees are traversed together, pruning box pairs that fail the predicate. A self-join returns each pair
        of distinct rows once.
        """
        pairs = np.zeros((2, 1), np.int64)
        for depth in reversed(range(max(len(self._levels), len(other._levels), 2) - 1)):
            starts = range(0, max(pairs.shape[1], 1), _PAIRS_PER_BATCH)
            pairs = np.hstack(
                [
                    self._open(
                        other, pairs[:, k : k + _PAIRS_PER_BATCH], depth, predicate
                    )
                    for k in starts
                ]
            )
        return self._rows[pairs[0]], other._rows[pairs[1]]

    def _open(
        self, other: CountTree, parents: np.ndarray, depth: int, predicate: Callable
    ) -> np.ndarray:
        """Expand parent box pairs into candidate child pairs at ``depth``. Levels above a root reuse that root."""
        left, right = (
            tree._levels[min(depth, len(tree._levels) - 1)] for tree in (self, other)
        )
        i, j = (
            parents[:, :, None] * _FAN_OUT
            + np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
        ).reshape(2, -1)
        is_valid = (i < len(left.least_size)) & (j < len(right.least_size))
        if other is self:
            is_valid &= i < j if depth == 0 else i <= j
        i, j = i[is_valid], j[is_valid]
        max_overlap = np.minimum(left.upper_corner[i], right.upper_corner[j]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(left.greatest_size[i], right.greatest_size[j])
        )
        return np.stack([i, j])[
            :, predicate(max_overlap, left.least_size[i] + right.least_size[j])
        ]


def _packing_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order ``rows`` so that every aligned range whose size is a power of the fan-out has a compact bounding box."""
    if len(rows) <= _FAN_OUT:
        return rows
    widest_dim = np.ptp(points[rows], axis=0).argmax()
    rows = rows[np.argsort(points[rows, widest_dim], stable=True)]
    split = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [_packing_order(points, rows[:split]), _packing_order(points, rows[split:])]
    )
