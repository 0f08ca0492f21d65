"""Graph blocks are shuffled as single rows, and updates propagate only to reachable nodes."""

from __future__ import annotations

import numpy as np
import pandas as pd

from streetloom.operators.kernels import Arcs


def test_downstream_visits_only_enabled_arcs_reachable_from_sources():
    arcs = Arcs.both_ways(np.arange(4), np.arange(1, 5), 5)
    forward_mask = np.arange(8) < 4
    tail, head = arcs.downstream(
        np.array([2, 3, 5 + 1]), np.array([forward_mask, ~forward_mask])
    )
    assert sorted(zip(tail, head)) == [(2, 3), (3, 4), (6, 5)]
