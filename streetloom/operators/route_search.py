"""Shortest-path searches that :mod:`~streetloom.operators.routing` runs within a task, on one block or region."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from math import inf

import numpy as np
import pandas as pd

from streetloom.functions.geometry import ENDS
from streetloom.operators.skeleton import Block

BBOX_COLUMNS = ("west", "south", "east", "north")

_MAX_BATCH_STATES = 4_000_000
_POINT_BYTES = 16


def near_paths(
    edges: pd.DataFrame, asked: pd.DataFrame, patience: float
) -> pd.DataFrame:
    """Find shortest paths from ``node`` to ``target`` within one block, using Dijkstra's algorithm.

    A search stops at the first exit node, so no other block can shorten the paths it returns. It also stops
    once it has reached more than ``patience`` nodes.
    """
    (adjacency, points), targets_by_source, paths = (
        _build_adjacency(edges),
        defaultdict(set),
        [],
    )
    exits = set(asked["node"][asked["is_exit"]])
    pairs = asked[~asked["is_exit"]]
    for source, target in zip(pairs["node"], pairs["target"]):
        if target in points:
            targets_by_source[source].add(target)
    for source, targets in targets_by_source.items():
        queue = [(0.0, source)]
        costs = {source: 0.0}
        predecessors = {}
        while queue and targets and len(costs) <= patience:
            cost, node = heapq.heappop(queue)
            if cost > costs[node]:
                continue
            if node in targets:
                targets.remove(node)
                coords, current = [], node
                while current != source:
                    coords += points[current][::-1]
                    current = predecessors[current]
                paths.append((source, node, cost, coords[::-1]))
            if node in exits:
                break
            for neighbour, length in adjacency[node].items():
                if (new_cost := cost + length) < costs.get(neighbour, inf):
                    costs[neighbour], predecessors[neighbour] = new_cost, node
                    heapq.heappush(queue, (new_cost, neighbour))
    return pd.DataFrame(paths, columns=["source", "target", "cost", "way"])


def block_runs(edges: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
    """Contract a block's edges into runs, each with its ``points``, preserving distances between ``kept`` nodes."""
    (adjacency, points), terminals, contracted_via = (
        _build_adjacency(edges),
        set(kept["node"]),
        {},
    )
    worklist = list(adjacency)
    while worklist:
        node = worklist.pop()
        if node in terminals or node not in adjacency or len(adjacency[node]) > 2:
            continue
        neighbours = adjacency.pop(node)
        for neighbour in neighbours:
            del adjacency[neighbour][node]
            worklist.append(neighbour)
        if len(neighbours) == 2:
            (a, b), length = neighbours, sum(neighbours.values())
            if length < adjacency[a].get(b, inf):
                adjacency[a][b] = adjacency[b][a] = length
                contracted_via[a, b] = contracted_via[b, a] = node

    def serialize_geometry(a: int, b: int) -> bytes:
        path, stack = [a], [b]
        while stack:
            if (via_node := contracted_via.get((path[-1], stack[-1]))) is None:
                path.append(stack.pop())
            else:
                stack.append(via_node)
        return np.array([points[node] for node in path], float).tobytes()

    endpoints = (
        (a, b) for a, neighbours in adjacency.items() for b in neighbours if a < b
    )
    runs = [
        (a, b, adjacency[a][b], *points[a], *points[b], serialize_geometry(a, b))
        for a, b in endpoints
    ]
    return pd.DataFrame(runs, columns=["a", "b", "length", *ENDS, "points"]).assign(
        block=edges["block"].iloc[0]
    )


def lower_labels(
    runs: pd.DataFrame, heard: pd.DataFrame, rate: float, patience: float
) -> pd.DataFrame:
    """Return the labels that improve on those in ``heard``, plus one ``is_paused`` row per paused search."""
    region, updates = _Region(runs, rate), []
    is_shared = np.zeros(len(region.nodes), bool)
    is_shared[region.a], is_shared[region.b] = (
        region.edges["a_is_shared"],
        region.edges["b_is_shared"],
    )
    for batch in region.search(heard, patience):
        states = np.union1d(
            batch.reached[is_shared[batch.reached % len(region.nodes)]], batch.targets
        )
        states = states[region.via[states] >= 0]
        (search, node), estimate = np.divmod(states, len(region.nodes)), batch.estimate(
            states
        )
        labels = {
            "source": batch.sources[search],
            "node": region.nodes[node],
            "cost": region.cost[states],
        }
        labels = pd.DataFrame(labels).assign(
            estimate=estimate, entry=region.entry[states], is_paused=False
        )
        pauses = batch.first[["source", "node"]].assign(
            cost=batch.paused_at, estimate=batch.paused_at, entry=0
        )
        updates += [
            labels[estimate <= batch.bound[search]],
            pauses[batch.paused_at < inf].assign(is_paused=True),
        ]
    return pd.concat(updates).assign(sender=runs["block"].iloc[0])


def trace_legs(runs: pd.DataFrame, legs: pd.DataFrame, rate: float) -> pd.DataFrame:
    """Return each leg's ``way``: flattened coordinates from its ``entry`` (exclusive) to its ``node`` (inclusive)."""
    region, traced = _Region(runs, rate), []
    sizes = region.edges["points"].map(len).to_numpy() // _POINT_BYTES
    points = np.frombuffer(b"".join(region.edges["points"])).reshape(-1, 2)
    end_offsets = np.cumsum(sizes)
    second_point_idx = np.r_[end_offsets - sizes + 1, end_offsets - 2]
    direction = np.repeat([1, -1], len(sizes))
    n_points = np.tile(sizes - 1, 2)

    node_idx = np.searchsorted(region.nodes, legs["node"])
    targets = legs[["node"]].assign(
        source=legs["entry"], cost=inf, x=region.x[node_idx], y=region.y[node_idx]
    )
    bbox = dict(
        zip(BBOX_COLUMNS, (("x", "min"), ("y", "min"), ("x", "max"), ("y", "max")))
    )
    searches = (
        targets.groupby("source", as_index=False)
        .agg(n_targets=("node", "size"), **bbox)
        .assign(bound=inf)
    )
    starts = searches[["source"]].assign(node=searches["source"], cost=0.0)
    for batch in region.search(
        pd.concat([starts, targets[list(starts)]]).merge(searches), inf
    ):
        leg = np.arange(len(batch.targets))
        state = batch.targets
        steps = []
        while len(leg):
            arc = region.via[state]
            leg = leg[arc >= 0]
            state = state[arc >= 0]
            arc = arc[arc >= 0]
            steps.append((leg, arc))
            state = state - region.arcs.head[arc] + region.arcs.tail[arc]
        leg, arc = map(np.concatenate, zip(*reversed(steps)))
        split_indices = np.cumsum(np.bincount(leg, minlength=len(batch.targets)))
        for target, leg_arcs in zip(
            batch.targets, np.split(arc[np.argsort(leg, kind="stable")], split_indices)
        ):
            point_arcs = np.repeat(leg_arcs, n_points[leg_arcs])
            offsets = np.cumsum(n_points[leg_arcs]) - n_points[leg_arcs]
            pos_in_arc = np.arange(len(point_arcs)) - np.repeat(
                offsets, n_points[leg_arcs]
            )
            search, node = divmod(target, len(region.nodes))
            coords = points[
                second_point_idx[point_arcs] + direction[point_arcs] * pos_in_arc
            ].ravel()
            traced.append((batch.sources[search], region.nodes[node], coords))
    return pd.DataFrame(traced, columns=["entry", "node", "way"]).assign(
        block=runs["block"].iloc[0]
    )


def _build_adjacency(
    edges: pd.DataFrame,
) -> tuple[dict[int, dict[int, float]], dict[int, tuple[float, float]]]:
    """Return the weighted adjacency map, keeping the shortest of any parallel edges, and each node's coordinates."""
    adjacency, points = defaultdict(dict), {}
    for a, b, length, x1, y1, x2, y2 in sorted(
        zip(*(edges[name].tolist() for name in ("a", "b", "length", *ENDS)))
    ):
        points[a], points[b] = (x1, y1), (x2, y2)
        if a != b and length < adjacency[a].get(b, inf):
            adjacency[a][b] = adjacency[b][a] = length
    return adjacency, points


class _Region(Block):
    """A region graph with state buffers for a batch of searches. A *state* is one node in one search.

    Only reached states are reset between batches, so a short search stays cheap in a large region.
    """

    def __init__(self, runs: pd.DataFrame, rate: float) -> None:
        super().__init__(runs)
        self.rate, self.x, self.y = (
            rate,
            np.empty(len(self.nodes)),
            np.empty(len(self.nodes)),
        )
        self.x[self.a], self.y[self.a], self.x[self.b], self.y[self.b] = (
            self.edges[name] for name in ENDS
        )
        self.stride = self.length.mean()

    def search(self, heard: pd.DataFrame, patience: float) -> Iterator[_SearchBatch]:
        sources, search = np.unique(heard["source"], return_inverse=True)
        batch_size = min(len(sources), max(1, _MAX_BATCH_STATES // len(self.nodes)))
        buffers = (
            np.full(batch_size * len(self.nodes), value)
            for value in (inf, -1, 0, False)
        )
        self.cost, self.via, self.entry, self.is_queued = buffers
        for _, batch_labels in heard.groupby(search // batch_size):
            yield (batch := _SearchBatch(self, batch_labels, patience))
            self.cost[batch.reached], self.via[batch.reached] = inf, -1


class _SearchBatch:
    """One search per ``source``, seeded with the costs in ``heard``. Rows with infinite cost mark the targets."""

    def __init__(self, region: _Region, heard: pd.DataFrame, patience: float) -> None:
        self.sources, first_idx, search = np.unique(
            heard["source"], return_index=True, return_inverse=True
        )
        self._region = region
        self.first = heard.iloc[first_idx]
        node = heard["node"].to_numpy()
        cost = heard["cost"].to_numpy()
        states = search * len(region.nodes) + np.searchsorted(region.nodes, node)
        is_target = cost == inf
        starts = states[~is_target]
        self.targets = states[is_target]
        region.cost[starts], region.entry[starts] = cost[~is_target], node[~is_target]
        self._box, self.bound = [
            self.first[name].to_numpy() for name in BBOX_COLUMNS
        ], self.first["bound"].to_numpy()
        self._has_all = (
            np.bincount(search[is_target], minlength=len(first_idx))
            == self.first["n_targets"].to_numpy()
        )
        self.paused_at = np.full(len(first_idx), inf)
        self.reached = self._spread(
            starts, np.where(self._has_all | (self.bound < inf), inf, patience)
        )

    def estimate(self, states: np.ndarray) -> np.ndarray:
        """Return the A* estimate: the cost so far plus a lower bound on the cost to the targets' bounding box."""
        region = self._region
        search, node = np.divmod(states, len(region.nodes))
        (west, south, east, north), x, y = (
            (side[search] for side in self._box),
            region.x[node],
            region.y[node],
        )
        dx = np.fmax(np.maximum(west - x, x - east), 0)
        dy = np.fmax(np.maximum(south - y, y - north), 0)
        return region.cost[states] + region.rate * np.hypot(dx, dy)

    def _spread(self, queue: np.ndarray, patience: np.ndarray) -> np.ndarray:
        """Expand states up to an increasing cost threshold and return all reached states.

        States that cannot lower the cost of any target are not expanded.
        """
        region = self._region
        n_nodes = len(self._region.nodes)
        reached = [queue]
        threshold = 0.0
        arcs = region.arcs
        cost = region.cost
        via = region.via
        is_queued = region.is_queued
        min_start_cost = np.full(len(self.sources), inf)
        target_search = self.targets // n_nodes
        np.minimum.at(min_start_cost, queue // n_nodes, cost[queue])
        is_queued[queue] = True
        while len(queue):
            max_target_cost = np.where(self._has_all, 0.0, inf)
            np.maximum.at(max_target_cost, target_search, cost[self.targets])
            self.bound = np.minimum(self.bound, max_target_cost)
            relative_cost = cost[queue] - min_start_cost[queue // n_nodes]
            threshold = max(threshold + region.stride, relative_cost.min())
            frontier = queue[relative_cost <= threshold]
            queue = queue[relative_cost > threshold]
            is_queued[frontier] = False
            search = frontier // n_nodes
            estimate = self.estimate(frontier)
            is_paused = patience[search] < 0
            np.minimum.at(self.paused_at, search[is_paused], estimate[is_paused])
            patience -= np.bincount(search, minlength=len(patience))
            frontier = frontier[~is_paused & (estimate < self.bound[search])]

            arc, frontier_idx = arcs.leaving(frontier % n_nodes)
            tail = frontier[frontier_idx]
            head = tail - arcs.tail[arc] + arcs.head[arc]
            new_cost = cost[tail] + region.length[arc]
            improved = np.flatnonzero(new_cost < cost[head])
            arc = arc[improved]
            tail = tail[improved]
            head = head[improved]
            new_cost = new_cost[improved]
            np.minimum.at(cost, head, new_cost)
            is_best = new_cost == cost[head]
            via[head[is_best]] = arc[is_best]
            is_selected = via[head] == arc
            region.entry[head[is_selected]] = region.entry[tail[is_selected]]
            to_enqueue = head[is_selected & ~is_queued[head]]
            is_queued[to_enqueue] = True
            reached.append(to_enqueue)
            queue = np.concatenate([queue, to_enqueue])
        return np.concatenate(reached)
