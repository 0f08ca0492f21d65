"""The array routines that run inside a task, on a block of edges or points whose size is bounded."""

from __future__ import annotations

import numpy as np

# Keeps floating-point error from ending a search early.
_EPSILON = 1e-6


def index_nodes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct nodes of the edges ``a``-``b``, and both ends as indexes into them."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    return nodes, index[: len(a)], index[len(a) :]


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Follow ``parent`` from every element to an element that is its own parent."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def label_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node, the lowest node that the edges ``a``-``b`` connect it to."""
    label = np.arange(n_nodes)
    while (apart := label[a] != label[b]).any():
        a, b = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        label = find_roots(label)
    return label


def contract_edges(
    a: np.ndarray, b: np.ndarray, length: np.ndarray, is_kept: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer edges with the same paths between the kept nodes: runs become one edge, and dead ends and loops go."""
    while True:
        node = np.concatenate([a, b])
        edge = np.tile(np.arange(len(a)), 2)
        degree = np.where(is_kept, 0, np.bincount(node, minlength=len(is_kept)))
        is_bend = degree[node] == 2
        meeting = edge[is_bend][np.argsort(node[is_bend], kind="stable")]
        run = label_components(meeting[::2], meeting[1::2], len(a))
        ends = np.flatnonzero(~is_bend)[np.argsort(run[edge[~is_bend]], kind="stable")]
        first, last = node[ends[::2]], node[ends[1::2]]
        leads_on = (first != last) & (degree[first] != 1) & (degree[last] != 1)
        if leads_on.sum() == len(a):
            return a, b, length
        a = first[leads_on]
        b = last[leads_on]
        length = np.bincount(run, length)[run[edge[ends[::2][leads_on]]]]


def find_nearest_neighbours(
    group: np.ndarray, x: np.ndarray, y: np.ndarray, along: np.ndarray, tie: float
) -> np.ndarray:
    """For each point, the first other point of its ``group`` that is within ``tie`` of being the nearest.

    ``along`` is the position in any one direction per group. Each point looks at its neighbours in that order,
    and stops where they are farther away in that direction alone than its best so far.
    """
    order = np.lexsort([along, group])
    least = np.full(len(x), np.inf)
    seen = []
    for direction in (-1, 1):
        i, rank = order, np.arange(len(x))
        while len(i):
            rank = rank + direction
            j = order.take(rank, mode="clip")
            exists = (rank >= 0) & (rank < len(x)) & (group[j] == group[i])
            i, j, rank = i[exists], j[exists], rank[exists]
            gap = np.sqrt((x[j] - x[i]) ** 2 + (y[j] - y[i]) ** 2)
            least[i] = np.minimum(least[i], gap)
            seen.append([values[gap <= least[i] + tie] for values in (i, j, gap)])
            goes_on = np.abs(along[j] - along[i]) <= least[i] + tie + _EPSILON
            i, rank = i[goes_on], rank[goes_on]

    i, j, gap = map(np.concatenate, zip(*seen))
    choice = np.full(len(x), len(x))
    is_tied = gap <= least[i] + tie
    np.minimum.at(choice, i[is_tied], j[is_tied])
    return choice


class Arcs:
    """A directed graph, indexed by the node that each arc leaves."""

    def __init__(self, tail: np.ndarray, head: np.ndarray, n_nodes: int) -> None:
        self.tail = tail
        self.head = head
        self.n_nodes = n_nodes
        self._by_tail = np.argsort(tail, kind="stable")
        self._degree = np.bincount(tail, minlength=n_nodes)
        self._first = np.cumsum(self._degree) - self._degree

    @classmethod
    def both_ways(cls, a: np.ndarray, b: np.ndarray, n_nodes: int) -> Arcs:
        """Edge ``i`` becomes the arcs ``i`` and ``i + len(a)``."""
        return cls(np.concatenate([a, b]), np.concatenate([b, a]), n_nodes)

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs out of ``nodes``, and for each the position of its tail in ``nodes``."""
        degree = self._degree[nodes]
        owner = np.repeat(np.arange(len(nodes)), degree)
        shift = self._first[nodes] - (np.cumsum(degree) - degree)
        return self._by_tail[np.arange(len(owner)) + shift[owner]], owner

    def relax(
        self, weight: np.ndarray, cost: np.ndarray, ceiling: float = np.inf
    ) -> np.ndarray:
        """Lower ``cost`` in place to the cheapest way from any finite entry, and return each entry's last arc or -1.

        ``cost`` may hold several independent searches one after another, each ``n_nodes`` long. Only entries
        below a rising horizon are expanded, so that few are expanded twice, yet many go in each array operation.
        """
        via = np.full(len(cost), -1)
        is_queued = np.isfinite(cost)
        queue = np.flatnonzero(is_queued)
        horizon = 0.0
        stride = weight.mean() / 2
        while len(queue):
            horizon = max(horizon + stride, cost[queue].min())
            is_due = cost[queue] <= horizon
            frontier = queue[is_due]
            is_queued[frontier] = False
            arc, owner = self.leaving(frontier % self.n_nodes)
            source = frontier[owner]
            target = source - self.tail[arc] + self.head[arc]
            offer = cost[source] + weight[arc]
            better = (offer < cost[target]) & (offer <= ceiling)
            arc = arc[better]
            target = target[better]
            offer = offer[better]
            np.minimum.at(cost, target, offer)
            best = offer == cost[target]
            via[target[best]] = arc[best]
            joining = target[(via[target] == arc) & ~is_queued[target]]
            is_queued[joining] = True
            queue = np.concatenate([queue[~is_due], joining])
        return via

    def ways_to(self, goals: np.ndarray, via: np.ndarray) -> np.ndarray:
        """The arcs by which :meth:`relax` reached ``goals``. The ways are interleaved, but each is in order."""
        steps = [via[goals]]
        while len(arcs := steps[-1][steps[-1] >= 0]):
            steps.append(via[self.tail[arcs]])
        arcs = np.concatenate(steps[::-1])
        return arcs[arcs >= 0]

    def inflow(self, own: np.ndarray) -> np.ndarray:
        """On an acyclic graph where each node passes on its ``own`` value and all it receives: what each receives."""
        received = np.zeros(self.n_nodes)
        waiting = np.bincount(self.head, minlength=self.n_nodes)
        ready = np.flatnonzero((waiting == 0) & (self._degree > 0))
        while len(ready):
            arc, _ = self.leaving(ready)
            tail, head = self.tail[arc], self.head[arc]
            np.add.at(received, head, own[tail] + received[tail])
            np.subtract.at(waiting, head, 1)
            ready = _sorted_unique(head[waiting[head] == 0])
        return received

    def downstream(
        self, starts: np.ndarray, is_open: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tail and head of every arc that can be reached from ``starts``, in searches laid out as for :meth:`relax`.

        ``is_open`` has one row per search and says which arcs it may take.
        """
        is_seen = np.zeros(len(is_open) * self.n_nodes, bool)
        tails = []
        heads = []
        while len(starts := _sorted_unique(starts[~is_seen[starts]])):
            is_seen[starts] = True
            arc, owner = self.leaving(starts % self.n_nodes)
            taken = is_open[starts[owner] // self.n_nodes, arc]
            arc, tail = arc[taken], starts[owner[taken]]
            starts = tail - self.tail[arc] + self.head[arc]
            tails.append(tail)
            heads.append(starts)
        return np.concatenate(tails), np.concatenate(heads)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """``np.unique`` by sorting, which is much faster than its hash table on the short arrays of a search."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
