"""Bin packing for one pool of lengths: best-fit decreasing, then a local search that exchanges items between bins."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from itertools import combinations

Bin = list[int]
Items = tuple[int, ...]

# (outgoing, incoming) item counts: two for one, one for one, a move, one for two. Ties go to the first exchange
# listed, which leaves the emptier bin with small items that are easy to place.
_EXCHANGES = ((2, 1), (1, 1), (0, 1), (1, 2))


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Put each length, longest first, in the fullest bin that has room for it."""
    bins: list[Bin] = []
    free_space_index = _SizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = free_space_index.least_from(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.latest(free_space)
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(length)
        free_space_index.add(free_space - length, bin_id)
    return bins


def improve_by_exchange(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items between underfull bins until no exchange raises the sum of squared loads, then drop empty bins.

    That sum rises whenever a bin takes load from one that is no fuller, so free space is consolidated into fewer bins.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if items and sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Apply each bin's best exchanges with emptier bins, fullest first. Return whether any exchange was made."""
    queue = sorted((-sum(items), bin_id) for bin_id, items in enumerate(bins))
    index, improved = _ExchangeIndex(), False
    for _, bin_id in queue:
        index.enter(bin_id, bins[bin_id])
    while queue:
        neg_load, bin_id = heapq.heappop(queue)
        current_bin = bins[bin_id]
        if bin_id not in index.offers or -neg_load != sum(current_bin):
            continue
        subsets = index.leave(bin_id)
        while exchange := index.best_trade(subsets, capacity - sum(current_bin)):
            outgoing, donor_id, incoming = exchange
            index.leave(donor_id)
            _move_items(outgoing, current_bin, bins[donor_id])
            _move_items(incoming, bins[donor_id], current_bin)
            if bins[donor_id]:
                index.enter(donor_id, bins[donor_id])
                heapq.heappush(queue, (-sum(bins[donor_id]), donor_id))
            subsets = _subsets_by_total(current_bin)
            improved = True
    return improved


def _move_items(items: Items, source: Bin, target: Bin) -> None:
    for item in items:
        source.remove(item)
        target.append(item)


def _subsets_by_total(items: Bin) -> list[dict[int, Items]]:
    """For subset sizes 0, 1 and 2, map each achievable total to one subset of the bin's items with that total."""
    counts = Counter(items)
    pairs = [
        *combinations(counts, 2),
        *((item, item) for item, count in counts.items() if count > 1),
    ]
    return [
        {0: ()},
        {item: (item,) for item in counts},
        {a + b: (a, b) for a, b in pairs},
    ]


class _ExchangeIndex:
    """Index of bins by the totals of their one- and two-item subsets."""

    def __init__(self) -> None:
        self.offers: dict[int, list[dict[int, Items]]] = {}
        self._by_total = {1: _SizeIndex(), 2: _SizeIndex()}

    def enter(self, bin_id: int, items: Bin) -> None:
        self.offers[bin_id] = _subsets_by_total(items)
        for n_items, size_index in self._by_total.items():
            for total in self.offers[bin_id][n_items]:
                size_index.add(total, bin_id)

    def leave(self, bin_id: int) -> list[dict[int, Items]]:
        for n_items, size_index in self._by_total.items():
            for total in self.offers[bin_id][n_items]:
                size_index.remove(total, bin_id)
        return self.offers.pop(bin_id)

    def best_trade(
        self, subsets: list[dict[int, Items]], free_space: int
    ) -> tuple[Items, int, Items] | None:
        """Return the ``(outgoing, donor_id, incoming)`` exchange that fills the most ``free_space``, or None."""
        best, best_gain = None, 0
        for n_outgoing, n_incoming in _EXCHANGES:
            size_index = self._by_total[n_incoming]
            for outgoing_total, outgoing in subsets[n_outgoing].items():
                total = size_index.greatest_to(outgoing_total + free_space)
                if total - outgoing_total > best_gain:
                    donor_id = size_index.latest(total)
                    best = (
                        outgoing,
                        donor_id,
                        self.offers[donor_id][n_incoming][total],
                    )
                    best_gain = total - outgoing_total
        return best


class _SizeIndex:
    """Index of bin ids by size, with a bitset of the sizes in use for nearest-size lookups."""

    def __init__(self) -> None:
        self._numbers: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, size: int, bin_id: int) -> None:
        self._numbers[size][bin_id] = None
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._numbers[size][bin_id]
        if not self._numbers[size]:
            self._in_use ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._numbers[size]))

    def least_from(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def greatest_to(self, size: int) -> int:
        """Return the largest size in use that is at most ``size``, or -1 if there is none."""
        return (self._in_use & (2 << size) - 1).bit_length() - 1
