"""Minimum-cost repair of role sequences, using dynamic programming over a state machine of valid transitions.

A state is the role of the current message. Each turn is a *step*: a matrix of the costs of moving between any two
states by consuming that turn. Consecutive steps can be composed into a single step of the same form, so a long
conversation can be repaired in chunks with exactly the same result as repairing it all at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import inf
from typing import NamedTuple

START = "start"

# step[a][b] holds the cost of the transition from state a to b, and its rank among equal-cost transitions from a.
Step = Sequence[Sequence[Sequence[float]]]


class TurnEdit(NamedTuple):
    """The repair of one turn: the empty messages inserted before it, and whether it merges into the current message."""

    cost: float
    inserted: tuple[str, ...]
    is_merged: bool


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles and repair costs.

    Roles are matched ignoring case and surrounding whitespace, and resolved through ``aliases``. Unknown roles must
    be relabeled. Merging a turn into a message with a different role incurs both the merge and the relabel cost.
    Costs are positive integers.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
            "system": ("user",),
        }
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
            "function": "tool",
        }
    )
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3

    @cached_property
    def states(self) -> list[str]:
        """The start state at index 0, followed by the roles. Earlier roles win ties."""
        return [START, *(role for role in self.follows if role != START)]

    def role_of(self, label: str | None) -> str | None:
        name = (label or "").strip().lower()
        name = self.aliases.get(name, name)
        return name if name in self.states[1:] else None

    def edit(self, state: str, role: str | None, new_role: str) -> TurnEdit:
        """Return the minimum-cost edit that assigns ``new_role`` to a turn following ``state``."""
        relabel_cost = 0 if role == new_role else self.relabel_cost
        edits = [TurnEdit(inf, (), False)]
        if path := self._ways[state].get(new_role):
            edits.append(
                TurnEdit(
                    relabel_cost + self.insert_cost * (len(path) - 1), path[:-1], False
                )
            )
        if state == new_role != START:
            edits.append(TurnEdit(relabel_cost + self.merge_cost, (), True))
        return min(edits)

    def ending(self, state: str) -> TurnEdit:
        """Return the edit that appends the empty messages needed to reach a final role."""
        paths = [
            () if role == state else self._ways[state].get(role) for role in self.final
        ]
        edits = [
            TurnEdit(self.insert_cost * len(path), path, False)
            for path in paths
            if path is not None
        ]
        return min(edits, default=TurnEdit(inf, (), False))

    @cached_property
    def steps(self) -> dict[str | None, Step]:
        """The transition cost matrix for a turn of each role. Ties favor keeping the original role."""
        return {
            role: [
                [
                    (
                        self.edit(state, role, target).cost,
                        0 if target == role else 1 + b,
                    )
                    for b, target in enumerate(self.states)
                ]
                for state in self.states
            ]
            for role in (None, *self.states[1:])
        }

    def cheapest_path(
        self, steps: Sequence[Step], first: int = 0, last: int | None = None
    ) -> list[int]:
        """Return the minimum-cost path from ``first`` to ``last``, or to a valid ending if ``last`` is None.

        The path lists the states before and after each step. Ties are broken by the lowest rank at the first step
        where the paths differ.
        """
        states = range(len(self.states))
        costs_to_go = [
            (
                self._end_costs
                if last is None
                else [0 if state == last else inf for state in states]
            )
        ]
        for step in steps[:0:-1]:
            costs_to_go.append(
                [
                    min(
                        edge[0] + remaining
                        for edge, remaining in zip(edges, costs_to_go[-1])
                    )
                    for edges in step
                ]
            )
        path = [first]
        for step, remaining in zip(steps, reversed(costs_to_go)):
            path.append(
                min(
                    (cost + remaining[b], rank, b)
                    for b, (cost, rank) in enumerate(step[path[-1]])
                )[2]
            )
        return path

    def summary(self, steps: Sequence[Step]) -> Step:
        """Compose consecutive ``steps`` into a single step that is equivalent for :meth:`cheapest_path`."""
        states, composed = range(len(self.states)), []
        for first in states:
            costs, ranks = [], []
            for last in states:
                path = self.cheapest_path(steps, first, last)
                edges = [step[a][b] for step, a, b in zip(steps, path, path[1:])]
                costs.append(
                    float(sum(cost for cost, _ in edges)) if path[-1] == last else inf
                )
                ranks.append([rank for _, rank in edges])
            composed.append(
                [
                    [cost, float(sorted(ranks).index(path_ranks))]
                    for cost, path_ranks in zip(costs, ranks)
                ]
            )
        return composed

    @cached_property
    def _end_costs(self) -> list[float]:
        return [self.ending(state).cost for state in self.states]

    @cached_property
    def _ways(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """The shortest role sequence from each state to each reachable role, found by breadth-first search."""
        shortest_paths: dict[str, dict[str, tuple[str, ...]]] = {
            state: {} for state in self.states
        }
        for state, paths_by_role in shortest_paths.items():
            queue = [(role,) for role in self.follows[state]]
            for path in queue:
                if path[-1] not in paths_by_role:
                    paths_by_role[path[-1]] = path
                    queue += [(*path, role) for role in self.follows[path[-1]]]
        return shortest_paths
