"""Brute-force reference implementations of the geometric jobs, using all-pairs comparisons."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np


def distance(p, q) -> float:
    return math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2)


def along(point, segment) -> float:
    """Return the dot product that orders points along a segment."""
    x1, y1, x2, y2 = segment
    return (point[0] - x1) * (x2 - x1) + (point[1] - y1) * (y2 - y1)


def distance_to_segment(point, segment) -> float:
    x1, y1, x2, y2 = segment
    if not 0 < along(point, segment) < along((x2, y2), segment):
        return min(distance(point, (x1, y1)), distance(point, (x2, y2)))
    return abs((point[0] - x1) * (y2 - y1) - (point[1] - y1) * (x2 - x1)) / distance(
        (x1, y1), (x2, y2)
    )


def midpoints(links) -> dict:
    return {
        link_id: ((x1 + x2) / 2, (y1 + y2) / 2) for link_id, x1, y1, x2, y2 in links
    }


def neighbours(points: dict, radius: float) -> dict:
    return {
        a: [b for b in points if distance(points[a], points[b]) <= radius]
        for a in points
    }


def lowest_connected(adjacency: dict) -> dict:
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack.extend(adjacency[node])
    return labels


def dbscan(points: dict, radius: float, min_points: int) -> dict:
    adjacency = neighbours(points, radius)
    core = {a for a in points if len(adjacency[a]) >= min_points}
    labels = lowest_connected({a: core.intersection(adjacency[a]) for a in core})
    clusters = {
        a: min((labels[b] for b in adjacency[a] if b in core), default=None)
        for a in points
    }
    return {
        a: (
            "core" if a in core else "noise" if clusters[a] is None else "border",
            clusters[a],
        )
        for a in points
    }


def repair(
    links,
    snap: float = 0.4,
    split: str = "nearest",
    cluster_radius: float = 0.0,
    tie: float = 0.0,
) -> list:
    """Return the repaired segments as sorted ``(segment_id, x1, y1, x2, y2)`` tuples."""
    links = sorted(links)
    endpoints = dict(
        enumerate([link[1:3] for link in links] + [link[3:] for link in links], 1)
    )
    members = defaultdict(list)
    for endpoint_id, node in lowest_connected(
        neighbours(endpoints, cluster_radius)
    ).items():
        members[node].append(endpoints[endpoint_id])
    centroids = {
        node: tuple(sum(axis) / len(points) for axis in zip(*points))
        for node, points in members.items()
    }

    def find_nearest(node, candidates):
        distances = {
            other: distance(centroids[node], centroids[other])
            for other in candidates
            if other != node
        }
        return min(
            other
            for other, dist in distances.items()
            if dist <= min(distances.values()) + tie
        )

    segments = {}
    for link_id, *line in links:
        snapped_nodes = sorted(
            n
            for n in members
            if any(distance_to_segment(p, line) <= snap for p in members[n])
        )
        if len(snapped_nodes) <= 2:
            pairs = list(pairwise(snapped_nodes))
        elif split == "chain":
            pairs = list(
                pairwise(sorted(snapped_nodes, key=lambda n: along(centroids[n], line)))
            )
        else:
            nearest = {
                node: find_nearest(node, snapped_nodes) for node in snapped_nodes
            }
            pairs = [(a, b) for a, b in nearest.items() if a < b or nearest[b] != a]
        for k, (a, b) in enumerate(pairs, 1):
            segment_id = f"{link_id}-{k}" if len(snapped_nodes) > 2 else str(link_id)
            segments.setdefault(
                frozenset((a, b)), (segment_id, *centroids[a], *centroids[b])
            )
    return sorted(segments.values())


def shortest_path_costs(start_costs: dict, edges) -> dict:
    """Return the minimum cost to each reachable node, using Dijkstra over undirected ``(a, b, length)`` edges."""
    adjacency = defaultdict(list)
    for a, b, length in edges:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    queue = sorted((cost, node) for node, cost in start_costs.items())
    settled = {}
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for neighbour, length in adjacency[node]:
                heapq.heappush(queue, (cost + length, neighbour))
    return settled


def betweenness(edges) -> dict:
    """Compute edge betweenness: the mean fraction of shortest paths using an edge, over its component's node pairs."""
    node_index = {
        node: i for i, node in enumerate({n for edge in edges for n in edge[:2]})
    }
    links = [(node_index[a], node_index[b], length) for a, b, length in edges]
    adjacency = defaultdict(list)
    for a, b, length in links:
        adjacency[a].append((b, length))
        adjacency[b].append((a, length))
    cost, path_counts = np.full((2, len(node_index), len(node_index)), np.nan)
    for s in node_index.values():
        dist, counts = shortest_path_costs({s: 0.0}, links), {}
        for t in sorted(dist, key=dist.get):
            counts[t] = (
                sum(
                    counts[a]
                    for a, length in adjacency[t]
                    if math.isclose(dist[a] + length, dist[t])
                )
                or 1
            )
            cost[s, t], path_counts[s, t] = dist[t], counts[t]

    def score_edge(a, b, length):
        s, t = (
            np.flatnonzero(abs(cost[u] + length - cost[v]) < 1e-8)
            for u, v in ((a, b), (b, a))
        )
        is_used = (
            abs(np.add.outer(cost[a, s] + length, cost[b, t]) - cost[np.ix_(s, t)])
            < 1e-8
        )
        path_fractions = (
            np.outer(path_counts[a, s], path_counts[b, t]) / path_counts[np.ix_(s, t)]
        )
        return path_fractions[is_used].sum() / math.comb(np.isfinite(cost[a]).sum(), 2)

    return {
        (a, b): score_edge(node_index[a], node_index[b], length)
        for a, b, length in edges
    }


def street_routes(segments, hops, access_radius: float = 50.0) -> list[tuple]:
    """Return the status, network distance and straight-line distance of each hop. Earlier segments win ties."""
    edges = [
        (segment[:2], segment[2:], distance(segment[:2], segment[2:]))
        for segment in segments
    ]

    @cache
    def snap_to_network(point):
        distances = [distance_to_segment(point, segment) for segment in segments]
        max_distance = min(access_radius, min(distances) + 0.001)
        for dist, segment, (a, b, length) in zip(distances, segments, edges):
            if dist <= max_distance:
                offset = min(max(along(point, segment) / length, 0), length)
                return segment, {a: offset, b: length - offset}
        return None

    costs_from = cache(
        lambda point: shortest_path_costs(snap_to_network(point)[1], edges)
    )

    def route(p, q):
        if not (snap_to_network(p) and snap_to_network(q)):
            return "off_network", None
        (first, start_costs), (last, end_costs) = snap_to_network(p), snap_to_network(q)
        route_costs = [
            costs_from(p)[node] + end_cost
            for node, end_cost in end_costs.items()
            if node in costs_from(p)
        ]
        route_costs += (
            [abs(start_costs[first[:2]] - end_costs[first[:2]])]
            if first == last
            else []
        )
        return ("routed", min(route_costs)) if route_costs else ("disconnected", None)

    return [(*route(p, q), distance(p, q)) for p, q in hops]
