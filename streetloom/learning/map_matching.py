"""Match lines to connected paths in a street network.

A line is split into *legs* of about a hundred metres, and a spatial join finds each leg's *corridor* of candidate
segments. The match is the minimum-cost path through the corridors in order: a segment costs its length plus a
penalty for its distance from the line. Where a street is missing, the path may leave the network at a penalty and
rejoin it later. Each leg has its own graph layer, so a line can traverse a street twice, or go out and back.

A very long line is divided into chunks, identified by ``stretch``. The cost from every entry state to every exit
state is first computed per chunk, and those costs determine where the optimal path crosses the chunk boundaries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, max_by, min_by

from streetloom.functions.geometry import ENDS, length, midpoint, undirected
from streetloom.operators.kernels import Arcs, index_nodes
from streetloom.operators.lines import line_links
from streetloom.operators.ordering import running_totals, scan
from streetloom.operators.paths import for_all_groups
from streetloom.operators.skew import Groups, limit, lookup
from streetloom.operators.spatial import points_near_segments
from streetloom.runtime import materialize, materialize_and_count

_LEG_METRES = 100.0
# A segment this far from the line costs twice its length.
_NOISE_METRES = 4.0
# Penalty on the distance to the end of a leg when the next one starts. It makes the path follow dead ends.
_LAG_COST_PER_METRE = 8.0
_OFF_STREET_COST_PER_METRE = 12.0
_BREAK_COST = 150.0
# Every corridor row becomes several arcs, so a task takes fewer rows than a block of a plain graph.
_ARCS_PER_ROW = 4
_STATES_AT_ONCE = 2_000_000

_LEG = ["line_id", "leg"]
_STRETCH = ["line_id", "stretch"]
# Sentinel node id for a path that is off the network at a chunk boundary, or at the start or end of the line.
_OFF = np.iinfo(np.int64).min


def match_lines(lines: DataFrame, segments: DataFrame, reach: float) -> DataFrame:
    """Return the segments that each line traverses, in order and in its direction of travel.

    Columns: ``line_id``; ``path_pos`` from 0; ``path_no``, which increments at each network gap, so rows with the
    same value form a connected path; ``segment_id``, ``from_node``, ``to_node``, ``length_m``; and ``offset_m``,
    the distance from the segment to the line. Segments farther than ``reach`` are never used.
    """
    links = scan(line_links(lines), ["line_id"], ["pos"], totals={"along": length()})
    chunk_id = expr(f"leg div {limit(lines.sparkSession, 'stretchLegs')}")
    links = links.withColumn("leg", floor(col("along") / _LEG_METRES))
    links, n_overflow_links = materialize_and_count(links, chunk_id > 0)
    streets = materialize(segments.select("segment_id", "from_node", "to_node", *ENDS))
    corridors = materialize(
        _find_candidate_segments(links, streets, reach).withColumn("stretch", chunk_id)
    )
    legs = links.groupBy(*_LEG, chunk_id.alias("stretch")).agg(
        F.sum(length()).alias("length_m"),
        *(min_by(name, "pos").alias(name) for name in ("x1", "y1")),
        *(max_by(name, "pos").alias(name) for name in ("x2", "y2")),
    )

    rows_per_task = max(
        1, limit(lines.sparkSession, "graphBlockEdges") // _ARCS_PER_ROW
    )
    chunk_sizes = corridors.groupBy(*_STRETCH).count()
    tasks = running_totals(
        chunk_sizes, _STRETCH, {"task": col("count"), "search": lit(1)}
    )
    tasks = materialize(
        tasks.selectExpr(*_STRETCH, f"task div {rows_per_task} AS task", "search")
    )
    if n_overflow_links:
        tasks = tasks.join(
            _resolve_chunk_boundaries(corridors, streets, legs, tasks), _STRETCH, "left"
        )
    off_network = lit(_OFF)
    boundary_cols = {
        name: coalesce(name, off_network) if n_overflow_links else off_network
        for name in ("entry", "exit")
    }
    matched = for_all_groups(
        _build_task_rows(corridors, streets, tasks.drop(*boundary_cols)),
        legs.join(tasks.withColumns(boundary_cols), _STRETCH).drop("line_id"),
        ["task"],
        _find_shortest_paths,
        "search long, turn long, segment_id string, from_node long, to_node long, length_m double, offset_m double",
    )
    return _number_paths(
        materialize(matched.join(tasks.select("search", "line_id"), "search"))
    )


def _find_candidate_segments(
    links: DataFrame, streets: DataFrame, reach: float
) -> DataFrame:
    """Find the segments near each leg. A link and a segment match if either's midpoint is within reach of the other."""
    links = links.select(*_LEG, *ENDS).withColumns(undirected())
    streets = streets.select("segment_id", *ENDS)

    def to_midpoints(df: DataFrame) -> DataFrame:
        return df.withColumns(midpoint()).drop(*ENDS)

    return (
        points_near_segments(to_midpoints(streets), links, reach)
        .unionByName(points_near_segments(to_midpoints(links), streets, reach))
        .groupBy(*_LEG, "segment_id")
        .agg(F.min("distance").alias("offset_m"))
    )


def _build_task_rows(
    corridors: DataFrame, streets: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Join corridors to ``tasks``. Segment nodes and geometry are joined last, so they are shuffled only once."""
    task_rows = corridors.join(tasks, _STRETCH).drop(*_STRETCH)
    return lookup(task_rows, streets, Groups(corridors, ["segment_id"])).withColumn(
        "length_m", length()
    )


def _resolve_chunk_boundaries(
    corridors: DataFrame, streets: DataFrame, legs: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Find the optimal path's ``entry`` and ``exit`` for each chunk of a multi-chunk line."""
    long_lines = legs.filter("stretch > 0").select("line_id").distinct()
    legs = materialize(legs.join(long_lines, "line_id"))
    chunks = legs.select(*_STRETCH).distinct()
    tasks = materialize(tasks.join(chunks, _STRETCH))
    task_rows = _build_task_rows(corridors, streets, tasks)
    task_legs = legs.join(tasks, _STRETCH).drop("line_id")
    costs = for_all_groups(
        task_rows,
        task_legs,
        ["task"],
        _compute_entry_exit_costs,
        "search long, entry long, exit long, cost double",
    )
    off_network_cols = {"entry": lit(_OFF), "exit": lit(_OFF), "cost": lit(0.0)}
    unmatched_chunks = chunks.join(tasks, _STRETCH, "left_anti").withColumns(
        off_network_cols
    )
    options = (
        costs.join(tasks, "search")
        .select(*unmatched_chunks.columns)
        .unionByName(unmatched_chunks)
    )
    return materialize(
        options.groupBy("line_id")
        .applyInPandas(_select_min_cost_boundaries, options.schema)
        .drop("cost")
    )


def _compute_entry_exit_costs(
    corridors: pd.DataFrame, legs: pd.DataFrame
) -> pd.DataFrame:
    """Compute all entry-to-exit costs for the chunks of one task. Search ``k`` starts from each chunk's k-th entry."""
    graph, weights, entries, exits = _build_layered_graph(
        *_sort_task_inputs(corridors, legs)
    )
    entry_index = entries.groupby("search").cumcount()
    batch_size = max(1, _STATES_AT_ONCE // graph.n_nodes)
    results = []
    for _, batch in entries.assign(
        base=entry_index % batch_size * graph.n_nodes
    ).groupby(entry_index // batch_size):
        cost = np.full(batch["base"].max() + graph.n_nodes, np.inf)
        cost[batch["base"] + batch["start"]] = 0
        graph.relax(weights, cost)
        pairs = batch.merge(exits)
        results.append(
            pairs.assign(cost=cost[pairs["base"] + pairs["goal"]] + pairs["toll"])
        )
    return pd.concat(results)[["search", "entry", "exit", "cost"]]


def _select_min_cost_boundaries(options: pd.DataFrame) -> pd.DataFrame:
    """Select one entry/exit pair per chunk of a line at minimum total cost. Each entry must match the previous exit."""
    cost_by_exit = pd.Series({_OFF: 0.0})
    best_per_chunk = []
    for _, chunk in options.groupby("stretch"):
        chunk = chunk.assign(
            cost=chunk["entry"].map(cost_by_exit) + chunk["cost"]
        ).dropna(subset="cost")
        best_per_chunk.append(
            chunk.sort_values(["cost", "entry"])
            .drop_duplicates("exit")
            .set_index("exit", drop=False)
        )
        cost_by_exit = best_per_chunk[-1]["cost"]
    selected, node = [], _OFF
    for best in reversed(best_per_chunk):
        selected.append(best.loc[[node]])
        node = best["entry"][node]
    return pd.concat(selected, ignore_index=True)


def _sort_task_inputs(
    corridors: pd.DataFrame, legs: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    legs = legs.sort_values(["search", "leg"], ignore_index=True)
    candidates = corridors.merge(legs[["search", "leg"]].reset_index(names="leg_index"))
    return candidates.sort_values(["leg_index", "from_node", "to_node"]), legs


def _find_shortest_paths(corridors: pd.DataFrame, legs: pd.DataFrame) -> pd.DataFrame:
    """Match all chunks of one task in a single shortest-path search, since their graphs are disjoint."""
    candidates, legs = _sort_task_inputs(corridors, legs)
    graph, weights, entries, exits = _build_layered_graph(candidates, legs)
    boundaries = (
        legs[["search", "entry", "exit"]].drop_duplicates().merge(entries).merge(exits)
    )
    cost = np.full(graph.n_nodes, np.inf)
    cost[boundaries["start"]] = 0
    arcs = graph.ways_to(boundaries["goal"].to_numpy(), graph.relax(weights, cost))

    is_reversed, row_index = np.divmod(
        arcs[arcs < 2 * len(candidates)], len(candidates)
    )
    path = candidates.iloc[row_index]
    return path[["search", "segment_id", "length_m", "offset_m"]].assign(
        turn=np.arange(len(path)),
        from_node=np.where(is_reversed, path["to_node"], path["from_node"]),
        to_node=np.where(is_reversed, path["from_node"], path["to_node"]),
    )


def _build_layered_graph(
    candidates: pd.DataFrame, legs: pd.DataFrame
) -> tuple[Arcs, np.ndarray, pd.DataFrame, pd.DataFrame]:
    """Build the state transition graph, its arc weights, and the entry and exit states of each chunk.

    A state is either a network node within one leg, or an off-network position before or after a leg. The first
    block of arcs traverses ``candidates`` forwards, and a second block of equal size traverses them backwards.
    """
    nodes, src, dst = index_nodes(
        candidates["from_node"].to_numpy(), candidates["to_node"].to_numpy()
    )
    layer_offset = candidates["leg_index"].to_numpy() * len(nodes)
    states, src, dst = index_nodes(layer_offset + src, layer_offset + dst)
    state_ids = np.arange(len(states))
    leg = states // len(nodes)
    is_last = ~legs["search"].duplicated(keep="last").to_numpy()
    leg_length = legs["length_m"].to_numpy()
    off_before = len(states) + np.arange(len(legs)) + np.cumsum(is_last) - is_last
    off_after = off_before + 1

    coords = np.empty((len(states), 2))
    coords[src], coords[dst] = candidates[["x1", "y1"]], candidates[["x2", "y2"]]
    dist_to_start, dist_to_end = (
        np.hypot(*(coords - legs[[f"x{i}", f"y{i}"]].to_numpy()[leg]).T) for i in "12"
    )
    next_leg_state = np.searchsorted(states, states + len(nodes)).clip(
        max=len(states) - 1
    )
    can_advance = (states[next_leg_state] == states + len(nodes)) & ~is_last[leg]
    traversal_cost = (
        candidates["length_m"] * (1 + (candidates["offset_m"] / _NOISE_METRES) ** 2)
    ).to_numpy()
    lag_cost = _LAG_COST_PER_METRE * np.minimum(dist_to_end, leg_length[leg])

    transitions = {
        "drive forwards": (src, dst, traversal_cost),
        "drive backwards": (dst, src, traversal_cost),
        "next leg": (
            state_ids[can_advance],
            next_leg_state[can_advance],
            lag_cost[can_advance],
        ),
        "join the network": (
            off_before[leg],
            state_ids,
            _BREAK_COST + _OFF_STREET_COST_PER_METRE * dist_to_start,
        ),
        "leave the network": (
            state_ids,
            off_after[leg],
            _BREAK_COST + _OFF_STREET_COST_PER_METRE * dist_to_end,
        ),
        "stay off it": (off_before, off_after, _OFF_STREET_COST_PER_METRE * leg_length),
    }
    tail, head, weights = map(np.concatenate, zip(*transitions.values()))

    # Boundary states of each leg: on-network states first, then the off-network one. A line starts off the network.
    leg_index = np.r_[leg, : len(legs)]
    node = np.r_[nodes[states % len(nodes)], np.full(len(legs), _OFF)]
    search_id = legs["search"].to_numpy()[leg_index]
    is_later_chunk = legs["stretch"].to_numpy()[leg_index] > 0
    entries = pd.DataFrame(
        {"search": search_id, "entry": node, "start": np.r_[state_ids, off_before]}
    )
    exits = pd.DataFrame(
        {"search": search_id, "exit": node, "goal": np.r_[state_ids, off_after]}
    )
    exits["toll"] = np.r_[lag_cost, np.zeros(len(legs))]
    can_enter = np.roll(is_last, 1)[leg_index] & (is_later_chunk | (node == _OFF))
    return (
        Arcs(tail, head, off_after[-1] + 1),
        weights,
        entries[can_enter],
        exits[is_last[leg_index]],
    )


def _number_paths(matched: DataFrame) -> DataFrame:
    scan_kwargs = {"by": Groups(matched, ["line_id"]), "order_by": ["search", "turn"]}
    with_previous = scan(
        matched,
        **scan_kwargs,
        totals={"path_pos": lit(1)},
        previous={"came_from": col("to_node")},
    )
    break_flag = expr("int(coalesce(came_from != from_node, false))")
    return scan(
        with_previous, **scan_kwargs, totals={"earlier_breaks": break_flag}
    ).select(
        "line_id",
        "path_pos",
        (col("earlier_breaks") + break_flag).alias("path_no"),
        *("segment_id", "from_node", "to_node", "length_m", "offset_m"),
    )
