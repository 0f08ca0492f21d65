"""Shared fragments of the reference SQL that the tests use to validate query results.

The ``*_sql`` modules express each result in DuckDB SQL as directly as possible, using whole-table windows, range
joins and recursion instead of the grids, slicing or salting under test. A fragment is a list of common table
expressions (CTEs), and its comment lists the tables it requires and defines.
"""

from __future__ import annotations

from streetloom.functions.projection import ECCENTRICITY, SCALED_RADIUS, SERIES


def query(*parts: str) -> str:
    """Combine CTE fragments and a final SELECT into one statement."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def in_utm_zone(lat: str, lon: str) -> str:
    return f"{lat} BETWEEN 0 AND 84 AND {lon} BETWEEN -78 AND -72"


def with_utm_coordinates(
    table: str,
    lat: str = "lat",
    lon: str = "lon",
    x: str = "x",
    y: str = "y",
    srid: str = "",
) -> str:
    """Return a subquery that adds UTM coordinates to ``table``."""
    srid = srid or f"CASE WHEN {in_utm_zone(lat, lon)} THEN 32618 END"
    east = " + ".join(
        f"{c:.17e} * cos({k} * xi) * sinh({k} * eta)" for k, c in SERIES.items()
    )
    north = " + ".join(
        f"{c:.17e} * sin({k} * xi) * cosh({k} * eta)" for k, c in SERIES.items()
    )
    return f"""(SELECT * EXCLUDE (code, s, lam, tau, xi, eta),
           500000 + {SCALED_RADIUS:.17e} * (eta + {east}) AS {x},
           {SCALED_RADIUS:.17e} * (xi + {north}) + if(code > 32700, 10000000, 0) AS {y}
    FROM (SELECT *, atan2(tau, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1 + tau * tau)) AS eta
          FROM (SELECT *, {srid} AS code, sin(radians(if(code IS NULL, NULL, {lat}::DOUBLE))) AS s,
                       radians({lon}::DOUBLE - (code % 100 * 6 - 183)) AS lam,
                       sinh(atanh(s) - {ECCENTRICITY:.17e} * atanh({ECCENTRICITY:.17e} * s)) AS tau
                FROM {table})))"""


def euclidean_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    return f"sqrt(({x2} - {x1}) * ({x2} - {x1}) + ({y2} - {y1}) * ({y2} - {y1}))"


LENGTH = euclidean_distance("x1", "y1", "x2", "y2")


def within_distance(a: str, b: str, radius: float) -> str:
    """Return a join condition matching points in tables ``a`` and ``b`` that are at most ``radius`` apart."""
    bbox_filter = " AND ".join(
        f"{a}.{c} BETWEEN {b}.{c} - {radius + 1} AND {b}.{c} + {radius + 1}"
        for c in "xy"
    )
    return f"{bbox_filter} AND {euclidean_distance(f'{a}.x', f'{a}.y', f'{b}.x', f'{b}.y')} <= {radius}::DOUBLE"


def with_segment_distance(pairs: str) -> str:
    """Return a subquery that adds each point's ``distance`` to its paired segment and its position ``along`` it."""
    return f"""(SELECT *, CASE WHEN along <= 0 THEN {euclidean_distance("x", "y", "x1", "y1")}
                   WHEN along >= span THEN {euclidean_distance("x", "y", "x2", "y2")}
                   ELSE abs((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)) / span END AS distance
    FROM (SELECT *, {LENGTH} AS span,
                 coalesce(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif(span, 0), 0) AS along
          FROM {pairs}))"""


def near(points: str, segments: str, radius: float) -> str:
    """Return a subquery of point-segment pairs within ``radius``, with the :func:`with_segment_distance` columns."""
    bbox_filter = " AND ".join(
        f"{c} BETWEEN least({c}1, {c}2) - {radius + 1} AND greatest({c}1, {c}2) + {radius + 1}"
        for c in "xy"
    )
    return f"(FROM {with_segment_distance(f'{points} JOIN {segments} ON {bbox_filter}')} WHERE distance <= {radius}::DOUBLE)"


def time_to_seconds(time_col: str) -> str:
    seconds_expr = " + ".join(
        f"split_part(trim({time_col}), ':', {i})::BIGINT * {60 ** (3 - i)}"
        for i in (1, 2, 3)
    )
    return f"CASE WHEN regexp_full_match({time_col}, ' *[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9] *') THEN {seconds_expr} END"


# Defines points(shape_id, seq, lat, lon, pos, x, y) and steps(shape_id, pos, both endpoints in degrees and metres).
SHAPE_POINTS = f"""
numbered_points AS (
    SELECT shape_id, shape_pt_sequence AS seq, shape_pt_lat AS lat, shape_pt_lon AS lon,
           row_number() OVER (PARTITION BY shape_id ORDER BY seq NULLS LAST, lat, lon) - 1 AS pos
    FROM shape_rows WHERE shape_id IS NOT NULL AND {in_utm_zone("shape_pt_lat", "shape_pt_lon")}),
points AS {with_utm_coordinates("numbered_points")},
steps AS (
    SELECT a.shape_id, a.pos, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
           a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, {LENGTH} AS length_m
    FROM points a JOIN points b ON a.shape_id = b.shape_id AND a.pos + 1 = b.pos
    WHERE a.lat <> b.lat OR a.lon <> b.lon)"""
SHAPES = f"shape_rows AS (FROM shapes), {SHAPE_POINTS}"

CANONICAL_ENDS = """least([lat1, lon1], [lat2, lon2])[1] AS lat1, least([lat1, lon1], [lat2, lon2])[2] AS lon1,
    greatest([lat1, lon1], [lat2, lon2])[1] AS lat2, greatest([lat1, lon1], [lat2, lon2])[2] AS lon2"""

# Defines shape_links(shape_id, lat1, lon1, lat2, lon2, length_m).
SHAPE_LINKS = f"{SHAPES}, shape_links AS (SELECT DISTINCT shape_id, {CANONICAL_ENDS}, length_m FROM steps)"

# Defines shape_rows, filtered to bus routes.
BUS_SHAPE_ROWS = """
shape_rows AS (
    FROM shapes WHERE shape_id IN (SELECT shape_id FROM trips JOIN routes USING (route_id) WHERE route_type = 3))"""

# Defines positions(stop_id, x, y).
STOP_POSITIONS = f"""
stop_places AS (
    SELECT DISTINCT ON (stop_id) stop_id, stop_lat AS lat, stop_lon AS lon FROM stops
    WHERE stop_id IS NOT NULL AND {in_utm_zone("stop_lat", "stop_lon")} ORDER BY stop_id, lat, lon),
positions AS (SELECT stop_id, x, y FROM {with_utm_coordinates("stop_places")})"""

# Defines services(service_id, service_date).
SERVICES = """
services AS (
    SELECT service_id, service_date FROM calendar_dates WHERE exception_type = 1
    EXCEPT SELECT service_id, service_date FROM calendar_dates WHERE exception_type = 2)"""

# Each defines vertices(line_id, pos, x, y).
SHAPE_VERTICES = "vertices AS (SELECT shape_id AS line_id, pos, x, y FROM points)"
LAYER_VERTICES = """
vertices AS (
    SELECT line_id, pos, v.x AS x, v.y AS y
    FROM (SELECT line_id, unnest(geom) AS v, generate_subscripts(geom, 1) AS pos FROM line_layer)
    WHERE isfinite(v.x) AND isfinite(v.y))"""

# Defines links(link_id, x1, y1, x2, y2).
LAYER_LINKS = "links AS (FROM link_layer WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2))"

# Requires links. Defines midpoints(link_id, x, y, length_m).
MIDPOINTS = f"midpoints AS (SELECT link_id, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y, {LENGTH} AS length_m FROM links)"


def chopped(vertices: str = "vertices", cte_name: str = "raw_links") -> str:
    """Return a CTE of numbered links between consecutive ``vertices``."""
    return f"""
{cte_name} AS (
    SELECT row_number() OVER (ORDER BY line_id, vertex) - 1 AS link_id, line_id,
           row_number() OVER (PARTITION BY line_id ORDER BY vertex) - 1 AS pos, x1, y1, x2, y2
    FROM (SELECT line_id, pos AS vertex, lag(x) OVER w AS x1, lag(y) OVER w AS y1, x AS x2, y AS y2
          FROM {vertices} WINDOW w AS (PARTITION BY line_id ORDER BY pos))
    WHERE x1 <> x2 OR y1 <> y2)"""


# Requires raw_links. Defines distinct_links (exact duplicates removed) and links (near duplicates also removed).
SIMPLIFIED = f"""
distinct_links AS (
    SELECT DISTINCT ON (x1, y1, x2, y2) *, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y FROM raw_links ORDER BY link_id),
links AS (
    SELECT * EXCLUDE (x, y) FROM distinct_links WHERE link_id NOT IN (
        SELECT a.link_id FROM distinct_links a JOIN distinct_links b ON {within_distance("a", "b", 0.5)}
        WHERE b.link_id < a.link_id))"""

# Requires links. Defines endpoints(endpoint_id, own_link_id, x, y).
ENDPOINTS = """
endpoints AS (
    SELECT row_number() OVER (ORDER BY is_end, link_id) AS endpoint_id, link_id AS own_link_id, x, y
    FROM (SELECT 0 AS is_end, link_id, x1 AS x, y1 AS y FROM links UNION ALL SELECT 1, link_id, x2, y2 FROM links))"""


def held(snap_tolerance: float = 0.4) -> str:
    """Return CTEs defining nodes(node_id, x, y) and held(link_id, node_id, x, y, along). Requires links."""
    return f"""{ENDPOINTS},
nodes AS (SELECT min(endpoint_id) AS node_id, x, y FROM endpoints GROUP BY x, y),
held AS (SELECT link_id, node_id, x, y, along FROM {near("nodes", "links", snap_tolerance)})"""


# Requires cuts(link_id, from_node, to_node, turn). Defines pieces (before deduplication) and the final segments.
SEGMENTS = f"""
sizes AS (SELECT link_id, count(*) AS n_nodes FROM held GROUP BY link_id),
pieces AS (
    SELECT link_id, row_number() OVER (PARTITION BY link_id ORDER BY turn) AS pair_idx,
           if(n_nodes = 2, link_id::VARCHAR, link_id || '-' || pair_idx) AS segment_id, from_node, to_node,
           a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, {LENGTH} AS length_m
    FROM cuts JOIN sizes USING (link_id) JOIN nodes a ON a.node_id = from_node JOIN nodes b ON b.node_id = to_node),
segments AS (
    SELECT *, row_number() OVER (ORDER BY link_id, pair_idx) - 1 AS new_id
    FROM (SELECT DISTINCT ON (least(from_node, to_node), greatest(from_node, to_node)) *
          FROM pieces ORDER BY link_id, pair_idx))"""


def nearest_cuts(tie_tolerance: float = 0.0) -> str:
    """Return CTEs defining cuts and segments by nearest-node splitting. Requires held."""
    return f"""
choices AS (
    SELECT link_id, from_node, min(to_node) AS to_node
    FROM (SELECT a.link_id, a.node_id AS from_node, b.node_id AS to_node, {euclidean_distance("a.x", "a.y", "b.x", "b.y")} AS gap
          FROM held a JOIN held b ON a.link_id = b.link_id AND a.node_id <> b.node_id
          QUALIFY gap <= min(gap) OVER (PARTITION BY a.link_id, a.node_id) + {tie_tolerance}::DOUBLE)
    GROUP BY ALL),
cuts AS (
    SELECT DISTINCT ON (link_id, least(from_node, to_node), greatest(from_node, to_node)) *, from_node AS turn
    FROM choices ORDER BY from_node), {SEGMENTS}"""


LAYER_NETWORK = f"{LAYER_LINKS}, {held()}, {nearest_cuts()}"
LINES_NETWORK = f"{chopped()}, {SIMPLIFIED}, {held()}, {nearest_cuts()}"
# Requires shape_rows.
FEED_NETWORK = f"{SHAPE_POINTS}, {SHAPE_VERTICES}, {chopped()}, {SIMPLIFIED}, {held()}, {nearest_cuts(0.001)}"

# Requires arcs(a, b) in both directions. Defines labels(node, component).
COMPONENT_LABELS = """
labels(node, component) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM arcs
    UNION ALL
    SELECT b, min(news.component)
    FROM labels news JOIN arcs ON a = news.node JOIN recurring.labels known ON known.node = b
    WHERE news.component < known.component GROUP BY b)"""

# Requires endpoints. Defines labels by clustering endpoints within one metre of each other.
ENDPOINT_CLUSTERS = f"""
arcs AS (SELECT p.endpoint_id AS a, q.endpoint_id AS b FROM endpoints p JOIN endpoints q ON {within_distance("p", "q", 1)}),
{COMPONENT_LABELS}"""

# Requires vertices. Defines merged(line_id, pos, x, y, n_lines), traversing each chain in both directions
# from its lowest line_id.
MERGED_LINES = f"""{chopped("vertices", "line_steps")},
tips AS (
    SELECT line_id, false AS is_end, arg_min([x1, y1], pos) AS place FROM line_steps GROUP BY line_id
    UNION ALL SELECT line_id, true, arg_max([x2, y2], pos) FROM line_steps GROUP BY line_id),
arcs AS (
    SELECT p.line_id AS a, p.is_end AS a_end, q.line_id AS b, q.is_end AS b_end
    FROM tips p JOIN tips q ON p.place = q.place AND (p.line_id <> q.line_id OR p.is_end <> q.is_end)
    WHERE p.place IN (SELECT place FROM tips GROUP BY place HAVING count(*) = 2)),
{COMPONENT_LABELS},
walks AS (
    SELECT line_id AS head, line_id, is_end AS onwards, is_end AS exit_end, 0 AS turn FROM tips
    WHERE line_id NOT IN (SELECT node FROM labels WHERE node <> component)
    UNION ALL
    SELECT head, b, onwards, NOT b_end, turn + if(onwards, 1, -1)
    FROM walks JOIN arcs ON a = line_id AND a_end = exit_end WHERE b <> head),
chained AS (
    SELECT *, onwards = exit_end AS forward, count(*) OVER (PARTITION BY head) AS n_lines
    FROM (SELECT DISTINCT ON (line_id) * FROM walks ORDER BY onwards DESC)),
merged_steps AS (
    SELECT head, n_lines, row_number() OVER (PARTITION BY head ORDER BY turn, if(forward, pos, -pos)) AS step,
           if(forward, [x1, y1, x2, y2], [x2, y2, x1, y1]) AS ends
    FROM chained JOIN line_steps USING (line_id)),
merged AS (
    SELECT head AS line_id, step AS pos, ends[3] AS x, ends[4] AS y, n_lines FROM merged_steps
    UNION ALL SELECT head, 0, ends[1], ends[2], n_lines FROM merged_steps WHERE step = 1)"""
