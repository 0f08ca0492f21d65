"""Plain SQL versions of the spatial queries on stops."""

from streetloom.queries import common_sql as sql

PROJECT_STOPS = f"""SELECT stop_id, stop_name, stop_lat, stop_lon, x, y
FROM {sql.with_utm_coordinates("stops", "stop_lat", "stop_lon")}"""

SNAP_STOPS = sql.query(
    sql.STOP_POSITIONS,
    sql.LAYER_LINKS,
    f"""nearest AS (
        SELECT DISTINCT ON (stop_id) stop_id, link_id, distance AS distance_m,
               greatest(0, least(along, span)) AS along_m
        FROM {sql.near("positions", "links", 50)}
        QUALIFY distance <= min(distance) OVER (PARTITION BY stop_id) + 0.001 ORDER BY link_id)""",
    "SELECT stop_id, link_id, distance_m, along_m FROM positions LEFT JOIN nearest USING (stop_id)",
)

STOP_POSITIONS_ON_SHAPES = sql.query(
    sql.SHAPES,
    sql.STOP_POSITIONS,
    """pieces AS (SELECT *, sum(length_m) OVER (PARTITION BY shape_id ORDER BY pos) - length_m AS start_m FROM steps),
    served AS (SELECT DISTINCT shape_id, stop_id FROM trips JOIN stop_times USING (trip_id))""",
    f"""SELECT DISTINCT ON (shape_id, stop_id) shape_id, stop_id,
           min(distance) OVER (PARTITION BY shape_id, stop_id) AS offset_m,
           start_m + greatest(0, least(along, span)) AS along_m
    FROM {sql.with_segment_distance("served JOIN positions USING (stop_id) JOIN pieces USING (shape_id)")}
    QUALIFY distance <= offset_m + 0.001 ORDER BY pos""",
)

_NEIGHBOURS = f"SELECT p.stop_id AS a, q.stop_id AS b, {sql.euclidean_distance('p.x', 'p.y', 'q.x', 'q.y')} AS metres"

STOP_TRANSFER_PAIRS = sql.query(
    sql.STOP_POSITIONS,
    f"pairs AS MATERIALIZED ({_NEIGHBOURS} FROM positions p JOIN positions q ON {sql.within_distance('p', 'q', 200)})",
    "SELECT a AS stop_a, b AS stop_b, metres AS distance_m FROM pairs WHERE a < b",
)

CLUSTER_STOPS = sql.query(
    sql.STOP_POSITIONS,
    f"""pairs AS ({_NEIGHBOURS} FROM positions p JOIN positions q ON {sql.within_distance("p", "q", 50)}),
    cores AS (SELECT a FROM pairs GROUP BY a HAVING count(*) >= 3),
    arcs AS (FROM pairs WHERE a IN (FROM cores) AND b IN (FROM cores))""",
    sql.COMPONENT_LABELS,
    """SELECT a AS stop_id,
           CASE WHEN count(*) >= 3 THEN 'core' WHEN count(component) > 0 THEN 'border' ELSE 'noise' END AS kind,
           min(component) AS cluster_id
    FROM pairs LEFT JOIN labels ON node = b GROUP BY a""",
)

# Return distances only, because any of several equidistant stops is a valid nearest stop.
WALKING_DISTANCES = sql.query(
    sql.STOP_POSITIONS,
    sql.LAYER_NETWORK,
    f"""arcs AS (
        SELECT from_node AS a, to_node AS b, length_m FROM segments
        UNION ALL SELECT to_node, from_node, length_m FROM segments),
    walks(node_id, walk_m) USING KEY (node_id) AS (
        SELECT node_id, min({sql.euclidean_distance("p.x", "p.y", "n.x", "n.y")})
        FROM positions p JOIN nodes n ON {sql.within_distance("p", "n", 50)} GROUP BY node_id
        UNION ALL
        SELECT b, min(news.walk_m + length_m)
        FROM walks news JOIN arcs ON a = news.node_id LEFT JOIN recurring.walks known ON known.node_id = b
        WHERE news.walk_m + length_m <= 800 AND news.walk_m + length_m < coalesce(known.walk_m, 'inf') GROUP BY b)""",
    "FROM walks",
)

# The hops routed by street_paths_between_stops, with the coordinates of both stops.
MAP_MATCHED_HOPS = sql.query(
    sql.STOP_POSITIONS,
    """calls AS (
        FROM (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY trip_id, stop_sequence) = 1),
    hops AS (
        SELECT DISTINCT stop_id AS a, lead(stop_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS b
        FROM calls)""",
    "SELECT a, b, p.x, p.y, q.x, q.y FROM hops JOIN positions p ON a = p.stop_id JOIN positions q ON b = q.stop_id",
)
