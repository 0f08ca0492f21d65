"""SQL implementations of the route geometry, street usage and route overlap queries."""

from streetloom.queries import common_sql as sql

_ROUTE_SHAPES = "route_shapes AS (SELECT DISTINCT route_id, shape_id FROM trips WHERE route_id IS NOT NULL)"
_ROUTE_LINKS = f"""{sql.SHAPE_LINKS}, {_ROUTE_SHAPES},
route_links AS (SELECT DISTINCT * EXCLUDE (shape_id) FROM route_shapes JOIN shape_links USING (shape_id))"""
_USAGE = """count(DISTINCT shape_id) AS n_shapes, count(DISTINCT route_id) AS route_count,
    count(DISTINCT [trip_id, shape_id]) FILTER (trip_id IS NOT NULL) AS n_trips"""

COLLECT_ROUTE_LINES = sql.query(
    sql.SHAPES,
    _ROUTE_SHAPES,
    """SELECT route_id, count(DISTINCT shape_id) AS n_parts, count(*) AS n_points,
           coalesce(sum(length_m), 0) AS length_m, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM route_shapes JOIN points USING (shape_id) LEFT JOIN steps USING (shape_id, pos) GROUP BY route_id""",
)

LINK_ROUTE_COUNTS = sql.query(
    sql.SHAPE_LINKS,
    f"""SELECT lat1, lon1, lat2, lon2, {_USAGE}
    FROM shape_links LEFT JOIN trips USING (shape_id) GROUP BY lat1, lon1, lat2, lon2""",
)

SHAPE_SEGMENTS = sql.query(
    "shape_rows AS (FROM shapes)",
    sql.FEED_NETWORK,
    """probes AS (
        SELECT segment_id, length_m, unnest([1, 2, 3]) AS probe,
               unnest([x1, (x1 + x2) / 2, x2]) AS x, unnest([y1, (y1 + y2) / 2, y2]) AS y
        FROM segments)""",
    f"""SELECT line_id AS shape_id, segment_id, length_m FROM {sql.near("probes", "raw_links", 1)}
    GROUP BY ALL HAVING count(DISTINCT probe) = 3""",
)

SEGMENT_SERVICE = f"""SELECT segment_id, length_m, {_USAGE}
FROM ({SHAPE_SEGMENTS}) LEFT JOIN trips USING (shape_id) GROUP BY segment_id, length_m"""

ROUTE_OVERLAP = sql.query(
    _ROUTE_LINKS,
    "totalled AS (SELECT *, sum(length_m) OVER (PARTITION BY route_id) AS total FROM route_links)",
    """SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS n_links, sum(a.length_m) AS shared_m,
           shared_m / max(a.total) AS share_a, shared_m / max(b.total) AS share_b
    FROM totalled a JOIN totalled b USING (lat1, lon1, lat2, lon2)
    WHERE a.route_id < b.route_id GROUP BY route_a, route_b""",
)

ROUTE_EXCLUSIVE_LENGTH = sql.query(
    _ROUTE_LINKS,
    """SELECT route_id, count(*) AS n_links, sum(length_m) AS length_m, sum(if(n = 1, length_m, 0)) AS exclusive_m,
           max(n) AS most_routes
    FROM (SELECT *, count(*) OVER (PARTITION BY lat1, lon1, lat2, lon2) AS n FROM route_links) GROUP BY route_id""",
)

HOURLY_ROUTE_OVERLAP = sql.query(
    sql.SHAPE_LINKS,
    sql.SERVICES,
    f"""hours AS (
        SELECT trip_id, unnest(range(min(secs) // 3600, max(secs) // 3600 + 1))::INTEGER AS service_hour
        FROM (SELECT trip_id, {sql.time_to_seconds("arrival_time")} AS secs FROM stop_times) GROUP BY trip_id),
    active AS (
        SELECT DISTINCT route_id, shape_id, service_hour
        FROM trips JOIN services USING (service_id) JOIN hours USING (trip_id)
        WHERE service_date = 20240214 AND route_id IS NOT NULL)""",
    """SELECT service_hour, n_routes, count(*) AS n_links, sum(length_m) AS length_m
    FROM (SELECT service_hour, length_m, count(DISTINCT route_id) AS n_routes
          FROM active JOIN shape_links USING (shape_id) GROUP BY service_hour, lat1, lon1, lat2, lon2, length_m)
    GROUP BY service_hour, n_routes""",
)
