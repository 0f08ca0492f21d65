"""Plain SQL for the final state after all updates, which is independent of batching and restarts."""

from streetloom.queries import common_sql as sql
from streetloom.queries.feeds_sql import checked_records

_LATEST_UPDATES = """
updates AS (SELECT DISTINCT ON (update_id) * FROM shape_updates),
winners AS (SELECT DISTINCT ON (shape_id) * FROM updates ORDER BY published_at DESC, update_id DESC),
listed AS (
    SELECT update_id, shape_id, published_at, pos, p.lat AS lat, p.lon AS lon
    FROM (SELECT *, unnest(shape_points) AS p, generate_subscripts(shape_points, 1) AS pos
          FROM updates WHERE NOT withdrawn))"""

_UPDATED_SHAPES = f"""{_LATEST_UPDATES},
shape_rows AS (
    FROM shapes ANTI JOIN winners USING (shape_id)
    UNION ALL SELECT shape_id, lat, lon, pos::INTEGER FROM listed SEMI JOIN winners USING (update_id))"""

_UPDATE_STEPS = f"""{_LATEST_UPDATES},
update_points AS (FROM {sql.with_utm_coordinates("listed")} WHERE x IS NOT NULL),
update_steps AS (
    SELECT update_id, published_at, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1, lat AS lat2, lon AS lon2,
           {sql.euclidean_distance("x", "y", "lag(x) OVER w", "lag(y) OVER w")} AS metres
    FROM update_points WINDOW w AS (PARTITION BY update_id ORDER BY pos))"""

UPSERT_SHAPES = sql.query(_UPDATED_SHAPES, "FROM shape_rows")

REFRESH_NETWORK = sql.query(
    _UPDATED_SHAPES,
    sql.FEED_NETWORK,
    "SELECT line_id AS shape_id, pos, pair_idx, s.x1, s.y1, s.x2, s.y2 FROM segments s JOIN links USING (link_id)",
)

_SHAPES_PER_LINK = f"""SELECT lat1, lon1, lat2, lon2, count(DISTINCT shape_id) AS n
FROM (SELECT shape_id, {sql.CANONICAL_ENDS} FROM steps) GROUP BY ALL"""

LINK_CHANGES = f"""SELECT lat1, lon1, lat2, lon2, if(a.n IS NULL, 'added', 'removed') AS change_kind,
       coalesce(a.n, b.n) AS n_shapes
FROM ({sql.query(sql.SHAPES, _SHAPES_PER_LINK)}) a
FULL JOIN ({sql.query(_UPDATED_SHAPES, sql.SHAPE_POINTS, _SHAPES_PER_LINK)}) b USING (lat1, lon1, lat2, lon2)
WHERE a.n IS NULL OR b.n IS NULL"""

STREAM_FEED_FILES = sql.query(
    checked_records(),
    """SELECT f.feed_name, f.table_name, count(DISTINCT file_path) AS n_files,
           count(record_no) - count(reason) AS n_good, count(reason) AS n_bad
    FROM files f LEFT JOIN checked USING (file_path) WHERE status = 'load' GROUP BY ALL""",
)

STREAM_ROUTE_LINES = sql.query(
    _UPDATE_STEPS,
    """SELECT shape_id, update_id, withdrawn, n_updates, count(lat2) AS n_points, coalesce(sum(metres), 0) AS length_m
    FROM winners JOIN (SELECT shape_id, count(*) AS n_updates FROM updates GROUP BY shape_id) USING (shape_id)
    LEFT JOIN update_steps USING (update_id) GROUP BY ALL""",
)

STREAM_NEW_LINKS = sql.query(
    _UPDATE_STEPS,
    sql.SHAPE_LINKS,
    f"""SELECT lat1, lon1, lat2, lon2, count(DISTINCT update_id) AS n_updates, min(published_at) AS first_published_at
    FROM (SELECT update_id, published_at, {sql.CANONICAL_ENDS} FROM update_steps WHERE metres > 0)
    ANTI JOIN shape_links USING (lat1, lon1, lat2, lon2) GROUP BY ALL""",
)

STREAM_UPDATE_WINDOWS = sql.query(
    _LATEST_UPDATES,
    """SELECT date_trunc('hour', published_at) AS window_start, count(*) AS n_updates,
           count(DISTINCT shape_id) AS n_shapes, count(*) FILTER (withdrawn) AS n_withdrawn,
           count(*) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS n_late
    FROM updates GROUP BY window_start""",
)

STREAM_OFF_STREET_UPDATES = sql.query(
    _UPDATE_STEPS,
    sql.LAYER_LINKS,
    f"found AS (SELECT DISTINCT x, y, 1 AS hit FROM {sql.near('update_points', 'links', 10)})",
    """SELECT update_id, shape_id, count(pos) AS n_points, n_points - count(hit) AS n_off_street,
           10 * n_off_street > n_points AS flagged
    FROM updates LEFT JOIN update_points USING (update_id, shape_id) LEFT JOIN found USING (x, y)
    WHERE NOT withdrawn GROUP BY update_id, shape_id""",
)
