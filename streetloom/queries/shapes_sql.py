"""Plain SQL versions of the shape geometry and data quality queries."""

from streetloom.queries import common_sql as sql

BUILD_ROUTE_LINES = sql.query(sql.SHAPES, "SELECT shape_id, pos, x, y FROM points")

BUS_ROUTE_LINES = sql.query(
    sql.BUS_SHAPE_ROWS,
    sql.SHAPE_POINTS,
    """SELECT shape_id, count(*) AS n_points, coalesce(sum(length_m), 0) AS length_m
    FROM points LEFT JOIN steps USING (shape_id, pos) GROUP BY shape_id""",
)

PROJECT_SHAPE_POINTS = sql.query(
    """zoned AS (
        SELECT *, CASE WHEN shape_pt_lat BETWEEN -80 AND 84 AND shape_pt_lon >= -180 AND shape_pt_lon < 180
                       THEN if(shape_pt_lat >= 0, 32631, 32731) + floor(shape_pt_lon::DOUBLE / 6)::INTEGER END AS srid
        FROM shapes)""",
    f"FROM {sql.with_utm_coordinates('zoned', 'shape_pt_lat', 'shape_pt_lon', srid='srid')}",
)

SHAPE_QUALITY = sql.query(
    sql.SHAPES,
    """SELECT shape_id, n_rows, count(pos) AS n_points, n_points - count(DISTINCT seq) AS n_ambiguous,
           greatest(n_points - 1, 0) - count(length_m) AS n_zero_length,
           if(n_points > 1, coalesce(max(length_m), 0), NULL) AS longest_m,
           count(length_m) > 0 AND arg_min([lat, lon], pos) = arg_max([lat, lon], pos) AS is_closed
    FROM (SELECT shape_id, count(*) AS n_rows FROM shapes WHERE shape_id IS NOT NULL GROUP BY shape_id)
    LEFT JOIN points USING (shape_id) LEFT JOIN steps USING (shape_id, pos) GROUP BY shape_id, n_rows""",
)

DUPLICATE_SHAPES = sql.query(
    sql.SHAPES,
    """paths AS (
        SELECT shape_id, [arg_min([lat1, lon1], pos)] || list([lat2, lon2] ORDER BY pos) AS path
        FROM steps GROUP BY shape_id)""",
    """SELECT shape_id, min(shape_id) OVER w AS first_shape_id, count(*) OVER w AS group_size,
           path <> arg_min(path, shape_id) OVER w AS is_reversed
    FROM paths WINDOW w AS (PARTITION BY least(path, list_reverse(path)))""",
)

SIMILAR_SHAPES = sql.query(
    sql.SHAPE_LINKS,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY shape_id) AS n FROM shape_links)",
    """SELECT a.shape_id AS shape_a, b.shape_id AS shape_b, count(*) / (max(a.n + b.n) - count(*)) AS similarity
    FROM sized a JOIN sized b USING (lat1, lon1, lat2, lon2)
    WHERE a.shape_id < b.shape_id GROUP BY shape_a, shape_b HAVING similarity >= 0.7""",
)

STREET_LAYER_AGREEMENT = sql.query(
    sql.SHAPES,
    sql.LAYER_LINKS,
    f"""centres AS (SELECT shape_id, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y, length_m FROM steps),
    found AS (SELECT DISTINCT x, y, 1 AS hit FROM {sql.near("centres", "links", 5)})""",
    """SELECT shape_id, count(*) AS n_steps, count(hit) AS n_on_street, sum(length_m) AS length_m,
           coalesce(sum(hit * length_m), 0) AS on_street_m
    FROM centres LEFT JOIN found USING (x, y) GROUP BY shape_id""",
)
