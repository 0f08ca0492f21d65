"""SQL implementations of layer import and export. Exports must round-trip losslessly."""

from streetloom.queries import common_sql as sql

_FEATURES = r"""
parsed AS (
    SELECT feature_no, try_cast((doc -> '$.properties.link_id')::VARCHAR AS BIGINT) AS id,
           if((doc ->> '$.geometry.type') = 'LineString', try_cast(doc -> '$.geometry.coordinates' AS DOUBLE[][]), NULL)
               AS points
    FROM (SELECT feature_no, if(json_valid(feature_text), feature_text, NULL)::JSON AS doc
          FROM layer_features WHERE feature_format = 'geojson')
    UNION ALL
    SELECT feature_no, try_cast(regexp_extract(feature_text, '^(-?\d+),', 1) AS BIGINT),
           [try_cast(regexp_extract_all(p, '\S+') AS DOUBLE[])
            FOR p IN split(regexp_extract(feature_text, '(?i)^[^,]*,"\s*linestring\s*\(([^()]*)\)\s*"$', 1), ',')]
    FROM layer_features WHERE feature_format = 'wkt'),
faulted AS (
    SELECT feature_no, id, points,
           CASE WHEN NOT coalesce(len(points) > 1
                                  AND list_bool_and([coalesce(isfinite(p[1] + p[2]), false) FOR p IN points]), false)
                     THEN 'bad_geometry'
                WHEN points[1][:2] = points[-1][:2] THEN 'closed' WHEN id IS NULL THEN 'bad_id' END AS fault
    FROM layer_features LEFT JOIN parsed USING (feature_no)),
loaded AS (SELECT DISTINCT ON (id) feature_no, id, points FROM faulted WHERE fault IS NULL ORDER BY feature_no),
vertices AS (
    SELECT id AS line_id, pos, p[1] AS x, p[2] AS y
    FROM (SELECT id, unnest(points) AS p, generate_subscripts(points, 1) AS pos FROM loaded))"""

_FORMATS = "unnest(['geojson', 'wkt']) AS file_format"

IMPORT_LINK_LAYER = sql.query(
    _FEATURES,
    sql.chopped(),
    """SELECT feature_no, coalesce(fault, if(l.id IS NULL, 'repeated_id', 'loaded')) AS status, l.id AS link_id,
           len(l.points) AS n_points, l.points[1][1] AS x1, l.points[1][2] AS y1, l.points[-1][1] AS x2,
           l.points[-1][2] AS y2, length_m
    FROM faulted LEFT JOIN loaded l USING (feature_no)"""
    f" LEFT JOIN (SELECT line_id, sum({sql.LENGTH}) AS length_m FROM raw_links GROUP BY line_id) ON line_id = l.id",
)

EXPORT_NODES = sql.query(
    sql.LAYER_LINKS,
    sql.held(),
    f"SELECT {_FORMATS}, node_id AS node_idx, x, y FROM nodes",
)

EXPORT_SEGMENTS = sql.query(
    sql.LAYER_NETWORK,
    f"SELECT {_FORMATS}, link_id, segment_id, x1, y1, x2, y2 FROM segments",
)

CONVERT_LAYER_FILES = sql.query(
    _FEATURES,
    sql.LINES_NETWORK,
    """SELECT link_id, line_id AS source_link_id, segment_id, s.x1, s.y1, s.x2, s.y2
    FROM segments s JOIN links USING (link_id)""",
)
