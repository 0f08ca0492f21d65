"""SQL implementations of the network builds."""

from streetloom.queries import common_sql as sql
from streetloom.queries.dataset import FEED_TABLES

_OUTPUT = "SELECT link_id, segment_id, new_id, x1, y1, x2, y2 FROM segments"

FEED_TO_NETWORK = sql.query("shape_rows AS (FROM shapes)", sql.FEED_NETWORK, _OUTPUT)

RESUME_NETWORK_BUILD = FEED_TO_NETWORK

BUS_NETWORK = sql.query(sql.BUS_SHAPE_ROWS, sql.FEED_NETWORK, _OUTPUT)

LINES_TO_NETWORK = sql.query(sql.LAYER_VERTICES, sql.LINES_NETWORK, _OUTPUT)

MULTILINES_TO_NETWORK = sql.query(
    sql.SHAPES,
    """parts AS (
        SELECT shape_id, [route_id, row_number() OVER (PARTITION BY route_id ORDER BY shape_id) - 1] AS line_id
        FROM (SELECT DISTINCT route_id, shape_id FROM trips SEMI JOIN points USING (shape_id) WHERE route_id NOT NULL)),
    vertices AS (SELECT line_id, pos, x, y FROM parts JOIN points USING (shape_id))""",
    *(sql.chopped(), sql.SIMPLIFIED, sql.held(), sql.nearest_cuts(0.001)),
    """SELECT link_id, line_id[1] AS route_id, line_id[2] AS part_no, segment_id, new_id, s.x1, s.y1, s.x2, s.y2
    FROM segments s JOIN links USING (link_id)""",
)

PUBLISH_CITY_DATABASE = sql.query(
    "shape_rows AS (FROM shapes)",
    sql.FEED_NETWORK,
    """SELECT 'network' AS object_name, 'table' AS kind, count(*) AS n_rows, 32618 AS srid FROM segments
    UNION ALL SELECT 'route_lines', 'table', count(DISTINCT shape_id), 32618 FROM points
    UNION ALL SELECT 'trip_arrivals', 'view', count(*), NULL FROM trips JOIN stop_times USING (trip_id)"""
    + "".join(
        f" UNION ALL SELECT '{name}', 'table', count(*), if('{name}' IN ('shapes', 'stops'), 32618, NULL) FROM {name}"
        for name in FEED_TABLES
    ),
)

CHOP_LINES = sql.query(sql.LAYER_VERTICES, sql.chopped(), "FROM raw_links")

SIMPLIFY_LINKS = sql.query(
    sql.LAYER_VERTICES,
    sql.chopped(),
    sql.SIMPLIFIED,
    "SELECT link_id, x1, y1, x2, y2 FROM links",
)

SIMPLIFY_MERGED_LINES = sql.query(
    sql.LAYER_VERTICES,
    sql.MERGED_LINES,
    sql.chopped("merged"),
    sql.SIMPLIFIED,
    "SELECT * EXCLUDE (pos) FROM links",
)

REPAIR_TOPOLOGY = sql.query(sql.LAYER_NETWORK, _OUTPUT)

REPAIR_TOPOLOGY_CHAIN = sql.query(
    sql.LAYER_LINKS,
    sql.held(),
    """cuts AS (
        SELECT link_id, if(n = 2, least(a, b), a) AS from_node, if(n = 2, greatest(a, b), b) AS to_node, turn
        FROM (SELECT link_id, node_id AS a, lead(node_id) OVER w AS b, row_number() OVER w AS turn,
                     count(*) OVER (PARTITION BY link_id) AS n
              FROM held WINDOW w AS (PARTITION BY link_id ORDER BY along, node_id))
        WHERE b IS NOT NULL)""",
    sql.SEGMENTS,
    _OUTPUT,
)

REPAIR_TOPOLOGY_CLUSTERED = sql.query(
    sql.LAYER_LINKS,
    sql.ENDPOINTS,
    sql.ENDPOINT_CLUSTERS,
    f"""members AS (SELECT component AS node_id, x, y FROM endpoints JOIN labels ON node = endpoint_id),
    nodes AS (SELECT node_id, sum(x) / count(*) AS x, sum(y) / count(*) AS y FROM members GROUP BY node_id),
    held AS (
        FROM (SELECT DISTINCT link_id, node_id FROM {sql.near("members", "links", 0.4)}) JOIN nodes USING (node_id))""",
    sql.nearest_cuts(0.001),
    _OUTPUT,
)

STAGE_COUNTS = sql.query(
    sql.LAYER_VERTICES,
    sql.MERGED_LINES,
    sql.LINES_NETWORK,
    """SELECT 'lines' AS stage, count(DISTINCT line_id) AS n FROM raw_links
    UNION ALL SELECT 'merged_lines', count(DISTINCT line_id) FROM merged
    UNION ALL SELECT 'raw_links', count(*) FROM raw_links
    UNION ALL SELECT 'distinct_links', count(*) FROM distinct_links
    UNION ALL SELECT 'surviving_links', count(*) FROM links
    UNION ALL SELECT 'nodes', count(*) FROM nodes
    UNION ALL SELECT 'segments', count(*) FROM pieces
    UNION ALL SELECT 'final_segments', count(*) FROM segments""",
)
