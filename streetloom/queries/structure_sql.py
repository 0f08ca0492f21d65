"""Plain SQL versions of the network topology queries."""

from streetloom.queries import common_sql as sql

_ENDS = "ends AS (SELECT *, unnest([from_node, to_node]) AS node_id FROM segments)"

JUNCTIONS = sql.query(
    sql.LAYER_NETWORK,
    _ENDS,
    """SELECT node_id, x, y, count(segment_id) AS degree,
           ['isolated', 'dead_end', 'through', 'junction'][least(degree, 3) + 1] AS kind, min(length_m) AS shortest_m
    FROM nodes LEFT JOIN ends USING (node_id) GROUP BY node_id, x, y""",
)


def _border_fractions(axis: str) -> str:
    start = f"floor(least({axis}1, {axis}2) / 1000)::BIGINT + 1"
    stop = f"ceil(greatest({axis}1, {axis}2) / 1000)::BIGINT"
    return (
        f"[(k * 1000 - {axis}1) / ({axis}2 - {axis}1) FOR k IN range({start}, {stop})]"
    )


NETWORK_TILES = sql.query(
    sql.LAYER_NETWORK,
    f"""marks AS (
        SELECT DISTINCT *, unnest([0e0, 1e0] || {_border_fractions("x")} || {_border_fractions("y")}) AS t
        FROM segments),
    spans AS (SELECT *, lead(t) OVER (PARTITION BY segment_id ORDER BY t) AS u FROM marks QUALIFY u > t)""",
    """SELECT floor((x1 + (x2 - x1) * (t + u) / 2) / 1000)::BIGINT AS tile_x,
           floor((y1 + (y2 - y1) * (t + u) / 2) / 1000)::BIGINT AS tile_y,
           count(*) AS n_segments, sum(length_m * (u - t)) AS length_m
    FROM spans GROUP BY tile_x, tile_y""",
)

NETWORK_COMPONENTS = sql.query(
    "shape_rows AS (FROM shapes)",
    sql.FEED_NETWORK,
    "arcs AS (SELECT from_node AS a, to_node AS b FROM segments UNION ALL SELECT to_node, from_node FROM segments)",
    sql.COMPONENT_LABELS,
    """SELECT segment_id, arg_min(segment_id, new_id) OVER w AS component, count(*) OVER w AS n_segments, n_nodes,
           sum(length_m) OVER w AS component_m
    FROM segments
    JOIN (SELECT node, component AS root, count(*) OVER (PARTITION BY component) AS n_nodes FROM labels)
      ON node = from_node
    WINDOW w AS (PARTITION BY root)""",
)

STREET_SECTIONS = sql.query(
    sql.LAYER_NETWORK,
    _ENDS,
    """bends AS (SELECT node_id FROM ends GROUP BY node_id HAVING count(*) = 2),
    arcs AS (
        SELECT p.new_id AS a, q.new_id AS b FROM ends p JOIN ends q USING (node_id) SEMI JOIN bends USING (node_id)
        UNION ALL SELECT new_id, new_id FROM segments)""",
    sql.COMPONENT_LABELS,
    """SELECT * EXCLUDE (component)
    FROM (SELECT component, arg_min(segment_id, new_id) AS section_id, count(*) AS n_segments, sum(length_m) AS length_m
          FROM segments JOIN labels ON node = new_id GROUP BY component)
    LEFT JOIN (SELECT component, min(node_id) AS node_a, max(node_id) AS node_b
               FROM ends JOIN labels ON node = new_id ANTI JOIN bends USING (node_id) GROUP BY component)
    USING (component)""",
)
