"""SQL implementations of the individual simplification and topology repair steps."""

from streetloom.queries import common_sql as sql

MERGE_LINES = sql.query(sql.LAYER_VERTICES, sql.MERGED_LINES, "FROM merged")

DISTINCT_LINKS = sql.query(
    sql.LAYER_LINKS,
    "drawn AS (SELECT min(link_id) AS link_id, x1, y1, x2, y2, count(*) AS n_copies FROM links GROUP BY ALL)",
    """SELECT a.*, coalesce(b.n_copies, 0) AS n_reversed FROM drawn a LEFT JOIN drawn b
    ON a.x1 = b.x2 AND a.y1 = b.y2 AND a.x2 = b.x1 AND a.y2 = b.y1 AND a.link_id <> b.link_id""",
)

NEAR_DUPLICATE_LINKS = sql.query(
    sql.LAYER_LINKS,
    sql.MIDPOINTS,
    f"""SELECT a.link_id, a.x AS mid_x, a.y AS mid_y, min(b.link_id) = a.link_id AS kept,
           nullif(min(b.link_id), a.link_id) AS suppressed_by
    FROM midpoints a JOIN midpoints b ON {sql.within_distance("a", "b", 0.5)} GROUP BY a.link_id, a.x, a.y""",
)

NEAR_DUPLICATE_GROUPS = sql.query(
    sql.LAYER_LINKS,
    sql.MIDPOINTS,
    f"arcs AS (SELECT p.link_id AS a, q.link_id AS b FROM midpoints p JOIN midpoints q ON {sql.within_distance('p', 'q', 0.5)})",
    sql.COMPONENT_LABELS,
    f"""SELECT p.link_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
           {sql.euclidean_distance("p.x", "p.y", "q.x", "q.y")} AS drift_m
    FROM labels JOIN midpoints p ON p.link_id = node JOIN midpoints q ON q.link_id = component""",
)

CLUSTER_ENDPOINTS = sql.query(
    sql.LAYER_LINKS,
    sql.ENDPOINTS,
    sql.ENDPOINT_CLUSTERS,
    """SELECT endpoint_id, own_link_id AS link_id, x, y,
           if(count(*) OVER (PARTITION BY component) > 1, component, NULL) AS cluster_id
    FROM endpoints JOIN labels ON node = endpoint_id""",
)

ENDPOINTS_NEAR_LINKS = sql.query(
    sql.LAYER_LINKS,
    sql.ENDPOINTS,
    f"SELECT endpoint_id, link_id, own_link_id, x, y FROM {sql.near('endpoints', 'links', 0.4)}",
)

COLLAPSE_NODES = sql.query(
    sql.LAYER_LINKS,
    sql.held(),
    """FROM (SELECT node_id, x, y, count(*) AS n_endpoints,
                coalesce(string_agg(nullif(endpoint_id, node_id)::VARCHAR, ',' ORDER BY endpoint_id), '')
                    AS other_endpoints
          FROM nodes JOIN endpoints USING (x, y) GROUP BY node_id, x, y)
    JOIN (SELECT node_id, count(*) AS n_links, string_agg(link_id::VARCHAR, ',' ORDER BY link_id) AS link_ids
          FROM held GROUP BY node_id) USING (node_id)""",
)

CLASSIFY_LINKS = sql.query(
    sql.LAYER_LINKS,
    sql.held(),
    """SELECT link_id, count(*) AS n_nodes, string_agg(node_id::VARCHAR, ',' ORDER BY node_id) AS node_ids,
           CASE WHEN n_nodes > 2 THEN 'split' WHEN n_nodes = 2 THEN 'keep' ELSE 'drop' END AS outcome
    FROM held GROUP BY link_id""",
)

SPLIT_LINKS = sql.query(
    sql.LAYER_NETWORK,
    "SELECT * EXCLUDE (length_m), segment_id NOT IN (SELECT segment_id FROM segments) AS is_repeat FROM pieces",
)
