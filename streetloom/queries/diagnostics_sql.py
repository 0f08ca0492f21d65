"""SQL implementations of the diagnostic queries."""

from streetloom.queries import common_sql as sql


def _snap_tolerance_query(snap_cm: int) -> str:
    return sql.query(
        sql.LAYER_LINKS,
        sql.held(snap_cm / 100),
        sql.nearest_cuts(),
        "degrees AS (SELECT count(*) AS n FROM (SELECT unnest([from_node, to_node]) AS id FROM segments) GROUP BY id)",
        f"""SELECT {snap_cm} AS snap_cm, (SELECT count(*) FROM sizes WHERE n_nodes > 2) AS n_split,
               count(*) AS n_segments, (SELECT count(*) FROM degrees WHERE n = 1) AS n_dead_ends,
               (SELECT count(*) FROM degrees WHERE n > 2) AS n_junctions, coalesce(sum(length_m), 0) AS length_m
        FROM segments""",
    )


SNAP_TOLERANCE_SWEEP = " UNION ALL ".join(
    f"({_snap_tolerance_query(cm)})" for cm in (10, 20, 30, 40, 60, 100, 200)
)

DUPLICATE_RADIUS_SWEEP = sql.query(
    sql.LAYER_LINKS,
    sql.MIDPOINTS,
    f"""gaps AS (
        SELECT a.link_id, min({sql.euclidean_distance("a.x", "a.y", "b.x", "b.y")}) FILTER (b.link_id < a.link_id) AS gap, a.length_m
        FROM midpoints a JOIN midpoints b ON {sql.within_distance("a", "b", 4)} GROUP BY a.link_id, a.length_m)""",
    """SELECT radius_cm, count(link_id) AS n_kept, (SELECT count(*) FROM links) - count(link_id) AS n_dropped,
           coalesce(sum(length_m), 0) AS kept_m
    FROM (SELECT unnest([0, 10, 25, 50, 100, 200]) AS radius_cm)
    LEFT JOIN gaps ON coalesce(gap, 'inf') > radius_cm / 100 * 2 GROUP BY radius_cm""",
)

SPLIT_GAPS = sql.query(
    sql.LAYER_NETWORK,
    """arcs AS (
        SELECT [link_id, from_node] AS a, [link_id, to_node] AS b FROM pieces
        UNION ALL SELECT [link_id, to_node], [link_id, from_node] FROM pieces)""",
    sql.COMPONENT_LABELS,
    f"""FROM (SELECT node[1] AS link_id, count(*) AS n_nodes, count(DISTINCT component) AS n_pieces
          FROM labels GROUP BY ALL HAVING n_pieces > 1)
    JOIN (SELECT link_id, {sql.LENGTH} AS link_m FROM links) USING (link_id)
    JOIN (SELECT link_id, sum(length_m) AS segments_m FROM pieces GROUP BY link_id) USING (link_id)""",
)

UNNODED_CROSSINGS = sql.query(
    sql.LAYER_LINKS,
    """vectors AS (SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, sqrt(dx * dx + dy * dy) AS span FROM links),
    pairs AS (
        SELECT a.link_id AS link_a, b.link_id AS link_b, a.span AS span_a, b.span AS span_b,
               nullif(a.dx * b.dy - a.dy * b.dx, 0) AS turn,
               ((b.x1 - a.x1) * b.dy - (b.y1 - a.y1) * b.dx) / turn AS t,
               ((b.x1 - a.x1) * a.dy - (b.y1 - a.y1) * a.dx) / turn AS u, a.x1 + t * a.dx AS x, a.y1 + t * a.dy AS y
        FROM vectors a JOIN vectors b
          ON least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND greatest(a.x1, a.x2) >= least(b.x1, b.x2))""",
    """SELECT link_a, link_b, x, y FROM pairs
    WHERE link_a < link_b AND least(t, 1 - t) * span_a > 0.4 AND least(u, 1 - u) * span_b > 0.4""",
)

DANGLING_ENDS = sql.query(
    sql.LAYER_LINKS,
    f"""kept AS (
        SELECT DISTINCT ON (least([x1, y1], [x2, y2]), greatest([x1, y1], [x2, y2])) *
        FROM links WHERE x1 <> x2 OR y1 <> y2 ORDER BY link_id),
    ends AS (
        SELECT link_id AS own, false AS is_end, x1 AS x, y1 AS y FROM kept
        UNION ALL SELECT link_id, true, x2, y2 FROM kept),
    nearest AS (
        SELECT own, is_end, min(distance) AS gap_m, min(link_id) AS near_link_id
        FROM (FROM {sql.near("ends", "kept", 6)} WHERE link_id <> own
              QUALIFY distance <= min(distance) OVER (PARTITION BY own, is_end) + 0.001)
        GROUP BY ALL HAVING gap_m <= 5)""",
    """SELECT own AS link_id, is_end, x, y, gap_m, near_link_id FROM ends LEFT JOIN nearest USING (own, is_end)
    WHERE gap_m IS NULL OR gap_m > 0.4""",
)

NETWORK_COVERAGE = sql.query(
    sql.LAYER_VERTICES,
    sql.LINES_NETWORK,
    f"""centres AS (
        SELECT link_id AS id, line_id, (x1 + x2) / 2 AS x, (y1 + y2) / 2 AS y, {sql.LENGTH} AS metres FROM raw_links),
    judged AS (SELECT *, id NOT IN (SELECT id FROM {sql.near("centres", "segments", 1)}) AS lost FROM centres)""",
    """SELECT line_id, count(*) AS n_links, count(*) FILTER (lost) AS n_lost, sum(metres) AS length_m,
           sum(if(lost, metres, 0)) AS lost_m
    FROM judged GROUP BY line_id""",
)
