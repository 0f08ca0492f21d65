"""Plain SQL versions of the timetable reports."""

from streetloom.queries import common_sql as sql

_STOP_TIMES = f"""
calls AS (
    SELECT trip_id, stop_sequence, stop_id,
           {sql.time_to_seconds("arrival_time")} AS arrival, {sql.time_to_seconds("departure_time")} AS departure
    FROM (SELECT DISTINCT * FROM stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY trip_id, stop_sequence) = 1)"""

# Defines the CTE hops(trip_id, stop_sequence, from_stop, to_stop, secs, distance_m).
HOPS = f"""{_STOP_TIMES}, {sql.STOP_POSITIONS},
hops AS (
    SELECT moves.*, {sql.euclidean_distance("a.x", "a.y", "b.x", "b.y")} AS distance_m
    FROM (SELECT trip_id, stop_sequence, stop_id AS from_stop, lead(stop_id) OVER w AS to_stop,
                 lead(arrival) OVER w - departure AS secs
          FROM calls WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)) moves
    JOIN positions a ON a.stop_id = from_stop JOIN positions b ON b.stop_id = to_stop WHERE secs > 0)"""

TRIP_ARRIVALS = f"""SELECT trip_id, route_id, service_id, {sql.time_to_seconds("arrival_time")} AS arrival_secs
FROM trips JOIN stop_times USING (trip_id)"""

DAILY_ROUTE_SERVICE = sql.query(
    sql.SHAPES,
    sql.SERVICES,
    """runs AS (
        SELECT DISTINCT try_strptime(service_date::VARCHAR, '%Y%m%d')::DATE AS service_day, route_id, trip_id, shape_id
        FROM trips JOIN services USING (service_id)
        WHERE service_date BETWEEN 10000000 AND 99999999 AND service_day IS NOT NULL
          AND route_id IS NOT NULL AND trip_id IS NOT NULL)""",
    """SELECT service_day, route_id, count(DISTINCT trip_id) AS n_trips, coalesce(sum(metres), 0) AS distance_m
    FROM runs LEFT JOIN (SELECT shape_id, sum(length_m) AS metres FROM steps GROUP BY shape_id) USING (shape_id)
    GROUP BY service_day, route_id""",
)

STOP_HEADWAYS = sql.query(
    sql.SERVICES,
    f"""departures AS (
        SELECT DISTINCT stop_id, trip_id, {sql.time_to_seconds("departure_time")} AS secs FROM stop_times
        WHERE trip_id IN (SELECT trip_id FROM trips JOIN services USING (service_id) WHERE service_date = 20240214)
          AND stop_id IS NOT NULL AND secs IS NOT NULL)""",
    """SELECT stop_id, count(*) AS n_departures, min(secs) AS first_secs, max(secs) AS last_secs,
           max(gap) AS longest_gap_secs, sum(gap * gap) / nullif(2 * sum(gap), 0) AS mean_wait_secs
    FROM (SELECT *, secs - lag(secs) OVER (PARTITION BY stop_id ORDER BY secs) AS gap FROM departures)
    GROUP BY stop_id""",
)

EXPAND_FREQUENCIES = f"""SELECT trip_id, start_secs, min(headway_secs) AS headway_secs,
       row_number() OVER (PARTITION BY trip_id ORDER BY start_secs) AS run_no
FROM (SELECT *, unnest(range({sql.time_to_seconds("start_time")}, {sql.time_to_seconds("end_time")}, headway_secs)) AS start_secs
      FROM frequencies WHERE trip_id IS NOT NULL AND headway_secs > 0)
GROUP BY trip_id, start_secs"""

HOP_SPEEDS = sql.query(
    HOPS,
    """SELECT from_stop, to_stop, count(*) AS n_hops, distance_m, median(secs) AS median_secs,
           3.6 * distance_m / median_secs AS speed_kmh
    FROM hops GROUP BY from_stop, to_stop, distance_m""",
)

INTERPOLATE_STOP_TIMES = sql.query(
    _STOP_TIMES,
    """ranked AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS n FROM calls),
    timed AS (FROM ranked WHERE arrival IS NOT NULL)""",
    """SELECT c.trip_id, c.stop_sequence, c.stop_id,
           coalesce(c.arrival, a.arrival + floor((b.arrival - a.arrival) * (c.n - a.n) / (b.n - a.n))::BIGINT)
               AS arrival_secs,
           CASE WHEN c.arrival IS NOT NULL THEN 'given' WHEN arrival_secs IS NULL THEN 'unknown' ELSE 'filled' END
               AS time_source
    FROM ranked c
    ASOF LEFT JOIN timed a ON a.trip_id = c.trip_id AND c.n > a.n
    ASOF LEFT JOIN timed b ON b.trip_id = c.trip_id AND c.n < b.n""",
)
