"""SQL implementations of feed loading and auditing, starting from the raw file contents."""

from streetloom.analysis.feed_quality import FOREIGN_KEYS, PRIMARY_KEYS
from streetloom.queries import common_sql as sql
from streetloom.queries.dataset import FEED_TABLES
from streetloom.sources.schemas import DEFAULT_SCHEMAS, WEEKLY_CALENDAR_SCHEMAS, Schemas

_QUOTED = '"((?:[^"]|"")*)"?'
_FIELD = rf"(?:{_QUOTED})?[^,\r\n]*"


def checked_records(
    schemas: Schemas = DEFAULT_SCHEMAS, archive: str = "feed_files"
) -> str:
    """Build the CTEs that parse feed files and validate their records against ``schemas``.

    Defines ``declared``, ``files``, ``records`` (the header is record 0), ``faults`` and ``checked``.
    """
    schema_values = ", ".join(
        f"('{table}', {column_no}, '{name}', '{data_type}', {max_length or 'NULL'}, {len(schema)})"
        for table, schema in schemas.items()
        for column_no, (name, data_type, max_length) in enumerate(schema, 1)
    )
    return rf"""
declared(table_name, column_no, column_name, kind, max_length, n_columns) AS (VALUES {schema_values}),
files AS (
    SELECT *, split_part(split_part(file_path, '/', -1), '.', 1) AS table_name,
           CASE WHEN table_name = 'agency' THEN 'skipped' WHEN table_name IN {tuple(schemas)} THEN 'load'
                ELSE 'undeclared' END AS status
    FROM {archive} WHERE ends_with(file_path, '.txt')),
records AS (
    SELECT feed_name, file_path, table_name, record_no,
           [if(f[1] = '"',
               replace(regexp_extract(f, '^{_QUOTED}', 1), '""', '"') || regexp_replace(f, '^{_QUOTED}', ''),
               nullif(f, ''))
            FOR f IN regexp_extract_all(',' || record, ',({_FIELD})', 1)] AS fields
    FROM (SELECT *, unnest(texts) AS record, generate_subscripts(texts, 1) - 1 AS record_no
          FROM (SELECT feed_name, file_path, table_name,
                       [text FOR text IN regexp_extract_all(ltrim(file_text, chr(65279)), '{_FIELD}(?:,{_FIELD})*')
                        IF text <> ''] AS texts
                FROM files WHERE status = 'load'))),
faults AS (
    SELECT DISTINCT ON (file_path, record_no) file_path, record_no,
           if(fits, replace(kind, 'text', 'length'), 'field_count') AS reason,
           if(fits, column_name, NULL) AS column_name
    FROM (SELECT *, fields[column_no] AS f, len(fields) = n_columns AS fits
          FROM records JOIN declared USING (table_name))
    WHERE NOT fits OR f IS NOT NULL AND NOT CASE kind
        WHEN 'int' THEN regexp_full_match(f, ' *[+-]?\d+ *') AND try_cast(f AS INTEGER) IS NOT NULL
        WHEN 'float' THEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                          AND coalesce(isfinite(try_cast(f AS FLOAT)), false)
        WHEN 'time' THEN {sql.time_to_seconds("f")} IS NOT NULL
        ELSE length(f) <= max_length END
    ORDER BY column_no),
checked AS (FROM records LEFT JOIN faults USING (file_path, record_no) WHERE record_no > 0)"""


def _load_report(schemas: Schemas) -> str:
    return sql.query(
        checked_records(schemas),
        f"""SELECT feed_name, table_name,
               feed_name NOT IN (SELECT feed_name FROM checked WHERE reason IS NOT NULL) AS loaded,
               coalesce(f.n, 0) AS n_files,
               if(feed_name IN (SELECT feed_name FROM checked WHERE reason IS NOT NULL), 0, coalesce(r.n, 0)) AS n_rows
        FROM (SELECT DISTINCT feed_name, unnest({list(schemas)}) AS table_name FROM feed_files)
        LEFT JOIN (SELECT feed_name, table_name, count(*) AS n FROM files WHERE status = 'load' GROUP BY ALL) f
            USING (feed_name, table_name)
        LEFT JOIN (SELECT feed_name, table_name, count(*) AS n FROM checked GROUP BY ALL) r
            USING (feed_name, table_name)""",
    )


LIST_FEED_FILES = sql.query(
    checked_records(),
    "SELECT file_path, feed_name, table_name, status, strlen(file_text) AS n_bytes FROM files",
)

LOAD_FEEDS = _load_report(DEFAULT_SCHEMAS)

LOAD_FEEDS_CUSTOM_SCHEMA = _load_report(WEEKLY_CALENDAR_SCHEMAS)

QUARANTINE_BAD_RECORDS = sql.query(checked_records(), "FROM faults WHERE record_no > 0")

READ_STOP_TIMES = sql.query(
    checked_records(),
    f"""SELECT feed_name, fields[1] AS trip_id, {sql.time_to_seconds("fields[2]")} AS arrival_secs,
           {sql.time_to_seconds("fields[3]")} AS departure_secs, fields[4] AS stop_id, fields[5]::INTEGER AS stop_sequence
    FROM checked WHERE table_name = 'stop_times' AND reason IS NULL""",
)

APPEND_STOP_FILES = sql.query(
    checked_records(),
    """SELECT feed_name, file_path, fields[1] AS stop_id, fields[2] AS stop_code, fields[3] AS stop_name,
           fields[4]::FLOAT AS stop_lat, fields[5]::FLOAT AS stop_lon, fields[6] AS stop_url,
           fields[7]::INTEGER AS location_type, fields[8] AS parent_station, fields[9]::INTEGER AS wheelchair_boarding
    FROM checked WHERE table_name = 'stops' AND reason IS NULL""",
)

# Requires the `checked` CTE. Defines `zoned`: each shape point with its feed's SRID and whether it is valid in that zone.
ZONED_POINTS = """
voters AS (
    SELECT feed_name, fields[1] AS shape_id, try_cast(fields[2] AS FLOAT) AS lat, try_cast(fields[3] AS FLOAT) AS lon,
           try_cast(fields[4] AS INTEGER) AS seq,
           CASE WHEN shape_id IS NOT NULL AND (lat <> 0 OR lon <> 0) AND lat BETWEEN -80 AND 84 AND lon >= -180
                     AND lon < 180 THEN if(lat >= 0, 32631, 32731) + floor(lon::DOUBLE / 6)::INTEGER END AS vote
    FROM checked WHERE table_name = 'shapes' AND reason IS NULL),
winners AS (
    SELECT DISTINCT ON (feed_name) feed_name, vote AS srid FROM voters WHERE vote IS NOT NULL
    GROUP BY feed_name, vote ORDER BY count(*) DESC, vote),
zoned AS (
    SELECT *, vote IS NOT NULL AND abs(180 - abs(lon::DOUBLE - (srid % 100 * 6 - 183))) >= 174 AS is_kept
    FROM voters LEFT JOIN winners USING (feed_name))"""

FEED_SRIDS = sql.query(
    checked_records(archive="world_feed_files"),
    ZONED_POINTS,
    "SELECT feed_name, srid, count(*) AS n_points, count(*) FILTER (NOT is_kept) AS n_outside FROM zoned GROUP BY ALL",
)

HEADER_DRIFT = sql.query(
    checked_records(),
    """found AS (
        SELECT file_path, generate_subscripts(fields, 1)::INTEGER AS column_no,
               unnest([lower(trim(coalesce(f, ''), ' ')) FOR f IN fields]) AS found_name
        FROM records WHERE record_no = 0),
    expected AS (
        SELECT file_path, column_no, column_name AS declared_name,
               list(column_name) OVER (PARTITION BY file_path) AS known
        FROM files JOIN declared USING (table_name) WHERE status = 'load' AND file_text <> '')""",
    """SELECT file_path, column_no, declared_name, found_name,
           CASE WHEN found_name IS NULL THEN 'missing' WHEN declared_name IS NULL THEN 'extra'
                WHEN list_contains(known, found_name) THEN 'moved' ELSE 'renamed' END AS kind
    FROM expected FULL JOIN found USING (file_path, column_no) WHERE declared_name IS DISTINCT FROM found_name""",
)


def _null_counts(table: str, column: str, data_type: str) -> str:
    column = "service_date" if column == "date" else column
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           n_rows - count({sql.time_to_seconds(column) if data_type == "time" else column}) AS n_null FROM {table}"""


STORE_FEED = "\nUNION ALL ".join(
    _null_counts(table, name, data_type)
    for table in FEED_TABLES
    for name, data_type, _ in DEFAULT_SCHEMAS[table]
)


def _key_violations(table: str, key_columns: tuple[str, ...]) -> str:
    non_null_query = f"FROM {table} WHERE {' AND '.join(f'{name} IS NOT NULL' for name in key_columns)}"
    subqueries = (
        f"FROM {table}",
        non_null_query,
        f"SELECT DISTINCT * {non_null_query}",
        f"SELECT DISTINCT {', '.join(key_columns)} {non_null_query}",
    )
    counts = [f"(SELECT count(*) FROM ({subquery}))" for subquery in subqueries]
    return f"""SELECT '{table}' AS table_name, unnest(['null_key', 'repeated_row', 'conflicting_key']) AS problem,
           unnest([{counts[0]} - {counts[1]}, {counts[1]} - {counts[2]}, {counts[2]} - {counts[3]}]) AS n_rows"""


def _foreign_key_violations(
    table: str, violation_type: str, column: str, target_table: str, target_column: str
) -> str:
    return f"""SELECT '{table}', '{violation_type}', count(a.{column})
    FROM {table} a ANTI JOIN {target_table} b ON a.{column} = b.{target_column}"""


FEED_INTEGRITY = "\nUNION ALL ".join(
    [_key_violations(*entry) for entry in PRIMARY_KEYS.items()]
    + [_foreign_key_violations(*entry) for entry in FOREIGN_KEYS]
)
