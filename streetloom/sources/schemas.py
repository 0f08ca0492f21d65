"""Schema definitions for feed files.

Schemas are never inferred. Each lists a table's columns in file order, and fields are matched by position.
Layouts vary by agency, so every loader takes the schemas as an argument::

    schemas = with_column_type(DEFAULT_SCHEMAS, "route_id", "text(50)") | {
        "transfers": parse_schema("from_stop_id, to_stop_id")
    }
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

_DECLARATION = re.compile(
    r"(\w+)(?:\s+(?:(int|float|double|time|text)|text\((\d+)\)))?"
)


class Field(NamedTuple):
    """A column definition. ``kind`` is ``text``, ``int`` (32-bit), ``float`` (32-bit), ``double`` or ``time``."""

    name: str
    kind: str = "text"
    max_length: int | None = None


Schema = tuple[Field, ...]
Schemas = Mapping[str, Schema]


def parse_schema(ddl: str) -> Schema:
    """Parse a DDL-style string such as ``"stop_id text(50), stop_name, stop_lat float"``. The default type is text."""
    fields = []
    for column in ddl.split(","):
        match = _DECLARATION.fullmatch(column.strip())
        if not match:
            raise ValueError(f"not a column declaration: {column.strip()!r}")
        name, kind, max_length = match.groups()
        fields.append(
            Field(name, kind or "text", int(max_length) if max_length else None)
        )
    return tuple(fields)


def with_column_type(
    schemas: Schemas, column: str, data_type: str
) -> dict[str, Schema]:
    """Return a copy of ``schemas`` with ``column`` set to ``data_type`` in every table that contains it."""
    (new_field,) = parse_schema(f"{column} {data_type}")
    return {
        table: tuple(new_field if f.name == column else f for f in schema)
        for table, schema in schemas.items()
    }


# Default GTFS table schemas, used unless the caller supplies its own.
DEFAULT_SCHEMAS: Schemas = {
    "agency": parse_schema(
        "agency_id, agency_name, agency_url, agency_timezone, agency_lang, agency_phone, agency_fare_url"
    ),
    "calendar_dates": parse_schema("service_id text(50), date int, exception_type int"),
    "fare_attributes": parse_schema(
        "fare_id, price float, currency_type, payment_method, transfers, transfer_duration int"
    ),
    "fare_rules": parse_schema(
        "fare_id, route_id int, origin_id, destination_id, contains_id"
    ),
    "feed_info": parse_schema(
        "feed_publisher_name, feed_publisher_url, feed_lang, feed_start_date int, feed_end_date int"
    ),
    "frequencies": parse_schema(
        "trip_id text(50), start_time time, end_time time, headway_secs int"
    ),
    "routes": parse_schema(
        "route_id int, agency_id, route_short_name, route_long_name, route_type int, route_url, route_color,"
        " route_text_color"
    ),
    "shapes": parse_schema(
        "shape_id text(50), shape_pt_lat float, shape_pt_lon float, shape_pt_sequence int"
    ),
    "stop_times": parse_schema(
        "trip_id text(50), arrival_time time, departure_time time, stop_id text(50), stop_sequence int"
    ),
    "stops": parse_schema(
        "stop_id text(50), stop_code, stop_name, stop_lat float, stop_lon float, stop_url, location_type int,"
        " parent_station text(10), wheelchair_boarding int"
    ),
    "trips": parse_schema(
        "route_id int, service_id text(50), trip_id text(50), trip_headsign, direction_id int, shape_id text(50),"
        " wheelchair_accessible, note_fr, note_en2"
    ),
}

# Schemas for agencies that use text route ids and publish a weekly calendar.
WEEKLY_CALENDAR_SCHEMAS: Schemas = with_column_type(
    DEFAULT_SCHEMAS, "route_id", "text(50)"
) | {
    "calendar": parse_schema(
        "service_id text(50), monday int, tuesday int, wednesday int, thursday int, friday int, saturday int,"
        " sunday int, start_date int, end_date int"
    )
}

# Tables that have a schema but are skipped by default. Their columns vary the most, and no job needs them.
SKIPPED_TABLES = ("agency",)
