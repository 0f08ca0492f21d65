"""WKT and GeoJSON serialization of points and lines. Used only for import and export; numbers round-trip exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

_STRICT_JSON = {"allowSingleQuotes": "false"}
_ID_FIELD = r'\A"?\s*([+-]?[0-9]+)\s*"?,'
_ORDINATES = r"(?:[-+0-9.e,\s]++|nan|inf(?:inity)?+)++"
_WKT_FIELD = r'\A(?:"[^"]*+"|[^,"]*+),\s*+"([^"]*+)"\s*+\z'


def to_wkt(geometry_type: str, *points: tuple[str, str]) -> Column:
    """Format pairs of coordinate columns as WKT, such as ``LINESTRING (1.0 2.0, 3.0 4.0)``."""
    pairs = (
        concat_ws(" ", col(x).cast("string"), col(y).cast("string")) for x, y in points
    )
    return concat(lit(f"{geometry_type} ("), concat_ws(", ", *pairs), lit(")"))


def from_wkt(text: Column, geometry_type: str) -> Column:
    """Parse WKT of the given type into an array of ordinates per point.

    Unparseable ordinates become null. Text that is not WKT of this type yields no ordinates.
    """
    body = regexp_extract(
        text, rf"(?i)\A\s*+{geometry_type}\s*+(?:ZM?|M)?\s*+\(({_ORDINATES})\)\s*+\z", 1
    )
    points = split(body, ",")
    return transform(
        points,
        lambda point: regexp_extract_all(point, lit(r"\S+"), 0).try_cast(
            "array<double>"
        ),
    )


def geojson_feature(
    geometry_type: str, coordinates: Column, *properties: str
) -> Column:
    """Build a GeoJSON Feature struct with the named columns as its properties."""
    geometry = struct(
        lit(geometry_type).alias("type"), coordinates.alias("coordinates")
    )
    fields = (
        lit("Feature").alias("type"),
        struct(*properties).alias("properties"),
        geometry.alias("geometry"),
    )
    return struct(*fields)


def from_geojson(text: Column, schema: str) -> Column:
    """Parse a JSON object using the DDL ``schema``. Return null unless the text is exactly one object."""
    objects = from_json(
        concat(lit("["), text, lit("]")), f"array<struct<{schema}>>", _STRICT_JSON
    )
    # Bind the array to a lambda argument so that it is referenced once and the text is parsed only once.
    return transform(array(objects), lambda parsed: when(size(parsed) == 1, parsed[0]))[
        0
    ]


def parse_line_features(features: DataFrame) -> DataFrame:
    """Parse ``feature_text`` into ``link_id`` and ``points`` columns, with null for unparseable values.

    When ``feature_format`` is ``geojson``, the text is a Feature with a ``link_id`` property. When it is ``wkt``,
    the text is a CSV record containing the ID and a quoted LINESTRING.
    """
    json, csv = (
        when(col("feature_format") == name, col("feature_text"))
        for name in ("geojson", "wkt")
    )
    # Parse the ID separately so that an ID of the wrong type does not prevent the geometry from being parsed.
    feature = from_geojson(
        json,
        "type string, geometry struct<type string, coordinates array<array<double>>>",
    )
    json_id = from_geojson(json, "properties struct<link_id bigint>")["properties"][
        "link_id"
    ]
    is_line = expr("feature.type = 'Feature' AND feature.geometry.type = 'LineString'")
    wkt_points = from_wkt(regexp_extract(csv, _WKT_FIELD, 1), "LINESTRING")
    parsed_cols = {
        "link_id": coalesce(
            json_id, regexp_extract(csv, _ID_FIELD, 1).try_cast("long")
        ),
        "points": coalesce(
            when(is_line, col("feature.geometry.coordinates")), wkt_points
        ),
    }
    return (
        features.withColumn("feature", feature).withColumns(parsed_cols).drop("feature")
    )
