"""Import and export GIS layers as newline-delimited GeoJSON, GeoJSON FeatureCollections or CSV with a WKT column."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    forall,
    get,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)

from streetloom.functions.features import (
    from_geojson,
    from_wkt,
    geojson_feature,
    parse_line_features,
    to_wkt,
)
from streetloom.functions.geometry import is_closed, is_finite
from streetloom.functions.projection import WGS84
from streetloom.operators.ordering import number_rows
from streetloom.operators.skew import lookup
from streetloom.runtime import materialize, new_shared_dir
from streetloom.sources.store import TableStore

FORMATS = ("geojson", "wkt")

_FEATURES_PER_FILE = 10_000


class Geometry(NamedTuple):
    """A geometry type and the coordinate column names for each of its points."""

    name: str
    points: tuple[tuple[str, str], ...]

    def feature(self, properties: Sequence[str]) -> Column:
        points = [array(*point) for point in self.points]
        return geojson_feature(
            self.name, array(*points) if len(points) > 1 else points[0], *properties
        )

    def ordinates(self, points: Column) -> dict[str, Column]:
        """Map each coordinate column name to its value in an array of points."""
        return {
            name: points[i][axis]
            for i, point in enumerate(self.points)
            for axis, name in enumerate(point)
        }


POINT = Geometry("Point", (("x", "y"),))
SEGMENT = Geometry("LineString", (("x1", "y1"), ("x2", "y2")))


def export_layer(
    store: TableStore,
    name: str,
    df: DataFrame,
    geometry: Geometry,
    properties: Sequence[str],
    file_format: str,
    srid: int,
) -> None:
    """Overwrite the layer ``name``, recording its SRID and the metadata needed to read it back."""
    if file_format == "geojson":
        records = df.select(to_json(geometry.feature(properties)).alias("value"))
        storage_format = "text"
    elif file_format == "wkt":
        wkt = to_wkt(geometry.name.upper(), *geometry.points)
        records = df.select(*properties, wkt.alias("wkt"))
        storage_format = "csv"
    else:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    metadata = {
        "geometry": geometry.name,
        "columns": df.select(*properties).schema.simpleString(),
    }
    store.write(name, records, file_format=storage_format, srid=srid, **metadata)


def read_export(store: TableStore, name: str) -> DataFrame:
    """Read the properties and coordinates of a layer written by :func:`export_layer`."""
    records, info = store.read(name), store.info(name)
    geometry = POINT if info.properties["geometry"] == POINT.name else SEGMENT
    if info.file_format == "csv":
        parsed = records.withColumn("points", from_wkt(col("wkt"), geometry.name)).drop(
            "wkt"
        )
    else:
        coords_type = "array<double>" if geometry == POINT else "array<array<double>>"
        feature_schema = f"properties {info.properties['columns']}, geometry struct<coordinates {coords_type}>"
        coordinates = col("feature.geometry.coordinates")
        parsed = records.select(
            from_geojson(col("value"), feature_schema).alias("feature")
        ).select(
            "feature.properties.*",
            (array(coordinates) if geometry == POINT else coordinates).alias("points"),
        )
    return parsed.withColumns(geometry.ordinates(col("points"))).drop("points")


def export_collections(
    store: TableStore,
    name: str,
    df: DataFrame,
    geometry: Geometry,
    properties: Sequence[str],
    srid: int,
) -> DataFrame:
    """Overwrite the layer ``name`` with one FeatureCollection per file, and return the features read back.

    Each file declares its coordinate reference system in a ``crs`` member, unless it is WGS84. The returned
    ``srid`` column is parsed from that member.
    """
    n_files = max(1, ceil(df.count() / _FEATURES_PER_FILE))
    features = df.select(
        pmod(F.hash(*properties), lit(n_files)).alias("file"),
        geometry.feature(properties),
    )
    # Add a placeholder row with a null feature so that an empty layer still produces a valid file.
    features = features.toDF("file", "feature").unionByName(
        store.spark.sql("SELECT 0 AS file"), True
    )
    crs_properties = struct(lit(f"urn:ogc:def:crs:EPSG::{srid}").alias("name"))
    crs = when(
        lit(srid != WGS84),
        struct(lit("name").alias("type"), crs_properties.alias("properties")),
    )
    collections = features.groupBy("file").agg(
        lit("FeatureCollection").alias("type"),
        crs.alias("crs"),
        collect_list("feature").alias("features"),
    )
    written = store.write(
        name, collections.drop("file"), file_format="json", rows_per_file=1, srid=srid
    )

    parsed_srid = coalesce(
        substring_index("crs.properties.name", ":", -1).cast("int"), lit(WGS84)
    )
    coordinates = col("geometry.coordinates")
    ordinates = geometry.ordinates(
        coordinates if len(geometry.points) > 1 else array(coordinates)
    )
    exported = written.select(
        parsed_srid.alias("srid"), inline("features")
    ).withColumns(ordinates)
    return exported.select("srid", "properties.*", *ordinates)


def validate_features(features: DataFrame) -> DataFrame:
    """Parse a link layer's ``(feature_no, feature_format, feature_text)`` records and assign each a ``status``.

    The first matching status applies: ``bad_geometry`` (not a line of two or more finite points), ``closed`` (same
    start and end point), ``bad_id`` (no integer id), ``repeated_id`` (duplicates the id of an earlier valid feature)
    or ``loaded``. Only loaded features have a ``link_id`` and ``geom``. Z values and other properties are ignored.
    """
    points, geom = col("points"), col("geom")
    is_line = (size(points) >= 2) & forall(
        points, lambda point: is_finite(get(point, 0), get(point, 1))
    )
    error = (
        when(geom.isNull(), "bad_geometry")
        .when(is_closed(geom), "closed")
        .when(isnull("link_id"), "bad_id")
    )
    parsed = materialize(
        parse_line_features(features)
        .withColumn(
            "geom",
            when(is_line, expr("transform(points, p -> struct(p[0] AS x, p[1] AS y))")),
        )
        .withColumn("status", error)
        .drop("points")
    )
    valid_features = parsed.filter("status IS NULL")
    first_occurrences = valid_features.groupBy("link_id").agg(
        F.min("feature_no").alias("first_no")
    )
    validated = (
        lookup(valid_features, first_occurrences, ["link_id"])
        .withColumn(
            "status", expr("if(feature_no = first_no, 'loaded', 'repeated_id')")
        )
        .select(*parsed.columns)
        .unionByName(parsed.filter("status IS NOT NULL"))
    )
    return validated.withColumns(
        {
            name: expr(f"if(status = 'loaded', {name}, NULL)")
            for name in ("link_id", "geom")
        }
    )


def read_feature_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read newline-delimited feature records from ``<input_dir>/geojson/`` and ``<input_dir>/wkt/``.

    Partition directories such as ``feature_format=wkt`` are also supported. Records are numbered in file order.
    To preserve an order across files, prefix each line with a sequence number and a tab.
    """
    raw_lines = spark.read.text(input_dir, recursiveFileLookup=True)
    sequence_pattern = r"\A(-?[0-9]{1,19})\t"
    lines = raw_lines.select(
        regexp_extract("value", sequence_pattern, 1).try_cast("long").alias("sequence"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        regexp_replace("value", sequence_pattern, "").alias("feature_text"),
    )
    feature_format = regexp_extract("file", r"[/=]([^/=]*)/[^/]*\z", 1).alias(
        "feature_format"
    )
    numbered = number_rows(
        lines, ["sequence", "file", "split", "line_no"], "feature_no"
    )
    return numbered.select("feature_no", feature_format, "feature_text")


def unpack_features(features: DataFrame) -> str:
    """Write feature records to a new directory, preserving their order for :func:`read_feature_files`."""
    output_dir = new_shared_dir(features.sparkSession, "features")
    # GeoJSON and WKT both treat tabs and line breaks as equivalent whitespace.
    single_line = translate(coalesce("feature_text", lit("")), "\r\n", "\t\t")
    known_format = when(
        col("feature_format").isin(*FORMATS), col("feature_format")
    ).otherwise("other")
    lines = features.select(
        concat_ws("\t", "feature_no", single_line), known_format.alias("feature_format")
    )
    lines.write.partitionBy("feature_format").text(output_dir)
    return output_dir
