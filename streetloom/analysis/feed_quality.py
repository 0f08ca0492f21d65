"""Data quality checks to run on a feed before relying on a network built from it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    transform,
    trim,
)

from streetloom.functions.digests import estimate_distinct
from streetloom.functions.fields import first_record, split_fields
from streetloom.functions.geometry import midpoint
from streetloom.functions.projection import (
    PerRowUtmProjection,
    Projection,
    is_valid_location,
    utm_srid,
)
from streetloom.operators.shapes import (
    LAT_LON_END_COLUMNS,
    NULL_SEQUENCE_SENTINEL,
    POINT_ORDER,
    differs_from_previous,
    points_with_previous,
    project_ends,
    shape_steps,
)
from streetloom.operators.skew import lookup_small
from streetloom.operators.spatial import (
    distinct_segments,
    flag_near_segments,
    point_cell,
)
from streetloom.runtime import materialize
from streetloom.sources.records import declared_columns, table_name
from streetloom.sources.schemas import DEFAULT_SCHEMAS, SKIPPED_TABLES, Schemas

PRIMARY_KEYS = {
    "routes": ("route_id",),
    "trips": ("trip_id",),
    "stops": ("stop_id",),
    "shapes": ("shape_id", "shape_pt_sequence"),
    "stop_times": ("trip_id", "stop_sequence"),
}

# (table, problem name, foreign key column, referenced table, referenced column)
FOREIGN_KEYS = (
    ("trips", "unknown_route", "route_id", "routes", "route_id"),
    ("trips", "unknown_shape", "shape_id", "shapes", "shape_id"),
    ("trips", "unknown_service", "service_id", "calendar_dates", "service_id"),
    ("stop_times", "unknown_trip", "trip_id", "trips", "trip_id"),
    ("stop_times", "unknown_stop", "stop_id", "stops", "stop_id"),
    ("frequencies", "unknown_trip", "trip_id", "trips", "trip_id"),
    ("stops", "unknown_station", "parent_station", "stops", "stop_id"),
)

_QUANTILE_ACCURACY = 10_000


def count_nulls(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, column_name, n_rows, n_null)`` for every column of every table."""

    def count_table_nulls(table: str, df: DataFrame) -> DataFrame:
        map_args = (
            expr
            for name in df.columns
            for expr in (lit(name), count("*") - count(name))
        )
        counts = df.agg(
            count("*").alias("n_rows"), create_map(*map_args).alias("nulls")
        )
        exploded_nulls = explode("nulls").alias("column_name", "n_null")
        return counts.select(lit(table).alias("table_name"), "n_rows", exploded_nulls)

    report = reduce(
        DataFrame.unionByName,
        (count_table_nulls(table, df) for table, df in feed.items()),
    )
    return report.select("table_name", "column_name", "n_rows", "n_null")


def audit_keys(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, problem, n_rows)`` for null, duplicate and conflicting keys and orphaned foreign keys."""

    def check_primary_key(table: str, key: Sequence[str]) -> DataFrame:
        versions = feed[table].groupBy(*feed[table].columns).agg(count("*").alias("n"))
        key_counts = versions.groupBy(*key).agg(
            F.sum("n").alias("n"), count("*").alias("n_versions")
        )
        is_null_key = " OR ".join(f"{name} IS NULL" for name in key)
        totals = key_counts.selectExpr(
            f"sum(n) FILTER (WHERE {is_null_key}) AS null_key",
            f"sum(n - n_versions) FILTER (WHERE NOT ({is_null_key})) AS repeated_row",
            f"sum(n_versions - 1) FILTER (WHERE NOT ({is_null_key})) AS conflicting_key",
        )
        return totals.withColumn("table_name", lit(table)).unpivot(
            "table_name", totals.columns, "problem", "n_rows"
        )

    def check_foreign_key(
        table: str, problem: str, column: str, ref_table: str, ref_column: str
    ) -> DataFrame:
        id_counts = (
            feed[table]
            .groupBy(col(column).alias("id"))
            .count()
            .filter("id IS NOT NULL")
        )
        orphans = id_counts.join(
            feed[ref_table].select(col(ref_column).alias("id")).distinct(),
            "id",
            "left_anti",
        )
        return orphans.agg(lit(table), lit(problem), F.sum("count")).toDF(
            "table_name", "problem", "n_rows"
        )

    reports = [check_primary_key(*pk) for pk in PRIMARY_KEYS.items()] + [
        check_foreign_key(*fk) for fk in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, reports).fillna(0, ["n_rows"])


def detect_header_drift(
    files: DataFrame,
    schemas: Schemas = DEFAULT_SCHEMAS,
    skip: Sequence[str] = SKIPPED_TABLES,
) -> DataFrame:
    """Report header columns in ``(file_path, file_text)`` that differ from the schemas, ignoring case and padding.

    Fields are read by position, so a mismatched file would silently load with misaligned columns.
    ``kind`` is ``missing``, ``extra``, ``moved`` or ``renamed``.
    """
    header = split_fields(first_record(col("file_text")))
    names = coalesce(
        transform(header, lambda name: lower(trim(coalesce(name, lit(""))))), array()
    )
    kind = """CASE WHEN found_name IS NULL THEN 'missing' WHEN declared_name IS NULL THEN 'extra'
                   WHEN array_contains(declared, found_name) THEN 'moved' ELSE 'renamed' END"""
    return (
        files.withColumn("table_name", table_name(col("file_path")))
        .filter(
            (col("file_text") != "")
            & col("table_name").isin([t for t in schemas if t not in skip])
        )
        .select(
            "file_path",
            declared_columns(schemas)["name"].alias("declared"),
            names.alias("found"),
        )
        .select("*", posexplode(arrays_zip("declared", "found")).alias("index", "pair"))
        .withColumns(
            {"declared_name": col("pair.declared"), "found_name": col("pair.found")}
        )
        .filter("declared_name IS DISTINCT FROM found_name")
        .selectExpr(
            "file_path",
            "index + 1 AS column_no",
            "declared_name",
            "found_name",
            f"{kind} AS kind",
        )
    )


def choose_srids(shapes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the SRID of each feed's most common UTM zone, breaking ties by lowest SRID.

    Only points with a ``shape_id`` and valid coordinates are counted.
    """
    lat = col("shape_pt_lat")
    lon = col("shape_pt_lon")
    valid_points = shapes.filter(
        col("shape_id").isNotNull() & is_valid_location(lat, lon)
    )
    srid_counts = valid_points.groupBy(*by, utm_srid(lat, lon).alias("srid")).count()
    return srid_counts.groupBy(*by).agg(
        min_by("srid", struct(-col("count"), "srid")).alias("srid")
    )


def count_excluded_points(
    shapes: DataFrame,
    srids: DataFrame,
    by: Sequence[str],
    projection: PerRowUtmProjection = PerRowUtmProjection(),
) -> DataFrame:
    """Return each feed's ``srid`` (null if none), point count, and number of points a build in that zone excludes."""
    is_included = col("shape_id").isNotNull() & projection.covers(
        col("shape_pt_lat"), col("shape_pt_lon")
    )
    by_feed = lookup_small(shapes, srids, by, "left").groupBy(*by, "srid")
    return by_feed.agg(
        count("*").alias("n_points"),
        (count("*") - count_if(is_included)).alias("n_outside"),
    )


def profile_shape_quality(shapes: DataFrame, projection: Projection) -> DataFrame:
    """Compute quality metrics for each shape.

    Reports the number of rows, valid points, ambiguously ordered points and zero-length steps, along with the
    longest step and whether the shape is closed.
    """
    points = points_with_previous(shapes, projection)
    endpoint_cols = dict(
        zip(
            LAT_LON_END_COLUMNS,
            map(col, ("previous.lat", "previous.lon", "lat", "lon")),
        )
    )
    coords = struct("lat", "lon")
    sort_key = struct(*POINT_ORDER)
    metrics = (
        project_ends(points.withColumns(endpoint_cols), projection)
        .groupBy("shape_id")
        .agg(
            count("*").alias("n_points"),
            count_if(
                F.expr(
                    f"sequence = {NULL_SEQUENCE_SENTINEL} OR sequence = previous.sequence"
                )
            ).alias("n_ambiguous"),
            count_if(~differs_from_previous()).alias("n_zero_length"),
            F.max("length_m").alias("longest_m"),
            (
                (count_if(differs_from_previous()) > 0)
                & (min_by(coords, sort_key) == max_by(coords, sort_key))
            ).alias("is_closed"),
        )
    )
    row_counts = (
        shapes.filter("shape_id IS NOT NULL")
        .groupBy("shape_id")
        .agg(count("*").alias("n_rows"))
    )
    empty_shape_defaults = {
        "n_points": 0,
        "n_ambiguous": 0,
        "n_zero_length": 0,
        "is_closed": False,
    }
    return row_counts.join(metrics, "shape_id", "left").fillna(empty_shape_defaults)


def compute_street_coverage(
    shapes: DataFrame, streets: DataFrame, projection: Projection, reach: float
) -> DataFrame:
    """For each shape, return the count and length of steps whose midpoint is within ``reach`` of a street."""
    steps = project_ends(shape_steps(shapes, projection), projection).withColumns(
        midpoint()
    )
    steps = materialize(steps.select("shape_id", "x", "y", "length_m"))
    flagged = flag_near_segments(steps, distinct_segments(streets), reach, "on_street")
    return flagged.groupBy("shape_id").agg(
        count("*").alias("n_steps"),
        count_if("on_street").alias("n_on_street"),
        F.sum("length_m").alias("length_m"),
        F.expr("sum(if(on_street, length_m, 0D)) AS on_street_m"),
    )


def estimate_links_per_tile(
    shapes: DataFrame, projection: Projection, tile_size: float
) -> DataFrame:
    """Return each tile's raw link count and an approximate distinct count from a mergeable sketch."""
    steps = project_ends(shape_steps(shapes, projection), projection).withColumns(
        midpoint()
    )
    return (
        steps.withColumns(point_cell(tile_size, ("tile_x", "tile_y")))
        .groupBy("tile_x", "tile_y")
        .agg(
            count("*").alias("n_raw"),
            estimate_distinct(*LAT_LON_END_COLUMNS).alias("approx_distinct"),
        )
    )


def link_length_quantiles(
    shapes: DataFrame, projection: Projection, percents: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of raw link length, with a rank error of at most 0.01 percentage points.

    The result is empty if there are no links.
    """
    steps = project_ends(shape_steps(shapes, projection), projection)
    quantiles = percentile_approx(
        "length_m", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    by_percent = map_from_arrays(lit(list(percents)), quantiles)
    summary = steps.agg(count("*").alias("n_links"), by_percent.alias("by_pct"))
    return summary.select("n_links", explode("by_pct").alias("pct", "length_m")).select(
        "pct", "n_links", "length_m"
    )
