"""Read and normalize input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from streetloom.functions.geometry import ENDS, is_finite


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_lines(
    spark: SparkSession, table_name: str, id_column: str = "line_id"
) -> DataFrame:
    """Read a catalog table or view as lines; see :func:`as_lines`."""
    return as_lines(spark.table(table_name), id_column)


def as_lines(df: DataFrame, id_column: str = "line_id") -> DataFrame:
    """Normalize a DataFrame with a unique id and a line column ``geom`` to ``(line_id, part, geom)``.

    Vertices with non-finite coordinates are dropped. Raises ``ValueError`` if either column is missing or ``geom``
    has the wrong type.
    """
    if _geom_nesting_depth(df) != 1:
        raise ValueError(
            "a line table needs a column 'geom' of type array<struct<x, y>>"
        )
    if id_column not in df.columns:
        raise ValueError(f"a line table needs an id column {id_column!r}")
    vertices = expr("transform(geom, v -> struct(double(v.x) AS x, double(v.y) AS y))")
    return df.select(
        col(id_column).alias("line_id"),
        (col("part") if "part" in df.columns else lit(0)).cast("long").alias("part"),
        F.filter(vertices, lambda v: is_finite(v["x"], v["y"])).alias("geom"),
    )


def as_parts(df: DataFrame, id_column: str | None = None) -> DataFrame:
    """Explode the lines or multi-lines in ``geom`` into one line per part, in the :func:`as_lines` schema.

    ``line_id`` is a struct of the row's ``id``, the ``part_no`` and a ``digest`` of the vertices. This gives lines
    a deterministic order, independent of row order, even if ids are null, duplicated or absent. A route layer that
    spans multiple rows uses its ``sheet`` and ``parts`` columns to describe how those rows fit together.
    """
    if _geom_nesting_depth(df) not in (1, 2):
        raise ValueError(
            "a line table needs a column 'geom' of lines, array<struct<x, y>>, or of arrays of them"
        )
    if id_column and id_column not in df.columns:
        raise ValueError(f"the table has no id column {id_column!r}")
    row_id = (col(id_column) if id_column else lit(0)).alias("id")
    if {"sheet", "parts"} <= set(df.columns):
        exploded = df.select(row_id, inline(arrays_zip("parts", "geom")))
        return as_lines(
            exploded.select(
                struct("id", "parts.part_no").alias("line_id"), "parts.part", "geom"
            )
        )
    parts = posexplode(array("geom") if _geom_nesting_depth(df) == 1 else "geom").alias(
        "part_no", "geom"
    )
    line_id = struct("id", "part_no", md5(to_json("geom")).alias("digest")).alias(
        "line_id"
    )
    valid_parts = df.select(row_id, parts).filter("size(geom) > 1")
    return as_lines(valid_parts.select(line_id, "geom").dropDuplicates(["line_id"]))


def as_links(df: DataFrame) -> DataFrame:
    """Select the ``(link_id, x1, y1, x2, y2)`` rows whose coordinates are all finite. The ids must be unique."""
    return df.select("link_id", *ENDS).filter(is_finite(*ENDS))


def _geom_nesting_depth(df: DataFrame) -> int:
    """Return the array nesting depth of the vertices in ``geom``, or 0 if there is no such geometry column."""
    data_type = df.schema["geom"].dataType if "geom" in df.columns else None
    depth = 0
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
        depth = depth + 1
    return (
        depth
        if isinstance(data_type, StructType) and {"x", "y"} <= set(data_type.names)
        else 0
    )
