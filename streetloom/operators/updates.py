"""Shape updates, each of which replaces or withdraws one whole shape.

Columns: ``update_id, shape_id, published_at, received_at, withdrawn, shape_points``. Updates may arrive late
or be duplicated, so the current version is the one with the latest ``published_at``, then the highest ``update_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    transform,
    when,
)

from streetloom.functions.geometry import vertex_pairs
from streetloom.functions.projection import Projection
from streetloom.operators.shapes import LAT_LON_END_COLUMNS, shape_links
from streetloom.operators.skew import Groups, lookup
from streetloom.runtime import materialize


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each shape. Spark keeps one candidate per shape and task before the shuffle."""
    newest_first = Window.partitionBy("shape_id").orderBy(
        desc("published_at"), desc("update_id")
    )
    return (
        updates.withColumn("rank", row_number().over(newest_first))
        .filter("rank = 1")
        .drop("rank")
    )


def updates_to_shapes(latest_updates: DataFrame) -> DataFrame:
    """Convert the latest updates to ``shapes`` rows with sequence numbers from 1, skipping withdrawals."""
    points = latest_updates.filter("NOT withdrawn").select(
        "shape_id", posexplode("shape_points").alias("index", "point")
    )
    return points.selectExpr(
        "shape_id",
        "point.lat AS shape_pt_lat",
        "point.lon AS shape_pt_lon",
        "index + 1 AS shape_pt_sequence",
    )


def apply_updates(shapes: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return ``shapes`` with the latest updates upserted and withdrawn shapes removed."""
    return lookup(
        shapes, latest_updates.select("shape_id"), ["shape_id"], "left_anti"
    ).unionByName(updates_to_shapes(latest_updates))


def valid_points(projection: Projection) -> Column:
    """Return an update's points that the projection covers, in order, or an empty array for a withdrawal."""
    covered = F.filter(
        "shape_points", lambda point: projection.covers(point["lat"], point["lon"])
    )
    return coalesce(when(~col("withdrawn"), covered), array())


def extract_update_links(updates: DataFrame, projection: Projection) -> DataFrame:
    """Explode each update into one row per distinct undirected link, given as ``lat1, lon1, lat2, lon2``."""
    pairs = F.filter(
        vertex_pairs(col("shape_points")), lambda pair: pair["a"] != pair["b"]
    )
    links = array_distinct(
        transform(pairs, lambda pair: sort_array(array(pair["a"], pair["b"])))
    )
    endpoints = dict(
        zip(
            LAT_LON_END_COLUMNS,
            map(expr, ("link[0].lat", "link[0].lon", "link[1].lat", "link[1].lon")),
        )
    )
    cleaned = updates.withColumn("shape_points", valid_points(projection))
    return (
        cleaned.withColumn("link", explode(links))
        .withColumns(endpoints)
        .drop("link", "shape_points")
    )


def link_changes(
    shapes: DataFrame, latest_updates: DataFrame, projection: Projection
) -> DataFrame:
    """Return the undirected links that the updates add to or remove from the feed, each with its shape count.

    Shapes without an update are split into links only once and counted in both the before and after states.
    """
    latest_updates = materialize(latest_updates)
    updated_ids = latest_updates.select("shape_id", lit(True).alias("is_updated"))
    old_links = lookup(
        shape_links(shapes, projection),
        updated_ids,
        Groups(shapes, ["shape_id"]),
        "left",
    )
    new_links = shape_links(updates_to_shapes(latest_updates), projection)
    return (
        old_links.selectExpr(
            *LAT_LON_END_COLUMNS, "true AS before", "is_updated IS NULL AS after"
        )
        .unionByName(
            new_links.selectExpr(
                *LAT_LON_END_COLUMNS, "false AS before", "true AS after"
            )
        )
        .groupBy(*LAT_LON_END_COLUMNS)
        .agg(count_if("before").alias("before"), count_if("after").alias("after"))
        .filter("before = 0 OR after = 0")
        .selectExpr(
            *LAT_LON_END_COLUMNS,
            "if(before = 0, 'added', 'removed') AS change_kind",
            "before + after AS n_shapes",
        )
    )
