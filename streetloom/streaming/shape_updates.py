"""Streaming jobs for shape updates. Each call processes all available data and returns the job's stored result.

Updates can arrive arbitrarily late and must still be counted, so there is no watermark. The state store holds one id
per update and a few aggregates per key, but never geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    size,
    try_divide,
)

from streetloom.functions.geometry import line_length
from streetloom.functions.projection import Projection
from streetloom.operators.shapes import LAT_LON_END_COLUMNS
from streetloom.operators.spatial import flag_near_segments, prefilter_segments
from streetloom.operators.updates import (
    extract_update_links,
    valid_points,
    get_latest_updates,
)
from streetloom.runtime import materialize
from streetloom.sources.store import TableStore
from streetloom.streaming.runner import run_available_now

# Bucket by 0.1-degree grid cell. An update's links are close together, so they fall into only a few buckets.
_LINK_AREA = ["floor(lat1 * 10)", "floor(lon1 * 10)"]


def track_route_lines(
    store: TableStore, updates: DataFrame, projection: Projection
) -> DataFrame:
    """Upsert each shape's latest update, as a projected line, and its update count into ``current_route_lines``."""
    table = "current_route_lines"

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, store.spark)
        table_info = store.info(table)
        if table_info and table_info.properties["batch_id"] >= batch_id:
            return
        versions = _as_lines(batch, projection).withColumn(
            "n_updates", lit(1).cast("long")
        )
        if table_info:
            versions = versions.unionByName(
                store.read_keys(table, batch.select("shape_id"))
            )
        counts = versions.groupBy("shape_id").agg(F.sum("n_updates").alias("n_updates"))
        latest = get_latest_updates(versions).drop("n_updates").join(counts, "shape_id")
        store.merge(
            table,
            latest,
            ["shape_id"],
            batch,
            batch_id=batch_id,
            srid=projection.target_srid,
        )

    run_available_now(store, table, _deduplicate_updates(updates), upsert_batch)
    return store.read(table)


def register_new_links(
    store: TableStore, updates: DataFrame, known: DataFrame, projection: Projection
) -> DataFrame:
    """Upsert undirected links found in ``updates`` but not ``known`` into ``new_links``, with their first publish time.

    The first call saves ``known`` as ``known_links``, bucketed by grid cell, and later calls use that snapshot. Each
    micro-batch scans only the buckets for its own grid cells in both tables.
    """
    table = "new_links"
    link_key = list(LAT_LON_END_COLUMNS)
    if store.info("known_links") is None:
        store.write("known_links", known.select(*link_key), bucket_by=_LINK_AREA)

    def aggregate_links(df: DataFrame) -> DataFrame:
        first_published = F.min("first_published_at").alias("first_published_at")
        return materialize(
            df.groupBy(*link_key).agg(
                F.sum("n_updates").alias("n_updates"), first_published
            ),
            store.spark,
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        links = extract_update_links(batch, projection)
        totals = aggregate_links(
            links.selectExpr(
                *link_key, "1 AS n_updates", "published_at AS first_published_at"
            )
        )
        table_info = store.info(table)
        if table_info and table_info.properties["batch_id"] >= batch_id:
            return
        new_links = totals.join(
            store.read_keys("known_links", totals.select(*link_key)),
            link_key,
            "left_anti",
        )
        if table_info:
            new_links = aggregate_links(
                new_links.unionByName(store.read_keys(table, totals.select(*link_key)))
            )
        store.merge(table, new_links, link_key, bucket_by=_LINK_AREA, batch_id=batch_id)

    run_available_now(store, table, _deduplicate_updates(updates), upsert_batch)
    return store.read(table)


def monitor_updates(
    store: TableStore, updates: DataFrame, window: str, late_after: str
) -> DataFrame:
    """Count updates, distinct shapes, withdrawals and late arrivals per tumbling ``window`` of publication time."""
    is_late = col("received_at") - col("published_at") > expr(f"INTERVAL {late_after}")
    shape_counts = (
        _deduplicate_updates(updates.drop("shape_points"))
        .groupBy(F.window("published_at", window), "shape_id")
        .agg(
            count("*").alias("n"),
            count_if("withdrawn").alias("withdrawn"),
            count_if(is_late).alias("late"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    stored = _upsert_aggregate(
        store,
        "update_windows",
        shape_counts,
        ["window_start", "shape_id"],
        ["window_start"],
    )
    return stored.groupBy("window_start").agg(
        F.sum("n").alias("n_updates"),
        count("*").alias("n_shapes"),
        F.sum("withdrawn").alias("n_withdrawn"),
        F.sum("late").alias("n_late"),
    )


def check_against_streets(
    store: TableStore,
    updates: DataFrame,
    streets: DataFrame,
    projection: Projection,
    reach: float,
    max_share: float,
) -> DataFrame:
    """Count each update's points farther than ``reach`` from all ``streets`` and append to ``street_checks``.

    Updates whose fraction of off-street points exceeds ``max_share`` are also appended to ``updates_to_review``.
    """

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, store.spark)
        points = _project_vertices(batch, projection)
        counts = (
            flag_near_segments(
                points, prefilter_segments(points, streets, reach), reach, "on_street"
            )
            .groupBy("update_id")
            .agg(
                count("*").alias("n_points"),
                expr("count_if(NOT on_street) AS n_off_street"),
            )
        )
        checks = (
            batch.select("update_id", "shape_id")
            .join(counts, "update_id", "left")
            .fillna(0)
        )
        off_street_ratio = coalesce(try_divide("n_off_street", "n_points"), lit(0))
        checks = materialize(checks.withColumn("flagged", off_street_ratio > max_share))
        store.append("updates_to_review", checks.filter("flagged"), batch_id)
        store.append("street_checks", checks, batch_id)

    run_available_now(
        store,
        "street_checks",
        _deduplicate_updates(updates.filter("NOT withdrawn")),
        check_batch,
    )
    return store.read("street_checks")


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


def _upsert_aggregate(
    store: TableStore,
    table: str,
    totals: DataFrame,
    merge_key: list[str],
    bucket_by: list[str],
) -> DataFrame:
    """Upsert a streaming aggregate into a table. Rows hold running totals, so the merge is idempotent."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        store.merge(
            table, materialize(batch, store.spark), merge_key, bucket_by=bucket_by
        )

    run_available_now(store, table, totals, upsert_batch, "update")
    return store.read(table)


def _project_vertices(updates: DataFrame, projection: Projection) -> DataFrame:
    points = updates.select(
        "update_id", posexplode(valid_points(projection)).alias("pos", "point")
    )
    return projection.apply(points, "point.lat", "point.lon").drop("point")


def _as_lines(updates: DataFrame, projection: Projection) -> DataFrame:
    """Build a projected line for each update. Each collected line is bounded by the size of its single source row."""
    geom = expr(
        "transform(sort_array(collect_list(struct(pos, x, y))), v -> struct(v.x AS x, v.y AS y))"
    )
    lines = (
        _project_vertices(updates, projection)
        .groupBy("update_id")
        .agg(geom.alias("geom"))
    )
    return (
        updates.select("shape_id", "update_id", "published_at", "withdrawn")
        .join(lines, "update_id", "left")
        .withColumn("geom", coalesce("geom", array()))
        .withColumns(
            {
                "n_points": size("geom").cast("long"),
                "length_m": line_length(col("geom")),
            }
        )
    )
