"""Street usage and route overlap metrics. ``links`` comes from :func:`~streetloom.operators.shapes.shape_links`."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from streetloom.analysis.timetable import time_column_to_seconds
from streetloom.functions.digests import set_digest
from streetloom.functions.geometry import (
    ENDS,
    length,
    line_length,
    midpoint,
    undirected,
)
from streetloom.functions.projection import Projection
from streetloom.operators.lines import line_links, new_vertex_count
from streetloom.operators.ordering import number_rows, scan
from streetloom.operators.shapes import LAT_LON_END_COLUMNS, project_ends, route_shapes
from streetloom.operators.skew import (
    Groups,
    balanced_join,
    limit,
    lookup,
    repartition_by_row_count,
)
from streetloom.operators.spatial import (
    SEGMENT_CELL_SIZE,
    point_cell,
    points_near_segments,
    z_order,
)
from streetloom.runtime import materialize, materialize_and_count

_LINK = list(LAT_LON_END_COLUMNS)
# Estimated hourly count rows per shape link, given that shapes share links. Used to size partitions.
_HOURS_PER_LINK = 4
_PROBES = ("x1, y1", "(x1 + x2) / 2, (y1 + y2) / 2", "x2, y2")


def collect_route_lines(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Build one multi-line ``geom`` per route, ordered by ``shape_id``, with its counts, length and bounding box.

    ``parts`` identifies the shape of each line. A route that exceeds the per-row vertex limit is split across rows
    with increasing ``sheet`` values.
    """
    line_stats = lines.select(
        col("line_id").alias("shape_id"),
        "part",
        "geom",
        new_vertex_count().alias("n_points"),
        line_length(col("geom")).alias("length_m"),
    )
    route_parts = route_shapes(trips).join(
        line_stats.select("shape_id", "part", "n_points"), "shape_id"
    )
    totals = {"n_before": col("n_points"), "shapes_before": expr("int(part = 0)")}
    part_offsets = scan(route_parts, ["route_id"], ["shape_id", "part"], totals=totals)
    sorted_parts = sort_array(
        collect_list(
            struct(struct("shape_id", "part", "part_no").alias("label"), "geom")
        )
    )
    chunk_expr = (
        f"n_before div {limit(lines.sparkSession, 'linePartVertices')} AS sheet"
    )
    return (
        part_offsets.selectExpr(
            "route_id",
            "shape_id",
            "part",
            "shapes_before - int(part > 0) AS part_no",
            chunk_expr,
        )
        .join(line_stats, ["shape_id", "part"])
        .groupBy("route_id", "sheet")
        .agg(
            sorted_parts["label"].alias("parts"),
            sorted_parts["geom"].alias("geom"),
            count_if(col("part") == 0).alias("n_parts"),
            *(F.sum(name).alias(name) for name in ("n_points", "length_m")),
            *(
                expr(f"{agg}(array_{agg}(geom.{axis})) AS {agg}_{axis}")
                for agg in ("min", "max")
                for axis in "xy"
            ),
        )
    )


def summarise_route_lines(multi_lines: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`collect_route_lines` to one row per route, without the geometry."""
    return multi_lines.groupBy("route_id").agg(
        *(F.sum(name).alias(name) for name in ("n_parts", "n_points", "length_m")),
        *(
            expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}")
            for agg in ("min", "max")
            for axis in "xy"
        ),
    )


def compute_link_usage(links: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the shapes, routes and trips that use each link."""
    return _aggregate_usage(links, _LINK, trips)


def compute_route_overlap(
    links: DataFrame, trips: DataFrame, projection: Projection
) -> DataFrame:
    """Return each route pair's shared link count and length, and that length as a fraction of each route.

    Links with the same set of routes are pre-aggregated into one corridor. The self-join then matches each route
    pair once per corridor instead of once per link, and every matched pair appears in the result.
    """
    route_links = materialize(
        project_ends(_route_links(materialize(links), trips), projection).drop(*ENDS)
    )
    corridors = (
        route_links.groupBy(*_LINK, "length_m")
        .agg(set_digest("route_id").alias("corridor"))
        .filter("corridor.size > 1")
        .groupBy("corridor")
        .agg(
            count("*").alias("n_links"),
            F.sum("length_m").alias("shared_m"),
            F.min(struct(*_LINK)).alias("link"),
        )
        .select("link.*", "n_links", "shared_m")
    )
    corridor_routes = materialize(
        corridors.join(route_links.select(*_LINK, "route_id"), _LINK)
    )
    route_lengths = route_links.groupBy("route_id").agg(F.sum("length_m"))
    other_routes = corridor_routes.selectExpr(*_LINK, "route_id AS route_b")
    return (
        balanced_join(
            corridor_routes.withColumnRenamed("route_id", "route_a"),
            other_routes,
            _LINK,
        )
        .filter("route_a < route_b")
        .groupBy("route_a", "route_b")
        .agg(F.sum("n_links").alias("n_links"), F.sum("shared_m").alias("shared_m"))
        .join(route_lengths.toDF("route_a", "total_a"), "route_a")
        .join(route_lengths.toDF("route_b", "total_b"), "route_b")
        .withColumns(
            {
                f"share_{side}": expr(f"least(1D, shared_m / total_{side})")
                for side in "ab"
            }
        )
        .select("route_a", "route_b", "n_links", "shared_m", "share_a", "share_b")
    )


def compute_exclusive_length(
    links: DataFrame, trips: DataFrame, projection: Projection
) -> DataFrame:
    """Return each route's total length, the length no other route uses, and the maximum route count on its links."""
    route_links = materialize(_route_links(materialize(links), trips))
    route_counts = project_ends(
        route_links.groupBy(*_LINK).agg(count("*").alias("n_routes")), projection
    )
    return (
        lookup(route_links, route_counts, _LINK)
        .groupBy("route_id")
        .agg(
            count("*").alias("n_links"),
            F.sum("length_m").alias("length_m"),
            expr("sum(if(n_routes = 1, length_m, 0D)) AS exclusive_m"),
            F.max("n_routes").alias("most_routes"),
        )
    )


def compute_hourly_overlap(
    links: DataFrame,
    running_trips: DataFrame,
    stop_times: DataFrame,
    projection: Projection,
) -> DataFrame:
    """For each ``service_hour``, return the count and total length of links with ``n_routes`` active routes.

    A trip is active from the hour of its first arrival to that of its last. Hours are encoded as bitmasks to
    avoid a per-hour fan-out in the join with the links.
    """
    trip_hours = (
        stop_times.select(
            "trip_id",
            floor(time_column_to_seconds(stop_times, "arrival_time") / 3600)
            .cast("int")
            .alias("hour"),
        )
        .groupBy("trip_id")
        .agg(sequence(F.min("hour"), F.max("hour")).alias("hours"))
    )
    hour_masks = materialize(
        running_trips.filter("route_id IS NOT NULL AND shape_id IS NOT NULL")
        .select("trip_id", "route_id", "shape_id")
        .distinct()
        .join(trip_hours, "trip_id")
        .withColumn("hour", explode("hours"))
        .groupBy("route_id", "shape_id", expr("hour - hour % 64").alias("base"))
        .agg(expr("bit_or(shiftleft(1L, hour % 64)) AS mask"))
    )
    links, n_links = materialize_and_count(links)
    # Both per-link aggregations reuse one partitioning, so the exploded hourly rows are never shuffled.
    link_masks = (
        repartition_by_row_count(
            balanced_join(links, hour_masks, ["shape_id"]),
            _LINK,
            n_links * _HOURS_PER_LINK,
        )
        .groupBy(*_LINK, "route_id", "base")
        .agg(bit_or("mask").alias("mask"))
    )
    return (
        project_ends(link_masks, projection)
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("getbit(mask, bit) = 1")
        .groupBy(*_LINK, "length_m", expr("base + bit").alias("service_hour"))
        .agg(count("*").alias("n_routes"))
        .groupBy("service_hour", "n_routes")
        .agg(count("*").alias("n_links"), F.sum("length_m").alias("length_m"))
    )


def match_segments_to_lines(
    lines: DataFrame, segments: DataFrame, reach: float
) -> DataFrame:
    """Match each segment to the lines that are within ``reach`` of both its endpoints and its midpoint.

    Returns ``(shape_id, segment_id, length_m)``. Links are deduplicated before the spatial join, each with an array
    of the ids of the lines that use it. The arrays are exploded only in the last step. To bound their size, lines
    are bucketed into bands by Z-order.
    """
    starts = lines.filter("part = 0").select(
        "line_id", z_order("get(geom, 0).x", "get(geom, 0).y").alias("place")
    )
    bands = number_rows(
        starts.dropDuplicates(["line_id"]), ["place", "line_id"], "number"
    )
    bands = bands.selectExpr(
        "line_id", f"number div {limit(lines.sparkSession, 'groupRows')} AS band"
    )
    links = line_links(lines.join(bands, "line_id", "left")).withColumns(undirected())
    distinct_links = materialize(
        links.groupBy(*ENDS, "band").agg(collect_set("line_id").alias("lines"))
    )

    segments, n_segments = materialize_and_count(segments.select("segment_id", *ENDS))
    stack_args = ", ".join(f"{probe}, {coords}" for probe, coords in enumerate(_PROBES))
    # Neighbouring segments have nearly identical arrays, which compress well when co-located in the shuffle.
    keys = ["area", "segment_id", "length_m"]
    segments = segments.withColumns(midpoint())
    segments = segments.withColumns(
        {"area": F.hash(*point_cell(SEGMENT_CELL_SIZE).values()), "length_m": length()}
    )
    probes = segments.selectExpr(*keys, f"stack(3, {stack_args}) AS (probe, x, y)")
    pairs = points_near_segments(probes, distinct_links, reach).select(
        *keys, "band", "probe", "lines"
    )
    partition_key = "area" if Groups(segments, ["area"]).hot is None else "segment_id"
    candidates = pairs.mapInArrow(_merge_line_lists, pairs.schema).withColumn(
        "lines", sort_array("lines")
    )
    candidates = repartition_by_row_count(
        candidates, [partition_key], n_segments * len(_PROBES)
    )
    probe_lines = (
        flatten(collect_list(when(col("probe") == i, col("lines"))))
        for i in range(len(_PROBES))
    )
    matched = candidates.groupBy(*keys, "band").agg(
        reduce(array_intersect, probe_lines).alias("lines")
    )
    return matched.select(explode("lines").alias("shape_id"), "segment_id", "length_m")


def _merge_line_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union the ``lines`` arrays of rows with the same key within each batch.

    The join emits each probe's matches consecutively, so no sort is needed.
    """
    for batch in batches:
        keys = batch.drop_columns("lines")
        exploded = pa.table(keys.take(pc.list_parent_indices(batch["lines"])))
        groups = exploded.append_column("line", batch["lines"].flatten()).group_by(
            keys.column_names, use_threads=False
        )
        merged = groups.aggregate([("line", "distinct")]).select(
            [*keys.column_names, "line_distinct"]
        )
        yield from merged.rename_columns(batch.column_names).cast(
            batch.schema
        ).to_batches()


def compute_segment_usage(matches: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the shapes, routes and trips on each segment, using ``matches`` from :func:`match_segments_to_lines`.

    Segments with the same set of shapes form a corridor, and only one segment per corridor is joined to the trips.
    """
    matches = materialize(matches)
    segments = materialize(
        matches.groupBy("segment_id", "length_m").agg(
            set_digest("shape_id").alias("corridor")
        )
    )
    corridors = materialize(
        segments.groupBy("corridor").agg(F.min("segment_id").alias("segment_id"))
    )
    pairs = matches.join(
        corridors.hint("shuffle_hash"), "segment_id", "left_semi"
    ).select("segment_id", "shape_id")
    usage = (
        _aggregate_usage(pairs, ["segment_id"], trips)
        .join(corridors, "segment_id")
        .drop("segment_id")
    )
    return lookup(segments, usage, ["corridor"]).drop("corridor")


def _aggregate_usage(pairs: DataFrame, key: list[str], trips: DataFrame) -> DataFrame:
    """Count shapes, routes and trips per key from distinct ``(key, shape_id)`` pairs.

    Trips are pre-aggregated per shape before the join.
    """
    pairs = materialize(pairs)
    trip_counts = trips.groupBy("shape_id").agg(
        count_distinct("trip_id").alias("n_trips")
    )
    shape_stats = (
        lookup(pairs, trip_counts, ["shape_id"], "left")
        .groupBy(*key)
        .agg(count("*").alias("n_shapes"), F.sum("n_trips").alias("n_trips"))
    )
    with_routes = balanced_join(pairs, route_shapes(trips), ["shape_id"])
    route_counts = with_routes.groupBy(*key).agg(
        count_distinct("route_id").alias("route_count")
    )
    usage = shape_stats.join(route_counts, key, "left").fillna(
        0, ["route_count", "n_trips"]
    )
    return usage.select(*key, "n_shapes", "route_count", "n_trips")


def _route_links(links: DataFrame, trips: DataFrame) -> DataFrame:
    return (
        balanced_join(links, route_shapes(trips), ["shape_id"])
        .select("route_id", *_LINK)
        .distinct()
    )
