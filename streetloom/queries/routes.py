"""Queries for route geometry, street usage and route overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis import routes, timetable
from streetloom.queries.dataset import (
    PROJECTION,
    REPORT_DATE,
    ROUTE_LAYER,
    SRID,
    Dataset,
)


def collect_route_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one multi-line per route for mapping, and return its size and bounding box."""
    data = Dataset(spark, data_dir, out_dir)
    multi_lines = routes.collect_route_lines(data.route_lines(), data.table("trips"))
    return routes.summarise_route_lines(
        data.store.write(ROUTE_LAYER, multi_lines, srid=SRID)
    )


def link_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shapes, routes and trips that use each link."""
    data = Dataset(spark, data_dir)
    return routes.compute_link_usage(data.shape_links(), data.table("trips"))


def shape_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each shape to the segments within 1 m of it, so that route data can be joined to the network."""
    data = Dataset(spark, data_dir, out_dir)
    segments = data.feed_network().segments
    return routes.match_segments_to_lines(
        data.store.read("route_lines"), segments, reach=1.0
    )


def segment_service(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the shapes, routes and trips on each network segment, regardless of how the shapes were digitised."""
    return routes.compute_segment_usage(
        shape_segments(spark, data_dir, out_dir),
        Dataset(spark, data_dir).table("trips"),
    )


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the street length shared by each pair of routes."""
    data = Dataset(spark, data_dir)
    return routes.compute_route_overlap(
        data.shape_links(), data.table("trips"), PROJECTION
    )


def route_exclusive_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each route that is not shared with any other route."""
    data = Dataset(spark, data_dir)
    return routes.compute_exclusive_length(
        data.shape_links(), data.table("trips"), PROJECTION
    )


def hourly_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network length by service hour and number of active routes on the report date."""
    data = Dataset(spark, data_dir)
    active_trips = timetable.filter_trips_by_date(
        data.table("trips"), data.table("calendar_dates"), REPORT_DATE
    )
    return routes.compute_hourly_overlap(
        data.shape_links(), active_trips, data.table("stop_times"), PROJECTION
    )
