"""Reports on a feed's timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetloom.analysis import timetable
from streetloom.operators.shapes import project_ends, shape_steps
from streetloom.plans import feed
from streetloom.queries.dataset import PROJECTION, REPORT_DATE, Dataset


def trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of scheduled arrivals joined to each trip's route and service."""
    dataset = Dataset(spark, data_dir)
    return feed.publish_arrivals(dataset.table("trips"), dataset.table("stop_times"))


def daily_route_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and vehicle distance per route and day."""
    dataset = Dataset(spark, data_dir)
    steps = project_ends(shape_steps(dataset.table("shapes"), PROJECTION), PROJECTION)
    shape_lengths = steps.groupBy("shape_id").agg(F.sum("length_m").alias("length_m"))
    return timetable.compute_daily_route_service(
        dataset.table("trips"), dataset.table("calendar_dates"), shape_lengths
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service span and waiting time at each stop on the report date."""
    dataset = Dataset(spark, data_dir)
    active_trips = timetable.filter_trips_by_date(
        dataset.table("trips"), dataset.table("calendar_dates"), REPORT_DATE
    )
    return timetable.compute_stop_headways(active_trips, dataset.table("stop_times"))


def expand_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand frequency-based trips into individual runs."""
    return timetable.expand_frequencies(Dataset(spark, data_dir).table("frequencies"))


def hop_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled speeds between consecutive stops, to identify slow sections and misplaced stops."""
    dataset = Dataset(spark, data_dir)
    return timetable.compute_hop_speeds(
        timetable.build_trip_hops(dataset.table("stop_times"), dataset.stop_positions())
    )


def interpolate_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing arrival times between timepoints."""
    return timetable.interpolate_arrivals(Dataset(spark, data_dir).table("stop_times"))


def approx_stop_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stop's distinct trip count and typical time of service."""
    return timetable.estimate_stop_service(Dataset(spark, data_dir).table("stop_times"))
