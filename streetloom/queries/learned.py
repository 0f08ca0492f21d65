"""Queries that fit models to the data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from streetloom.analysis.timetable import build_trip_hops
from streetloom.learning import (
    centre_lines,
    map_matching,
    route_mode,
    run_times,
    snap_tolerance,
    zones,
)
from streetloom.queries.dataset import SRID, Dataset
from streetloom.runtime import run_concurrently
from streetloom.settings import LAYER_SETTINGS


def learn_route_mode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each route is to be a bus route, and write the held-out AUC to ``route_mode_quality``."""
    data = Dataset(spark, data_dir, out_dir)
    hops = build_trip_hops(data.table("stop_times"), data.stop_positions())
    features = route_mode.build_route_features(
        data.table("trips"), data.route_lines(), hops
    )
    scores = data.store.write(
        "route_mode_scores", route_mode.score_bus_routes(data.table("routes"), features)
    )
    data.store.write("route_mode_quality", route_mode.evaluate_held_out_auc(scores))
    return scores


def learn_run_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each hop's running time from other trips, and write the held-out error to ``run_time_error``."""
    data = Dataset(spark, data_dir, out_dir)
    hops = build_trip_hops(data.table("stop_times"), data.stop_positions())
    predictions = data.store.write(
        "run_time_predictions", run_times.predict_run_times(hops)
    )
    data.store.write("run_time_error", run_times.evaluate_held_out_error(predictions))
    return predictions


def learn_stop_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stops into 16 compact zones."""
    return zones.assign_zones(
        Dataset(spark, data_dir).stop_positions(), n_zones=16
    ).drop("x", "y")


def learn_snap_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a snap tolerance between 1 cm and 10 m that separates digitising errors from real gaps."""
    gaps = snap_tolerance.compute_endpoint_gaps(
        Dataset(spark, data_dir).links, least=0.01, greatest=10.0
    )
    return snap_tolerance.suggest_snap_tolerance(gaps)


def map_match_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the link layer to minimise gaps, then map-match each shape to connected paths in it."""
    data = Dataset(spark, data_dir, out_dir)
    build = data.build(replace(LAYER_SETTINGS, collapse="cluster", split="chain"))
    lines, network = run_concurrently(
        spark, [data.route_lines, lambda: build.repair(data.links, dense_ids=False)]
    )
    return map_matching.match_lines(
        lines, network.segments, reach=20.0
    ).withColumnRenamed("line_id", "shape_id")


def fit_centre_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a smooth centre line per street through traces within about 6 m of each other.

    Outlier points not supported by another trace are excluded and written to ``spikes``.
    """
    data = Dataset(spark, data_dir, out_dir)
    fitted = centre_lines.fit_centre_lines(data.route_lines(), spread=6.0)
    data.store.write("spikes", fitted.spikes, srid=SRID)
    data.store.warn_if_any("spikes", "points lie far off their line and were left out")
    return fitted.vertices
