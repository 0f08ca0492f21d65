"""Predict running times between stops from the timetable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    median,
    percentile,
    when,
)

from streetloom.learning.folds import N_FOLDS, assign_fold
from streetloom.operators.skew import lookup, repartition_by_row_count
from streetloom.runtime import materialize, materialize_and_count

_STOPS = ("from_stop", "to_stop")
_TRAINING_COUNTS = tuple(f"outside_fold_{fold}" for fold in range(N_FOLDS))
_BANDS_PER_DOUBLING = 4
_DEFAULT_RUN_TIME_SECS = 60.0


def predict_run_times(hops: DataFrame) -> DataFrame:
    """Return an out-of-fold prediction for each hop: ``(trip_id, stop_sequence, actual_secs, predicted_secs)``.

    The prediction is the median of the most specific group with enough hops from other trips: the same stops in the
    same hour, the same stops, a similar distance, or all hops. Medians minimise absolute error, and using the lower
    median keeps a small group robust to outliers such as a mistyped hour.
    """
    features = {
        "fold": assign_fold("trip_id"),
        "hour": expr("departure_secs div 3600 % 24"),
        "distance_band": floor(log2(col("distance_m") + 1) * _BANDS_PER_DOUBLING),
    }
    hops = materialize(hops.withColumns(features).drop("departure_secs", "distance_m"))
    count_exprs = (
        count_if(col("fold") != fold).alias(name)
        for fold, name in enumerate(_TRAINING_COUNTS)
    )
    counts, n_counts = materialize_and_count(
        hops.groupBy(*_STOPS, "distance_band", "hour", "secs").agg(*count_exprs)
    )

    global_medians = counts.agg(
        *(percentile("secs", 0.5, col(name)) for name in _TRAINING_COUNTS)
    ).first()
    distance_medians = _compute_fold_medians(
        counts, ["distance_band"], 3, "by_distance"
    )
    # A stop pair has one row per hour and duration. Partitioning by it lets all its median steps share one shuffle.
    stop_pair_counts = repartition_by_row_count(counts, _STOPS, n_counts)
    stop_pair_medians = materialize(
        _compute_fold_medians(
            stop_pair_counts, [*_STOPS, "distance_band"], 1, "by_stops"
        )
    )
    model = (
        _compute_fold_medians(stop_pair_counts, [*_STOPS, "hour"], 2, "by_hour")
        .join(
            lookup(stop_pair_medians, distance_medians, ["distance_band"]), list(_STOPS)
        )
        .withColumn(
            "overall", lit([secs or _DEFAULT_RUN_TIME_SECS for secs in global_medians])
        )
    )
    prediction = "coalesce(by_hour[fold], by_stops[fold], by_distance[fold], overall[fold]) AS predicted_secs"
    scored = lookup(hops, model, [*_STOPS, "hour"])
    return scored.selectExpr(
        "trip_id", "stop_sequence", "secs AS actual_secs", prediction
    )


def _compute_fold_medians(
    counts: DataFrame, keys: Sequence[str], min_hops: int, output_col: str
) -> DataFrame:
    """Compute each group's array of per-fold lower medians, null for folds with fewer than ``min_hops`` training hops.

    A group has one row per distinct duration, so window partitions stay small even for the largest group.
    """
    window = Window.partitionBy(*keys)
    in_upper_half = {
        c: (2 * F.sum(c).over(window.orderBy("secs")) >= F.sum(c).over(window))
        & (F.sum(c).over(window) >= min_hops)
        for c in _TRAINING_COUNTS
    }
    return (
        counts.groupBy(*keys, "secs")
        .agg(*(F.sum(c).alias(c) for c in _TRAINING_COUNTS))
        .withColumns(in_upper_half)
        .groupBy(*keys)
        .agg(
            array(*(F.min(when(col(c), col("secs"))) for c in _TRAINING_COUNTS)).alias(
                output_col
            )
        )
    )


def evaluate_held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the hop count and the mean and median absolute prediction error."""
    abs_error = F.abs(col("predicted_secs") - col("actual_secs"))
    return predictions.agg(
        count("*").alias("n_hops"),
        avg(abs_error).alias("mean_error_secs"),
        median(abs_error).alias("median_error_secs"),
    )
