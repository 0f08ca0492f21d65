"""Classify bus routes from their geometry and timetable, to impute or validate ``route_type``."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    hypot,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    stddev_pop,
)

from streetloom.functions.geometry import length
from streetloom.learning.folds import N_FOLDS, assign_fold
from streetloom.operators.lines import line_links
from streetloom.operators.ordering import running_totals
from streetloom.operators.shapes import BUS, route_shapes
from streetloom.runtime import materialize, run_concurrently

_REGULARIZATION = 0.02
_MAX_ITERATIONS = 30
# Floating-point sums vary slightly with summation order. Rounding keeps features and scores deterministic.
_DIGITS = 6


def build_route_features(
    trips: DataFrame, lines: DataFrame, hops: DataFrame
) -> DataFrame:
    """Build geometry and timetable features per route, mostly log-scaled. Ids, names and types are not features."""
    endpoint_distance = hypot(
        *(max_by(f"{axis}2", "pos") - min_by(f"{axis}1", "pos") for axis in "xy")
    )
    shape_features = (
        line_links(lines)
        .withColumn("step", length())
        .groupBy(col("line_id").alias("shape_id"))
        .agg(
            log1p(F.sum("step")).alias("length"),
            avg(log1p("step")).alias("step"),
            stddev_pop(log1p("step")).alias("step_spread"),
            (endpoint_distance / F.sum("step")).alias("straightness"),
        )
    )
    trip_features = hops.groupBy("trip_id").agg(
        log(count("*")).alias("hops"),
        avg(log1p("distance_m")).alias("spacing"),
        avg(log1p("secs")).alias("run_time"),
        avg(log1p(col("distance_m") / col("secs"))).alias("speed"),
    )

    def average_by_route(mapping: DataFrame, features: DataFrame) -> DataFrame:
        join_key, *feature_cols = features.columns
        return (
            mapping.join(features, join_key)
            .groupBy("route_id")
            .agg(*(F.round(avg(c), _DIGITS).alias(c) for c in feature_cols))
        )

    route_trips = trips.select("route_id", "trip_id").dropna().distinct()
    return average_by_route(route_shapes(trips), shape_features).join(
        average_by_route(route_trips, trip_features), "route_id", "full"
    )


def score_bus_routes(routes: DataFrame, features: DataFrame) -> DataFrame:
    """Return ``(route_id, is_bus, bus_score)`` with an out-of-fold logistic regression score for each route.

    Every feature is standardised and given a squared term, because buses lie between slower and faster modes.
    Missing features are imputed with the mean.
    """
    feature_cols = [name for name in features.columns if name != "route_id"]
    labels = (
        routes.dropna(subset="route_id")
        .groupBy("route_id")
        .agg(F.max(col("route_type") == BUS).alias("is_bus"))
    )
    dataset = materialize(labels.join(features, "route_id", "left"))
    moments = dataset.agg(
        *(array(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    terms = {}
    for name, values in zip(feature_cols, moments):
        mean, stddev = (round(value or 0, _DIGITS) for value in values)
        terms[name] = coalesce((col(name) - mean) / (stddev or 1), lit(0))
        terms[f"{name}_squared"] = terms[name] * terms[name]
    dataset = dataset.withColumns(
        {
            **terms,
            "fold": assign_fold("route_id"),
            "label": col("is_bus").cast("double"),
        }
    )
    labelled = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        dataset.dropna(subset="label")
    )
    fold_labels = labelled.select("fold", "label").distinct().collect()

    def fit_log_odds(fold: int) -> Column:
        training_labels = {row.label for row in fold_labels if row.fold != fold}
        if len(training_labels) < 2:
            return lit(sum(2.0 * label - 1 for label in training_labels))
        estimator = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
        )
        model = estimator.fit(labelled.filter(col("fold") != fold))
        return sum(
            (
                col(term) * float(weight)
                for term, weight in zip(terms, model.coefficients)
            ),
            model.intercept,
        )

    fold_log_odds = run_concurrently(
        routes.sparkSession, [partial(fit_log_odds, fold) for fold in range(N_FOLDS)]
    )
    score = 1 / (1 + exp(-array(*fold_log_odds)[col("fold")]))
    return dataset.select(
        "route_id", "is_bus", F.round(score, _DIGITS).alias("bus_score")
    )


def evaluate_held_out_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the labelled route count per class and the ROC AUC, which is null if a class is missing."""
    score_counts = scores.groupBy("bus_score").agg(
        count_if("is_bus").alias("buses"), expr("count_if(!is_bus) AS others")
    )
    return running_totals(
        score_counts, ["bus_score"], {"others_below": col("others")}
    ).selectExpr(
        "sum(buses) AS n_bus",
        "sum(others) AS n_other",
        "try_divide(sum(buses * (others_below + others / 2)), double(sum(buses)) * sum(others)) AS auc",
    )
