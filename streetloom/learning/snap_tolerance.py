"""Suggest a snap tolerance from the gaps in a link layer.

Digitizing errors and real gaps differ by orders of magnitude, so their logarithms form two classes. The suggestion
is the threshold that minimises within-class variance (Otsu's method), computed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from streetloom.functions.geometry import distance_to_segment
from streetloom.operators.ordering import running_totals
from streetloom.operators.spatial import (
    distinct_segments,
    points_near_segments,
    filter_points_near_segments,
)
from streetloom.runtime import materialize


def compute_endpoint_gaps(links: DataFrame, least: float, greatest: float) -> DataFrame:
    """Return each endpoint's ``gap`` to the nearest link that does not end there, if it is within the given range."""
    segments = materialize(distinct_segments(links))
    endpoints = materialize(
        segments.selectExpr("stack(2, x1, y1, x2, y2) AS (x, y)").distinct()
    )
    is_other_link = expr("(x != x1 OR y != y1) AND (x != x2 OR y != y2)")
    # In dense areas nearly every endpoint touches a link. Excluding those first avoids listing all their neighbours.
    touching = filter_points_near_segments(
        endpoints, segments, least, is_other_link & (distance_to_segment() < least)
    )
    pairs = points_near_segments(
        materialize(endpoints.join(touching, ["x", "y"], "left_anti")),
        segments,
        greatest,
    )
    return (
        pairs.filter(is_other_link)
        .groupBy("x", "y")
        .agg(F.min("distance").alias("gap"))
    )


def suggest_snap_tolerance(gaps: DataFrame) -> DataFrame:
    """Return one row: ``n_gaps``, threshold ``snap_m``, ``n_close``, and geometric means ``close_m`` and ``far_m``.

    With fewer than two distinct gaps there is no threshold, and all columns except ``n_gaps`` are null.
    """
    histogram = materialize(
        gaps.groupBy("gap").agg(count("*").alias("n"), F.sum(log("gap")).alias("logs"))
    )
    n_gaps, log_sum = histogram.agg(F.sum("n"), F.sum("logs")).fillna(0).first()
    # Evaluate every distinct gap as the lower bound of the far class.
    splits = running_totals(
        histogram, ["gap"], {"n_close": col("n"), "close_logs": col("logs")}
    ).filter("n_close > 0")
    n_close = col("n_close")
    n_far = n_gaps - col("n_close")
    close_mean = col("close_logs") / n_close
    far_mean = (log_sum - col("close_logs")) / n_far
    best_split = splits.agg(
        F.max(struct((far_mean - close_mean) ** 2 * n_close * n_far, "gap"))["gap"]
    ).first()[0]

    min_far_gap = lit(best_split).cast("double")
    is_close = col("gap") < min_far_gap

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    return histogram.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_gaps"),
        sqrt(F.max(when(is_close, col("gap"))) * min_far_gap).alias("snap_m"),
        sum_if("n", is_close).alias("n_close"),
        exp(sum_if("logs", is_close) / sum_if("n", is_close)).alias("close_m"),
        exp(sum_if("logs", ~is_close) / sum_if("n", ~is_close)).alias("far_m"),
    )
