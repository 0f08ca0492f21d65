"""Cluster points into compact zones with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr

from streetloom.runtime import materialize_and_count

_SEED = 7
_MIN_PARTITIONS = 8
_POSITIONS_PER_PARTITION = 500_000
_MAX_ITERATIONS = 40
_CONVERGENCE_METRES = 5.0
# Zones have converged when moving every centre to its zone's mean would lower the cost by less than this fraction.
_CONVERGENCE_GAIN = 0.002


def assign_zones(points: DataFrame, n_zones: int) -> DataFrame:
    """Assign each point ``(x, y)`` to its nearest centre, adding ``zone_no``, ``centre_x`` and ``centre_y``.

    Produces ``n_zones`` non-empty zones, unless there are fewer distinct positions than that.
    """
    weighted = points.groupBy("x", "y").agg(count("*").cast("double").alias("weight"))
    positions, n_positions = materialize_and_count(weighted)
    if n_positions <= n_zones:
        centres = [(row.x, row.y) for row in positions.collect()]
    else:
        centres = _refine_centres(
            positions, _init_centres(positions, n_positions, n_zones), n_zones
        )
    return _with_nearest_centre(points, sorted(centres)).drop("cost")


def _init_centres(
    positions: DataFrame, n_positions: int, n_zones: int
) -> list[tuple[float, float]]:
    # Seeded initialization depends on partitioning and row order, so derive both from the data for reproducibility.
    n_partitions = max(_MIN_PARTITIONS, n_positions // _POSITIONS_PER_PARTITION)
    partitioned = positions.repartition(n_partitions, "x", "y").sortWithinPartitions(
        "x", "y"
    )
    kmeans = KMeans(
        k=max(n_zones, 2),
        weightCol="weight",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_METRES,
    )
    model = kmeans.fit(
        partitioned.select(array_to_vector(array("x", "y")).alias("features"), "weight")
    )
    return [
        (round(float(x), 3), round(float(y), 3))
        for x, y in model.clusterCenters()[:n_zones]
    ]


def _refine_centres(
    positions: DataFrame, centres: list[tuple[float, float]], n_zones: int
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm until convergence, reseeding any empty zone at the position farthest from its centre."""
    best_cost = float("inf")
    while True:
        assigned = _with_nearest_centre(positions, centres)
        zone_stats = assigned.groupBy("centre_x", "centre_y").agg(
            *(
                expr(f"round(sum({axis} * weight) / sum(weight), 6) AS {axis}")
                for axis in "xy"
            ),
            expr("sum(weight) AS weight"),
            expr("sum(weight * cost) AS cost"),
            expr("max(struct(cost, x, y)) AS worst"),
        )
        rows = zone_stats.collect()
        gain = sum(
            row.weight * ((row.x - row.centre_x) ** 2 + (row.y - row.centre_y) ** 2)
            for row in rows
        )
        cost = sum(row.cost for row in rows)
        if len(rows) == n_zones and gain <= _CONVERGENCE_GAIN * cost:
            return centres
        if not cost < best_cost:
            raise RuntimeError("the zones have stopped improving before they settled")
        best_cost = cost
        centres = sorted((row.x, row.y) for row in rows)
        if len(rows) < n_zones:
            centres.append(max(row.worst for row in rows)[1:])


def _with_nearest_centre(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS cost, {zone} AS zone_no,"
        f" {x!r}D AS centre_x, {y!r}D AS centre_y)"
        for zone, (x, y) in enumerate(centres or [(0.0, 0.0)])
    )
    return points.withColumn(
        "nearest", expr(f"array_min(array({candidates_sql}))")
    ).select(*points.columns, "nearest.*")
