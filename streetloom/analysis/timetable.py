"""What a feed's timetable says about arrivals, service levels and speeds. Ids always compare exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    median,
    percentile_approx,
    row_number,
    struct,
)

from streetloom.functions.digests import estimate_distinct
from streetloom.functions.geometry import length
from streetloom.functions.times import parse_time_seconds, service_day
from streetloom.operators.ordering import scan
from streetloom.operators.skew import Groups, limit, lookup, lookup_large
from streetloom.runtime import materialize

# GTFS exception types.
SERVICE_ADDED, SERVICE_REMOVED = 1, 2

_MEDIAN_ACCURACY = 1000


def time_column_to_seconds(table: DataFrame, column: str) -> Column:
    """A time column in seconds after midnight, whether it is still text or already an interval."""
    return (
        parse_time_seconds(col(column))
        if dict(table.dtypes)[column] == "string"
        else col(column).cast("long")
    )


def trip_arrivals(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every arrival with its trip's route and service. Repeated rows multiply, and an unreadable time is null.

    This is published as a view, so it starts no job; a hot trip is left to adaptive execution.
    """
    arrivals = stop_times.select(
        "trip_id",
        time_column_to_seconds(stop_times, "arrival_time").alias("arrival_secs"),
    )
    return trips.select("trip_id", "route_id", "service_id").join(arrivals, "trip_id")


def get_service_days(calendar_dates: DataFrame) -> DataFrame:
    """``(service_id, service_date, service_day)`` for each real date on which a service is added and not removed."""
    kind = col("exception_type")
    return (
        calendar_dates.withColumnRenamed("date", "service_date")
        .groupBy("service_id", "service_date")
        .agg(
            count_if(kind == SERVICE_ADDED).alias("added"),
            count_if(kind == SERVICE_REMOVED).alias("removed"),
        )
        .filter("added > 0 AND removed = 0")
        .select(
            "service_id",
            "service_date",
            service_day(col("service_date")).alias("service_day"),
        )
        .filter("service_id IS NOT NULL AND service_day IS NOT NULL")
    )


def filter_trips_by_date(
    trips: DataFrame, calendar_dates: DataFrame, date: int
) -> DataFrame:
    """The rows of ``trips`` whose service runs on the ``yyyyMMdd`` date."""
    running = get_service_days(calendar_dates).filter(col("service_date") == date)
    return lookup(trips, running, ["service_id"], "left_semi")


def compute_daily_route_service(
    trips: DataFrame, calendar_dates: DataFrame, shape_lengths: DataFrame
) -> DataFrame:
    """Each route's distinct trips and vehicle distance on each day; ``shape_lengths`` is ``(shape_id, length_m)``.

    A trip under a single service cannot be counted twice on a day, so such trips are summed per route and
    service before the calendar multiplies them. Only trips under several services are expanded one by one.
    """
    key = ["route_id", "trip_id"]
    days = materialize(
        get_service_days(calendar_dates).select("service_id", "service_day")
    )
    runs = (
        trips.dropna(subset=[*key, "service_id"])
        .select(*key, "service_id", "shape_id")
        .distinct()
    )
    runs = materialize(
        lookup(runs, shape_lengths, Groups(trips, ["shape_id"]), "left").fillna(
            0.0, ["length_m"]
        )
    )
    per_trip = runs.groupBy(*key).agg(
        F.min("service_id").alias("service_id"),
        F.max("service_id").alias("last_service"),
        F.sum("length_m").alias("distance_m"),
    )
    simple = (
        per_trip.filter("service_id = last_service")
        .groupBy("route_id", "service_id")
        .agg(count("*").alias("n_trips"), F.sum("distance_m").alias("distance_m"))
        .join(days, "service_id")
        .drop("service_id")
    )
    shared = (
        runs.join(per_trip.filter("service_id != last_service"), key, "left_semi")
        .join(days, "service_id")
        .select("service_day", *key, "shape_id", "length_m")
        .distinct()
        .groupBy("service_day", "route_id")
        .agg(
            count_distinct("trip_id").alias("n_trips"),
            F.sum("length_m").alias("distance_m"),
        )
    )
    totals = (F.sum(name).alias(name) for name in ("n_trips", "distance_m"))
    return simple.unionByName(shared).groupBy("service_day", "route_id").agg(*totals)


def compute_stop_headways(running_trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Each stop's number of departures, service span, longest gap, and the mean wait of a rider who just turns up.

    Departures are counted per second first, so even the busiest stop's window has at most one row per second.
    """
    departures = (
        lookup(
            stop_times,
            running_trips.select("trip_id").distinct(),
            ["trip_id"],
            "left_semi",
        )
        .select(
            "stop_id",
            "trip_id",
            time_column_to_seconds(stop_times, "departure_time").alias("secs"),
        )
        .dropna()
        .groupBy("stop_id", "secs")
        .agg(count_distinct("trip_id").alias("n"))
    )
    in_order = Window.partitionBy("stop_id").orderBy("secs")
    gaps = departures.withColumn("gap", col("secs") - lag("secs").over(in_order))
    return gaps.groupBy("stop_id").agg(
        F.sum("n").alias("n_departures"),
        F.min("secs").alias("first_secs"),
        F.max("secs").alias("last_secs"),
        expr("coalesce(max(gap), if(sum(n) > 1, 0, NULL)) AS longest_gap_secs"),
        expr("try_divide(sum(gap * gap), 2 * sum(gap)) AS mean_wait_secs"),
    )


def expand_frequencies(frequencies: DataFrame) -> DataFrame:
    """One row per run of a trip that is given by headway. Overlapping periods give a run once, at the least headway."""
    periods = frequencies.select(
        "trip_id",
        "headway_secs",
        time_column_to_seconds(frequencies, "start_time").alias("first"),
        (time_column_to_seconds(frequencies, "end_time") - 1).alias("last"),
    )
    return (
        periods.filter("trip_id IS NOT NULL AND headway_secs > 0 AND first <= last")
        .distinct()
        .withColumn(
            "start_secs", expr("explode(sequence(first, last, bigint(headway_secs)))")
        )
        .groupBy("trip_id", "start_secs")
        .agg(F.min("headway_secs").alias("headway_secs"))
        .withColumn(
            "run_no",
            row_number()
            .over(Window.partitionBy("trip_id").orderBy("start_secs"))
            .cast("long"),
        )
    )


def get_unambiguous_stop_times(stop_times: DataFrame, trips: Groups) -> DataFrame:
    """``(trip_id, stop_sequence, stop_id, arrival_secs, departure_secs)`` for every call that has only one version."""
    version = struct("stop_id", "arrival_time", "departure_time")
    return (
        trips.gather(
            stop_times.filter("trip_id IS NOT NULL AND stop_sequence IS NOT NULL")
        )
        .groupBy("trip_id", "stop_sequence")
        .agg(F.min(version).alias("call"), F.max(version).alias("rival"))
        .filter("call = rival")
        .select("trip_id", "stop_sequence", "call.*")
        .withColumns(
            {
                f"{event}_secs": time_column_to_seconds(stop_times, f"{event}_time")
                for event in ("arrival", "departure")
            }
        )
        .drop("arrival_time", "departure_time")
    )


def interpolate_arrivals(stop_times: DataFrame) -> DataFrame:
    """Space the calls between two timing points evenly. ``time_source`` is ``given``, ``filled`` or ``unknown``."""
    trips = Groups(stop_times, ["trip_id"])
    calls = get_unambiguous_stop_times(stop_times, trips).drop("departure_secs")
    ranked = scan(calls, trips, ["stop_sequence"], totals={"rank": lit(1)})
    timed = expr("if(arrival_secs IS NULL, NULL, struct(rank, arrival_secs AS secs))")
    framed = scan(
        ranked,
        trips,
        ["stop_sequence"],
        previous={"before": timed},
        following={"after": timed},
    )
    filled = "before.secs + floor((after.secs - before.secs) * (rank - before.rank) / (after.rank - before.rank))"
    return framed.withColumn("filled", expr(filled)).selectExpr(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "coalesce(arrival_secs, filled) AS arrival_secs",
        "CASE WHEN arrival_secs IS NOT NULL THEN 'given' WHEN filled IS NULL THEN 'unknown' ELSE 'filled' END"
        " AS time_source",
    )


def pair_consecutive_stop_times(stop_times: DataFrame) -> DataFrame:
    """Each call with the next one of its trip. ``secs`` is the time between them, and null if either has none."""
    trips = Groups(stop_times, ["trip_id"])
    following = {"next": struct("stop_id", "arrival_secs")}
    calls = scan(
        get_unambiguous_stop_times(stop_times, trips),
        trips,
        ["stop_sequence"],
        following=following,
    )
    return calls.filter("next IS NOT NULL").selectExpr(
        "trip_id",
        "stop_sequence",
        "departure_secs",
        "stop_id AS from_stop",
        "next.stop_id AS to_stop",
        "next.arrival_secs - departure_secs AS secs",
    )


def build_trip_hops(stop_times: DataFrame, positions: DataFrame) -> DataFrame:
    """Every move between consecutive calls whose stops both have a position and that takes some time.

    Columns: ``trip_id``, the first call's ``stop_sequence`` and ``departure_secs``, ``from_stop``, ``to_stop``,
    ``secs`` and the straight ``distance_m``.
    """
    hops = pair_consecutive_stop_times(stop_times)
    stops = Groups(stop_times, ["stop_id"])
    join = (
        lookup_large
        if positions.count() > limit(positions.sparkSession, "broadcastRows")
        else lookup
    )
    placed = join(
        hops.filter("secs > 0"),
        positions.toDF("from_stop", "x1", "y1"),
        stops.renamed("from_stop"),
    )
    placed = join(
        placed, positions.toDF("to_stop", "x2", "y2"), stops.renamed("to_stop")
    )
    return placed.select(*hops.columns, length().alias("distance_m"))


def compute_hop_speeds(hops: DataFrame) -> DataFrame:
    """The median running time and speed between each directed pair of stops.

    The exact median keeps one counter per distinct number of seconds, so its state is bounded for any pair.
    """
    pairs = hops.groupBy("from_stop", "to_stop").agg(
        count("*").alias("n_hops"),
        F.max("distance_m").alias("distance_m"),
        median("secs").alias("median_secs"),
    )
    return pairs.withColumn("speed_kmh", 3.6 * col("distance_m") / col("median_secs"))


def estimate_stop_service(stop_times: DataFrame) -> DataFrame:
    """Each stop's calls, with its distinct trips and median arrival from mergeable sketches, in one shuffle."""
    return (
        stop_times.filter("stop_id IS NOT NULL")
        .select(
            "stop_id",
            "trip_id",
            time_column_to_seconds(stop_times, "arrival_time").alias("secs"),
        )
        .groupBy("stop_id")
        .agg(
            count("*").alias("n_calls"),
            estimate_distinct("trip_id").alias("approx_trips"),
            percentile_approx("secs", 0.5, _MEDIAN_ACCURACY).alias("median_secs"),
        )
    )
