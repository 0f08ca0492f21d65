"""Building hops from stop times scales by adding partitions while keeping partition size constant."""

from __future__ import annotations

import pytest

from streetloom.analysis.timetable import build_trip_hops
from tests.helpers import (
    STOP_TIMES_SCHEMA,
    create_df,
    collect_sorted,
    get_shuffles,
    session_with_limits,
)


@pytest.mark.parametrize("hot_above", [6, 50_000])
def test_shuffle_partition_counts_scale_with_stop_time_count(spark, hot_above):
    session = session_with_limits(
        spark, taskRows=2, broadcastRows=1, groupRows=hot_above
    )
    n_trips = spark.sparkContext.defaultParallelism + 9
    stops = [("8:00:00", "8:00:00", "a", 1), ("8:01:00", "8:01:00", "b", 2)]
    stop_times = create_df(
        session,
        [(str(trip), *stop) for trip in range(n_trips) for stop in stops],
        STOP_TIMES_SCHEMA,
    )
    hops = build_trip_hops(
        stop_times,
        create_df(
            session, [("a", 0, 0), ("b", 30, 40)], "stop_id string, x double, y double"
        ),
    )
    assert {n_partitions for _, n_partitions in get_shuffles(hops)} == {n_trips}
    assert (
        collect_sorted(hops, "from_stop", "to_stop", "secs", "distance_m")
        == [("a", "b", 60, 50)] * n_trips
    )
