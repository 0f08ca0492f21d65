"""Median run times per stop pair are computed in a single shuffle."""

from __future__ import annotations

from streetloom.learning.run_times import predict_run_times
from tests.helpers import create_df, collect_sorted, get_shuffles

HOPS_SCHEMA = (
    "trip_id string, stop_sequence int, departure_secs long, from_stop string, to_stop string, secs long,"
    " distance_m double"
)


def test_medians_do_not_shuffle_by_duration(spark):
    hops = [
        (f"{hour}-{n}", 1, 3600 * hour, "a", "b", 10 * hour, 500.0)
        for hour in (8, 12)
        for n in range(20)
    ]
    predictions = predict_run_times(create_df(spark, hops, HOPS_SCHEMA))
    assert not any(
        "from_stop" in keys and "secs" in keys for keys, _ in get_shuffles(predictions)
    )
    assert (
        collect_sorted(predictions, "actual_secs", "predicted_secs")
        == [(80, 80)] * 20 + [(120, 120)] * 20
    )
