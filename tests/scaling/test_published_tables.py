"""Publishing a city's tables avoids unnecessary shuffles and storage overhead."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from streetloom.operators.lines import assemble_lines, concat_line_parts
from streetloom.plans.feed import store_feed
from streetloom.runtime import materialize
from tests.helpers import STOP_TIMES_SCHEMA, create_df, collect_sorted


def materialize_lines(spark, sizes):
    vertices = [
        (line_id, pos, pos, line_id)
        for line_id, size in enumerate(sizes)
        for pos in range(size)
    ]
    lines = assemble_lines(
        create_df(spark, vertices, "line_id long, pos long, x double, y double"),
        ["line_id"],
    )
    return materialize(lines.coalesce(1))


def test_single_part_lines_stay_in_input_partition(cramped):
    lines = concat_line_parts(materialize_lines(cramped, [3] * 20 + [11])).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted(lines, "line_id", "task")[:20] == [
        (line_id, 0) for line_id in range(20)
    ]


def test_reassembles_lines_with_any_number_of_parts(either):
    sizes = [1, 2, 4, 5, 6, 9, 10, 23]
    expected = [
        (line_id, [(pos, line_id) for pos in range(size)])
        for line_id, size in enumerate(sizes)
    ]
    assert (
        collect_sorted(concat_line_parts(materialize_lines(either, sizes))) == expected
    )


def test_sorted_ids_stored_with_coordinates_compress_below_one_bit_each(spark, store):
    (file,) = store.write(
        "points", spark.range(0, 100_000, 1, 1).selectExpr("id", "sqrt(id) AS x")
    ).inputFiles()
    assert (
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size
        < 100_000 / 8
    )
    assert pq.read_table(file)["id"].to_pylist() == list(range(100_000))


def test_unsorted_stop_times_are_stored_as_sorted_intervals(spark, store):
    stop_times = [
        ("t", time, time, "s", 1)
        for time in ("25:00:01", "9:00:00", "soon", "10:00:00")
    ]
    stored_df = store_feed(
        store,
        {"stop_times": create_df(spark, stop_times, STOP_TIMES_SCHEMA).repartition(3)},
    )["stop_times"]
    times = [
        row.arrival_time
        for file in sorted(stored_df.inputFiles())
        for row in spark.read.parquet(file).collect()
    ]
    assert times == [
        None,
        timedelta(hours=9),
        timedelta(hours=10),
        timedelta(hours=25, seconds=1),
    ]
