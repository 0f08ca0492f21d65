"""Check that salted joins and sliced windows match their plain equivalents and split hot keys across partitions."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from streetloom.operators.ordering import (
    aggregate_sorted_ids,
    number_rows,
    running_totals,
    scan,
)
from streetloom.operators.skew import Groups, balanced_join, lookup
from tests.helpers import create_df, collect_sorted


def create_skewed_df(spark, value_col: str, n_rows: int = 90):
    keys = ["hot", None, "hot", "rare", "hot", None]
    return create_df(
        spark,
        [(keys[i % 6] if i % 5 else f"k{i}", i % 40) for i in range(n_rows)],
        f"key string, {value_col} long",
    )


def test_groups_lists_only_hot_keys(spark, cramped):
    assert Groups(create_skewed_df(spark, "a"), ["key"]).hot is None
    assert {
        row[0].key
        for row in Groups(create_skewed_df(cramped, "a"), ["key"]).hot.collect()
    } == {"hot", "rare", None}


def test_balanced_join_matches_plain_join(cramped):
    left_df = create_skewed_df(cramped, "a")
    right_df = create_skewed_df(cramped, "b", 50)
    joined_df = balanced_join(left_df, right_df, ["key"])
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select(
                    "key", spark_partition_id()
                ).collect()
                if key == "hot"
            }
        )
        > 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(cramped, how):
    skewed_df = create_skewed_df(cramped, "a")
    lookup_df = create_df(
        cramped, [("hot", 1), ("k5", 2), (None, 3), ("unused", 4)], "key string, b long"
    )
    assert collect_sorted(lookup(skewed_df, lookup_df, ["key"], how)) == collect_sorted(
        skewed_df.join(lookup_df, "key", how)
    )


def test_scan_propagates_values_across_slices(either):
    rng = random.Random(1)
    groups = {
        "long": [rng.choice([None, None, None, i]) for i in range(60)],
        "mostly null": [7] + [None] * 70 + [9],
        "short": [1, None, 3],
        "single": [None],
    }
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    expected = []
    for key, i, value in rows:
        before, after = (
            [v for v in part if v is not None]
            for part in (groups[key][:i], groups[key][i + 1 :])
        )
        expected.append(
            (
                key,
                i,
                value,
                sum(before),
                before[-1] if before else None,
                after[0] if after else None,
            )
        )

    df, value = create_df(
        either, rng.sample(rows, len(rows)), "key string, i int, value long"
    ), col("value")
    scanned_df = scan(
        df,
        ["key"],
        ["i"],
        totals={"sum": value},
        previous={"before": value},
        following={"after": value},
    )
    assert collect_sorted(scanned_df) == sorted(expected)


def test_row_numbers_are_consecutive_and_ordered(either):
    values = random.Random(2).sample(range(-500, 500), 200)
    df = create_df(either, [(value,) for value in values], "value long")
    assert collect_sorted(number_rows(df, ["value"], "n")) == [
        (value, n) for n, value in enumerate(sorted(values))
    ]
    totals_df = running_totals(df, ["value"], {"total": col("value")})
    assert collect_sorted(totals_df) == list(
        zip(sorted(values), accumulate(sorted(values), initial=0))
    )
    assert number_rows(df.limit(0), ["value"], "n").collect() == []


def test_duplicate_rows_get_distinct_row_numbers(cramped):
    duplicates_df = create_df(cramped, [("a", 1)] * 50, "key string, i int")
    assert collect_sorted(number_rows(duplicates_df, ["i"], "n", by=["key"]), "n") == [
        (n,) for n in range(50)
    ]


def test_ids_are_aggregated_in_numeric_order(spark):
    ids = [10, 9, -3, 2**40, 2**21, -(2**30)]
    aggregated_df = aggregate_sorted_ids(
        create_df(spark, [("a", i) for i in ids], "key string, id long"),
        ["key"],
        "id",
        "n",
        "text",
    )
    assert collect_sorted(aggregated_df) == [("a", 6, ",".join(map(str, sorted(ids))))]
