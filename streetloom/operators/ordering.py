"""Order-dependent columns for tables and groups of any size.

A plain window sends a whole group to one task. Here a table or hot group is range-partitioned into slices.
Each slice is windowed independently, and one summary row per slice propagates values across slice boundaries.
Slices are materialized before they are summarised, because every job resamples the range bounds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from streetloom.operators.skew import Groups
from streetloom.runtime import materialize

# monotonically_increasing_id() stores the row's position within its partition in these bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1
_IDS_PER_RUN_BITS = 20


def first_by(
    df: DataFrame, keys: Sequence[str], order_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the minimum ``order_column`` for each key, along with any ``extra_aggs``.

    ``order_column`` must be unique within each key. Unlike a ranking window, this uses map-side aggregation,
    so hot keys are deduplicated before the shuffle.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    grouped = df.groupBy(*keys)
    # Spark uses hash aggregation only when all aggregation state is fixed-width. Otherwise one struct is cheapest.
    if all(
        isinstance(field.dataType, NumericType | BooleanType) for field in value_fields
    ):
        return grouped.agg(
            *(
                min_by(field.name, order_column).alias(field.name)
                for field in value_fields
            ),
            *extra_aggs,
        )
    first_row = min_by(struct(*(field.name for field in value_fields)), order_column)
    return (
        grouped.agg(first_row.alias("_first"), *extra_aggs)
        .select("*", "_first.*")
        .drop("_first")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order as ``output_column``, restarting per ``by`` group."""
    if by:
        return scan(df, by, order_by, totals={output_column: lit(1)})
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), output_column: local_index}
        )
    )
    offsets = _totals_before_slice(sliced_df, {output_column: lit(1)})
    return sliced_df.withColumn(
        output_column, col(output_column) + offsets[output_column]
    ).drop("_slice")


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of each of ``totals`` over all preceding rows of the table, or of the ``by`` group."""
    if by:
        return scan(df, by, order_by, totals=totals)
    sliced_df = _with_slice_id(df.withColumns(dict(totals)), order_by)
    offsets = _totals_before_slice(sliced_df, {name: col(name) for name in totals})
    local_totals = _ScanColumns(list(totals), [], []).over(
        sliced_df, ["_slice"], order_by
    )
    return local_totals.withColumns(
        {name: col(name) + offsets[name] for name in totals}
    ).drop("_slice")


def scan(
    df: DataFrame,
    by: Sequence[str] | Groups,
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add columns computed from the preceding or following rows in each group. Keys must not be null.

    Args:
        totals: new columns holding the sum of a value over the preceding rows, 0 for the first row.
        previous: new columns holding the last non-null value among the preceding rows.
        following: new columns holding the first non-null value among the following rows.
    """
    totals = totals or {}
    previous = previous or {}
    following = following or {}
    columns = _ScanColumns(list(totals), list(previous), list(following))
    values_df = df.withColumns({**totals, **previous, **following})
    groups = Groups.of(df, by)
    if groups.hot is None:
        return columns.over(values_df, groups.by, order_by)
    regular_df, hot_df = groups.split(values_df)
    return columns.over(regular_df, groups.by, order_by).unionByName(
        columns.over_slices(hot_df, groups.by, order_by)
    )


def aggregate_sorted_ids(
    df: DataFrame,
    by: Sequence[str],
    id_column: str,
    count_column: str,
    list_column: str,
) -> DataFrame:
    """Return each group's id count and a comma-separated string of its ids in ascending order.

    Ids are sorted and formatted in range buckets, so the final task for a hot group only concatenates strings.
    """
    buckets = df.groupBy(
        *by, shiftright(id_column, _IDS_PER_RUN_BITS).alias("_run")
    ).agg(
        count(id_column).alias("_n"),
        array_join(
            sort_array(collect_list(id_column)).cast("array<string>"), ","
        ).alias("_text"),
    )
    bucket_strings = sort_array(collect_list(struct("_run", "_text")))["_text"]
    return buckets.groupBy(*by).agg(
        F.sum("_n").alias(count_column),
        array_join(bucket_strings, ",").alias(list_column),
    )


@dataclass(frozen=True)
class _ScanColumns:
    """Column names for a scan. Each column holds the row's input value and is overwritten with the scan result."""

    totals: list[str]
    previous: list[str]
    following: list[str]

    def over(
        self, df: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in self.totals
            }
            | {
                name: expr(f"lag({name}) IGNORE NULLS").over(window)
                for name in self.previous
            }
            | {
                name: expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in self.following
            }
        )

    def over_slices(
        self, df: DataFrame, by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        keys = [*by, "_slice"]
        lag_lead_columns = self.previous + self.following
        sliced_df = _with_slice_id(df, [*by, *order_by])
        sort_keys = {
            name: when(col(name).isNotNull(), struct(*order_by))
            for name in lag_lead_columns
        }
        summaries = sliced_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in self.totals),
            *(max_by(name, sort_keys[name]).alias(name) for name in self.previous),
            *(min_by(name, sort_keys[name]).alias(name) for name in self.following),
        )
        # Safe to broadcast: at most one row per hot key plus one per slice, regardless of data size.
        boundary_values = self.over(summaries, by, ["_slice"]).select(
            *keys, struct(*self.totals, *lag_lead_columns).alias("_in")
        )
        return (
            self.over(sliced_df, keys, order_by)
            .join(broadcast(boundary_values), keys)
            .withColumns(
                {name: col(name) + col("_in")[name] for name in self.totals}
                | {name: coalesce(name, col("_in")[name]) for name in lag_lead_columns}
            )
            .drop("_slice", "_in")
        )


def _with_slice_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_slice``, the range partition id in sort order. Duplicate rows are salted with their source partition id."""
    partitioned_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *order_by, "_slice"
    )
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def _totals_before_slice(
    sliced_df: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the sum of each value over all preceding slices. Collects one row per slice to the driver."""
    summary = sliced_df.groupBy("_slice").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums = {row["_slice"]: row for row in summary.collect()}
    offsets = {}
    for name in values:
        slice_totals = (
            (sums[i][name] or 0) if i in sums else 0
            for i in range(max(sums, default=0))
        )
        prefix_sums = split(
            lit(",".join(map(str, accumulate(slice_totals, initial=0)))), ","
        )
        offsets[name] = prefix_sums.cast(
            f"array<{summary.schema[name].dataType.simpleString()}>"
        )[col("_slice")]
    return offsets
