"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a shuffle. It
does not help with a join against an aggregate on the same key, a key with moderate row counts on both sides but a
huge cross product, or a window. For those cases, hot keys are first detected from a sample. The sample affects only
partitioning, never results, and the plan is unchanged when there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

from streetloom.runtime import materialize_and_count

# Size thresholds above which work is split further. Override each in the session config as spark.streetloom.<name>.
LIMITS = {
    "groupRows": 50_000,  # rows per key in a window or a lookup
    "taskRows": 250_000,  # total rows sorted or aggregated per task
    "broadcastRows": 100_000,  # rows in a narrow table that is broadcast
    "joinKeyRows": 2_000,  # rows per key on either side of a many-to-many join
    "fileSplitBytes": 4 << 20,  # bytes per input split of a feed file
    "segmentCells": 8_192,  # grid cells along a segment that is replicated to all of them
    "stretchLegs": 512,  # legs of a line matched per search
    "linePartVertices": 32_768,  # vertices per row of a line table
    "linkNodes": 48,  # nodes on a link that is split within a single row
    "shortLineLinks": 512,  # links of a line that is compared with a stop by linear scan
    "graphBlockEdges": 100_000,  # edges that a task processes at once
    "skeletonEdges": 200_000,  # junction-to-junction edges that a task searches at once
}

_SAMPLED_ROWS_AT_LIMIT = 40
_MAX_HOT_KEYS = 20_000
_MAX_SALT_BUCKETS = 2_048


def limit(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(f"spark.streetloom.{name}", str(LIMITS[name])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds expensive work, which AQE must not coalesce by byte size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    rows: DataFrame, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by key, scaling the number of partitions with the row count.

    AQE sizes partitions by compressed bytes, which can put millions of narrow, similar rows in a single task.
    """
    n_partitions = -(-n_rows // limit(rows.sparkSession, "taskRows"))
    is_small = n_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*by) if is_small else rows.repartition(n_partitions, *by)


class Groups:
    """The grouping columns ``by`` and their hot keys in ``rows``.

    Operators that take key columns count their input rows per key. Pass an instance instead to reuse the counts,
    or to count a cheaper table with a similar key distribution. Set ``may_be_hot=False`` to skip detection when an
    earlier count has ruled out hot keys. ``size`` names the limit above which a key is hot.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        may_be_hot: bool = True,
        size: str = "groupRows",
    ) -> None:
        self.by, self._rows = list(by), rows
        self.hot = (
            _find_hot_keys([rows], by, limit(rows.sparkSession, size))
            if may_be_hot
            else None
        )

    @cached_property
    def n_rows(self) -> int:
        return self._rows.count()

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str] | Groups) -> Groups:
        return by if isinstance(by, Groups) else cls(rows, by)

    def renamed(self, *by: str) -> Groups:
        """Return a copy for a table whose key columns have different names."""
        groups = copy(self)
        groups.by = list(by)
        return groups

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if no key is hot, so that finer-grained aggregations and windows share one shuffle."""
        return (
            repartition_by_row_count(rows, self.by, self.n_rows)
            if self.hot is None
            else rows
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-hot keys and those with hot keys."""
        is_hot_key = struct(*self.by) == col("_key")
        return rows.join(self.hot, is_hot_key, "left_anti"), rows.join(
            self.hot, is_hot_key, "left_semi"
        )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str] | Groups, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one or very few rows per key, salting any hot keys.

    ``how`` may be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    groups = Groups.of(rows, on)
    if groups.hot is None:
        return rows.join(table, groups.by, how)
    left, right = (
        _add_salt(df, groups.hot, groups.by, i) for i, df in enumerate((rows, table))
    )
    return left.join(right, [*groups.by, "_salt"], how).drop("_salt")


def lookup_large(rows: DataFrame, table: DataFrame, groups: Groups) -> DataFrame:
    """Run an inner :func:`lookup` against a table too large to broadcast, with bounded partition sizes."""
    keys = groups.by
    if groups.hot is not None:
        rows, table = (
            _add_salt(df, groups.hot, groups.by, i)
            for i, df in enumerate((rows, table))
        )
        keys = [*keys, "_salt"]
    return (
        repartition_by_row_count(rows, keys, groups.n_rows)
        .join(repartition_by_row_count(table, keys, groups.n_rows), keys)
        .drop("_salt")
    )


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` against a narrow, usually small table. The table is counted, and broadcast if small enough.

    ``keys`` is an optional table for hot key detection that has about the same keys as ``rows`` but is cheaper to read.
    """
    table, n_rows = materialize_and_count(table)
    if n_rows <= limit(rows.sparkSession, "broadcastRows"):
        return rows.join(broadcast(table), list(on), how)
    return lookup(rows, table, Groups(rows if keys is None else keys, on), how)


def balanced_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], few_right: bool = False
) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key across multiple tasks.

    Both sides of a hot key are split into salt buckets, and each pair of buckets is joined separately. Set
    ``few_right`` to skip counting the right side when it has few rows per key by construction. Neither side is
    broadcast, because the optimizer's size estimates do not account for rows added by an ``explode``.
    """
    left, right, keys = _salt_join_inputs(left, right, on, few_right)
    return left.join(right.hint("merge"), keys).drop("_salt")


def balanced_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows of ``left``, which must be distinct, with a :func:`balanced_join` match satisfying ``condition``.

    Probing stops at a row's first match, so keys that are hot on both sides do not produce a cross product.
    """
    salted, right, keys = _salt_join_inputs(left, right, on, few_right=False)
    same_key = expr(" AND ".join(f"l.{key} = r.{key}" for key in keys))
    matched = salted.alias("l").join(
        right.hint("merge").alias("r"), same_key & condition, "left_semi"
    )
    return matched if salted is left else matched.drop("_salt").distinct()


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], few_right: bool
) -> tuple[DataFrame, DataFrame, list[str]]:
    spark = left.sparkSession
    hot_keys = _find_hot_keys(
        [left] if few_right else [left, right], on, limit(spark, "joinKeyRows")
    )
    if hot_keys is None:
        return left, right, list(on)
    keys = [*on, "_salt"]
    n_partitions = shuffle_partitions(spark)
    left, right = (
        _add_salt(df, hot_keys, on, i).repartition(n_partitions, *keys)
        for i, df in enumerate((left, right))
    )
    return left, right, keys


def _find_hot_keys(
    sides: Sequence[DataFrame], keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return each ``_key`` estimated to exceed ``max_rows`` rows on either side, or ``None`` if there are none.

    ``_shares`` holds the key's number of salt buckets for each side. Only the 20,000 most frequent keys are
    returned, which bounds the broadcast size. Any other key has less than 1/20,000 of the rows and is not salted.
    """
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    samples = (
        df.select(*keys, lit(i).alias("_side")).sample(fraction, seed=i)
        for i, df in enumerate(sides)
    )
    bucket_count_exprs = (
        f"int(greatest(1, least(ceil(count_if(_side = {i}) / {fraction * max_rows}D), {_MAX_SALT_BUCKETS})))"
        for i in (0, 1)
    )
    hot_keys = (
        reduce(DataFrame.unionByName, samples)
        .groupBy(*keys)
        .agg(
            count("*").alias("_weight"),
            expr(f"array({', '.join(bucket_count_exprs)}) AS _shares"),
        )
        .filter("array_max(_shares) > 1")
        .orderBy(desc("_weight"))
        .limit(_MAX_HOT_KEYS)
        .select(struct(*keys).alias("_key"), "_shares")
    )
    collected = hot_keys.toArrow()
    return (
        broadcast(hot_keys.sparkSession.createDataFrame(collected, hot_keys.schema))
        if len(collected)
        else None
    )


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], side: int
) -> DataFrame:
    """Assign each row to one salt bucket on its own side, and replicate it for every bucket on the other side."""
    own_bucket = pmod(
        F.hash(*rows.columns, spark_partition_id()),
        expr(f"coalesce(_shares[{side}], 1)"),
    )
    other_buckets = expr(f"explode(sequence(0, coalesce(_shares[{1 - side}], 1) - 1))")
    return (
        rows.join(hot_keys, struct(*on) == col("_key"), "left")
        .withColumn(f"_share_{side}", own_bucket)
        .withColumn(f"_share_{1 - side}", other_buckets)
        .select(
            *rows.columns, expr(f"_share_0 * {_MAX_SALT_BUCKETS} + _share_1 AS _salt")
        )
    )
