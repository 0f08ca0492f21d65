"""Run streaming queries with the available-now trigger and replay recorded data through them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, lit, percentile_approx

from streetloom.runtime import new_shared_dir, scratch_scope
from streetloom.sources.store import TableStore


def run_available_now(
    store: TableStore,
    name: str,
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all available data in ``stream`` with ``sink``, then stop.

    Offsets and state are checkpointed under the store's root, so the next call resumes where this one stopped.
    The last micro-batch is replayed after a failure, so ``sink`` must be idempotent. Its scratch tables are
    released after each micro-batch.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(scratch_scope()(sink))
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", (store.root / "checkpoints" / name).uri
    ).start().awaitTermination()


def split_into_batches(
    df: DataFrame, time_column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``n_batches`` consecutive time ranges with roughly equal row counts."""
    time = col(time_column)
    time_type = df.schema[time_column].dataType
    if n_batches < 2:
        return [df]
    quantiles = percentile_approx(
        time, [i / n_batches for i in range(1, n_batches)]
    ).cast("array<string>")
    bounds = [
        lit(bound).cast(time_type)
        for bound in df.agg(array_distinct(quantiles)).first()[0] or ()
    ]
    bound_filters = [lit(False), *(time <= bound for bound in bounds), lit(True)]
    return [
        df.filter(~previous & current) for previous, current in pairwise(bound_filters)
    ]


def replay(
    df: DataFrame,
    time_column: str,
    n_batches: int,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write recorded rows to a new directory one batch at a time, restarting ``job`` after each batch.

    ``job`` receives the directory as a streaming DataFrame. Returns its result after the final batch.
    """
    spark = df.sparkSession
    landing_dir = new_shared_dir(spark, "deliveries")
    for batch in split_into_batches(df, time_column, n_batches):
        batch.write.mode("append").parquet(landing_dir)
        result = job(spark.readStream.schema(df.schema).parquet(landing_dir))
    return result
