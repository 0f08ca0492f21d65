"""Shared scratch storage and concurrent job submission.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates lineage, tolerates
executor loss, and gives the optimizer accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from streetloom.sources.filesystem import SharedPath

_SCRATCH_NAME = f"streetloom-scratch-{uuid.uuid4().hex}"
_MAX_CONCURRENT_JOBS = 8

# Coordinates and ids have high cardinality, so a small dictionary page makes the writer fall back from dictionary
# encoding early. Parquet v2 then delta-encodes the ids, which is very compact when they are sorted.
GEOMETRY_ENCODING = {
    "parquet.dictionary.page.size": 32 * 1024,
    "parquet.writer.version": "v2",
}

_scratch_folders: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()
_current_scope: ContextVar[list[DataFrame]] = ContextVar("open_scope")


def get_shared_root(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode.

    On a cluster, a ``file:`` URI triggers a warning because it only works if every node mounts it at the same path.
    """
    sc = spark.sparkContext
    is_cluster = sc.master.partition("[")[0] != "local"
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if is_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streetloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    root = SharedPath.of(spark, checkpoint_dir)
    if is_cluster and root.uri.startswith("file:"):
        warnings.warn(
            f"spark.checkpoint.dir is {root.uri}, which every executor must have mounted",
            RuntimeWarning,
        )
    return root


def new_shared_dir(spark: SparkSession, label: str) -> str:
    """Return a unique shared directory URI, for use when the caller specifies no output path."""
    return (get_shared_root(spark) / f"streetloom-{label}-{uuid.uuid4().hex}").uri


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark`` (by default, the DataFrame's session).

    The table exists until it is released, its :func:`scratch_scope` closes, or the process exits.
    """
    spark = spark or rows.sparkSession
    scratch_root = get_shared_root(spark) / _SCRATCH_NAME
    scratch_root.make_temporary()
    table_dir = scratch_root / uuid.uuid4().hex
    rows.write.options(**GEOMETRY_ENCODING).parquet(table_dir.uri, compression="zstd")
    table = spark.read.schema(rows.schema).parquet(table_dir.uri)
    _scratch_folders[table] = table_dir
    _current_scope.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete :func:`materialize` results, which must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if table_dir := _scratch_folders.pop(table, None):
            table_dir.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the scratch tables created in this scope. All results must be stored elsewhere by then."""
    scratch_tables: list[DataFrame] = []
    token = _current_scope.set(scratch_tables)
    try:
        yield
    finally:
        _current_scope.reset(token)
        release(*scratch_tables)


def observe_counts(
    rows: DataFrame, conditions: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows matching each condition. Counts are available after the write."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *(count_if(cond).alias(name) for name, cond in conditions.items()),
        ),
        observation,
    )


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``where`` in a single pass."""
    observed, observation = observe_counts(
        rows, {"n": lit(True) if where is None else where}
    )
    return materialize(observed), observation.get["n"]


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent jobs concurrently and return their results in order. A failure cancels any queued jobs."""
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
