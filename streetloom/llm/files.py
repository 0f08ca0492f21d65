"""Task-level file I/O for formats that Spark does not support.

Each file name includes the task attempt id, and each job records its files in a manifest table committed by Spark.
Retried or speculative tasks therefore never overwrite output, and readers never see orphan files from lost executors.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from streetloom.sources.filesystem import SharedPath, resolve_filesystem


def create_output_folder(spark: SparkSession, folder: str, manifest_name: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if its manifest already exists."""
    root = SharedPath.of(spark, folder)
    if (root / manifest_name).exists():
        raise FileExistsError(f"{(root / manifest_name).uri} exists already")
    root.make_folder()
    return root.uri


def create_file(folder: str, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open an output file for this task and return its name and stream. Names sort by partition, then file index."""
    task_context = TaskContext.get()
    name = f"{task_context.partitionId():07d}-{file_index:05d}-{task_context.taskAttemptId()}{suffix}"
    filesystem, path = resolve_filesystem(f"{folder}/{name}")
    return name, filesystem.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
