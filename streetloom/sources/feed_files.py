"""Read and write feeds stored as directories of CSV files.

Each directory under the root is one feed. A ``.txt`` file at any depth maps to a table by the part of its name
before the first dot, so ``archive/stops.old.txt`` also belongs to ``stops``. A file is identified by
``feed_name`` and ``file_path``, its path relative to the feed directory.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from streetloom.operators.skew import limit, shuffle_partitions
from streetloom.runtime import materialize, new_shared_dir, release
from streetloom.sources.filesystem import SharedPath, resolve_filesystem
from streetloom.sources.records import (
    FILE_KEY,
    assemble_records,
    validate_records,
    table_name,
)
from streetloom.sources.schemas import DEFAULT_SCHEMAS, SKIPPED_TABLES, Schemas


class FeedFolders:
    """Reader for the feeds under ``root``, optionally limited to ``feeds``. Tables in ``skip`` are not read."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Schemas = DEFAULT_SCHEMAS,
        skip: Sequence[str] = SKIPPED_TABLES,
        feeds: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schemas = schemas
        self.skip = tuple(skip)
        self.feeds = tuple(feeds)
        self.root = SharedPath.of(spark, root).uri
        self.tables = [table for table in schemas if table not in self.skip]

    def entries(self) -> DataFrame:
        """Recursively list the feed directories as ``(feed_name, file_path, n_bytes)``.

        Directories have a null size, and each feed's top-level directory has an empty path.
        Listing runs on executors, one feed at a time. Spark's file sources would omit empty and hidden files.
        """
        root, selected_feeds = self.root, self.feeds
        feeds = self.spark.range(0, 1, 1, 1).mapInArrow(
            lambda _: _list_feeds(root, selected_feeds), "feed_name string"
        )
        return feeds.repartition(
            shuffle_partitions(self.spark), "feed_name"
        ).mapInArrow(
            lambda batches: _list_entries(root, batches),
            "feed_name string, file_path string, n_bytes long",
        )

    def files(self, entries: DataFrame | None = None) -> DataFrame:
        """List the ``.txt`` files with their ``table_name`` and ``status``: ``load``, ``skipped`` or ``undeclared``."""
        entries = self.entries() if entries is None else entries
        table_col = col("table_name")
        status = when(table_col.isin(self.tables), "load").when(
            table_col.isin(list(self.skip)), "skipped"
        )
        return (
            entries.withColumn("table_name", table_name(col("file_path")))
            .filter("table_name IS NOT NULL AND n_bytes IS NOT NULL")
            .select(
                "file_path",
                "feed_name",
                "table_name",
                status.otherwise("undeclared").alias("status"),
                "n_bytes",
            )
        )

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Read the lines of the :meth:`files` marked ``load``, each with its ``split`` offset and index in that split.

        Tasks read the listed files one split at a time. Spark's text source would list them all again on the driver,
        skip directories whose names start with a dot or an underscore, and fail on paths containing a colon.
        """
        root = self.root
        split_size = limit(self.spark, "fileSplitBytes")
        files = (self.files() if files is None else files).filter(
            "status = 'load' AND n_bytes > 0"
        )
        splits = files.selectExpr(
            *FILE_KEY,
            "table_name",
            f"explode(sequence(0L, n_bytes - 1, {split_size}L)) AS split",
        )
        texts = splits.repartition(
            shuffle_partitions(self.spark), *FILE_KEY, "split"
        ).mapInArrow(
            lambda batches: _read_splits(root, split_size, batches),
            f"{splits.schema.toDDL()}, text binary",
        )
        return texts.select(
            *splits.columns,
            expr(r"posexplode(split(string(text), '\n'))").alias("line_no", "line"),
        )

    def checked_records(self, files: DataFrame | None = None) -> DataFrame:
        """Validate and materialize the records in some or all :meth:`files`; see :func:`~.records.validate_records`."""
        lines = materialize(self.lines(files), self.spark)
        # Sort by table so that per-table reads can skip the other tables' row groups and pages.
        validated = materialize(
            validate_records(
                assemble_records(lines).sortWithinPartitions("table_name"), self.schemas
            )
        )
        release(lines)
        return validated


def unpack_files(files: DataFrame, root: str | None = None) -> str:
    """Extract an archive table ``(feed_name, file_path, file_text)`` into feed directories and return the root URI.

    Tasks write each file under a temporary name and rename it when complete, so task failures and retries are
    safe. A path that would escape its feed directory fails the job.
    """
    spark = files.sparkSession
    root_dir = SharedPath.of(spark, root or new_shared_dir(spark, "feeds"))
    root_dir.make_folder()
    uri = root_dir.uri
    repartitioned = files.select(*FILE_KEY, "file_text").repartition(
        shuffle_partitions(spark), *FILE_KEY
    )
    written_paths = repartitioned.mapInArrow(
        lambda batches: _write_files(uri, batches), "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return uri


def _list_feeds(root: str, selected_feeds: Sequence[str]) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    entries = (
        [] if selected_feeds else filesystem.get_file_info(fs.FileSelector(base_path))
    )
    feed_names = selected_feeds or [
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    ]
    yield pa.record_batch({"feed_name": pa.array(feed_names, pa.string())})


def _list_entries(
    root: str, feeds: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for feed in (name for batch in feeds for name in batch["feed_name"].to_pylist()):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{feed}", recursive=True)
        )
        paths = [
            "",
            *(entry.path.removeprefix(f"{base_path}/{feed}/") for entry in entries),
        ]
        sizes = pa.array([None, *(entry.size for entry in entries)], pa.int64())
        yield pa.record_batch(
            {"feed_name": [feed] * len(paths), "file_path": paths, "n_bytes": sizes}
        )


def _read_splits(
    root: str, split_size: int, splits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a ``text`` column with the lines starting in each split, minus the trailing newline, or null if none."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in splits:
        texts, n_bytes = [], 0
        for n_read, split in enumerate(batch.to_pylist(), 1):
            with filesystem.open_input_file(
                f"{base_path}/{split['feed_name']}/{split['file_path']}"
            ) as file:
                texts.append(
                    _read_lines_in_range(
                        io.BufferedReader(file),
                        split["split"],
                        split["split"] + split_size,
                    )
                )
            n_bytes += len(texts[-1] or b"")
            if n_bytes >= split_size or n_read == len(batch):
                yield batch[n_read - len(texts) : n_read].append_column(
                    "text", pa.array(texts, pa.binary())
                )
                texts, n_bytes = [], 0


def _read_lines_in_range(file: io.BufferedReader, start: int, end: int) -> bytes | None:
    if start:
        file.seek(start - 1)
        file.readline(end - start + 1)
    text = file.read(end - file.tell())
    if not text:
        return None
    text += b"" if text.endswith(b"\n") else file.readline()
    return text.removesuffix(b"\n").removeprefix(b"" if start else codecs.BOM_UTF8)


def _write_files(
    root: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for batch in files:
        for feed, path, text in zip(*batch.to_pydict().values()):
            if "/" in feed or {"", ".", ".."} & {feed, *path.split("/")}:
                raise ValueError(f"unsafe path {path!r} in feed {feed!r}")
            target_path = f"{base_path}/{feed}/{path}"
            parent_dir = posixpath.dirname(target_path)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            filesystem.create_dir(parent_dir)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(text.encode())
            filesystem.move(temp_path, target_path)
        yield batch.select(["file_path"])
