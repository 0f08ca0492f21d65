"""Versioned output tables under a root directory, with atomic overwrites.

Each write goes to a new version directory, such as ``<root>/<name>/v000001``, and commits by publishing a marker
file with the schema, row count, properties such as the SRID, and data directories. Readers use the latest
marker. As a result they never see partial writes, a job can overwrite a table it is reading, and a failed write
leaves the previous version intact. Tables that receive upserts are partitioned into hash buckets, and the marker
of a merge still references the existing directories of unaffected buckets.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from streetloom.operators.skew import shuffle_partitions
from streetloom.runtime import GEOMETRY_ENCODING, observe_counts, new_shared_dir
from streetloom.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

_MARKER = "_table.json"
_COMMITS = "_commits"
_BUCKET = "_bucket"
_TABLE_NAME = re.compile(r"[A-Za-z0-9][\w.-]*")
_VERSION_NAME = re.compile(r"v\d+")
# Compact this many appended directories of the same size tier into one, so each row is rewritten O(log n) times.
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class TableInfo:
    """Metadata from a committed table's marker file. ``versions`` lists its data directories."""

    schema: dict[str, Any]
    file_format: str = "parquet"
    versions: list[str] = field(default_factory=list)
    n_rows: int = 0
    properties: dict[str, Any] = field(default_factory=dict)
    bucket_by: list[str] = field(default_factory=list)
    n_buckets: int = 0
    own_version: str | None = None
    commit: str | None = None

    def bucket(self) -> Column:
        return pmod(xxhash64(*map(expr, self.bucket_by)), lit(self.n_buckets))


class TableStore:
    """Manages the tables under ``root`` (default: a new shared directory). Supports one writer per table at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = SharedPath.of(spark, root or new_shared_dir(spark, "tables"))
        self._open_commit: str | None = None
        self._begun: dict[str, list[str]] = defaultdict(list)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit. On failure, other readers see none of them."""
        if self._open_commit:
            yield
            return
        self._open_commit = uuid.uuid4().hex
        try:
            yield
            (self.root / _COMMITS / self._open_commit).publish_text("")
        finally:
            self._open_commit = None

    def info(self, name: str) -> TableInfo | None:
        """Return the metadata of the latest table version visible to this store, or ``None`` if there is none."""
        for version in reversed(self._versions(name)):
            marker = self._table(name) / version / _MARKER
            if marker.exists():
                info = TableInfo(**json.loads(marker.read_text()))
                if (
                    info.commit in (None, self._open_commit)
                    or (self.root / _COMMITS / info.commit).exists()
                ):
                    return info
        return None

    def read(self, name: str) -> DataFrame:
        return self._load(name, self._finished(name))

    def read_keys(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on all of their columns, scanning only the buckets for those keys."""
        info = self._finished(name)
        return self._load(name, _prune_buckets(info, keys)).join(
            keys, keys.columns, "left_semi"
        )

    def folders(self, name: str) -> list[str]:
        """Return the URIs of the table's current data directories, for use by external tools."""
        return self._folders(name, self._finished(name))

    def begin(self, name: str) -> str:
        """Create the table's next version. It is not visible to readers until :meth:`write` commits it."""
        existing = self._versions(name)
        version = f"v{int(existing[-1][1:]) + 1 if existing else 1:06d}"
        (self._table(name) / version).make_folder()
        self._begun[name].append(version)
        return version

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        rows_per_file: int = 0,
        version: str | None = None,
        tallies: Mapping[str, Column] | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Overwrite the table with ``df``, save ``properties`` in its metadata, and return the stored rows.

        ``bucket_by`` lists the columns or SQL expressions to hash-partition by, with one bucket per shuffle
        partition of the session. ``tallies`` maps additional property names to conditions; each property records
        the number of matching rows.
        """
        bucket_spec = (
            {"bucket_by": list(bucket_by), "n_buckets": shuffle_partitions(self.spark)}
            if bucket_by
            else {}
        )
        empty_info = TableInfo(
            df.schema.jsonValue(), file_format, properties=properties, **bucket_spec
        )
        return self._add(
            name, empty_info, df, version, tallies, partition_by, rows_per_file
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        on: Sequence[str],
        replaced: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        **properties: Any,
    ) -> DataFrame:
        """Upsert ``df``, replacing the stored rows whose key appears in ``replaced`` (default: ``df``).

        Only the buckets for those keys are rewritten. The table is bucketed by the full merge key ``on``, unless
        ``bucket_by`` gives expressions over that key that co-locate keys that are updated together.
        """
        current = self.info(name)
        bucket_by = list(bucket_by or on)
        keys = (df if replaced is None else replaced).select(*on).distinct()
        if current is None or current.bucket_by != bucket_by:
            df = (
                df.unionByName(
                    self._load(name, current).join(keys, list(on), "left_anti")
                )
                if current
                else df
            )
            return self.write(name, df, bucket_by=bucket_by, **properties)
        affected = _prune_buckets(current, keys)
        base = self._without(
            name, replace(current, properties=properties), affected.versions
        )
        return self._add(
            name,
            base,
            df.unionByName(
                self._load(name, affected).join(keys, list(on), "left_anti")
            ),
        )

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch. Batches that were already written are skipped, so replays are idempotent."""
        current = self.info(name) or TableInfo(df.schema.jsonValue())
        if batch_id <= current.properties.get("batch_id", -1):
            return
        n_batches = current.properties.get("n_batches", 0) + 1
        n_levels = 0
        while n_batches % _COMPACTION_THRESHOLD ** (n_levels + 1) == 0:
            n_levels += 1
        base = replace(
            current,
            properties={
                **current.properties,
                "batch_id": batch_id,
                "n_batches": n_batches,
            },
        )
        if n_levels:
            to_compact = replace(
                current,
                versions=current.versions[-(_COMPACTION_THRESHOLD - 1) * n_levels :],
            )
            base = self._without(name, base, to_compact.versions)
            df = df.unionByName(self._load(name, to_compact))
        self._add(name, base, df)

    def prune(self, name: str) -> None:
        """Delete the versions written by this instance that the table no longer references.

        Call this only when no reader is using an older snapshot. Cleaning up versions from other runs is left to
        the owner of the directory.
        """
        if self._open_commit:
            raise RuntimeError(
                "the old versions are needed until the transaction has ended"
            )
        info = self._finished(name)
        referenced = {
            info.own_version,
            *(path.partition("/")[0] for path in info.versions),
        }
        for version in set(self._begun[name]) - referenced:
            (self._table(name) / version).remove()
            self._begun[name].remove(version)

    def warn_if_any(self, name: str, description: str) -> None:
        """Log a warning if the given error table is not empty."""
        if n_rows := self._finished(name).n_rows:
            log.warning("%d %s; see the table %s", n_rows, description, name)

    def _table(self, name: str) -> SharedPath:
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a valid table name: {name!r}")
        return self.root / name

    def _versions(self, name: str) -> list[str]:
        return sorted(
            filter(_VERSION_NAME.fullmatch, self._table(name).folders()),
            key=lambda v: int(v[1:]),
        )

    def _finished(self, name: str) -> TableInfo:
        info = self.info(name)
        if info is None:
            raise LookupError(f"no finished table {name!r} in {self.root.uri}")
        return info

    def _folders(self, name: str, info: TableInfo) -> list[str]:
        return [(self._table(name) / version).uri for version in info.versions]

    def _without(self, name: str, info: TableInfo, versions: list[str]) -> TableInfo:
        remaining = sorted(set(info.versions) - set(versions))
        n_rows = (
            info.n_rows - self._load(name, replace(info, versions=versions)).count()
            if remaining
            else 0
        )
        return replace(info, versions=remaining, n_rows=n_rows)

    def _add(
        self,
        name: str,
        base: TableInfo,
        df: DataFrame,
        version: str | None = None,
        tallies: Mapping[str, Column] | None = None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Write ``df`` to a new version and publish a snapshot that combines it with the data in ``base``."""
        version = version or self.begin(name)
        version_dir = self._table(name) / version
        if base.bucket_by:
            df, partition_by = df.withColumn(_BUCKET, base.bucket()).hint(
                "rebalance", _BUCKET
            ), [_BUCKET]
        observed, observation = observe_counts(
            df, {"n_rows": lit(True), **(tallies or {})}
        )
        writer = observed.write.options(header=True, maxRecordsPerFile=rows_per_file)
        if base.file_format == "parquet":
            has_coordinates = any(
                dtype in ("float", "double") for _, dtype in df.dtypes
            )
            writer = writer.options(
                compression="zstd", **(GEOMETRY_ENCODING if has_coordinates else {})
            )
        writer.save(
            version_dir.uri, base.file_format, "append", list(partition_by) or None
        )

        counts = dict(observation.get)
        new_dirs = (
            [f"{version}/{bucket}" for bucket in version_dir.folders()]
            if base.bucket_by
            else [version]
        )
        info = replace(
            base,
            versions=base.versions + new_dirs,
            n_rows=base.n_rows + counts.pop("n_rows"),
        )
        info = replace(
            info,
            properties=base.properties | counts,
            own_version=version,
            commit=self._open_commit,
        )
        self._finish(name, version, info)
        return self._load(name, info)

    def _finish(self, name: str, version: str, info: TableInfo) -> None:
        (self._table(name) / version / _MARKER).publish_text(json.dumps(asdict(info)))
        log.info("stored %s: %d rows", name, info.n_rows)

    def _load(self, name: str, info: TableInfo) -> DataFrame:
        schema = StructType.fromJson(info.schema)
        reader = (
            self.spark.read.format(info.file_format)
            .schema(schema)
            .option("header", True)
        )
        return reader.load(self._folders(name, info)).select(
            *(f"`{column}`" for column in schema.names)
        )


def _prune_buckets(info: TableInfo, keys: DataFrame) -> TableInfo:
    """Restrict ``info`` to the buckets that may contain ``keys``. Collects at most one id per bucket to the driver."""
    if not info.bucket_by:
        return info
    schema = StructType.fromJson(info.schema)
    typed_keys = keys.select(
        *(col(name).cast(schema[name].dataType.simpleString()) for name in keys.columns)
    )
    bucket_dirs = {
        f"{_BUCKET}={bucket_id}"
        for (bucket_id,) in typed_keys.select(info.bucket()).distinct().collect()
    }
    return replace(
        info,
        versions=[
            path for path in info.versions if path.partition("/")[2] in bucket_dirs
        ],
    )
