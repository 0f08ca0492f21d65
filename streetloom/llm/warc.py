"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

Each record is a separate frame, which allows random access by offset. Small records compress poorly in isolation
because their headers and page template have no earlier data to reference. A dictionary trained on the archive's
own records provides that context. It is stored in a skippable frame at the start of each ``.warc.zst`` file, so
every file is self-contained. The ``index`` Parquet table holds the file, offset and length of every record.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from streetloom.llm.files import create_file, open_file, create_output_folder
from streetloom.operators.skew import Groups, lookup, shuffle_partitions
from streetloom.runtime import materialize_and_count, scratch_scope
from streetloom.sources.filesystem import SharedPath

_INDEX = "index"
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# A dictionary only helps at the start of a frame, so training payloads are truncated to this size.
_TRAINING_BYTES = 16_384
_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    training_records: int = 2_000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each ``(page_id, url, html)`` row as a WARC record and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response
    record and the rest become revisit records that reference it. A null ``html`` is written as an empty payload and
    a null ``url`` as ``about:blank``. Pages with a null id are never referenced, and duplicate rows produce
    duplicate records. Other columns are ignored.

    The dictionary is trained on at most ``training_records`` records and is omitted if there are too few to train
    on. Files roll over once they reach ``file_bytes``. ``captured_at`` is the timestamp of all records and defaults
    to the current time.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder, _INDEX)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    captures = payloads.selectExpr(
        "*", "sha2(payload, 256) AS digest", "length(payload) AS n_bytes"
    )
    with scratch_scope():
        digests, n_pages = materialize_and_count(captures.drop("payload"))
        originals = (
            digests.filter(col("n_bytes") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                count("*").alias("n"),
                expr("min(nvl2(page_id, struct(page_id, url), NULL)) AS first"),
            )
            .filter("n > 1")
            .select("digest", "first")
        )
        records = (
            lookup(captures, originals, Groups(digests, ["digest"]), "left")
            .withColumn("first", expr("if(page_id <=> first.page_id, NULL, first)"))
            .withColumn("payload", expr("if(first IS NULL, payload, binary(''))"))
        )
        dictionary = _train_dictionary(
            captures, n_pages, date, training_records, dictionary_bytes, level
        )
        index = records.mapInArrow(
            lambda batches: _write_files(
                batches, folder, date, dictionary, level, file_bytes
            ),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index.write.parquet(f"{folder}/{_INDEX}")
    return spark.read.parquet(f"{folder}/{_INDEX}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records by sequentially scanning every file in the index.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``. Revisit records have
    a null payload but report the size and SHA-256 of the original payload.
    """
    folder = SharedPath.of(spark, folder).uri

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for entry in _rows(batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                yield from _parse_records(
                    io.BufferedReader(
                        _read_decompressor(file).stream_reader(
                            file, read_across_frames=True
                        )
                    )
                )

    files = (
        spark.read.parquet(f"{folder}/{_INDEX}")
        .select("file")
        .distinct()
        .repartition(shuffle_partitions(spark))
    )
    return files.mapInArrow(
        lambda batches: _to_record_batches(scan_files(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_archives`, but read only the frames of the given index entries."""
    folder = SharedPath.of(entries.sparkSession, folder).uri

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for filename, file_entries in groupby(
            _rows(batches), key=lambda entry: entry["file"]
        ):
            with open_file(f"{folder}/{filename}") as file:
                decompress = _read_decompressor(file).decompress
                for entry in file_entries:
                    yield from _parse_records(
                        io.BytesIO(
                            decompress(file.read_at(entry["length"], entry["offset"]))
                        )
                    )

    byte_ranges = entries.select("file", "offset", "length").sortWithinPartitions(
        "file", "offset"
    )
    return byte_ranges.mapInArrow(
        lambda batches: _to_record_batches(read_frames(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _train_dictionary(
    captures: DataFrame,
    n_pages: int,
    date: str,
    n_records: int,
    dictionary_bytes: int,
    level: int,
) -> bytes:
    is_sampled = xxhash64("page_id", "url") / 2.0**64 + 0.5 <= n_records / max(
        n_pages, 1
    )
    sample = captures.filter(is_sampled).withColumn(
        "payload", substring("payload", 1, _TRAINING_BYTES)
    )
    records = sorted(
        _serialize_record(page, date)
        for page in sample.limit(n_records).toArrow().to_pylist()
    )
    size = min(dictionary_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            size, records, k=512, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_record(page: dict[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if its ``first`` field references an original."""
    original = page.get("first")
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['n_bytes']}\r\n\r\n"
    record_id, uri = _record_id_and_uri(page, page["digest"], date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if original:
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            _record_id_and_uri(original, page["digest"], date)
        )
        fields |= {
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
        fields["WARC-Profile"] = _REVISIT_PROFILE
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(page["payload"]),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode()
        + page["payload"]
        + b"\r\n\r\n"
    )


def _record_id_and_uri(page: dict[str, Any], digest: str, date: str) -> tuple[str, str]:
    """Return a page's record id and percent-encoded URI. The id is deterministic so that revisits can recompute it."""
    uri = quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)
    record_key = f"{uri} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", uri


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    dictionary: bytes,
    level: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    dictionary_frame = (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )

    def write_records(pages: Iterator[dict[str, Any]]) -> Iterator[dict[str, Any]]:
        for file_number, first_page in enumerate(pages):
            filename, file = create_file(folder, file_number, ".warc.zst")
            with file:
                offset = file.write(dictionary_frame)
                for page in chain([first_page], pages):
                    length, record_type = file.write(
                        compress(_serialize_record(page, date))
                    ), ("revisit" if page["first"] else "response")
                    yield dict(
                        zip(
                            _INDEX_SCHEMA.names,
                            (page["page_id"], record_type, filename, offset, length),
                        )
                    )
                    offset += length
                    if offset >= file_bytes:
                        break

    return _to_record_batches(write_records(_rows(batches)), _INDEX_SCHEMA)


def _read_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the file's dictionary, if any, leaving the file positioned at its first record."""
    magic, size = struct.unpack(
        _SKIPPABLE_HEADER, file.read(struct.calcsize(_SKIPPABLE_HEADER))
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        fields = _read_headers(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
        block.readline()
        page_id, refers_to = (
            fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(_read_headers(block)["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": block.read() if fields["WARC-Type"] == "response" else None,
        }


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line."""
    return dict(
        line.decode().split(": ", 1)
        for line in iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get("payload") or b"") + 1_000
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
