"""Read and write a tokenized corpus as binary shards that a trainer can memory-map.

Each shard is little-endian and contains, in order:

- the concatenated token ids of its documents, as 16-bit integers if the vocabulary fits and 32-bit otherwise;
- the document offsets, from 0 through the total token count, Elias-Fano encoded;
- each ``doc_id`` relative to the first, also Elias-Fano encoded;
- a fixed-size footer with the sizes of these sections.

The offset index takes about 12 bits per document instead of 64. The ``manifest`` Parquet table lists the
shards in order, each with its global token offset.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from streetloom.llm.elias_fano import EliasFano
from streetloom.llm.files import create_file, open_file, create_output_folder
from streetloom.llm.texts import unflatten_bytes, flatten_bytes, runs, iter_text_slices
from streetloom.llm.tokenizing import ID_TYPE, SLICE_BYTES, Encoder, cache_per_worker
from streetloom.operators.ordering import running_totals
from streetloom.operators.skew import shuffle_partitions
from streetloom.runtime import materialize, scratch_scope
from streetloom.sources.filesystem import SharedPath

_MANIFEST = "manifest"
_MAGIC = b"TOKENS01"
# Footer fields: byte sizes of the token id, offset and doc_id sections; first doc_id; bytes per token id; magic.
_FOOTER = "<QIIqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_IDS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``end_id`` to each document, and write shards in ascending ``doc_id`` order.

    Returns the manifest ``(file, n_documents, n_tokens, start)``. Each task starts a new shard after about
    ``shard_tokens`` tokens, without splitting documents. Null text is treated as empty. Every row is written: null
    ``doc_id`` values sort first, and duplicates are adjacent in a deterministic order. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder, _MANIFEST)
    get_encoder = cache_per_worker(spark, Encoder, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = np.dtype(
            "<u2" if max(get_encoder().highest_id, end_id) < 1 << 16 else "<u4"
        )
        chunks = _encoded_chunks(batches, get_encoder(), end_id, shard_tokens)
        for shard_index, shard_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
            yield _write_shard(
                folder, shard_index, (chunk[1:] for chunk in shard_chunks), id_type
            )

    sort_keys = ["doc_id", "tie"]
    rows = documents.select(
        col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope():
        shards = materialize(
            sorted_rows.mapInArrow(
                write_partition, "file string, n_documents long, n_tokens long"
            )
        )
        running_totals(shards, ["file"], {"start": col("n_tokens")}).write.parquet(
            f"{folder}/{_MANIFEST}"
        )
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document as ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is its global token offset."""
    folder = SharedPath.of(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{folder}/{entry['file']}") as file:
                    yield from TokenShard(file).documents(entry["start"])

    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").repartition(
        shuffle_partitions(spark), "file"
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


class TokenShard:
    """Random access to the documents of one open shard. Only the two small indexes are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("not a whole token shard")
        tokens_size, offsets_size, doc_ids_size, self._first_doc_id, id_bytes, _ = (
            struct.unpack(_FOOTER, footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._bounds = EliasFano.from_bytes(file.read_at(offsets_size, tokens_size))
        self._names = EliasFano.from_bytes(
            file.read_at(doc_ids_size, tokens_size + offsets_size)
        )

    def __len__(self) -> int:
        return self._bounds.n_values - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``, using two Elias-Fano selects and one read."""
        return self._ids(*self._bounds.take(np.array([position, position + 1])))

    def documents(self, shard_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches. ``shard_offset`` is the shard's global token offset."""
        offsets = self._bounds.take(np.arange(len(self) + 1)).view(np.int64)
        non_null_doc_ids = (
            self._names.take(np.arange(self._names.n_values)).view(np.int64)
            + self._first_doc_id
        )
        doc_ids = pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_doc_ids), pa.int64()),
                pa.array(non_null_doc_ids),
            ]
        )
        for row_slice in runs(offsets, _IDS_PER_READ):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            ids = unflatten_bytes(
                self._ids(bounds[0], bounds[-1]).astype(ID_TYPE),
                (bounds - bounds[0]) * ID_TYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": shard_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": ids,
                }
            )

    def _ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at(int(end - start) * id_bytes, int(start) * id_bytes),
            self._id_type,
        )


def _encoded_chunks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[int, pa.Array, pa.BinaryArray]]:
    """Yield ``(shard_index, doc_ids, token_ids)`` for each slice of documents. Shard indices are local to the task."""
    n_tokens = 0
    for batch in batches:
        for row_slice, texts in iter_text_slices(
            batch["text"], min(SLICE_BYTES, shard_tokens)
        ):
            token_ids = encoder.encode(texts, end_id)
            yield n_tokens // shard_tokens, batch["doc_id"][row_slice], token_ids
            n_tokens += token_ids.total_values_length // ID_TYPE.itemsize


def _write_shard(
    folder: str,
    shard_index: int,
    chunks: Iterator[tuple[pa.Array, pa.BinaryArray]],
    id_type: np.dtype,
) -> pa.RecordBatch:
    file_name, file = create_file(folder, shard_index, ".tokens")
    doc_id_arrays, lengths = [], []
    with file:
        for chunk_doc_ids, token_ids in chunks:
            data, byte_offsets = flatten_bytes(token_ids)
            file.write(data.view(ID_TYPE).astype(id_type))
            doc_id_arrays.append(np.array(chunk_doc_ids.drop_null()))
            lengths.append(np.diff(byte_offsets) // ID_TYPE.itemsize)
        offsets = np.cumulative_sum(np.concatenate(lengths), include_initial=True)
        doc_ids = np.concatenate(doc_id_arrays)
        first_doc_id = doc_ids[0] if len(doc_ids) else 0
        indexes = [
            EliasFano.of(values.view(np.uint64)).to_bytes()
            for values in (offsets, doc_ids - first_doc_id)
        ]
        section_sizes = offsets[-1] * id_type.itemsize, *map(len, indexes)
        file.write(
            b"".join(
                [
                    *indexes,
                    struct.pack(
                        _FOOTER, *section_sizes, first_doc_id, id_type.itemsize, _MAGIC
                    ),
                ]
            )
        )
    return pa.record_batch(
        {
            "file": [file_name],
            "n_documents": [len(offsets) - 1],
            "n_tokens": offsets[-1:],
        }
    )
