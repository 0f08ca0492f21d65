"""Packing of documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces are hash-partitioned into pools, so every pool has about the same length distribution as the corpus. Each pool
is packed with best-fit decreasing and then improved by exchanges (see :mod:`streetloom.llm.bins`).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from streetloom.llm.bins import best_fit_decreasing, improve_by_exchange
from streetloom.llm.texts import unflatten_bytes, flatten_bytes, iter_text_slices
from streetloom.llm.tokenizing import ID_TYPE, SLICE_BYTES, Encoder, cache_per_worker
from streetloom.operators.skew import Groups, shuffle_partitions
from streetloom.runtime import materialize_and_count

CAPACITY = 2048


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, token_ids)``, where ``start`` is the piece's token offset in the
    document. A null or empty text yields one piece containing only ``end_id``. Every row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = cache_per_worker(documents.sparkSession, Encoder, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], SLICE_BYTES):
                yield _pieces(
                    batch["doc_id"][rows], get_encoder().encode(texts, end_id), capacity
                )

    rows = documents.select(col("doc_id").cast("long"), "text")
    return rows.mapInArrow(
        chunk_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = 20_000
) -> DataFrame:
    """Bin-pack pieces into as few sequences as can be found, adding or replacing ``sequence_id`` and ``offset``.

    Only ``length`` is interpreted; other columns are passed through. Duplicate rows are separate pieces, a null
    length is treated as 0, and a length below 0 or above ``capacity`` raises an error. A task holds about
    ``pool_pieces`` lengths at once. Pools are packed independently, so each rounds up to a whole number of sequences.
    """
    spark = pieces.sparkSession
    wrapped = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    key_cols = {"key": monotonically_increasing_id(), "lot": xxhash64("row")}
    keyed_pieces, n_pieces = materialize_and_count(wrapped.withColumns(key_cols))
    lengths = keyed_pieces.select(
        *key_cols, coalesce("row.length", lit(0)).alias("length")
    )
    hash_groups = Groups(lengths, ["lot"])
    if hash_groups.hot is not None:
        regular_rows, hot_rows = hash_groups.split(lengths)
        lengths = regular_rows.unionByName(hot_rows.withColumn("lot", xxhash64("key")))
    n_pools = max(1, ceil(n_pieces / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        bin_index, offset = _assign_bins(
            pool["length"].to_numpy(), pool["lot"].to_numpy(), capacity
        )
        sequence_id = bin_index * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"key": pool["key"], "sequence_id": sequence_id, "offset": offset}
        )

    pools = lengths.withColumn("pool", pmod("lot", lit(n_pools))).repartition(
        shuffle_partitions(spark), "pool"
    )
    assignments = pools.groupBy("pool").applyInArrow(
        pack_pool, "key long, sequence_id long, offset long"
    )
    return keyed_pieces.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, token_ids, doc_ids, offsets)`` rows.

    The offsets mark piece boundaries for building attention masks.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.BinaryArray, capacity: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(token_ids)
    doc_offsets = byte_offsets // ID_TYPE.itemsize
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    doc_index = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
    )
    piece_offsets = np.append(
        doc_offsets[doc_index] + piece_index * capacity, doc_offsets[-1]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": np.diff(piece_offsets),
            "token_ids": unflatten_bytes(data, piece_offsets * ID_TYPE.itemsize),
        }
    )


def _assign_bins(
    lengths: np.ndarray, row_hashes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each piece. Ties between equal lengths are broken by ``row_hashes``."""
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"a piece's length must be from 0 to {capacity}")
    bins = improve_by_exchange(
        best_fit_decreasing(lengths.tolist(), capacity), capacity
    )
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    slot_bins = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    global_offsets = np.cumsum(slot_sizes) - slot_sizes
    slot_offsets = (
        global_offsets - global_offsets[np.searchsorted(slot_bins, slot_bins)]
    )
    slot_index = np.empty(len(lengths), np.int64)
    slot_index[np.lexsort([row_hashes, lengths])] = np.argsort(slot_sizes, stable=True)
    return slot_bins[slot_index], slot_offsets[slot_index]
