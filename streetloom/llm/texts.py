"""Helpers for vectorized processing of text columns in slices of a few megabytes, without splitting any text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SLICE_BYTES = 2 << 20


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to the :func:`iter_text_slices` slices of a string or binary column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, slice_bytes):
                yield func(texts)

    # Mark as nondeterministic so the optimizer does not duplicate this expensive call in each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def iter_text_slices(
    texts: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` of up to ``max_bytes``. Larger texts get their own slice; nulls become empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    for row_slice in runs(flatten_bytes(texts)[1], max_bytes):
        yield row_slice, texts[row_slice]


def runs(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch the items delimited by ``bounds`` into slices of total size up to ``max_size``, or one oversized item."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes and their offsets, from 0 through the total length."""
    _, offsets_buffer, data = values.buffers()
    dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets_buffer, dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concat_runs(values: pa.Array, run_bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive ``run_bounds`` without copying."""
    data, offsets = flatten_bytes(values)
    return unflatten_bytes(data, offsets[run_bounds])


def is_one_of(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_values``."""
    lookup_table = np.zeros(256, np.uint8)
    lookup_table[list(byte_values)] = 1
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def continuation_bytes(data: np.ndarray) -> np.ndarray:
    """Return the positions of UTF-8 continuation bytes."""
    return np.flatnonzero(data & 0xC0 == 0x80)


def count_between(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the sorted ``positions`` in each half-open interval between consecutive ``bounds``."""
    return np.diff(np.searchsorted(positions, bounds))


class Words:
    """The dictionary-encoded words of all ``texts``, in order, split on ASCII ``separators``.

    Attributes:
        data, bounds: text bytes and offsets, as returned by :func:`flatten_bytes`.
        starts, ends: byte offsets of each word in ``data``.
        firsts: index of each text's first word, followed by the total word count.
        codes: index of each word in ``vocabulary``, which holds the distinct words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        self.data, self.bounds = flatten_bytes(texts)
        in_word = ~is_one_of(self.data, separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.bounds)
        words = unflatten_bytes(
            self.data[in_word],
            np.cumulative_sum(self.ends - self.starts, include_initial=True),
        )
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.view(pa.string())

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
