"""Elias-Fano encoding of a non-decreasing sequence, with a select index for random access (Vigna, 2013).

For ``n`` values up to ``u``, the low ``log2(u / n)`` bits of each are bit-packed. The high bits are stored in
unary: value ``i`` sets the bit at its high part plus ``i``. This takes about ``2 + log2(u / n)`` bits per value.
Reading value ``i`` requires finding the ``i``-th set bit, using an index of the position of every 256th set bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_ONES_PER_SAMPLE = 256
# Header fields: value count, bit width of the low parts, and word count of the high-bits array.
_HEADER = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_WORD, _SAMPLE = np.dtype("<u8"), np.dtype("<u4")


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of up to a billion unsigned 64-bit values."""

    n_values: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not fall")
        index = np.arange(len(values), dtype=np.uint64)
        low_bits = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        lows = _pack_bits(
            values & (1 << low_bits) - 1, index * low_bits, len(values) * low_bits
        )
        bit_positions = (values >> low_bits) + index
        highs = _pack_bits(
            np.ones_like(bit_positions),
            bit_positions,
            int(bit_positions.max(initial=0)),
        )
        return cls(
            len(values),
            low_bits,
            lows,
            highs,
            bit_positions[::_ONES_PER_SAMPLE].astype(_SAMPLE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n_values, low_bits, n_high_words = struct.unpack_from(_HEADER, data)
        words = np.frombuffer(
            data, _WORD, _n_words(n_values * low_bits) + n_high_words, _HEADER_BYTES
        ).copy()
        samples = np.frombuffer(data, _SAMPLE, offset=_HEADER_BYTES + words.nbytes)
        return cls(
            n_values, low_bits, words[:-n_high_words], words[-n_high_words:], samples
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER, self.n_values, self.low_bits, len(self.highs))
        return b"".join(
            [header, self.lows.tobytes(), self.highs.tobytes(), self.samples.tobytes()]
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes).astype(np.uint64)
        if (indexes >= self.n_values).any():
            raise IndexError(f"there are {self.n_values} values")
        word, bit = np.divmod(indexes * self.low_bits, np.uint64(64))
        low = (self.lows[word] >> bit | self.lows[word + 1] << 1 << 63 - bit) & (
            1 << self.low_bits
        ) - 1
        return self._select(indexes) - indexes << self.low_bits | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ``ranks``."""
        sample, to_skip = np.divmod(ranks, np.uint64(_ONES_PER_SAMPLE))
        word, bit = np.divmod(self.samples[sample], np.uint64(64))
        bits = self.highs[word] >> bit << bit
        pending = np.arange(len(ranks))
        while len(
            pending := pending[to_skip[pending] >= np.bitwise_count(bits[pending])]
        ):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word[pending] += 1
            bits[pending] = self.highs[word[pending]]
        positions = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & (1 << width) - 1)
            in_upper_half = (to_skip >= lower_popcount).astype(np.uint64)
            to_skip -= in_upper_half * lower_popcount
            bits >>= in_upper_half * width
            positions += in_upper_half * width
        return positions


def _n_words(n_bits: int) -> int:
    """Return the word count for ``n_bits``, plus a padding word so that two-word reads stay in bounds."""
    return n_bits // 64 + 2


def _pack_bits(
    fields: np.ndarray, bit_positions: np.ndarray, n_bits: int
) -> np.ndarray:
    words = np.zeros(_n_words(n_bits), _WORD)
    word, bit = np.divmod(bit_positions, np.uint64(64))
    np.bitwise_or.at(words, word, fields << bit)
    np.bitwise_or.at(words, word + 1, fields >> 1 >> 63 - bit)
    return words
