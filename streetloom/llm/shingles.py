"""Shingle sets and hash-bucket signatures for Jaccard similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from streetloom.llm.texts import Words, iter_text_slices


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    n_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. Texts of 1 to ``n_words`` words have one shingle."""
        for _, text_slice in iter_text_slices(texts):
            words = Words(pc.ascii_lower(text_slice))
            vocab = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)
            )[words.codes]
            ngram_hashes = [word_hashes]
            for n in range(1, self.n_words):
                ngram_hashes.append(_mix64(ngram_hashes[-1][:-1]) + word_hashes[n:])
            for start, end in zip(words.firsts.tolist(), words.firsts[1:].tolist()):
                ngram_size = max(1, min(self.n_words, end - start))
                shingles = np.sort(
                    ngram_hashes[ngram_size - 1][start : end - ngram_size + 1]
                )
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return overlap * self.threshold.denominator >= self.threshold.numerator * (
            total_size - overlap
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys such that any two matching sets share at least one.

        Sets that differ in ``d`` elements differ in at most ``d`` hash buckets, so they share one of the ``d + 1``
        largest buckets of each. The bucket count doubles with each size class, so a set also emits keys for the
        smaller size classes that could contain a match.
        """
        size = len(shingles)
        keys = [np.empty(0, np.uint64)]
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        for size_class in range(
            max(min_match_size, 1).bit_length(), size.bit_length() + 1
        ):
            max_size = (1 << size_class) - 1
            n_buckets = (self._max_difference(max_size) + 1) * 9 // 8
            bounds = np.cumulative_sum(
                group_counts(shingles, n_buckets), include_initial=True
            )
            sums = np.cumulative_sum(_mix64(shingles), include_initial=True)[bounds]
            top_buckets = np.argsort(bounds[:-1] - bounds[1:], stable=True)[
                : self._max_difference(min(size, max_size)) + 1
            ]
            keys.append(
                sums[top_buckets + 1]
                - sums[top_buckets]
                + (top_buckets << 6 | size_class).astype(np.uint64)
            )
        return np.concatenate(keys).view(np.int64)

    def _max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any match."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )


def group_counts(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count the shingles in each bucket. Buckets are hash ranges, so they are contiguous in a sorted set."""
    return np.bincount(
        ((shingles >> 32) * n_buckets >> 32).view(np.int64), minlength=n_buckets
    )


def intersection_sizes(
    sets: list[np.ndarray], i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of non-empty sets indexed by ``i`` and ``j``. ``i`` must be sorted."""
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    sizes = np.fromiter(map(len, sets), np.int64)
    encoded_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    in_left = np.zeros(len(encoded.dictionary), bool)
    counts = np.zeros(len(i), np.int64)
    run_bounds = np.flatnonzero(np.diff(i, prepend=-1, append=-1))
    for start, stop in zip(run_bounds, run_bounds[1:]):
        left_set, right_ids = encoded_sets[i[start]], j[start:stop]
        in_left[left_set] = True
        is_shared = in_left[
            np.concatenate([encoded_sets[right_id] for right_id in right_ids.tolist()])
        ]
        counts[start:stop] = np.add.reduceat(
            is_shared, np.cumsum(sizes[right_ids]) - sizes[right_ids], dtype=np.int64
        )
        in_left[left_set] = False
    return counts


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
