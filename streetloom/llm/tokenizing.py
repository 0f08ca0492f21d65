"""Corpus tokenization whose cost scales roughly with the number of distinct words.

Texts are split into pieces at boundaries that no token can span. Each worker encodes only the pieces missing from
its cache and assembles the token ids of full texts with vectorized operations. Throughout this package, a text's
token ids are stored as a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from streetloom.llm.texts import (
    WHITE_SPACE,
    unflatten_bytes,
    flatten_bytes,
    is_one_of,
    concat_runs,
)

ID_TYPE = np.dtype("<u4")
# Each slice is matched against the entire piece cache, so tokenization uses larger slices than other operations.
SLICE_BYTES = 6 << 20

_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 8_192

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to characters from U+0100 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

# Latin-1 letters only: they are already NFC-normalized and lowercase the same way in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())
_PUNCTUATION = b'.,;:!?")#*$%&'
# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Used by tokenizers with end-of-word markers. Like the byte-level pattern, it never matches across a safe split.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], tokenizer_path: str
) -> Callable[[], T]:
    """Return a getter that calls ``factory`` on the tokenizer file's contents and caches the result per worker process.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> T:
        worker_state = broadcast_state.value
        if "built" not in worker_state:
            worker_state["built"] = factory(worker_state["definition"])
        return worker_state["built"]

    return get_or_create


class Encoder:
    """Caching encoder that matches ``tokenizers`` on full texts, without adding tokens, truncating or padding.

    A special token that appears literally in a text is encoded as that token. Texts are not split for
    unrecognized tokenizer types, which is slower but still exact.
    """

    def __init__(
        self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._may_cut = _supports_safe_splits(json.loads(definition))
        self._remembered_bytes = remembered_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

    @cached_property
    def highest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.BinaryArray:
        """Return the token ids of each text, with ``end_id`` appended if given. Texts must not be null."""
        data, offsets = flatten_bytes(texts)
        is_split = (
            _find_safe_splits(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        pieces = unflatten_bytes(data, split_offsets).dictionary_encode()
        ids = concat_runs(
            self._recall(pieces.dictionary).take(pieces.indices),
            np.searchsorted(split_offsets, offsets),
        )
        return (
            ids
            if end_id is None
            else pc.binary_join_element_wise(
                ids, np.array(end_id, ID_TYPE).tobytes(), b""
            )
        )

    def encode_pieces(self, pieces: list[str]) -> pa.BinaryArray:
        """Return the token ids of arbitrary text fragments."""
        return _pack_token_ids(
            [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    pieces, add_special_tokens=False
                )
            ]
        )

    def encode_words(self, words: list[str]) -> pa.BinaryArray:
        """Return the token ids of pre-tokenized words, as produced by :meth:`split`."""
        tokenize = self.tokenizer.model.tokenize
        return _pack_token_ids(
            [[token.id for token in tokenize(word)] for word in words]
        )

    def split(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text that has no special tokens into words in the vocabulary's alphabet."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _recall(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Look up the token ids of distinct pieces, encoding and caching any misses.

        A full cache evicts its newer half, which holds the rarer words.
        """
        while self._pieces.nbytes + self._ids.nbytes > self._remembered_bytes:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        misses = pieces.take(miss_indices)
        new_ids = [
            self._learn(misses[start : start + _PIECES_PER_CALL])
            for start in range(0, len(misses), _PIECES_PER_CALL)
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _learn(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode uncached pieces.

        Most are single plain words. These bypass pre-tokenization, which costs twice as much as the merge step.
        """
        texts = pieces.view(pa.string())
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD)) & self._may_cut
        )
        texts = texts.to_numpy(zero_copy_only=False)
        ids = [self.encode_pieces(texts[~is_plain].tolist())]
        if is_plain.any():
            # Probe whether this tokenizer preserves case and the leading space.
            (probe,) = self.split(" A")
            joined = ",".join(texts[is_plain])
            joined = joined if probe.endswith("A") else joined.lower()
            joined = joined if len(probe) == 2 else joined.replace(" ", "")
            ids.append(
                self.encode_words(
                    codecs.charmap_decode(joined.encode(), "strict", BYTE_ALPHABET)[
                        0
                    ].split(",")
                )
            )
        return pa.concat_arrays(ids).take(np.argsort(np.argsort(is_plain, stable=True)))


def _pack_token_ids(ids: list[list[int]]) -> pa.BinaryArray:
    offsets = np.cumulative_sum(
        np.fromiter(map(len, ids), np.int64, len(ids)), include_initial=True
    )
    return unflatten_bytes(
        np.fromiter(chain.from_iterable(ids), ID_TYPE, offsets[-1]),
        offsets * ID_TYPE.itemsize,
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets: before the last byte of a whitespace run, or between a letter and punctuation."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_one_of(data[:-1], WHITE_SPACE) & ~is_one_of(
        data[1:], _WHITESPACE_LEAD_BYTES
    )
    is_split[1:-1] |= is_one_of(data[:-1], _LETTERS) & is_one_of(data[1:], _PUNCTUATION)
    return is_split


def _supports_safe_splits(definition: dict) -> bool:
    """Return whether the tokenizer is known to encode both sides of a safe split independently."""
    for token in definition["added_tokens"]:
        contains_split = _find_safe_splits(
            np.frombuffer(f"{token['content']}a".encode(), np.uint8)
        ).any()
        if contains_split or any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            return False
    normalizers = _get_component_steps(definition["normalizer"])
    pre_tokenizers = _get_component_steps(definition["pre_tokenizer"])
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
    if pre_tokenizers == [byte_level | {"use_regex": True}]:
        return not normalizers
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return pre_tokenizers == [word_split, byte_level | {"use_regex": False}] and all(
        step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
        for step in normalizers
    )


def _get_component_steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]
