"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is an array of tokens, with a parallel array holding the merge rank of each adjacent pair. A merge step
finds the minimum rank, merges that pair, and updates the ranks on both sides of the merged token. Words with the
same token count are batched into a matrix so that each step is vectorised.

Word splitting uses the tokenizer file's normaliser and pattern. This module implements merging and decoding.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from streetloom.llm.texts import (
    unflatten_bytes,
    flatten_bytes,
    concat_runs,
    iter_text_slices,
    make_text_udf,
)
from streetloom.llm.tokenizing import (
    BYTE_ALPHABET,
    ID_TYPE,
    SLICE_BYTES,
    Encoder,
    cache_per_worker,
)

# Scanning the ranks is quadratic in word length. Longer words use a heap, which produces the same merges.
_SHORT_WORD = 256


def encode(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``token_ids``, the ids of each full text packed as little-endian unsigned 32-bit integers.

    Rows are encoded independently, without a shuffle. Null text is treated as empty and produces no ids. No special
    tokens are added, but a special token's string in the text is encoded as that token.
    """
    _require_plain_bpe(tokenizer_path)
    get_encoder = cache_per_worker(documents.sparkSession, RankEncoder, tokenizer_path)
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "binary", SLICE_BYTES
    )
    return documents.withColumn("token_ids", encode_udf(text_column))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    get_decoder = cache_per_worker(encoded.sparkSession, Decoder, tokenizer_path)
    return encoded.withColumn(
        "decoded",
        make_text_udf(lambda ids: get_decoder().decode(ids), "string")("token_ids"),
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` to show how much of each text the tokenizer preserves.

    Using a single UDF avoids a second Python process per task and the cost of transferring the ids to it.
    """
    _require_plain_bpe(tokenizer_path)
    codec = cache_per_worker(
        documents.sparkSession,
        lambda spec: (RankEncoder(spec), Decoder(spec)),
        tokenizer_path,
    )

    def encode_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = codec()
        ids = encoder.encode(texts)
        decoded = pa.concat_arrays(
            [decoder.decode(batch) for _, batch in iter_text_slices(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    result = make_text_udf(
        encode_decode, "token_ids binary, decoded string", SLICE_BYTES
    )(text_column).alias("both")
    return (
        documents.drop("token_ids", "decoded")
        .select(struct("*").alias("row"), result)
        .select("row.*", "both.*")
    )


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        # Deduplicate by pair, keeping the last rule.
        rule_indexes = sorted(
            {rule[:2]: rank for rank, rule in enumerate(rules)}.values()
        )
        left, right, self._merged = (
            np.array(rules, np.int64).reshape(-1, 3)[rule_indexes].T
        )
        self._pairs = pd.Index(left << 32 | right)
        self._never = len(rule_indexes)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return each word's merged token ids, given the words' concatenated ``symbols`` and their ``lengths``."""
        offsets = np.cumulative_sum(lengths, include_initial=True)
        ids = np.full(len(symbols), -1)
        for word in np.flatnonzero(lengths > _SHORT_WORD):
            merged = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            ids[offsets[word] : offsets[word] + len(merged)] = merged

        batches = defaultdict(list)
        for width in np.unique(lengths[(lengths > 0) & (lengths <= _SHORT_WORD)]):
            starts = offsets[:-1][lengths == width]
            tokens = symbols[starts[:, None] + np.arange(width)]
            ranks = np.full(tokens.shape, self._never)
            ranks[:, :-1] = self._rank(tokens[:, :-1], tokens[:, 1:])
            batches[width].append((starts, tokens, ranks))
        while batches:
            width = max(batches)
            starts, tokens, ranks = map(np.concatenate, zip(*batches.pop(width)))
            is_done = ranks.min(axis=1) == self._never
            ids[starts[is_done, None] + np.arange(width)] = tokens[is_done]
            if not is_done.all():
                batches[width - 1].append(
                    (starts[~is_done], *self._step(tokens[~is_done], ranks[~is_done]))
                )

        used = np.flatnonzero(ids >= 0)
        return unflatten_bytes(
            ids[used].astype(ID_TYPE), np.searchsorted(used, offsets) * ID_TYPE.itemsize
        )

    def _step(
        self, tokens: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's leftmost lowest-rank pair. ``ranks[:, i]`` is the merge rank of tokens i and i + 1."""
        n_rows, width = tokens.shape
        rows = np.arange(n_rows)
        merge_pos = ranks.argmin(axis=1)
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(width) != merge_pos[:, None] + 1
        tokens = tokens[keep_mask].reshape(n_rows, -1)
        ranks = ranks[keep_mask].reshape(n_rows, -1)
        ranks[rows, merge_pos] = self._never
        for boundary in (merge_pos - 1, merge_pos):
            in_bounds = (boundary >= 0) & (boundary < width - 2)
            row, left = rows[in_bounds], boundary[in_bounds]
            ranks[row, left] = self._rank(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel())
        return np.where(ranks < 0, self._never, ranks).reshape(left.shape)

    def _merge_long(self, ids: list[int]) -> list[int]:
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_pair(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < end
                and (pair := ids[left] << 32 | ids[next_pos[left]]) in self._pairs
            ):
                heapq.heappush(heap, (self._pairs.get_loc(pair), left, pair))

        for left in range(end):
            push_pair(left)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if right < end and ids[left] << 32 | ids[right] == pair:
                ids[left], ids[right] = int(self._merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left])
                push_pair(left)
        return [token_id for token_id in ids if token_id >= 0]


class RankEncoder(Encoder):
    """An :class:`Encoder` that applies :class:`MergeRules` instead of calling the tokenizer library's model."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._inner_symbols = _symbol_table(vocabulary, "")
        self._last_symbols = _symbol_table(vocabulary, suffix)
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_pieces(self, pieces: list[str]) -> pa.BinaryArray:
        special_tokens = list(self._specials)
        words = []
        indexes = []
        offsets = [0]
        for piece in pieces:
            for segment in self._special_pattern.split(piece):
                if segment in self._specials:
                    indexes.append(special_tokens.index(segment))
                else:
                    start = len(special_tokens) + len(words)
                    words += self.split(segment)
                    indexes += range(start, len(special_tokens) + len(words))
            offsets.append(len(indexes))
        special_ids = pa.array(
            [np.array(i, ID_TYPE).tobytes() for i in self._specials.values()],
            pa.binary(),
        )
        ids = pa.concat_arrays([special_ids, self.encode_words(words)])
        return concat_runs(ids.take(np.array(indexes, np.int64)), np.array(offsets))

    def encode_words(self, words: list[str]) -> pa.BinaryArray:
        """Encode each word as token ids, dropping out-of-vocabulary characters."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = np.cumulative_sum(
            np.fromiter(map(len, words), np.int64, len(words)), include_initial=True
        )
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        symbols = self._inner_symbols.take(code_points, mode="clip")
        symbols[last_positions] = self._last_symbols.take(
            code_points[last_positions], mode="clip"
        )
        known_positions = np.flatnonzero(symbols >= 0)
        return self._merges.apply(
            symbols[known_positions], np.diff(np.searchsorted(known_positions, offsets))
        )


class Decoder:
    """Decode token ids to text, using byte-level decoding if configured and joining tokens with spaces otherwise."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        self._is_byte_level = spec["decoder"] is not None
        if self._is_byte_level and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {spec['decoder']['type']}")
        tokens = {i: token for token, i in spec["model"]["vocab"].items()}
        tokens |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        token_bytes = {i: self._spell(token) for i, token in tokens.items()}
        # The last entry is a null sentinel for all ids past the end of the vocabulary.
        self._tokens = pa.array(
            map(token_bytes.get, range(max(tokens) + 2)), pa.binary()
        )

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        data, byte_offsets = flatten_bytes(token_ids)
        tokens = self._tokens.take(
            np.minimum(data.view(ID_TYPE), len(self._tokens) - 1)
        )
        offsets = byte_offsets // ID_TYPE.itemsize
        if tokens.null_count:
            offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
            tokens = tokens.drop_null()
        if self._is_byte_level:
            texts = concat_runs(tokens, offsets).to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.view(pa.string())), " "
        )

    def _spell(self, token: str) -> bytes:
        if self._is_byte_level and all(
            character in BYTE_ALPHABET for character in token
        ):
            return bytes(map(BYTE_ALPHABET.index, token))
        return token.encode()


def _symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``, or -1 if absent. The last entry is always -1."""
    ids = {
        ord(token[0]): i
        for token, i in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1)
    table[list(ids)] = list(ids.values())
    return table


def _require_plain_bpe(tokenizer_path: str) -> None:
    definition = json.loads(Path(tokenizer_path).read_bytes())
    model = definition["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = (
        [model["type"]]
        if model["type"] != "BPE"
        else [option for option in options if model.get(option)]
    )
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in definition["added_tokens"]):
            unsupported.append(option)
    if unsupported:
        raise ValueError(f"unsupported in a tokenizer: {', '.join(unsupported)}")
