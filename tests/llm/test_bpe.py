from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetloom.llm import bpe
from streetloom.llm.tokenizing import Encoder
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    BYTE_PATH,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    WORD_PATH,
    library,
    reference_token_ids,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)

SPACES_AND_MARKS = " \n\t\x0b\x1c\xa0\x85\u2003\u3000\u0301\u0338"
EDGE_CASE_FRAGMENTS = [
    *SPACES_AND_MARKS,
    *"'.,!#|<>aAsStßÿÉΣİ19日",
    "'ll",
    "the",
    "<|endoftext|>",
]
MIXED_TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
    ).map("".join)
)
parametrize_tokenizers = pytest.mark.parametrize(
    "path", [WORD_PATH, BYTE_PATH], ids=["word", "byte"]
)


@cache
def built(kind: type, path: str):
    return kind(Path(path).read_text(encoding="utf-8"))


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return list(map(unpacked, encoder.encode(pa.array(texts, pa.string())).to_pylist()))


@parametrize_tokenizers
@pytest.mark.parametrize("kind", [Encoder, bpe.RankEncoder])
@settings(deadline=None, derandomize=True, max_examples=150)
@given(texts=MIXED_TEXTS)
def test_encode_matches_reference_tokenizer(kind, path, texts):
    assert encode_texts(built(kind, path), texts) == [
        reference_token_ids(path, text) for text in texts
    ]


@parametrize_tokenizers
def test_encodes_words_near_and_above_scan_length_limit(path):
    letters = "".join(filter(str.isalpha, generate_prose(1, 3_000)))
    texts = (
        [letters[:n] for n in (255, 256, 257, 20_000)]
        + ["a" * n for n in (2, 3, 7, 256, 5_001)]
        + ["=" * 999]
    )
    assert encode_texts(built(bpe.RankEncoder, path), texts) == [
        reference_token_ids(path, text) for text in texts
    ]


@parametrize_tokenizers
@settings(deadline=None, derandomize=True, max_examples=100)
@given(
    ids=st.lists(
        st.lists(st.integers(0, 300) | st.integers(49_000, 50_400), max_size=9),
        max_size=5,
    )
)
def test_decode_matches_reference_tokenizer(path, ids):
    packed = pa.array(
        [np.array(sequence, "<u4").tobytes() for sequence in ids], pa.binary()
    )
    expected = [
        library(path).decode(sequence, skip_special_tokens=False) for sequence in ids
    ]
    assert built(bpe.Decoder, path).decode(packed).to_pylist() == expected


def test_cache_eviction_does_not_change_token_ids():
    encoder = Encoder(
        Path(BYTE_PATH).read_text(encoding="utf-8"), remembered_bytes=2_000
    )
    for seed in range(5):
        assert encode_texts(encoder, [generate_prose(seed, 300, 400)]) == [
            reference_token_ids(BYTE_PATH, generate_prose(seed, 300, 400))
        ]


@pytest.mark.parametrize("kind", [Encoder, bpe.RankEncoder])
def test_text_is_not_split_for_split_sensitive_tokenizer(kind):
    config = json.loads(Path(BYTE_PATH).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    config_json = json.dumps(config)
    assert encode_texts(kind(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


@parametrize_tokenizers
def test_dataframe_round_trip_matches_reference_tokenizer(cramped, path):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 50_000),
                *(generate_prose(i, 30) for i in range(60)),
            ]
        ),
        (None, "x"),
        (None, "x"),
    ]
    documents_df = with_conflicting_columns(
        create_df(cramped, rows, TEXTS_SCHEMA), "token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(documents_df, path), path)
    assert result_df.columns == documents_df.columns
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference_token_ids(path, row.text)
        assert (unpacked(row.token_ids), row.decoded) == (
            ids,
            library(path).decode(ids, skip_special_tokens=False),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            bpe.decode(
                bpe.encode(create_df(spark, [], TEXTS_SCHEMA), WORD_PATH), WORD_PATH
            )
        )
        == []
    )


def test_rejects_unsupported_model(spark, tmp_path):
    (tmp_path / "dropout.json").write_text(
        json.dumps({"added_tokens": [], "model": {"type": "BPE", "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(create_df(spark, [], TEXTS_SCHEMA), str(tmp_path / "dropout.json"))
