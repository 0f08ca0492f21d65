"""Synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from streetloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from streetloom.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import create_df

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string"
BYTE_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)
WORD_PATH = resolve_tokenizer_path(WORD_TOKENIZER)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  words\n",
    "It's 3.14, isn't it?  We'll SEE... 'S'tis",
    "naïve cafe\u0301 ÀÉÎ İstanbul ΟΔΟΣ straße ǅ",
    "日本語のテキスト。\u3000全角\u00a0 \u2003 x \u0085y\x1c z",
    "emoji 👩\u200d👩\u200d👧 \x00 nul \ufeff mark",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <\u0338",
    "a\n\n\nb \n c  \n",
]


def generate_prose(seed: int, n_words: int, vocab_size: int = 3_000) -> str:
    """Generate sentences and lines of synthetic words."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [
            _make_word(rng.randrange(vocab_size)) for _ in range(rng.randint(5, 14))
        ]
        words += [
            sentence[0].capitalize(),
            *sentence[1:-1],
            sentence[-1] + rng.choice([".", ".", ".\n"]),
        ]
    return " ".join(words[:n_words]).replace("\n ", "\n")


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` words randomly replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            _make_word(rng.randrange(10**6))
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), TEXTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: lit(f"own {name}") for name in (*names, "row", "a.b")})


def brute_force_components(
    items: dict, are_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Return the connected component and link count of each id by comparing all pairs."""
    neighbours = {key: set() for key in items}
    for a, b in combinations(items, 2):
        if are_linked(items[a], items[b]):
            neighbours[a].add(b)
            neighbours[b].add(a)
    components = {}
    for root in sorted(items):
        queue = [root]
        for key in queue:
            if key not in components:
                components[key] = root
                queue += neighbours[key]
    return {key: (components[key], len(neighbours[key])) for key in items}


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpacked(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def _make_word(number: int) -> str:
    syllables = (
        "ta",
        "ne",
        "ri",
        "o",
        "mu",
        "sel",
        "ka",
        "in",
        "do",
        "ber",
        "li",
        "an",
    )
    return syllables[number % 12] + (_make_word(number // 12) if number >= 12 else "")
