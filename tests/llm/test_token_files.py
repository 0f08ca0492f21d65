from __future__ import annotations

import random
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetloom.llm.elias_fano import EliasFano
from streetloom.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    BYTE_PATH,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    reference_token_ids,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)

VALUES = st.integers(0, 50) | st.integers(0, 10**6) | st.integers(0, 2**64 - 1)


@settings(deadline=None, derandomize=True)
@given(st.lists(VALUES, max_size=40), st.integers(1, 40))
def test_elias_fano_round_trips_sorted_values(values, n_copies):
    values = sorted(values * n_copies)
    encoded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        encoded.take(np.array([len(values)]))


def test_elias_fano_overhead_is_under_three_bits_per_value():
    gaps = np.random.default_rng(0).geometric(1 / 1_000, 50_000)
    gaps[777] = 3_000_000
    encoded = EliasFano.of(np.cumsum(gaps))
    assert np.array_equal(encoded.take(np.arange(len(gaps))), np.cumsum(gaps))
    assert 8 * len(encoded.to_bytes()) / len(gaps) < log2(gaps.mean()) + 3


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_order_across_shards(cramped, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(i, i) for i in range(90)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (2**63 - 1, "most"),
    ]
    documents = with_conflicting_columns(
        create_df(cramped, random.Random(0).sample(rows, len(rows)), TEXTS_SCHEMA),
        "tie",
        "start",
    )
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        documents, output_dir, BYTE_PATH, end_id, shard_tokens=2_000
    )

    sequences = [[*reference_token_ids(BYTE_PATH, text), end_id] for _, text in rows]
    expected = zip(
        accumulate(map(len, sequences), initial=0),
        (doc_id for doc_id, _ in rows),
        map(len, sequences),
        sequences,
    )
    actual = collect_sorted(
        read_token_files(cramped, output_dir),
        "start",
        "doc_id",
        "n_tokens",
        "token_ids",
    )
    assert [(*row[:3], unpacked(row[3])) for row in actual] == list(expected)
    assert manifest.count() > 3


def test_shard_is_raw_array_with_random_access_and_orphan_files_are_ignored(
    spark, tmp_path
):
    texts = [generate_prose(i, 20) for i in range(600)]
    documents = create_df(spark, enumerate(texts), TEXTS_SCHEMA)
    (entry,) = write_token_files(
        documents, str(tmp_path), BYTE_PATH, end_id=2
    ).collect()
    sequences = [[*reference_token_ids(BYTE_PATH, text), 2] for text in texts]
    path = tmp_path / entry.file
    assert np.fromfile(path, "<u2", entry.n_tokens).tolist() == sum(sequences, [])
    assert path.stat().st_size - 2 * entry.n_tokens < 2 * len(texts)
    with pa.memory_map(str(path)) as file:
        shard = TokenShard(file)
        assert (len(shard), shard[599].tolist(), shard[256].tolist()) == (
            600,
            sequences[599],
            sequences[256],
        )

    # Simulate a partially written file left behind by a lost executor.
    (tmp_path / "0000000-00000-0.tokens").write_bytes(path.read_bytes()[:999])
    assert read_token_files(spark, str(tmp_path)).count() == 600
    with pytest.raises(ValueError, match="whole"):
        TokenShard(pa.BufferReader(path.read_bytes()[:999]))
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), BYTE_PATH, end_id=2)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted(
            write_token_files(
                create_df(spark, [], TEXTS_SCHEMA), str(tmp_path), BYTE_PATH, end_id=2
            )
        )
        == []
    )
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == []
