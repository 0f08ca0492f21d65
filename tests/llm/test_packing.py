from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate, chain, combinations, permutations
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from streetloom.llm.bins import best_fit_decreasing, improve_by_exchange
from streetloom.llm.packing import tokenize_and_chunk, pack_pieces, assemble_sequences
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    WORD_PATH,
    reference_token_ids,
    generate_prose,
    unpacked,
    with_conflicting_columns,
)


def assert_contiguous(rows: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(by_sequence)


def test_exchanges_use_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert initial_bins == [[4, 4], [3, 3, 3], [3]]
    assert list(map(sorted, improve_by_exchange(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_exchanges_reduce_excess_bins_for_hard_to_pack_lengths():
    lengths = random.Random(0).choices(range(450, 900), k=3_000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = ceil(sum(lengths) / 2048)
    assert len(improve_by_exchange(initial_bins, 2048)) - lower_bound < 0.6 * (
        len(initial_bins) - lower_bound
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_exchanges_preserve_items_and_reach_local_optimum(lengths):
    bins = improve_by_exchange(best_fit_decreasing(lengths, 30), 30)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    for a, b in permutations([items for items in bins if sum(items) < 30], 2):
        for n_removed, n_added in ((0, 1), (1, 1), (2, 1), (1, 2)):
            gains = {
                sum(y) - sum(x)
                for x in combinations(a, n_removed)
                for y in combinations(b, n_added)
            }
            assert sum(a) < sum(b) or not any(0 < gain <= 30 - sum(a) for gain in gains)


def test_documents_can_be_rebuilt_from_their_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        generate_prose(0, 5_000),
        *(generate_prose(i, i % 40) for i in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "length", "piece"
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(documents_df, WORD_PATH, end_id=0, capacity=64), capacity=64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: unpacked(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(WORD_PATH, text), 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        assert_contiguous(pieces, 64)
        <= sum(len(piece[3]) for piece in expected) / 64 + 3
    )


def test_distributes_duplicate_rows_across_pools_and_preserves_other_columns(cramped):
    lengths = [(7,)] * 300 + [(None,), (0,), *((n,) for n in range(1, 21))]
    pieces_df = with_conflicting_columns(
        create_df(cramped, lengths, "length long"), "pool", "lot", "offset"
    )
    packed_rows = pack_pieces(pieces_df, capacity=21, pool_pieces=81).collect()
    assert sorted(
        (row.length or 0, row.pool, row.lot) for row in packed_rows
    ) == sorted((n or 0, "own pool", "own lot") for (n,) in lengths)
    assert assert_contiguous(packed_rows, 21) <= 110 + 4 * 2
    assert {row.sequence_id % 4 for row in packed_rows if row.length == 7} == {
        0,
        1,
        2,
        3,
    }


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 0 to 8"):
        pack_pieces(create_df(spark, [(9,)], "length long"), capacity=8).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(
            pack_pieces(
                tokenize_and_chunk(
                    create_df(spark, [], TEXTS_SCHEMA), WORD_PATH, end_id=0
                )
            )
        )
        == []
    )
