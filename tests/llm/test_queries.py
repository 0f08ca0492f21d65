"""Tests for the built-in corpus queries and the pipeline, run against the sample tables."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from streetloom.llm import queries, queries_sql
from streetloom.sources.store import TableStore
from tests.helpers import assert_same_table, create_df, collect_sorted
from tests.llm.corpora import (
    BYTE_PATH,
    DOCUMENTS_SCHEMA,
    WORD_PATH,
    brute_force_components,
    library,
    reference_token_ids,
)
from tests.llm.test_jaccard import shingles
from tests.llm.test_packing import assert_contiguous


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_pieces(texts: dict[int, str]) -> list[tuple]:
    ids_by_doc = {
        doc_id: [*reference_token_ids(WORD_PATH, text), 0]
        for doc_id, text in texts.items()
    }
    pieces = [
        (doc_id, offset, ids[offset : offset + 2048])
        for doc_id, ids in ids_by_doc.items()
        for offset in range(0, len(ids), 2048)
    ]
    return sorted(
        (doc_id, offset // 2048, offset, len(piece), crc32(pack_ids(piece)))
        for doc_id, offset, piece in pieces
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.similar_embeddings, queries_sql.SIMILAR_EMBEDDINGS),
        (queries.web_archives, queries_sql.WEB_ARCHIVES),
        (queries.document_quality, queries_sql.BASE_QUALITY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_dir, duck, query, statement):
    expected = duck.sql(statement).to_arrow_table()
    assert_same_table(
        query(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_token_files_match_reference_tokenizer(spark, data_dir, texts):
    sequences = [[*reference_token_ids(BYTE_PATH, text), 2] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        (crc32(pack_ids(ids)) for ids in sequences),
    )
    assert collect_sorted(queries.token_files(spark, data_dir)) == list(expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = reference_token_ids(WORD_PATH, text)
        decoded = library(WORD_PATH).decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected


def test_packs_all_pieces_with_low_padding_overhead(spark, data_dir, texts):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == expected_pieces(texts)
    assert (
        assert_contiguous(rows, 2048)
        <= 1.02 * sum(row.length for row in rows) / 2048 + 1
    )


def test_toxicity_meets_f1_threshold_on_held_out_set(spark):
    dataset_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, str(dataset_dir))
    rows = scores.join(
        spark.read.parquet(str(dataset_dir / "labels.parquet")), "doc_id"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    f1 = (
        2
        * sum(row.predicted * row.toxic for row in held_out)
        / sum(row.predicted + row.toxic for row in held_out)
    )
    assert f1 >= 0.85


def test_formatted_chats_include_every_turn(spark, data_dir, duck):
    expected = duck.sql(
        "SELECT conv_id, count(*) FROM conversations GROUP BY ALL ORDER BY ALL"
    ).fetchall()
    assert (
        collect_sorted(queries.formatted_chats(spark, data_dir), "conv_id", "n_turns")
        == expected
    )


def test_detects_all_declared_licenses(spark, data_dir, duck):
    reference_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved') ORDER BY ALL"
    actual = collect_sorted(
        queries.document_licenses(spark, data_dir).filter("n_licenses > 0"), "doc_id"
    )
    assert actual == duck.sql(reference_sql).fetchall() != []


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, data_dir, tmp_path, texts
):
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    stage_dfs = [
        TableStore(spark, str(tmp_path)).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )

    high_quality_ids = {
        row.doc_id
        for row in queries.document_quality(spark, data_dir).collect()
        if row.kept
    }
    non_toxic_ids = high_quality_ids - {
        row.doc_id
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.predicted
    }
    components = brute_force_components(
        {i: shingles(texts[i], 5) for i in non_toxic_ids},
        lambda a, b: 5 * len(a & b) >= 4 * len(a | b),
    )
    deduplicated_ids = {component for component, _ in components.values()}
    assert [collect_sorted(df, "doc_id", "text") for df in stage_dfs] == [
        [(i, texts[i]) for i in sorted(doc_ids)]
        for doc_ids in (high_quality_ids, non_toxic_ids, deduplicated_ids)
    ]
    assert set(texts) > high_quality_ids > non_toxic_ids > deduplicated_ids
    assert sorted(row[:5] for row in pieces) == expected_pieces(
        {i: texts[i] for i in deduplicated_ids}
    )
    assert all(crc32(row.token_ids) == row.ids_crc32 for row in pieces)


def test_pipeline_stages_handle_empty_input(spark, data_dir):
    documents = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert [
        collect_sorted(stage(spark, documents, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 4
