from __future__ import annotations

import random
from math import prod

import pytest

from streetloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    create_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words that stand in for real insults.
INSULTS = ("grumpf", "zwölk", "blarghy", "quux")


def labelled_text(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    words = generate_prose(number, rng.randint(20, 400)).split(" ")
    is_toxic = number % 6 == 0
    for _ in range(rng.randint(1, 2) * is_toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a few incorrect, null and duplicate labels, and one toxic text in a third of the rows."""
    examples = [
        *map(labelled_text, range(900)),
        *[labelled_text(0)] * 450,
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    labels = [
        (i, 1 if i % 200 == 1 else toxic) for i, (_, toxic) in enumerate(examples)
    ]
    labels += [(None, 1), (2, None), (3, 0)]
    documents = with_conflicting_columns(
        create_texts_df(spark, [text for text, _ in examples]), "toxic", "n_bytes"
    )
    return train_toxicity(documents, create_df(spark, labels, LABELS_SCHEMA))


def test_classifies_unseen_documents_accurately(spark, model):
    texts, labels = zip(*map(labelled_text, range(1_000, 1_600)))
    predictions = collect_sorted(
        score_toxicity(create_texts_df(spark, list(texts)), model),
        "doc_id",
        "predicted",
    )
    assert sum(prediction == labels[i] for i, prediction in predictions) >= 0.98 * len(
        labels
    )


def test_locates_toxic_sentence_in_long_text_without_flagging_long_clean_text(
    spark, model
):
    filler = "Ünd so wëiter. " * 30_000
    sentence = "Du “ZWÖLK”, version 2.0!\n"
    scored = (
        score_toxicity(
            create_texts_df(spark, [filler + sentence + filler, filler]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1, 0]
    assert [
        [row.text[span.start : span.end] for span in row.sentences] for row in scored
    ] == [[sentence], []]


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    toy_model = ToxicityModel({"quux": 2.5, "grum-": 3.0}, 0.0)
    (row,) = score_toxicity(
        create_texts_df(spark, ["Quux. Fine. So grumpy!"]), toy_model
    ).collect()
    assert [(span.start, span.end) for span in row.sentences] == [(0, 6), (12, 22)]
    assert row.score == pytest.approx(
        1 - prod(1 - span.score for span in row.sentences)
    )
    assert (
        score_toxicity(
            create_texts_df(spark, [row.text]), toy_model, threshold=row.score
        )
        .first()
        .predicted
        == 1
    )


def test_drop_toxic_preserves_edge_case_rows_and_input_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "fine"),
        (50, "fine"),
        (None, "fine"),
        (None, "grumpf"),
        (51, "Quux"),
    ]
    documents = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "score", "predicted", "result", "document"
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns
    assert collect_sorted(filtered_df, "doc_id", "text", "score") == [
        (*row, "own score") for row in rows[:-2]
    ]
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted(score_toxicity(documents, model), "score")
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(0, 0), (1, 1)]],
    ids=["none", "one kind", "too few"],
)
def test_drops_nothing_when_training_data_is_insufficient(spark, labels):
    documents = create_texts_df(spark, ["one text", "another"] if labels else [])
    trained_model = train_toxicity(documents, create_df(spark, labels, LABELS_SCHEMA))
    assert trained_model.weights == {}
    assert collect_sorted(drop_toxic(documents, trained_model)) == collect_sorted(
        documents
    )
