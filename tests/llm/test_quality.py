from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streetloom.llm import mcd
from streetloom.llm.quality import (
    QualityRules,
    count_statistics,
    drop_low_quality,
    evaluate_quality,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0d]+"


def plain_counts(text: str) -> list[int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def generate_tabular_text(seed: int) -> str:
    return generate_prose(seed, 90).replace(" ", " | ")


def corpus() -> tuple[list[tuple], set[int]]:
    """Return rows of prose, synthetic junk and a mostly tabular source, along with the ids expected to be rejected."""
    clean = [(generate_prose(i, 60 + 7 * i), "en", "web") for i in range(150)] + [
        (generate_prose(0, 60_000), "en", "web")
    ]
    clean += [(generate_tabular_text(i), "en", "tables") for i in range(35)] + [
        (generate_prose(999, 80), "en", "web")
    ] * 150
    clean += [
        (generate_prose(i, 99), lang, None) for i, lang in enumerate(["en", "fr", None])
    ]
    junk = [(generate_tabular_text(i), "en", "web") for i in range(40, 50)] + [
        (generate_prose(1, 99), "en", "tables")
    ]
    junk += [
        (generate_prose(2, 99).upper(), "en", "rare"),
        (generate_prose(3, 99).replace(" ", "### "), None, None),
    ]
    junk += [(generate_tabular_text(50), "en", "web")] * 200 + [
        (text, "en", "web") for text in EDGE_CASE_TEXTS
    ]
    return [(i, *row) for i, row in enumerate(junk + clean)], set(range(len(junk)))


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab é|<\n\r\xa0😀", "a ", "b\n", "a b a "])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_count_statistics_matches_reference_implementation(texts):
    actual = count_statistics(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist()
    assert [list(row.values())[:5] for row in actual] == list(map(plain_counts, texts))


def test_mcd_estimate_is_robust_to_20_percent_outliers():
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 380.0], [380.0, 400.0]])
    # The outliers are in the normal range on each axis and can only be detected through the correlation.
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 8_000),
            rng.normal([25, -25], 2, (2_000, 2)),
        ]
    )
    inliers = mcd.find_inliers(points, 0.75)
    whitening = mcd.whitening(np.cov(inliers.T))
    distances = np.linalg.norm((points - inliers.mean(axis=0)) @ whitening.T, axis=1)
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.12)
    assert distances[:8_000].max() < 5 < distances[8_000:].min()


def test_detects_outliers_per_group_with_fallback_to_parent_group(spark):
    rows, junk_ids = corpus()
    evaluated_df = evaluate_quality(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        QualityRules(min_group=30, support=0.7),
    )
    assert collect_sorted(evaluated_df, "doc_id", "kept") == [
        (i, i not in junk_ids) for i in range(len(rows))
    ]


def test_splitting_groups_into_blocks_keeps_same_rows_and_columns(cramped):
    rows, junk_ids = corpus()
    rows += [rows[-1], (None, *rows[-1][1:])]
    documents = with_conflicting_columns(
        create_df(cramped, rows, DOCUMENTS_SCHEMA), "kept", "group", "n_words", "counts"
    )
    filtered_df = drop_low_quality(
        documents, QualityRules(min_group=30, support=0.6, block_rows=70)
    )
    assert filtered_df.columns == documents.columns
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (row[0], "own kept") for row in rows if row[0] not in junk_ids
    ]


def test_base_rule_boundaries_without_outlier_model(spark):
    def generate_words(n: int, prefix: str = "w") -> str:
        return " ".join(f"{prefix}{i}" for i in range(n))

    at_limit, over_limit = (
        f"{generate_words(25)} {generate_words(n, 'x')} {generate_words(25)}"
        for n in (50, 49)
    )
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate(
            [generate_words(49), generate_words(50), at_limit, over_limit, None]
        )
    ]
    assert collect_sorted(
        evaluate_quality(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        "doc_id",
        "base_failed",
        "kept",
        "distance",
    ) == [
        (i, failed, not failed, None)
        for i, failed in enumerate([True, False, False, True, True])
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(drop_low_quality(create_df(spark, [], DOCUMENTS_SCHEMA))) == []
    )
