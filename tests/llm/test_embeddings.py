from __future__ import annotations

from math import inf, isfinite, nan, sqrt, sumprod

import numpy as np

from streetloom.llm import embeddings
from streetloom.llm.embeddings import cosine_join
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import brute_force_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, nan, 1.0],
    [inf, 1.0, 1.0],
]


def brute_force(vectors: list, threshold: float) -> list[tuple]:
    def are_linked(a: list | None, b: list | None) -> bool:
        return (
            bool(a and b)
            and len(a) == len(b)
            and sumprod(a, b) / sqrt(sumprod(a, a) * sumprod(b, b)) >= threshold
        )

    cleaned_vectors = [
        v if v and any(v) and all(x is not None and isfinite(x) for x in v) else None
        for v in vectors
    ]
    components = brute_force_components(dict(enumerate(cleaned_vectors)), are_linked)
    return [
        (i, n_links, component, i == component)
        for i, (component, n_links) in components.items()
    ]


def test_high_dimensional_join_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 32))
    perturbed = centres[rng.integers(0, 6, 300)] + rng.normal(
        size=(300, 32)
    ) * rng.uniform(0.1, 0.35, (300, 1))
    vectors = [
        *INVALID_VECTORS,
        *perturbed.tolist(),
        *centres.tolist(),
        *[centres[9].tolist()] * 200,
        [1.0] * 3,
        [2.0] * 3,
        [1.0],
    ]
    vectors_df = with_conflicting_columns(
        create_df(spark, enumerate(vectors + INVALID_VECTORS), VECTORS_SCHEMA),
        "id",
        "content",
        "kept",
        "vector",
    )
    assert collect_sorted(cosine_join(vectors_df)) == brute_force(
        vectors + INVALID_VECTORS, 0.95
    )


def test_similarities_near_threshold_use_double_precision(spark):
    rng = np.random.default_rng(2)
    vectors = []
    margins = [1e-11, -1e-11, 1e-7, -1e-7] * 40
    for i, margin in enumerate(margins):
        # Sketches capture a low-dimensional vector fully, but a high-dimensional one only partially.
        base, orthogonal = np.linalg.qr(
            rng.normal(size=(24 if i < 100 else 200, 2))
        ).Q.T
        vectors += [
            base.tolist(),
            (
                base * (0.95 + margin) + orthogonal * sqrt(1 - (0.95 + margin) ** 2)
            ).tolist(),
        ]
    actual = collect_sorted(
        cosine_join(create_df(spark, enumerate(vectors), VECTORS_SCHEMA))
    )
    assert [row[1] for row in actual] == [
        int(margin > 0) for margin in margins for _ in range(2)
    ]


def test_prunes_distant_blocks_without_losing_matches(cramped, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(700, 3)).tolist()
    pair_counts = []
    close_blocks = embeddings._close_blocks

    def close_blocks_spy(*args):
        pairs_df = close_blocks(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(embeddings, "_close_blocks", close_blocks_spy)
    result_df = cosine_join(
        create_df(cramped, enumerate(vectors), VECTORS_SCHEMA), 0.998, block_rows=14
    )
    assert collect_sorted(result_df) == brute_force(vectors, 0.998)
    assert pair_counts[0] < 0.25 * 50 * 51 / 2


def test_handles_ties_extreme_magnitudes_and_duplicate_or_null_ids(spark):
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [4.0 * 2.0**900, 3.0 * 2.0**900]),
        (3, [2.0**-1060, 0.0]),
    ]
    result_df = cosine_join(
        create_df(spark, [*rows, (4, [1.0, 0.0]), (None, [3.0, 4.0])], VECTORS_SCHEMA),
        24 / 25,
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(cosine_join(create_df(spark, [], VECTORS_SCHEMA))) == []
