from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetloom.llm.count_tree import CountTree
from streetloom.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from streetloom.llm.shingles import ShingleSimilarity
from streetloom.llm.tiles import Tiling
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    brute_force_components,
    apply_random_edits,
    generate_prose,
    create_texts_df,
    with_conflicting_columns,
)


def shingles(text: str | None, n_words: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))}
        if words
        else set()
    )


def brute_force(
    texts: list[str | None], n_words: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {i: shingles(text, n_words) for i, text in enumerate(texts)}
    components = brute_force_components(
        shingle_sets,
        lambda a, b: bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b),
    )
    return [(i, len(shingle_sets[i]), *components[i]) for i in shingle_sets]


def corpus() -> list[str | None]:
    """Build near and exact duplicates, sliding windows, texts sharing a passage, a very long pair and edge cases."""
    near_duplicates = [
        apply_random_edits(generate_prose(1, 150), seed, seed % 5) for seed in range(45)
    ]
    windows = [
        " ".join(generate_prose(2, 400).split()[start : start + 100])
        for start in range(0, 90, 4)
    ]
    shared_prefix_texts = [
        generate_prose(3, 80) + " " + generate_prose(seed, seed - 5)
        for seed in range(10, 30)
    ]
    long_text = generate_prose(4, 40_000)
    return [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[generate_prose(5, 60)] * 20,
        *windows[::-1],
        *shared_prefix_texts,
        long_text,
        apply_random_edits(long_text, 1, 300),
        *EDGE_CASE_TEXTS,
    ]


def test_jaccard_join_matches_brute_force(spark):
    texts = corpus()
    documents_df = with_conflicting_columns(
        create_texts_df(spark, texts),
        "id",
        "content",
        "n_shingles",
        "component_id",
        "text_hash",
    )
    assert collect_sorted(jaccard_join(documents_df, 3, 0.9)) == brute_force(
        texts, 3, 90
    )


def test_hot_signatures_and_split_shards_do_not_change_results(cramped):
    texts = corpus()
    assert collect_sorted(
        jaccard_join(create_texts_df(cramped, texts), share_weight=15_000)
    ) == brute_force(texts, 5, 80)


@pytest.mark.parametrize("share_weight", [3_000, 1_000_000])
def test_jaccard_components_match_brute_force(cramped, share_weight):
    texts = [
        *corpus(),
        *(
            apply_random_edits(generate_prose(6, 300), seed, 1 + seed % 9)
            for seed in range(120)
        ),
    ]
    components_df = jaccard_components(
        create_texts_df(cramped, texts), share_weight=share_weight
    )
    assert collect_sorted(components_df) == [
        row[:3] for row in brute_force(texts, 5, 80)
    ]


def single_shard_tiling(spark, n_texts: int) -> Tiling:
    """Build a tiling with one shard, split into blocks of about ten texts."""
    routes_df = spark.range(n_texts).selectExpr(
        "id", "id text_hash", "1L copies", "0L n_shingles", "array(0L) shards"
    )
    return Tiling(routes_df, share_weight=10_000)


def test_large_component_has_constant_replication_factor(spark):
    tiling = single_shard_tiling(spark, 2_000)
    component_df = spark.range(5, 2_000).selectExpr("id", "5L AS component")
    assert tiling.all_pairs().count() == 200 * 2_000
    assert (tiling.first_step().count(), tiling.second_step(component_df).count()) == (
        2 * 2_000,
        1_995 + 5 * 201,
    )
    assert tiling.second_step(
        spark.range(2_000).selectExpr("id", "0L AS component")
    ).isEmpty()


def test_texts_outside_largest_component_are_paired_with_all_others(spark):
    components_df = spark.range(20, 100).selectExpr(
        "id", "if(id < 30, 20L, 30L) AS component"
    )
    tiles = defaultdict(lambda: ([], []))
    for row in single_shard_tiling(spark, 100).second_step(components_df).collect():
        tiles[tuple(row.tile)][row.is_right].append(row.id)
    pairs_by_tile = (
        combinations(sides[0], 2) if a == b else product(*sides)
        for (a, b), sides in tiles.items()
    )
    candidate_pairs = sorted(
        tuple(sorted(pair)) for tile_pairs in pairs_by_tile for pair in tile_pairs
    )
    assert candidate_pairs == [
        pair for pair in combinations(range(100), 2) if pair[0] < 30
    ]


def test_threshold_is_inclusive_and_lowercasing_is_ascii_only(spark):
    texts = [
        "a b c d e f g h i j k l",
        "A b c d e f g h i j K",
        "b c d e f g h i j",
        "É x",
        "é X",
        "é\tx\n",
    ]
    assert collect_sorted(jaccard_join(create_texts_df(spark, texts), 3, 0.9)) == [
        (0, 10, 0, 1),
        (1, 9, 0, 1),
        (2, 7, 2, 0),
        (3, 1, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (7, text),
        (7, text),
        (8, apply_random_edits(text, 1, 1)),
        (9, other_text),
        (None, other_text),
        (3, None),
        (4, None),
        (5, ""),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "id", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:3] for row in collect_sorted(deduplicated_df)] == [
        (*row, "own id")
        for row in [
            (3, None),
            (4, None),
            (5, ""),
            (7, text),
            (9, other_text),
            (None, other_text),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(jaccard_join(create_texts_df(spark, [])))
        == collect_sorted(jaccard_components(create_texts_df(spark, [])))
        == []
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 50, 80, 90, 95, 100]),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_sets_at_threshold_share_a_signature(
    n_shared, threshold_pct, split_fraction, seed
):
    similarity = ShingleSimilarity(3, Fraction(threshold_pct, 100))
    n_unshared = n_shared * (100 - threshold_pct) // threshold_pct
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_unshared, np.uint64
    )
    split_index = round(split_fraction * n_unshared)
    a = np.sort(hashes[: split_index + n_shared])
    b = np.sort(hashes[split_index:])
    assert set(similarity.signatures(a)) & set(similarity.signatures(b))


@pytest.mark.parametrize(
    ("n_left", "n_right"), [(1, 1), (2, 9), (8, 600), (65, 64), (300, 1)]
)
def test_count_tree_returns_exactly_the_pairs_satisfying_overlap_bound(n_left, n_right):
    rng = np.random.default_rng(0)
    meets_threshold = ShingleSimilarity(3, Fraction(7, 10)).reached
    left, right = (
        rng.poisson(rng.uniform(1, 9, (n, 1)), (n, 6)) + 1 for n in (n_left, n_right)
    )

    def is_candidate(a: np.ndarray, b: np.ndarray) -> bool:
        return meets_threshold(np.minimum(a, b).sum(), a.sum() + b.sum())

    tree = CountTree(left)
    join_pairs = [
        (i, j)
        for i, j in product(range(n_left), range(n_right))
        if is_candidate(left[i], right[j])
    ]
    self_join_pairs = [
        [i, j]
        for i, j in combinations(range(n_left), 2)
        if is_candidate(left[i], left[j])
    ]
    assert sorted(zip(*tree.join(CountTree(right), meets_threshold))) == join_pairs
    assert (
        sorted(map(sorted, zip(*tree.join(tree, meets_threshold)))) == self_join_pairs
    )


def test_count_tree_prunes_most_comparisons():
    rng = np.random.default_rng(0)
    comparison_counts = []
    tree = CountTree(rng.poisson(np.exp(rng.uniform(0, 6, (2_000, 1))), (2_000, 16)))

    def threshold_spy(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(overlap))
        return ShingleSimilarity(3, Fraction(9, 10)).reached(overlap, total)

    tree.join(tree, threshold_spy)
    assert sum(comparison_counts) < 0.1 * 2_000**2 / 2
