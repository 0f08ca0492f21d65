"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would not fit in one task, and in high dimensions its bounding boxes overlap so
much that the join would be quadratic. The index is therefore sharded so that matching texts always share a shard:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Matching sets have a hash group with identical members (:meth:`ShingleSimilarity.signatures`). All sets sharing a
   signature go to one shard, keyed by their minimum set hash, so near-duplicates land in few shards no matter how
   many signatures they share. Most texts share no signature and are not assigned to any shard.
3. Shards too large for one task are split into tiles (see :mod:`streetloom.llm.tiles`).
4. Within a tile, an R-tree finds candidate pairs using the sum of element-wise minima as an upper bound on overlap.
   Candidates are verified by exact set intersection. A pair that shares several shards is counted in the lowest.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from streetloom.llm.count_tree import CountTree
from streetloom.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    find_link_components,
    select_representatives,
    with_component_ids,
)
from streetloom.llm.shingles import ShingleSimilarity, group_counts, intersection_sizes
from streetloom.llm.texts import iter_text_slices
from streetloom.llm.tiles import TEXT_KEY, Tiling
from streetloom.operators.ordering import first_by
from streetloom.operators.skew import Groups, shuffle_partitions
from streetloom.runtime import materialize, materialize_and_count, release

_MAX_BLOOM_FILTER_WORDS = 1 << 22
# Random candidate pairs to sample per text; enough to connect the near-duplicates in a tile.
_PROBES_PER_TEXT = 8


def jaccard_join(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    n_groups: int = 64,
    share_weight: int = 1_000_000,
) -> DataFrame:
    """Link ``(doc_id, text)`` rows whose ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``(doc_id, n_shingles, component_id, n_links)``, where ``component_id`` is the minimum id in the
    connected component. Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``n_words`` yields one shingle; a null text, or one without words, yields none and is never linked. The threshold
    is inclusive. Rows with a null id are dropped, and rows sharing an id are deduplicated deterministically. Other
    columns are ignored.

    ``n_groups`` is the dimension of the count vectors, and ``share_weight`` is about half the number of shingles per
    task. Neither affects the result. Runtime grows with the number of links; use :func:`jaccard_components` if link
    counts are not needed.
    """
    components = _compute_components(
        documents,
        ShingleSimilarity(n_words, Fraction(str(threshold))),
        n_groups,
        share_weight,
        count_links=True,
    )
    return components.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def jaccard_components(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    n_groups: int = 64,
    share_weight: int = 1_000_000,
) -> DataFrame:
    """Return the same rows as :func:`jaccard_join`, without ``n_links``.

    Pairs already known to be connected are skipped, so the cost of a near-duplicate cluster is linear in its size.
    """
    components = _compute_components(
        documents,
        ShingleSimilarity(n_words, Fraction(str(threshold))),
        n_groups,
        share_weight,
    )
    return components.select(col("id").alias("doc_id"), "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    n_groups: int = 64,
    share_weight: int = 1_000_000,
) -> DataFrame:
    """Keep the row with the minimum id in each component of :func:`jaccard_components`, preserving all columns.

    Rows with a null id are always kept.
    """
    components = _compute_components(
        documents,
        ShingleSimilarity(n_words, Fraction(str(threshold))),
        n_groups,
        share_weight,
    )
    keys_to_keep = components.filter("id = component_id").select(TEXT_KEY)
    deduplicated = (
        _select_with_text_key(documents, struct("*").alias("row"))
        .join(keys_to_keep, TEXT_KEY, "left_semi")
        .dropDuplicates(TEXT_KEY)
    )
    return deduplicated.select("row.*").union(documents.filter(col("doc_id").isNull()))


def _select_with_text_key(documents: DataFrame, payload: Column | str) -> DataFrame:
    rows = documents.filter(col("doc_id").isNotNull())
    return rows.select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("text_hash"),
        payload,
    )


def _compute_components(
    documents: DataFrame,
    similarity: ShingleSimilarity,
    n_groups: int,
    share_weight: int,
    count_links: bool = False,
) -> DataFrame:
    texts = _select_with_text_key(documents, "text")
    schema = "id long, text_hash long, n_shingles long, content binary, signatures array<long>"
    sketches = materialize(
        texts.mapInArrow(lambda batches: _sketch_batches(batches, similarity), schema)
    )
    members = materialize(first_by(sketches.drop("signatures"), ["id"], "text_hash"))
    representatives = select_representatives(members, "text_hash", "n_shingles")
    sharded = representatives.join(
        _assign_shards(sketches), xxhash64("content") == col("set")
    ).drop("content", "set")
    shard_assignments, n_assignments = materialize_and_count(sharded)
    release(sketches)

    def join_tiles(tiles: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
        candidate_texts = (
            _apply_bloom_filter(texts, keys, n_keys)
            .join(keys, TEXT_KEY, "left_semi")
            .dropDuplicates(TEXT_KEY)
        )
        return (
            candidate_texts.join(tiles, TEXT_KEY)
            .repartition(shuffle_partitions(documents.sparkSession), "shard", "tile")
            .groupBy("shard", "tile")
            .applyInArrow(
                lambda tile: _join_tile(tile, similarity, n_groups, count_links),
                LINK_COUNTS_SCHEMA,
            )
        )

    tiling = Tiling(shard_assignments, share_weight)
    if count_links or not tiling.has_crowds():
        return with_component_ids(
            members,
            representatives,
            join_tiles(tiling.all_pairs(), shard_assignments, n_assignments),
        )
    link_counts = materialize(
        join_tiles(tiling.first_step(), shard_assignments, n_assignments)
    )
    remaining, n_remaining = materialize_and_count(
        tiling.second_step(find_link_components(link_counts))
    )
    return with_component_ids(
        members,
        representatives,
        (
            link_counts.union(join_tiles(remaining, remaining, n_remaining))
            if n_remaining
            else link_counts
        ),
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            shingle_sets = list(similarity.sets(texts))
            yield pa.record_batch(
                {name: batch[name][rows] for name in TEXT_KEY}
                | {
                    "n_shingles": list(map(len, shingle_sets)),
                    "content": pa.array(
                        [
                            xxh3_128_digest(shingles) if len(shingles) else None
                            for shingles in shingle_sets
                        ],
                        pa.binary(),
                    ),
                    "signatures": pa.array(
                        list(map(similarity.signatures, shingle_sets)),
                        pa.list_(pa.int64()),
                    ),
                }
            )


def _assign_shards(sketches: DataFrame) -> DataFrame:
    """Return the sorted ``shards`` for each ``set`` that shares a signature with another set."""
    signatures = sketches.select(
        xxhash64("content").alias("set"), explode("signatures").alias("signature")
    )
    groups = Groups(signatures, ["signature"])
    regular_rows, hot_rows = (
        (signatures, None) if groups.hot is None else groups.split(signatures)
    )
    # Nearly all signatures are unique, so a window (one shuffle) costs half as much as aggregating and joining back.
    signature_window = Window.partitionBy("signature")
    with_bounds = regular_rows.select(
        "set",
        F.min("set").over(signature_window).alias("lowest"),
        F.max("set").over(signature_window).alias("highest"),
    )
    if hot_rows is not None:
        hot_bounds = hot_rows.groupBy("signature").agg(
            F.min("set").alias("lowest"), F.max("set").alias("highest")
        )
        with_bounds = with_bounds.unionByName(
            hot_rows.join(broadcast(hot_bounds), "signature").drop("signature")
        )
    return (
        with_bounds.filter("lowest != highest")
        .groupBy("set")
        .agg(sort_array(collect_set("lowest")).alias("shards"))
    )


def _apply_bloom_filter(texts: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Drop most texts whose id is not in ``keys`` before the shuffle, using a size-capped Bloom filter.

    A saturated filter passes every row.
    """
    word_index = pmod(
        xxhash64("id"), lit(min(n_keys // 2 + 1, _MAX_BLOOM_FILTER_WORDS))
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(id, {salt}) & 63)" for salt in range(3))
    )
    bloom_filter = keys.groupBy(word_index.alias("slot")).agg(
        bit_or(bitmask).alias("word")
    )
    has_all_bits = (word_index == col("slot")) & (
        bitmask.bitwiseAND(col("word")) == bitmask
    )
    return texts.join(broadcast(bloom_filter), has_all_bits, "left_semi")


def _join_tile(
    tile: pa.Table, similarity: ShingleSimilarity, n_groups: int, count_links: bool
) -> pa.Table:
    """Count a tile's links: all of them if ``count_links`` is set, otherwise enough to give the same components."""
    counter = LinkCounter(tile)
    shingle_sets = list(similarity.sets(tile["text"].combine_chunks()))
    sizes = np.fromiter(map(len, shingle_sets), np.int64)

    def verify_pairs(i: np.ndarray, j: np.ndarray) -> None:
        is_linked = similarity.reached(
            intersection_sizes(shingle_sets, i, j), sizes[i] + sizes[j]
        )
        counter.add(i[is_linked], j[is_linked])

    i, j = _find_candidate_pairs(
        tile,
        np.array(
            [group_counts(shingles, n_groups) for shingles in shingle_sets], np.int32
        ),
        similarity,
    )
    n_probes = _PROBES_PER_TEXT * len(shingle_sets)
    if not count_links and len(i) > 2 * n_probes:
        probes = np.sort(
            np.random.default_rng(0).choice(len(i), n_probes, replace=False)
        )
        verify_pairs(i[probes], j[probes])
        is_disconnected = counter.are_apart(i, j)
        i, j = i[is_disconnected], j[is_disconnected]
    if len(i):
        shard = tile["shard"][0].as_py()
        shard_prefixes = [
            shards[shards <= shard] for shards in tile["shards"].to_numpy()
        ]
        is_first_common_shard = intersection_sizes(shard_prefixes, i, j) == 1
        verify_pairs(i[is_first_common_shard], j[is_first_common_shard])
    return counter.table()


def _find_candidate_pairs(
    tile: pa.Table, counts: np.ndarray, similarity: ShingleSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs ``(i, j)`` that cannot be pruned by their count vectors, sorted by ``i``."""
    left_block, right_block = tile["tile"][0].as_py()
    is_right = tile["is_right"].to_numpy()
    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right)
    if left_block == right_block:
        tree = CountTree(counts)
        i, j = tree.join(tree, similarity.reached)
    elif len(left) and len(right):
        i, j = CountTree(counts[left]).join(
            CountTree(counts[right]), similarity.reached
        )
        i, j = left[i], right[j]
    else:
        i = j = np.empty(0, np.int64)
    order = np.argsort(i)
    return i[order], j[order]
