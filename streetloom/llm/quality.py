"""Document quality filtering with two fixed rules and robust outlier detection per language and source.

Each text is represented as a feature vector of transformed statistics. Each group is fitted with a minimum covariance
determinant (MCD) estimate, which is robust to junk documents, and texts with a large Mahalanobis distance are
rejected. Large groups are hash-partitioned into blocks that are fitted in parallel, and their inlier moments are
summed (after De Ketelaere et al., 2020). This uses every document without loading a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    max_by,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from streetloom.llm import mcd
from streetloom.llm.texts import (
    Words,
    continuation_bytes,
    count_between,
    is_one_of,
    make_text_udf,
)
from streetloom.operators.skew import lookup, lookup_small, shuffle_partitions
from streetloom.runtime import materialize

_SYMBOLS = b"#*$%&|<>"
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

# Feature expressions, each mapped to the smallest spread considered significant. Square roots stabilise the variance
# of proportions. Text length is excluded so that long documents are not penalised.
_FEATURE_SCALES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_marks / word_chars)": 0.03,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.15,
}
_N_DIMS = len(_FEATURE_SCALES)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and estimator settings for rejecting documents.

    Attributes:
        min_words: minimum word count to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams to pass the base rules.
        max_distance: maximum Mahalanobis distance for texts that pass the base rules.
        support: fraction of a group used for the MCD estimate; the rest may be outliers.
        min_group: minimum number of distinct feature vectors per language and source. Smaller groups fall back to
            the language, then to the whole corpus. If that is also too small, only the base rules apply.
        block_rows: approximate number of feature vectors that a task fits at once.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 7.0
    support: float = 0.75
    min_group: int = 100
    block_rows: int = 50_000

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1:
            raise ValueError("support must be at least 0.5 and below 1")


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts, ``base_failed``, ``kept`` and ``distance`` for each ``(doc_id, text, lang, source)`` row.

    Words are split on ASCII whitespace, and a null text has no words. A null language or source is a regular
    grouping value. Duplicate rows each get a result but count once in the estimate, so heavily duplicated texts
    do not bias it. ``distance`` is null if the base rules failed or no estimate is available. The distance
    threshold is inclusive. Other columns are ignored.
    """
    stats = _compute_document_stats(documents)
    scored = _apply_quality_rules(stats, stats, rules)
    return scored.select(
        "doc_id", *_COUNTS[:5], "base_failed", "kept", "distance", *_COUNTS[5:]
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns.

    Text statistics are recomputed inline, which is cheaper than joining the results back to the documents.
    """
    rows = documents.select(
        struct("*").alias("row"), _group_key(), _text_statistics()
    ).select("row", "group", "counts.*")
    return (
        _apply_quality_rules(rows, _compute_document_stats(documents), rules)
        .filter("kept")
        .select("row.*")
    )


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the count statistics for each text. Only ASCII capitals and punctuation marks are counted."""
    words = Words(texts)
    n_words = np.diff(words.firsts)
    word_bytes = np.diff(
        np.cumulative_sum(words.ends - words.starts, include_initial=True)[words.firsts]
    )
    word_chars = word_bytes - count_between(
        continuation_bytes(words.data), words.bounds
    )
    n_symbols, n_capitals, n_marks = (
        count_between(np.flatnonzero(is_one_of(words.data, charset)), words.bounds)
        for charset in (_SYMBOLS, ascii_uppercase.encode(), punctuation.encode())
    )

    lines = Words(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_keys = (lines.owners() << 32 | lines.codes)[has_word]
    n_lines, n_distinct = (
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (line_keys, np.unique(line_keys))
    )

    counts = (
        n_words,
        word_chars,
        n_symbols,
        n_lines - n_distinct,
        _count_repeated_trigram_words(words),
        n_lines,
        n_capitals,
        n_marks,
    )
    return pa.StructArray.from_arrays(counts, _COUNTS)


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    text_indices = words.owners()
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams = _dictionary_encode(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigrams = _dictionary_encode(bigrams * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.firsts) - 1)


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _text_statistics() -> Column:
    return make_text_udf(
        count_statistics, ", ".join(f"{name} long" for name in _COUNTS)
    )("text").alias("counts")


def _group_key() -> Column:
    """Build the ``[lang, source]`` grouping key. Its prefixes identify the language and corpus fallback scopes."""
    return array(col("lang").cast("string"), col("source").cast("string")).alias(
        "group"
    )


def _explode_scopes() -> Column:
    return explode(array(*(F.slice("group", 1, length) for length in range(3)))).alias(
        "scope"
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < max(rules.min_words, 1)) | is_repetitive


def _scaled_features() -> list[Column]:
    return [F.expr(formula) / scale for formula, scale in _FEATURE_SCALES.items()]


def _compute_document_stats(documents: DataFrame) -> DataFrame:
    return materialize(
        documents.select("doc_id", _group_key(), _text_statistics()).select(
            "doc_id", "group", "counts.*"
        )
    )


def _fit_group_estimates(stats: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit ``(group, centre, whitening)`` for each group, using the narrowest scope with enough data."""
    passed = stats.filter(~_fails_base_rules(rules))
    points = materialize(
        passed.select(
            _explode_scopes(), array(*_scaled_features()).alias("point")
        ).distinct()
    )
    scope_sizes = (
        points.groupBy("scope").count().filter(col("count") >= rules.min_group)
    )
    block_id = pmod(xxhash64("point"), ceil(col("count") / rules.block_rows))
    blocks = lookup(points, scope_sizes, ["scope"]).select(
        "scope", block_id.alias("block"), "point"
    )
    sums = (
        blocks.repartition(shuffle_partitions(stats.sparkSession), "scope", "block")
        .groupBy("scope", "block")
        .applyInArrow(
            lambda block: _inlier_sums(block, rules.support),
            "scope array<string>, sums array<double>",
        )
        .groupBy("scope")
        .agg(
            array(*(F.sum(col("sums")[i]) for i in range((_N_DIMS + 1) ** 2))).alias(
                "sums"
            )
        )
    )
    estimates = sums.mapInArrow(
        _estimates_from_sums,
        "scope array<string>, centre array<double>, whitening array<double>",
    )
    candidates = lookup(
        passed.select("group").distinct().select("group", _explode_scopes()),
        estimates,
        ["scope"],
    )
    narrowest_estimate = max_by(struct("centre", "whitening"), size("scope")).alias(
        "estimate"
    )
    return (
        candidates.groupBy("group")
        .agg(narrowest_estimate)
        .select("group", "estimate.*")
    )


def _inlier_sums(block: pa.Table, support: float) -> pa.Table:
    """Compute the inliers' Gram matrix, prepending a column of ones so it includes the count and feature sums."""
    points = block["point"].combine_chunks().flatten().to_numpy().reshape(-1, _N_DIMS)
    augmented = np.insert(
        mcd.find_inliers(points[np.lexsort(points.T)], support), 0, 1.0, axis=1
    )
    return pa.table(
        {"scope": block["scope"][:1], "sums": [(augmented.T @ augmented).ravel()]}
    )


def _estimates_from_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = batch["sums"].flatten().to_numpy().reshape(-1, _N_DIMS + 1, _N_DIMS + 1)
        moments = sums / sums[:, :1, :1]
        covariances = moments[:, 1:, 1:] - moments[:, 1:, :1] * moments[:, :1, 1:]
        whitening_matrices = [
            mcd.whitening(covariance).ravel() for covariance in covariances
        ]
        yield pa.record_batch(
            {
                "scope": batch["scope"],
                "centre": list(moments[:, 0, 1:]),
                "whitening": whitening_matrices,
            }
        )


def _apply_quality_rules(
    df: DataFrame, stats: DataFrame, rules: QualityRules
) -> DataFrame:
    """Add quality results to ``df`` (group keys and counts), using estimates fitted on the materialized ``stats``."""
    offsets = [
        feature - col("centre")[i] for i, feature in enumerate(_scaled_features())
    ]
    whitened_exprs = (
        " + ".join(f"whitening[{i * _N_DIMS + j}] * offsets[{j}]" for j in range(i + 1))
        for i in range(_N_DIMS)
    )
    return (
        lookup_small(
            df, _fit_group_estimates(stats, rules), ["group"], "left", keys=stats
        )
        .withColumn("base_failed", _fails_base_rules(rules))
        .withColumn("offsets", when(~col("base_failed"), array(*offsets)))
        .withColumn(
            "distance",
            sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))),
        )
        .withColumn(
            "kept", coalesce(col("distance") <= rules.max_distance, ~col("base_failed"))
        )
    )
