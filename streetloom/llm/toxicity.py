"""Toxicity classification trained on document labels, with sentence-level attribution.

A document is modeled as a bag of sentences and is toxic if any sentence is (see :mod:`streetloom.llm.noisy_or`).
A toxic sentence therefore contributes equally regardless of document length, and can be located without
sentence-level labels. A sentence's terms are its lowercased words and their stems, so languages written without
spaces must be segmented first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from streetloom.llm import noisy_or
from streetloom.llm.texts import (
    WHITE_SPACE,
    Words,
    continuation_bytes,
    is_one_of,
    iter_text_slices,
    make_text_udf,
)
from streetloom.runtime import materialize, scratch_scope

THRESHOLD = 0.3

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_PUNCTUATION = "¡¿«»‹›“”„‘’‚–—…"
_STEM_LETTERS = (4, 5)
_TERMS_PER_WORD = 1 + len(_STEM_LETTERS)
_RESULT_SCHEMA = (
    "score double, sentences array<struct<start long, end long, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the toxic terms (stems end in a hyphen) and ``leak``, the baseline hazard of every text."""

    weights: dict[str, float]
    leak: float

    def apply(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return each text's score and the sentences that individually score at least ``threshold``."""
        sentences = _Sentences(texts)
        sentence_ids, sentence_indices, term_indices = sentences.holding(
            pa.array(self.weights.keys(), pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)
        hazards = noisy_or.hazard(
            np.bincount(sentence_indices, weights[term_indices], len(sentence_ids))
        )
        text_indices = sentences.owners(sentence_ids)
        scores = noisy_or.probability(hazards)
        is_toxic = scores >= threshold
        start, end = sentences.spans(sentence_ids[is_toxic])
        spans = pa.StructArray.from_arrays(
            [start, end, scores[is_toxic]], ["start", "end", "score"]
        )
        spans_by_text = pa.ListArray.from_arrays(
            np.searchsorted(text_indices[is_toxic], np.arange(len(texts) + 1)), spans
        )
        text_scores = noisy_or.probability(
            self.leak + np.bincount(text_indices, hazards, len(texts))
        )
        return pa.StructArray.from_arrays(
            [text_scores, spans_by_text], ["score", "sentences"]
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 10_000,
    lasso: float = 0.1,
    ridge: float = 0.4,
) -> ToxicityModel:
    """Train a toxicity model on ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Uses the full text of at most ``max_examples`` labeled documents, sampled by id hash. Weights are fitted for the
    ``max_terms`` terms most strongly associated with the toxic class, with L1 penalty ``lasso`` and L2 penalty
    ``ridge``. Null ids and labels are ignored. Texts are deduplicated and count as toxic if any copy is labeled
    toxic. If either class has no examples, the model scores every text as 0.
    """
    with scratch_scope():
        examples = materialize(
            _sample_training_examples(documents, labels, max_examples)
        )
        bytes_by_label = dict(examples.groupBy("toxic").agg(F.sum("n_bytes")).collect())
        if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
            return ToxicityModel({}, 0.0)
        terms = _select_discriminative_terms(
            examples, bytes_by_label[True] / sum(bytes_by_label.values()), max_terms
        )
        weights, leak = noisy_or.fit(
            _collect_bags(examples, terms), len(terms), lasso, ridge
        )
    return ToxicityModel(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        leak,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each full text, adding or replacing the ``score``, ``predicted`` and ``sentences`` columns.

    ``predicted`` is 1 if the score is at least ``threshold``. ``sentences`` lists the sentences that individually
    meet the threshold as ``(start, end, score)``, with zero-based code point offsets.
    Rows are scored independently, without a shuffle. Null or empty texts get the model's minimum score.
    """
    result = make_text_udf(lambda texts: model.apply(texts, threshold), _RESULT_SCHEMA)(
        "text"
    ).alias("result")
    scored = documents.drop("score", "predicted", "sentences").select(
        struct("*").alias("row"), result
    )
    predicted = (col("result.score") >= threshold).cast("int").alias("predicted")
    return scored.select("row.*", "result.score", predicted, "result.sentences")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    nested = documents.select(struct("*").alias("document"), "text")
    return (
        score_toxicity(nested, model, threshold)
        .filter("predicted = 0")
        .select("document.*")
    )


class _Sentences:
    """Sentences numbered across a batch of texts. A sentence ends at a newline or at ``.!?`` followed by whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts, _SEPARATORS)
        data = self.words.data
        is_boundary = np.append(False, data == ord("\n"))
        is_boundary[2:] |= is_one_of(data[:-1], b".!?") & is_one_of(
            data[1:], WHITE_SPACE
        )
        is_boundary[self.words.bounds] = True
        self._cuts = np.flatnonzero(is_boundary)

    def holding(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids of sentences containing any of ``terms``, and each match's index into those ids and ``terms``."""
        term_indices = (
            pc.index_in(_extract_terms(self.words), terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(_TERMS_PER_WORD, -1)
            .T
        )
        matched_words = np.flatnonzero(
            (term_indices >= 0).any(axis=1)[self.words.codes]
        )
        term_indices = term_indices[self.words.codes[matched_words]]
        match_indices, variant_indices = np.nonzero(term_indices >= 0)
        sentence_ids = (
            np.searchsorted(
                self._cuts, self.words.starts[matched_words[match_indices]], "right"
            )
            - 1
        )
        return (
            *np.unique(sentence_ids, return_inverse=True),
            term_indices[match_indices, variant_indices],
        )

    def owners(self, sentence_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, self._cuts[sentence_ids], "right") - 1

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offset of each sentence within its text, in code points."""
        offsets = np.stack(
            [
                self.words.bounds[self.owners(sentence_ids)],
                self._cuts[sentence_ids],
                self._cuts[sentence_ids + 1],
            ]
        )
        text_start, start, end = offsets - np.searchsorted(
            continuation_bytes(self.words.data), offsets
        )
        return start - text_start, end - text_start


def _extract_terms(words: Words) -> pa.StringArray:
    """Return the lowercased vocabulary, followed by its stems of each length in the same order."""
    lowercased = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(lowercased, 0, n), "-", "")
        for n in _STEM_LETTERS
    )
    return pa.concat_arrays([lowercased, *stems])


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    # Downsample first to keep the top-k input small regardless of the number of upstream tasks.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = 2 * (max_examples + 100) / max(valid_labels.count(), 1)
    sampled_labels = (
        valid_labels.filter(sample_key <= fraction)
        .orderBy(sample_key, desc("toxic"))
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), octet_length("text").alias("n_bytes"))
    )


def _select_discriminative_terms(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> list[str]:
    """Return the top terms by likelihood ratio among those at least twice as frequent per byte in toxic as in clean text."""
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_lift = toxic / (toxic + clean) / toxic_fraction
    clean_lift = clean / (toxic + clean) / (1 - toxic_fraction)
    log_ratio = toxic * log(toxic_lift) + when(
        clean > 0, clean * log(clean_lift)
    ).otherwise(0)
    top_terms = (
        counts.filter((toxic >= 2) & (toxic_lift >= 2 * clean_lift))
        .orderBy(log_ratio.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean texts, one batch per slice."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words(texts, _SEPARATORS)
            terms = _extract_terms(words).dictionary_encode()
            occurrences = (
                words.owners() << 32
                | terms.indices.to_numpy().reshape(_TERMS_PER_WORD, -1)[:, words.codes]
            )
            text_indices, term_indices = np.divmod(
                pc.unique(occurrences.ravel()).to_numpy(), 1 << 32
            )
            is_toxic = np.asarray(batch["toxic"][rows])[text_indices]
            toxic, clean = (
                np.bincount(term_indices[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic, "clean": clean}
            )


def _collect_bags(examples: DataFrame, terms: list[str]) -> noisy_or.Bags:
    """Collect the occurrences of ``terms`` to the driver. Sentences without a match do not affect the fit."""

    def find_occurrences(texts: pa.Array) -> pa.ListArray:
        sentences = _Sentences(texts)
        sentence_ids, sentence_indices, term_indices = sentences.holding(
            pa.array(terms, pa.string())
        )
        occurrences = pa.StructArray.from_arrays(
            [term_indices, np.diff(sentence_indices, prepend=-1) > 0],
            ["term", "is_first"],
        )
        offsets = np.searchsorted(
            sentences.owners(sentence_ids)[sentence_indices], np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(offsets, occurrences)

    occurrences_col = make_text_udf(
        find_occurrences, "array<struct<term int, is_first boolean>>"
    )("text")
    table = (
        examples.select(
            "toxic", xxhash64("text").alias("key"), occurrences_col.alias("found")
        )
        .toArrow()
        .sort_by("key")
    )
    occurrences_by_text = table["found"].combine_chunks()
    term_indices, is_first = map(np.asarray, occurrences_by_text.flatten().flatten())
    bag_indices = np.asarray(occurrences_by_text.value_parent_indices())[is_first]
    return noisy_or.Bags(
        term_indices.astype(np.intp),
        np.cumsum(is_first) - 1,
        bag_indices,
        np.asarray(table["toxic"]),
    )
