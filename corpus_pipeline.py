"""Pipeline from raw documents to packed training sequences: quality and toxicity filters, deduplication, packing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input schema. See each stage's operator for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetloom.llm.jaccard import drop_near_duplicates
from streetloom.llm.packing import pack_pieces
from streetloom.llm.quality import drop_low_quality
from streetloom.llm.queries import pieces_with_checksums, toxicity_model
from streetloom.llm.toxicity import drop_toxic
from streetloom.runtime import scratch_scope
from streetloom.sources.store import TableStore
from streetloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The model trains on the labelled documents in ``sf_dir``, even those not in ``docs``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles (threshold 0.8), keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 2,048-token sequences, assigning each a sequence id and offset."""
    packed = pack_pieces(pieces_with_checksums(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to Parquet under its name and read back."""
    store = TableStore(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.write(name, stage(spark, docs, sf_dir))
    return docs
