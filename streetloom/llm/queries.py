"""Predefined corpus queries. Each applies one operator to a full table in a directory of ``<table>.parquet`` inputs.

Large outputs, such as token ids and payloads, are summarised by their size and digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    sha2,
    size,
    to_json,
)

from streetloom.llm import bpe, packing
from streetloom.llm.chat import format_chats
from streetloom.llm.embeddings import cosine_join
from streetloom.llm.jaccard import jaccard_join
from streetloom.llm.license_catalog import default_catalog
from streetloom.llm.licenses import scan_licenses
from streetloom.llm.quality import evaluate_quality
from streetloom.llm.token_files import read_token_files, write_token_files
from streetloom.llm.tokenizing import resolve_tokenizer_path
from streetloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from streetloom.llm.warc import read_archives, write_archives
from streetloom.runtime import new_shared_dir
from streetloom.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), n_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its holdout flag and the span of its most toxic sentence."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    worst_sentence = expr(
        "array_max(transform(sentences, s -> struct(s.score, s.start, s.end)))"
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("sentences").alias("n_offending"),
        worst_sentence["start"].alias("worst_start"),
        worst_sentence["end"].alias("worst_end"),
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token shards, then read back each document's offset, length and checksum."""
    folder = out_dir or new_shared_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
    )
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after minimum-cost role repair, with its loss spans as JSON."""
    return format_chats(read_table(spark, data_dir, "conversations")).withColumn(
        "loss_spans", to_json("loss_spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comma-separated list of the licences that each document matches in full or declares."""
    matches = scan_licenses(
        read_table(spark, data_dir, "documents"), default_catalog(spark)
    )
    return matches.selectExpr(
        "doc_id",
        "size(licenses) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
        "whole_license",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity threshold of 0.95 and flag each cluster's representative."""
    return cosine_join(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def web_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip all pages through WARC. Size and digest are computed for responses and read as stated for revisits."""
    folder = out_dir or new_shared_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and language/source outlier check."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    decoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return decoded.selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    return packing.pack_pieces(
        pieces_with_checksums(read_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def pieces_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the word-level tokenizer (EOS id 0), adding a token id checksum per chunk."""
    chunks = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0
    )
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a quarter of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
