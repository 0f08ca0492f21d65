"""License detection by matching digests of normalized text.

Copies of a license differ in case, line wrapping, comment markers, punctuation, copyright lines and a few spellings.
Normalization removes these differences, so detection reduces to a hash join on the digest. Each document is looked
up as a whole, by paragraph and by line, which also finds notices embedded in other text. A reworded license
intentionally does not match, since its terms may have changed too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from streetloom.operators.skew import lookup_small

# Spelling variants, matched as substrings, and their canonical forms.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright line and an optional "all rights reserved" line after it. Wrapped license text can also start
# with "copyright", so the word must be followed by a copyright symbol, a year or a placeholder.
_LINE_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    rf"(?md)^{_LINE_PREFIX}(?:copyright[ \t:]*+(?:\(c\)|©|[\d<\[])|©|\(c\) *+\d{{4}}).*+"
    rf"(?:\n{_LINE_PREFIX}all rights reserved{_LINE_PREFIX}$)?"
)


def scan_licenses(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match ``(doc_id, text)`` rows against a ``catalog`` of ``(license, digest)``; see :func:`build_catalog`.

    Returns one row per ``doc_id`` with ``licenses``, the sorted names of all detected licenses, and
    ``whole_license``, the license matching the entire document, if any. Null text is treated as empty, and text that
    is empty after normalization matches nothing. Rows sharing an id, including a null id, are aggregated together.
    If a digest has several names in the catalog, the first in sort order is used. Other columns are ignored.
    """
    license_by_digest = catalog.groupBy("digest").agg(F.min("license").alias("license"))
    # Segment 0 is the full text. It is kept even when unmatched so that every document appears in the output.
    segments = array_distinct(
        concat(array("bare"), split("bare", "\n\n"), split("bare", "\n"))
    )
    digests = (
        documents.select("doc_id", _normalize_text("text").alias("bare"))
        .select("doc_id", posexplode_outer(segments).alias("number", "unit"))
        .select("doc_id", "number", _digest("unit"))
    )
    matches = lookup_small(digests, license_by_digest, ["digest"], "left").filter(
        "number = 0 OR license IS NOT NULL"
    )
    return matches.groupBy("doc_id").agg(
        sort_array(collect_set("license")).alias("licenses"),
        F.min(when(col("number") == 0, col("license"))).alias("whole_license"),
    )


def build_catalog(texts: DataFrame) -> DataFrame:
    """Build a ``(license, digest)`` catalog from ``(license, text)``, skipping texts that normalize to blank."""
    entries = texts.select("license", _normalize_text("text").alias("unit"))
    return entries.filter(col("unit").rlike(r"[^\n]")).select(
        "license", _digest("unit")
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog from a folder of license files named ``<license>.txt``."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return build_catalog(
        files.select(license_name.alias("license"), col("value").alias("text"))
    )


def _normalize_text(text_col: str) -> Column:
    """Lowercase the text, strip copyright lines, standardize spellings, and keep only letters, digits and newlines."""
    lowercased = replace(lower(coalesce(text_col, lit(""))), lit("&"), lit("and"))
    body = regexp_replace(lowercased, _COPYRIGHT_LINE, "")
    # Replace spellings before removing spaces. Otherwise "program means" would match "programme" unless the line
    # wrapped between the two words.
    for variant, canonical in _SPELLINGS.items():
        body = replace(body, lit(variant), lit(canonical))
    return regexp_replace(body, r"[^\p{L}\p{N}\n]++", "")


def _digest(normalized_col: str) -> Column:
    return sha2(replace(normalized_col, lit("\n")), 256).alias("digest")
