"""Detect known licences by matching the digest of each text's canonical form.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbering, copyright lines and equivalent spellings. All remaining words must match,
so a licence with one modified condition is not mistaken for the original. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm.licences.known import iter_known_licences
from sluicebox.operators.joins import lookup_join
from sluicebox.sources.tables import create_small_table

# Require a year, placeholder or copyright sign after "copyright", so that a wrapped sentence that
# happens to start a line with that word is not treated as a copyright line.
_COPYRIGHT_LINE = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|©|(?<=\()c\) *\d{4}).*?(?=all rights reserved|$)"
_LIST_NUMBER = r"(?:\d{1,2}[.)]|[a-z]\))(?=\s)"
_IGNORED_LINE_PREFIX = (
    rf"(?m)^[^\p{{L}}\p{{N}}©\n]*+(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"
)
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}&]+"

# Maps each spelling variant (with whitespace removed) to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue, with columns `licence` and `text`."""
    return create_small_table(
        spark, iter_known_licences(), "licence STRING, text STRING"
    )


def canonical_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of a text's canonical form. Null is treated as an empty string."""
    return _hash_lines(_canonicalize_lines(text))


def scan_licences(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, `digest`, the full-text match `licence`, and all matched `licences`.

    A notice is often a single paragraph or line, so each paragraph and line is also looked up, and
    `licences` is the sorted list of all matches. If several licence names share a text, the
    lexicographically smallest is used. Unmatched texts, including null and empty ones, get a null
    `licence` and an empty list. Rows are deduplicated on id (null-safe) and text. Other columns are ignored.
    """
    catalogue = (
        build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    licence_lookup = catalogue.groupBy(canonical_digest("text").alias("digest")).agg(
        F.min("licence").alias("licence")
    )
    licence_lookup = licence_lookup.filter(F.col("digest") != F.sha2(F.lit(""), 256))
    texts = documents.select(
        "doc_id",
        F.xxhash64("text").alias("variant"),
        _canonicalize_lines("text").alias("lines"),
    )
    segments = F.expr(
        r"array_distinct(concat(array(lines), split(lines, '\n\n+'), split(lines, '\n')))"
    )
    candidates = texts.select(
        "doc_id", "variant", F.posexplode(segments).alias("place", "part")
    )
    digests = candidates.select(
        "doc_id", "variant", "place", _hash_lines(F.col("part")).alias("digest")
    )
    matches = lookup_join(digests, licence_lookup, "digest", "left").filter(
        "place = 0 OR licence IS NOT NULL"
    )
    by_document = matches.groupBy("doc_id", "variant").agg(
        F.min_by(F.struct("digest", "licence"), "place").alias("entire"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    )
    return by_document.select("doc_id", "entire.*", "licences")


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalize text to lowercase letters, digits and `&`, keeping line breaks to delimit lines and paragraphs."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_replace(
        F.regexp_replace(lowercased, _IGNORED_LINE_PREFIX, ""), _NON_ALPHANUMERIC, ""
    )


def _hash_lines(lines: Column) -> Column:
    for spelling, canonical in {"\n": "", **EQUIVALENT_SPELLINGS}.items():
        lines = F.replace(lines, F.lit(spelling), F.lit(canonical))
    return F.sha2(lines, 256)
