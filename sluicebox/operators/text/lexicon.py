"""Lookup tables derived from a lexicon with `word`, `kind`, `pos` and `replacement` columns.

Entries may be duplicated or conflict. Null replacements are ignored, and conflicts resolve to the
lexicographically smallest replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Part-of-speech (POS) tags for lemmas: noun, verb, adjective and adverb. The first is the default.
POS_CLASSES = ("n", "v", "a", "r")


def contractions(lexicon: DataFrame) -> DataFrame:
    """Map each contracted `word` to its `full_form`."""
    entries = lexicon.filter("kind = 'contraction' AND replacement IS NOT NULL")
    return entries.groupBy("word").agg(F.min("replacement").alias("full_form"))


def base_forms(lexicon: DataFrame) -> DataFrame:
    """Map each inflected `token` to its `lemma`, regardless of part of speech."""
    entries = lexicon.filter("kind = 'lemma' AND replacement IS NOT NULL")
    return entries.groupBy(F.col("word").alias("token")).agg(
        F.min("replacement").alias("lemma")
    )


def get_lemmas_by_pos(lexicon: DataFrame) -> DataFrame:
    """Map each known `token` to a `lemmas` array with one entry per POS tag, null where the tag does not apply.

    Each lemma is also included as a token under its own POS tag.
    """
    entries = lexicon.filter("kind = 'lemma' AND replacement IS NOT NULL").select(
        F.expr("stack(2, word, false, replacement, true) AS (token, is_base)"),
        F.when(F.col("pos").isin(*POS_CLASSES), F.col("pos"))
        .otherwise(POS_CLASSES[0])
        .alias("pos"),
        "replacement",
    )
    lemma_exprs = (
        f"min(IF(pos = '{pos}', struct(is_base, replacement), NULL)).replacement"
        for pos in POS_CLASSES
    )
    return entries.groupBy("token").agg(
        F.expr(f"array({', '.join(lemma_exprs)}) AS lemmas")
    )


def get_words_by_kind(lexicon: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the distinct words of the given `kinds` in a `term` column."""
    return (
        lexicon.filter(F.col("kind").isin(*kinds)).selectExpr("word AS term").distinct()
    )
