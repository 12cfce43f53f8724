"""Tokenization helpers and patterns for words, tokens and whitespace. All patterns are Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more letters, numbers or underscores in any script.
TOKEN = r"[\p{L}\p{N}_]{2,}"
# A word may also contain straight and curly apostrophes, so contractions are not split.
WORD = r"[\p{L}\p{N}_'’]+"
WORD_OR_SEPARATOR = WORD + r"|[^\p{L}\p{N}_'’]+"
# Unicode whitespace includes non-breaking spaces.
NON_SPACE = r"\P{IsWhite_Space}+"


def lower_or_empty(name: str) -> Column:
    """Lowercase a text column, treating null as an empty string."""
    return F.lower(F.coalesce(F.col(name), F.lit("")))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def padded_code_points(text: Column) -> Column:
    """Pad each word with a space on both sides and split into code points. Return null if there are no words."""
    joined = F.nullif(F.array_join(extract_matches(text, NON_SPACE), "  "), F.lit(""))
    return F.split(F.concat(F.lit(" "), joined, F.lit(" ")), "")
