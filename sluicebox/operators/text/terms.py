"""Term extraction: expand contractions, tokenize, lemmatize and remove stop words.

Every lookup is a join, so the lexicon can be any size. Documents are shuffled once, before being
exploded into much larger token rows, so later aggregations by document need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.text import (
    TOKEN,
    WORD,
    WORD_OR_SEPARATOR,
    lower_or_empty,
    extract_matches,
    padded_code_points,
)
from sluicebox.operators.blocks import repartition_by_unique_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.text.lexicon import base_forms, contractions, get_words_by_kind
from sluicebox.operators.text.tagging import PosTagger

# Text grows roughly 50x when exploded into token rows.
TEXT_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class AnalyzerConfig:
    """Configuration of the steps that convert text to terms.

    `tokens` is a regex pattern, or a function that maps a lowercase text column to a token array column.
    If `tagger` is set, tokens are lemmatized according to their part of speech in context. Signature
    words are additional, corpus-specific stop words.
    """

    contractions: bool = True
    base_forms: bool = True
    tagger: PosTagger | None = None
    stop_words: bool = True
    signature_words: bool = True
    tokens: str | Callable[[Column], Column] = TOKEN

    def tokenize(self, text: Column) -> Column:
        return (
            self.tokens(text)
            if callable(self.tokens)
            else extract_matches(text, self.tokens)
        )


# Requires no lexicon, so it works for any language.
PLAIN_ANALYZER = AnalyzerConfig(
    contractions=False, base_forms=False, stop_words=False, signature_words=False
)


def _partition_texts(documents: DataFrame) -> DataFrame:
    return repartition_by_unique_key(
        documents.select("doc_id", "text"),
        "doc_id",
        F.octet_length("text"),
        TEXT_BYTES_PER_TASK,
    )


def expand_contractions(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lowercase each text and expand its contractions, returning `expanded` and `replaced_count`."""
    words_and_separators = extract_matches(lower_or_empty("text"), WORD_OR_SEPARATOR)
    segments = _partition_texts(documents).select(
        "doc_id", F.posexplode_outer(words_and_separators).alias("place", "word")
    )
    sorted_segments_sql = (
        "sort_array(collect_list(struct(place, coalesce(full_form, word) AS piece)))"
    )
    by_document = lookup_join(segments, contractions(lexicon), "word", "left").groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.expr(f"array_join({sorted_segments_sql}.piece, '') AS expanded"),
        F.count("full_form").alias("replaced_count"),
    )


def tokenize_documents(
    documents: DataFrame,
    lexicon: DataFrame | None,
    config: AnalyzerConfig = AnalyzerConfig(),
) -> DataFrame:
    """Return each document's `tokens` in text order."""
    if config.contractions:
        texts = expand_contractions(documents, lexicon)
        text_col = F.col("expanded")
    else:
        texts = _partition_texts(documents)
        text_col = lower_or_empty("text")
    return texts.select("doc_id", config.tokenize(text_col).alias("tokens"))


def _explode_tokens(
    documents: DataFrame, lexicon: DataFrame | None, config: AnalyzerConfig
) -> DataFrame:
    """Return one row per `token`, with a `position` sort key that gives text order."""
    if not config.contractions or config.tokens != TOKEN:
        # posexplode_outer stops Spark from tokenizing a second time just to filter out empty arrays.
        tokenized = tokenize_documents(documents, lexicon, config)
        return tokenized.selectExpr(
            "doc_id", "posexplode_outer(tokens) AS (position, token)"
        ).dropna(subset="token")
    # The default token pattern never crosses a word boundary, so there is no need to reassemble the text.
    words = _partition_texts(documents).select(
        "doc_id",
        F.posexplode(extract_matches(lower_or_empty("text"), WORD)).alias(
            "place", "word"
        ),
    )
    word_tokens = F.posexplode(config.tokenize(F.coalesce("full_form", "word"))).alias(
        "part", "token"
    )
    tokens = lookup_join(words, contractions(lexicon), "word", "left").select(
        "doc_id", "place", word_tokens
    )
    return tokens.selectExpr(
        "doc_id", "shiftleft(bigint(place), 32) + part AS position", "token"
    )


def extract_word_terms(
    documents: DataFrame,
    lexicon: DataFrame | None,
    config: AnalyzerConfig = AnalyzerConfig(),
) -> DataFrame:
    """Return one row per `term` occurrence. Stop words are removed last, so their inflected forms are dropped too."""
    if config.base_forms and config.tagger:
        terms = config.tagger.tag(
            tokenize_documents(documents, lexicon, config), lexicon
        ).withColumnRenamed("lemma", "term")
    elif config.base_forms:
        tokens = lookup_join(
            _explode_tokens(documents, lexicon, config),
            base_forms(lexicon),
            "token",
            "left",
        )
        terms = tokens.withColumn("term", F.coalesce("lemma", "token"))
    else:
        terms = _explode_tokens(documents, lexicon, config).withColumnRenamed(
            "token", "term"
        )
    excluded_kinds = [
        kind
        for kind, enabled in (
            ("stop", config.stop_words),
            ("signature", config.signature_words),
        )
        if enabled
    ]
    if excluded_kinds:
        terms = lookup_join(
            terms, get_words_by_kind(lexicon, excluded_kinds), "term", "left_anti"
        )
    return terms.select("doc_id", "position", "term")


def extract_character_terms(documents: DataFrame) -> DataFrame:
    """Return one `term` row per character of each word, including the padding spaces around it."""
    return _partition_texts(documents).select(
        "doc_id", F.explode(padded_code_points(lower_or_empty("text"))).alias("term")
    )


def build_term_lists(
    documents: DataFrame,
    lexicon: DataFrame | None,
    config: AnalyzerConfig = AnalyzerConfig(),
) -> DataFrame:
    """Return each document's `terms` in text order, or an empty array if none remain."""
    by_document = extract_word_terms(documents, lexicon, config).groupBy("doc_id")
    term_lists = by_document.agg(
        F.expr("sort_array(collect_list(struct(position, term))).term AS terms")
    )
    return documents.join(term_lists, "doc_id", "left").selectExpr(
        "doc_id", "coalesce(terms, array()) AS terms"
    )
