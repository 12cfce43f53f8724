"""Bag-of-words vectorization: term counts, vocabulary pruning by document frequency, and TF-IDF.

The document-term matrix is stored in long format, one row per non-zero cell, and is never densified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sluicebox.functions.hashing import hash_uniform
from sluicebox.functions.numeric import to_exact_fraction
from sluicebox.operators.blocks import block_count
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.operators.text.terms import (
    AnalyzerConfig,
    extract_character_terms,
    extract_word_terms,
)
from sluicebox.session import core_count
from sluicebox.storage import materialize

# Number of standard errors that must fit within the tolerance of a document frequency estimate.
_SAFETY_FACTOR = 6
# Approximate maximum number of matrix cells per task when grouping by document.
CELLS_PER_TASK = 1_000_000

_RAW_WEIGHTS = {
    "tfidf": "term_count * idf",
    "count": "double(term_count)",
    "binary": "1D",
}
# Sum the squares in term order so that identical texts get bitwise-identical weights.
_L2_NORMALIZE_SQL = "aggregate(cells.raw, 0D, (sum, x) -> sum + x * x, sum -> transform(cells.raw, x -> x / sqrt(sum)))"


@dataclass(frozen=True)
class Vectorizer:
    """Convert documents to weighted terms.

    A term is kept if its document frequency is between `min_df` and `max_df`, inclusive. An int is a
    document count and a float is a fraction of all documents. `words` applies to the word analyzer only.
    """

    analyzer: Literal["word", "character"] = "word"
    weighting: Literal["tfidf", "count", "binary"] = "tfidf"
    min_df: int | float = 0.03
    max_df: int | float = 0.7
    words: AnalyzerConfig = AnalyzerConfig()

    def __post_init__(self):
        if (
            self.analyzer not in ("word", "character")
            or self.weighting not in _RAW_WEIGHTS
        ):
            raise ValueError(
                f"unknown analyzer or weighting: {self.analyzer}, {self.weighting}"
            )

    @property
    def needs_lexicon(self) -> bool:
        config = self.words
        uses_lookups = (
            config.contractions
            or config.base_forms
            or config.stop_words
            or config.signature_words
        )
        return self.analyzer == "word" and uses_lookups

    def bounds(self, num_documents: int) -> tuple[int, int]:
        """Return the minimum and maximum document frequency of a vocabulary term, as document counts."""
        min_docs, max_docs = (
            (
                bound
                if isinstance(bound, int)
                else to_exact_fraction(bound) * num_documents
            )
            for bound in (self.min_df, self.max_df)
        )
        return math.ceil(min_docs), math.floor(max_docs)

    def count(
        self, documents: DataFrame, lexicon: DataFrame | None = None
    ) -> DataFrame:
        """Return the `term_count` of each `term` in each document."""
        terms = (
            extract_word_terms(documents, lexicon, self.words)
            if self.analyzer == "word"
            else extract_character_terms(documents)
        )
        return terms.groupBy("doc_id", "term").agg(F.count("*").alias("term_count"))

    def fit(self, documents: DataFrame, lexicon: DataFrame | None = None) -> TermMatrix:
        """Learn the vocabulary in one pass over the texts. Documents without terms still count towards the total."""
        num_documents = documents.count()
        counts = materialize(self.count(documents, lexicon))
        doc_frequencies = counts.groupBy("term").agg(F.count("*").alias("doc_count"))
        retained_terms = doc_frequencies.filter(
            F.col("doc_count").between(*self.bounds(num_documents))
        )
        vocabulary = retained_terms.withColumn(
            "idf", F.expr(f"1 + ln({1 + num_documents} / (1 + doc_count))")
        )
        return TermMatrix(
            documents.select("doc_id"),
            counts,
            vocabulary,
            self.weighting,
            counts.count(),
        )

    def apply(
        self, documents: DataFrame, lexicon: DataFrame | None, vocabulary: DataFrame
    ) -> TermMatrix:
        """Vectorize new documents using a previously fitted vocabulary."""
        return TermMatrix(
            documents.select("doc_id"),
            self.count(documents, lexicon),
            vocabulary,
            self.weighting,
        )

    def estimate_vocabulary(
        self,
        documents: DataFrame,
        lexicon: DataFrame | None = None,
        tolerance: float = 0.1,
        seed: int = 1,
    ) -> DataFrame:
        """Estimate the vocabulary, with each `estimated_doc_count` within relative `tolerance` of the true count.

        Tokenization dominates the cost, so only a random sample of documents is processed. The minimum
        document frequency determines the sample size, which levels off as the corpus grows.
        """
        min_docs, max_docs = self.bounds(documents.count())
        sample_fraction = 1 / (
            1 + min_docs / (1 + tolerance) * (tolerance / _SAFETY_FACTOR) ** 2
        )
        by_term = self.count(
            documents.filter(hash_uniform(["doc_id"], seed) < sample_fraction), lexicon
        ).groupBy("term")
        estimates = by_term.agg(
            F.expr(
                f"bigint(rint(count(*) / {sample_fraction!r}D)) AS estimated_doc_count"
            )
        )
        return estimates.filter(
            F.col("estimated_doc_count").between(min_docs, max_docs)
        )


@dataclass(frozen=True)
class TermMatrix:
    """Sparse document-term matrix: term `counts` for `documents`, and a `vocabulary` of `term`, `doc_count` and `idf`.

    `cell_count` is the number of rows in `counts` if it is materialized, and 0 otherwise.
    """

    documents: DataFrame
    counts: DataFrame
    vocabulary: DataFrame
    weighting: str
    cell_count: int = 0

    def indexed_vocabulary(self) -> DataFrame:
        """Return the vocabulary with a zero-based `term_index` assigned in code point order."""
        numbered = add_row_numbers(self.vocabulary, ["term"], "term_index")
        return numbered.selectExpr(
            "term", "int(term_index - 1) AS term_index", "doc_count", "idf"
        )

    def kept_counts(self) -> DataFrame:
        """Return the term counts filtered to the vocabulary."""
        return lookup_join(self.counts, self.vocabulary.select("term"), "term").select(
            self.counts.columns
        )

    def bags(self) -> DataFrame:
        """Return one row per document with its sorted vocabulary `terms` and their `weights`; both may be empty."""
        cells = lookup_join(self.counts, self.vocabulary.select("term", "idf"), "term")
        cells = cells.selectExpr(
            "doc_id", f"struct(term, {_RAW_WEIGHTS[self.weighting]} AS raw) AS cell"
        )
        document_cells = self._by_document(cells).agg(
            F.expr("sort_array(collect_list(cell)) AS cells")
        )
        weights_sql = _L2_NORMALIZE_SQL if self.weighting == "tfidf" else "cells.raw"
        return document_cells.selectExpr(
            "doc_id", "cells.term AS terms", f"{weights_sql} AS weights"
        )

    def weights(self) -> DataFrame:
        """Return one row per document and `term`, with its `weight`."""
        return self.bags().selectExpr(
            "doc_id", "inline(arrays_zip(terms, weights)) AS (term, weight)"
        )

    def index_lists(self) -> DataFrame:
        """Return each document as a sparse binary vector: `vocabulary_size` and ascending `term_indexes`."""
        term_indexes = self.indexed_vocabulary().select("term", "term_index")
        return self._by_document(lookup_join(self.counts, term_indexes, "term")).agg(
            F.lit(term_indexes.count()).alias("vocabulary_size"),
            F.sort_array(F.collect_list("term_index")).alias("term_indexes"),
        )

    def _by_document(self, cells: DataFrame) -> GroupedData:
        """Group cells by document, including documents that have no cells."""
        df = cells.unionByName(self.documents, allowMissingColumns=True)
        if self.cell_count > CELLS_PER_TASK:
            num_partitions = block_count(
                self.cell_count, CELLS_PER_TASK, core_count(df.sparkSession)
            )
            df = df.repartition(num_partitions, "doc_id")
        return df.groupBy("doc_id")
