"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is a distribution over hashed character n-grams, and a word's likelihood is that of its
n-grams. A document is modelled as a mixture that draws each word from one of its languages.
Expectation-maximisation estimates the mixture weights, and a language is added to a document only if the
log-likelihood gain exceeds a penalty. A uniform background component absorbs words from unknown languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, joined_ranges, raise_mmap_threshold
from sluicebox.llm.tasks import SLICE_BYTES, map_column, iter_slices_by_bytes
from sluicebox.llm.words import (
    TokenizedWords,
    hash_character_ngrams,
    flatten_to_bytes,
    extract_letter_words,
    segment_sum,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
# Weight of the uniform distribution interpolated into each language's n-gram distribution.
_SMOOTHING = 0.01
# Maximum log-likelihood penalty that a single word can contribute against a language.
_MAX_EVIDENCE = 15.0
# An additional language must improve the log-likelihood by more than this plus half the log of the word count.
_LANGUAGE_PENALTY = 6.0
_ITERATIONS = 8
# Target slice size, measured as bytes of text times the number of mixture components.
_MAX_CHUNK_SIZE = 8 << 20

_PREDICTION_SCHEMA = "lang STRING, score DOUBLE, shares MAP<STRING, DOUBLE>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against the uniform distribution, per language and n-gram bucket."""

    languages: list[str]
    evidence: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame, max_languages: int = 256) -> LanguageModel:
        """Train on the n-grams of the full `text` of rows with a non-null `lang`. Rows are not deduplicated.

        To bound the model size, only the `max_languages` most frequent values of `lang` are learned.
        Languages whose texts contain no letters are skipped, and an empty table gives an empty model.
        """
        labelled = documents.filter("lang IS NOT NULL").select(
            "lang", F.make_valid_utf8("text").alias("text")
        )
        top_languages = (
            labelled.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .limit(max_languages)
        )
        languages = sorted(row.lang for row in top_languages.collect())
        partial_counts = labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, languages), "cell INT, count BIGINT"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
        counts.flat[column(cell_counts, "cell")] = column(cell_counts, "count")
        learned = np.flatnonzero(counts.any(axis=1))
        relative_freqs = counts[learned] / counts[learned].mean(axis=1, keepdims=True)
        # Each character contributes to one n-gram of every order, so normalise to avoid overcounting.
        evidence = np.log((1 - _SMOOTHING) * relative_freqs + _SMOOTHING) / len(
            _NGRAM_ORDERS
        )
        return cls([languages[index] for index in learned], evidence.astype(np.float32))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's primary language `lang`, a `score` and per-language `shares`.

        The score, from 0 to 1, is the primary language's share of the words multiplied by the probability
        that those words are not in another language. Text in an unknown language scores near 0. Null text,
        text without letters, or an empty model gives `und` with a score of 0. Ties are broken by the sort
        order of the languages. The result does not depend on any other column or row.
        """
        max_bytes = _MAX_CHUNK_SIZE // (len(self.languages) + 4)
        return map_column(
            F.make_valid_utf8(text),
            lambda: self._predict,
            _PREDICTION_SCHEMA,
            max_bytes,
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        words = _words(pc.if_else(has_letter, texts, ""))
        n_languages = len(self.languages)
        shares = np.zeros((len(texts), n_languages))
        scores = np.zeros(len(texts))
        primary = np.full(len(texts), n_languages)
        if n_languages and len(words.places):
            has_words = words.counts > 0
            mixture = _LanguageMixture(
                self._word_evidence(words), words.counts[has_words]
            )
            shares[has_words], primary[has_words], scores[has_words] = (
                mixture.describe()
            )
        labels = pa.array([*self.languages, UNDETERMINED])
        is_present = shares > 0
        offsets = pa.array(np.r_[0, np.cumsum(is_present.sum(axis=1))], pa.int32())
        shares_map = pa.MapArray.from_arrays(
            offsets, labels.take(np.nonzero(is_present)[1]), shares[is_present]
        )
        return pa.StructArray.from_arrays(
            [labels.take(primary), scores, shares_map], ["lang", "score", "shares"]
        )

    def _word_evidence(self, words: TokenizedWords) -> np.ndarray:
        """Return a (components, words) matrix of log-likelihoods relative to each word's best component."""
        ngrams, lengths = hash_character_ngrams(words, _NGRAM_ORDERS, _BUCKET_BITS)
        by_language = [segment_sum(row.take(ngrams), lengths) for row in self.evidence]
        evidence = np.stack([*by_language, np.zeros(len(lengths), np.float32)])
        return np.maximum(evidence - evidence.max(axis=0), -_MAX_EVIDENCE).take(
            words.places, axis=1
        )


def _words(texts: pa.Array) -> TokenizedWords:
    return extract_letter_words(*flatten_to_bytes(pc.utf8_lower(texts)))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    raise_mmap_threshold()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    for rows in (
        rows for batch in batches for rows in iter_slices_by_bytes(batch, SLICE_BYTES)
    ):
        lang_indices = pc.index_in(rows["lang"], pa.array(languages, pa.string()))
        for lang_index in lang_indices.unique().drop_null().to_pylist():
            words = _words(rows["text"].filter(pc.equal(lang_indices, lang_index)))
            ngrams, lengths = hash_character_ngrams(words, _NGRAM_ORDERS, _BUCKET_BITS)
            counts[lang_index] += np.bincount(
                ngrams, np.repeat(np.bincount(words.places), lengths), counts.shape[1]
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "count": counts.flat[cells].astype(np.int64)}
    )


class _LanguageMixture:
    """Vectorised language mixture fitting for a slice of documents. Shares have shape (components, documents)."""

    def __init__(self, evidence: np.ndarray, counts: np.ndarray):
        self._evidence = evidence
        self._likelihoods = np.exp(evidence)
        self._counts = counts
        self._starts = np.cumsum(counts) - counts

    def describe(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's shares of the learned languages, its primary language and its score."""
        shares = self._select()
        doc_indices = np.arange(len(self._counts))
        primary = shares[:-1].argmax(axis=0)
        joint = np.repeat(shares, self._counts, axis=1) * self._likelihoods
        responsibilities = joint[
            np.repeat(primary, self._counts), np.arange(joint.shape[1])
        ] / joint.sum(axis=0)
        weighted_evidence = segment_sum(
            self._evidence[:-1] * responsibilities, self._counts
        )
        odds = np.exp(weighted_evidence - weighted_evidence.max(axis=0))
        scores = (
            shares[primary, doc_indices] * odds[primary, doc_indices] / odds.sum(axis=0)
        )
        return (
            shares[:-1].T.astype(float).round(4),
            primary,
            scores.astype(float).round(4).clip(0, 1),
        )

    def _select(self) -> np.ndarray:
        """Select components by greedy forward selection and return their shares.

        Starts from the top learned language, then tries the rest in order of their share in an unconstrained fit.
        """
        n_components = len(self._evidence)
        active_docs = np.arange(len(self._counts))
        full_shares, _ = self._fit(
            np.ones((n_components, len(active_docs)), np.float32),
            active_docs,
            _ITERATIONS,
        )
        initial_mask = np.arange(n_components)[:, None] == full_shares[:-1].argmax(
            axis=0
        )
        shares, best_loglik = self._fit(initial_mask.astype(np.float32), active_docs, 1)
        for candidates in np.argsort(
            -full_shares - 2 * initial_mask, axis=0, kind="stable"
        )[1:]:
            trial_mask = (shares[:, active_docs] > 0) | (
                np.arange(n_components)[:, None] == candidates[active_docs]
            )
            trial_shares, loglik = self._fit(
                np.maximum(full_shares[:, active_docs], 1e-3) * trial_mask,
                active_docs,
                _ITERATIONS // 2,
            )
            improved = (
                loglik - best_loglik[active_docs]
                > _LANGUAGE_PENALTY + np.log(self._counts[active_docs]) / 2
            )
            active_docs = active_docs[improved]
            shares[:, active_docs], best_loglik[active_docs] = (
                trial_shares[:, improved],
                loglik[improved],
            )
            if not len(active_docs):
                break
        return shares

    def _fit(
        self, shares: np.ndarray, doc_indices: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run expectation-maximisation on the given documents and return their shares and log-likelihoods."""
        counts = self._counts[doc_indices]
        likelihoods = self._likelihoods.take(
            joined_ranges(self._starts[doc_indices], counts), axis=1
        )
        for _ in range(iterations):
            joint = np.repeat(shares, counts, axis=1)
            joint *= likelihoods
            joint /= joint.sum(axis=0)
            shares = segment_sum(joint, counts) / counts.astype(np.float32)
        return shares, segment_sum(
            np.log((np.repeat(shares, counts, axis=1) * likelihoods).sum(axis=0)),
            counts,
        )
