"""Toxicity classifier based on bags of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the mean of the embeddings of the word's hashed character n-grams, so an unseen misspelling
gets a similar vector. A text vector is the mean of its word vectors, and a linear softmax layer maps it
to class probabilities. The embeddings and the softmax layer are trained jointly.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column
from sluicebox.llm.tasks import map_column, iter_slices_by_bytes
from sluicebox.llm.words import (
    hash_character_ngrams,
    flatten_to_bytes,
    split_on_whitespace,
    segment_sum,
)
from sluicebox.storage import materialize, scratch_scope

_NGRAM_ORDERS = (3, 4, 5)
_NUM_CLASSES = 2
# Smooth each text's mean with this many zero vectors so that a single word cannot dominate a very short text.
_NEUTRAL_WORDS = 64
# Adam's beta1, beta2 and epsilon (Kingma and Ba, 2015). Gradients below epsilon produce smaller steps.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_FAINT_GRADIENT = 2e-6


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The sample of untruncated texts is capped by `max_documents` and `max_bytes` in total.

    `learning_rate` is large because a few words among hundreds must be able to shift a text's mean. Each step
    also soft-thresholds the embeddings by `shrinkage` times that rate (L1 regularization) to suppress noise.
    """

    max_documents: int = 20_000
    max_bytes: int = 24 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 150
    batch_bytes: int = 1 << 20
    learning_rate: float = 0.5
    shrinkage: float = 0.3
    seed: int = 0


class _NgramBags(NamedTuple):
    """The two sparse factors of mean pooling: texts to words, and distinct words to n-gram buckets."""

    places: np.ndarray
    words_per_text: np.ndarray
    grams: np.ndarray
    grams_per_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> _NgramBags:
        words = split_on_whitespace(*flatten_to_bytes(pc.utf8_lower(texts)))
        trimmed = pc.ascii_trim(
            words.distinct.view(pa.large_string()), string.punctuation
        ).view(pa.large_binary())
        return cls(
            words.places,
            words.counts,
            *hash_character_ngrams(
                words._replace(distinct=trimmed), _NGRAM_ORDERS, bucket_bits
            ),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values into one value per text."""
        word_means = segment_sum(
            bucket_values.take(self.grams), self.grams_per_word
        ) / np.maximum(self.grams_per_word, 1)
        return segment_sum(word_means.take(self.places), self.words_per_text) / (
            self.words_per_text + _NEUTRAL_WORDS
        )

    def spread(self, text_grads: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets. This is the transpose of `average`."""
        token_grads = np.repeat(
            text_grads / (self.words_per_text + _NEUTRAL_WORDS), self.words_per_text
        )
        word_grads = np.bincount(self.places, token_grads) / np.maximum(
            self.grams_per_word, 1
        )
        return np.bincount(
            self.grams, np.repeat(word_grads, self.grams_per_word), num_buckets
        ).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: embeddings (dimensions x buckets), softmax weights (classes x dimensions) and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> ToxicityModel:
        """Train on the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

        Other labels and null ids are ignored. An id with both labels is treated as toxic, and duplicate
        rows count once. If there is no labelled text, the model scores every text as 0.5.
        """
        sample = collect_training_sample(documents, labels, settings)
        batches = [
            (_NgramBags.of(rows["text"], settings.bucket_bits), column(rows, "toxic"))
            for batch in sample.to_batches()
            for rows in iter_slices_by_bytes(batch, settings.batch_bytes)
        ]
        return cls._fit(batches, settings)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, independent of other columns and rows.

        A null or empty text maps to the zero vector, so its score depends only on the biases.
        """
        # Mean pooling commutes with the linear layer, so tasks only need one scalar per bucket.
        (bucket_margins, bias), bucket_bits = (
            self._margins(),
            self.embeddings.shape[1].bit_length() - 1,
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _toxic_probability(
                    _NgramBags.of(texts, bucket_bits).average(bucket_margins) + bias
                )
            )

        return map_column(F.make_valid_utf8(text), lambda: score_batch, "DOUBLE")

    def _margins(self) -> tuple[np.ndarray, float]:
        """Return the logit margin (toxic minus non-toxic) of each bucket and of the bias."""
        return (self.weights[1] - self.weights[0]) @ self.embeddings, float(
            self.biases[1] - self.biases[0]
        )

    def _gradients(self, bags: _NgramBags, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss with respect to the embeddings, weights and biases."""
        bucket_margins, bias = self._margins()
        errors = (
            _toxic_probability(bags.average(bucket_margins) + bias) - labels
        ) / len(labels)
        bucket_grads = bags.spread(errors, len(bucket_margins))
        signs = np.array([-1, 1], np.float32)
        return [
            np.outer(signs @ self.weights, bucket_grads),
            np.outer(signs, self.embeddings @ bucket_grads),
            signs * errors.sum(),
        ]

    @classmethod
    def _fit(
        cls, batches: list[tuple[_NgramBags, np.ndarray]], settings: TrainingSettings
    ) -> ToxicityModel:
        weights = np.random.default_rng(settings.seed).standard_normal(
            (_NUM_CLASSES, settings.dimensions), np.float32
        )
        embeddings = np.zeros(
            (settings.dimensions, 1 << settings.bucket_bits), np.float32
        )
        parameters = [embeddings, weights, np.zeros(_NUM_CLASSES)]
        model, first_moments, second_moments = cls(*parameters), *(
            list(map(np.zeros_like, parameters)) for _ in range(2)
        )
        for step, batch in enumerate(islice(cycle(batches), settings.steps), 1):
            learning_rate = settings.learning_rate * min(
                1, 2 - 2 * step / (settings.steps + 1)
            )
            for parameter, gradient, first_moment, second_moment in zip(
                parameters, model._gradients(*batch), first_moments, second_moments
            ):
                first_moment += (
                    (1 - _MEAN_DECAY)
                    / (1 - _MEAN_DECAY**step)
                    * (gradient - first_moment)
                )
                second_moment += (
                    (1 - _SQUARE_DECAY)
                    / (1 - _SQUARE_DECAY**step)
                    * (gradient**2 - second_moment)
                )
                parameter -= (
                    learning_rate
                    * first_moment
                    / (np.sqrt(second_moment) + _FAINT_GRADIENT)
                )
            embeddings -= embeddings.clip(
                -learning_rate * settings.shrinkage, learning_rate * settings.shrinkage
            )
        return model


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax, which reduces to the sigmoid of the logit margin."""
    return np.exp(-np.logaddexp(0, -margins))


def collect_training_sample(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Collect labelled texts ordered by id hash, up to the `max_documents` and `max_bytes` limits."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic)) AS toxic"))
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    hashed_labels = matched_labels.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "doc_id")
    )
    sampled_labels = F.broadcast(
        hashed_labels.orderBy("draw").limit(settings.max_documents)
    )
    texts = documents.selectExpr(
        "doc_id", "coalesce(make_valid_utf8(text), '') AS text"
    ).join(sampled_labels, "doc_id")
    with scratch_scope():
        candidates = materialize(
            texts.filter(F.octet_length("text") <= settings.max_bytes).distinct()
        )
        sizes = (
            candidates.groupBy("draw")
            .agg(F.expr("sum(octet_length(text)) AS size"))
            .toArrow()
            .sort_by("draw")
        )
        selected_hashes = column(sizes, "draw")[
            np.cumsum(column(sizes, "size")) <= settings.max_bytes
        ]
        sample = candidates.filter(
            F.col("draw") <= int(selected_hashes.max(initial=-(2**63)))
        ).toArrow()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])
