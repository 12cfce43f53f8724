"""Part-of-speech tagging with a hidden Markov model trained on annotated sentences.

Spark counts tag transitions and tag frequencies per token and per suffix. Frequent tokens rely on
their own counts; rare or unseen tokens back off to their suffix and to the POS classes listed in the
lexicon. Emission scores are computed once per distinct token and joined to the documents, and the
most likely tag sequence is decoded with the Viterbi algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import list_lengths, to_list_array
from sluicebox.operators.blocks import (
    ColumnBatches,
    map_batches,
    repartition_by_unique_key,
)
from sluicebox.operators.joins import lookup_join, sum_by
from sluicebox.operators.text.lexicon import POS_CLASSES, get_lemmas_by_pos
from sluicebox.sources.tables import (
    read_stored_table,
    read_manifest_details,
    write_table,
)
from sluicebox.storage import materialize

# Function words get their own tags because they help predict neighbouring tags. They are reported as the default class.
TAGS = (*POS_CLASSES, "det", "prep", "pron", "aux", "conj")
# Ordered from general to specific: the token's lexicon classes plus a suffix of 0 to 3 characters, then the token itself.
_FEATURE_EXPRS = [
    *(f"classes || right(token, {suffix_length})" for suffix_length in range(4)),
    "token",
]
# Each feature's counts are smoothed with this many pseudo-observations from the next more general feature.
_SMOOTHING_PSEUDOCOUNT = 1
# Tag index that marks the start and end of a sentence.
_BOUNDARY_TAG = len(TAGS)

TOKENS_PER_TASK = 500_000
# Scores for this many of the most frequent tokens are broadcast, so only rarer tokens need a shuffle.
COMMON_TOKENS = 100_000


def pos_class_sql(tag: str) -> str:
    """Return a SQL expression that maps a tag to its POS class, preserving nulls."""
    return f"CASE WHEN {tag} IN {POS_CLASSES} THEN {tag} WHEN {tag} IS NOT NULL THEN '{POS_CLASSES[0]}' END"


def to_tagged_sequences(sentences: DataFrame) -> DataFrame:
    """Convert annotated sentences to parallel `tokens` and `tags` arrays, dropping entries with a null token."""
    entries_sql = "filter(coalesce(tokens, array()), entry -> entry.token IS NOT NULL)"
    return sentences.selectExpr(
        "sentence_id", f"{entries_sql}.token AS tokens", f"{entries_sql}.tag AS tags"
    )


@dataclass(frozen=True)
class PosTagger:
    """HMM tagger. `cues` holds tag counts per feature (`cue`) and `value`; `transitions` holds tag bigram counts."""

    cues: DataFrame
    transitions: np.ndarray

    @classmethod
    def fit(cls, sentences: DataFrame, lexicon: DataFrame) -> PosTagger:
        """Train on the output of `to_tagged_sequences`. Null tags are ignored; unknown tags map to the default class."""
        tag_ids_sql = f"transform(tags, tag -> IF(tag IS NULL, NULL, greatest(array_position(array{TAGS}, tag) - 1, 0)))"
        encoded = sentences.selectExpr("tokens", f"{tag_ids_sql} AS tags")
        bigrams_sql = f"inline(arrays_zip(array_prepend(tags, {_BOUNDARY_TAG}L), array_append(tags, {_BOUNDARY_TAG}L), tokens))"
        bigrams = encoded.selectExpr(f"{bigrams_sql} AS (before, tag, token)")
        bigrams = materialize(bigrams.groupBy("before", "tag", "token").count())
        transitions = np.zeros((_BOUNDARY_TAG + 1, _BOUNDARY_TAG + 1))
        for prev_tag, tag, count in sum_by(
            bigrams.drop("token").dropna(), ["before", "tag"]
        ).collect():
            transitions[prev_tag, tag] = count
        tag_counts = (
            F.expr(f"double(sum(IF(tag = {tag_id}, count, 0))) AS {tag}")
            for tag_id, tag in enumerate(TAGS)
        )
        tokens = _with_pos_classes(
            bigrams.dropna(subset=["token", "tag"]).groupBy("token").agg(*tag_counts),
            lexicon,
        )
        features = tokens.selectExpr(
            "*", f"posexplode(array({', '.join(_FEATURE_EXPRS)})) AS (cue, value)"
        )
        # Suffix features count each distinct token once, since unseen tokens behave like rare ones.
        weighted_counts = (
            f"{tag} / IF(cue = {len(_FEATURE_EXPRS) - 1}, 1, {' + '.join(TAGS)}) AS {tag}"
            for tag in TAGS
        )
        return cls(
            materialize(
                sum_by(
                    features.selectExpr("cue", "value", *weighted_counts),
                    ["cue", "value"],
                )
            ),
            transitions,
        )

    def save(self, path: str) -> None:
        write_table(self.cues, path, details={"transitions": self.transitions.tolist()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PosTagger:
        return cls(
            read_stored_table(spark, path),
            np.array(read_manifest_details(spark, path)["transitions"]),
        )

    def tag(
        self, tokenized_df: DataFrame, lexicon: DataFrame, key: str = "doc_id"
    ) -> DataFrame:
        """Return one row per `token` with its `position`, POS class `pos` and the `lemma` for that class."""
        scored = self._described(
            materialize(tokenized_df.select(key, "tokens")), lexicon, key
        )
        sequences = scored.select(
            key, "entries.token", "entries.lemmas", "entries.odds"
        )
        smoothed_counts = self.transitions + 1
        # Emission scores already include the tag prior, so divide it out of the transitions to avoid counting it twice.
        transition_scores = np.log(
            smoothed_counts
            / smoothed_counts.sum(axis=1, keepdims=True)
            / smoothed_counts.sum(axis=0)
        )

        def decode_batch(batch: pa.RecordBatch) -> ColumnBatches:
            emission_scores = (
                batch["odds"].flatten().flatten().to_numpy().reshape(-1, _BOUNDARY_TAG)
            )
            lengths = list_lengths(batch, "odds")
            yield [
                *batch.columns[:-1],
                to_list_array(
                    viterbi_decode(emission_scores, lengths, transition_scores), lengths
                ),
            ]

        tagged = map_batches(
            sequences,
            decode_batch,
            f"{sequences.drop('odds').schema.toDDL()}, tags ARRAY<INT>",
        )
        exploded = tagged.selectExpr(
            key, "posexplode(arrays_zip(token, lemmas, tags)) AS (position, at)"
        )
        class_index_sql = f"IF(at.tags < {len(POS_CLASSES)}, at.tags, 0)"
        lemma_sql = f"coalesce(at.lemmas[{class_index_sql}], at.token) AS lemma"
        return exploded.selectExpr(
            key,
            "position",
            "at.token",
            f"array{POS_CLASSES}[{class_index_sql}] AS pos",
            lemma_sql,
        )

    def _described(
        self, tokenized_df: DataFrame, lexicon: DataFrame, key: str
    ) -> DataFrame:
        """Return ordered `entries` for each non-empty sequence: its tokens with their `lemmas` and scores (`odds`)."""
        explode_exprs = key, "posexplode(tokens) AS (position, token)"
        token_counts = materialize(
            tokenized_df.selectExpr(*explode_exprs).groupBy("token").count()
        )
        token_scores = materialize(
            self._odds(_with_pos_classes(token_counts.select("token"), lexicon))
        )
        tokens = repartition_by_unique_key(
            tokenized_df, key, F.size("tokens"), TOKENS_PER_TASK
        ).selectExpr(*explode_exprs)

        def collect_entries(
            tokens_df: DataFrame, scores_df: DataFrame, output_col: str
        ) -> DataFrame:
            entries = F.expr(
                f"collect_list(struct(position, token, lemmas, odds)) AS {output_col}"
            )
            return lookup_join(tokens_df, scores_df, "token").groupBy(key).agg(entries)

        # Null keys would not match in the join that recombines the common and rare tokens.
        if (
            token_counts.count() <= COMMON_TOKENS
            or not tokenized_df.filter(F.col(key).isNull()).isEmpty()
        ):
            return collect_entries(tokens, token_scores, "entries").withColumn(
                "entries", F.sort_array("entries")
            )
        common_tokens = materialize(
            token_counts.orderBy(F.desc("count"), "token")
            .limit(COMMON_TOKENS)
            .select("token")
        )
        common_entries = collect_entries(
            tokens,
            lookup_join(token_scores, common_tokens, "token", "left_semi"),
            "common",
        )
        rare_entries = collect_entries(
            lookup_join(
                tokenized_df.selectExpr(*explode_exprs),
                common_tokens,
                "token",
                "left_anti",
            ),
            token_scores,
            "rare",
        )
        entries_sql = "sort_array(concat(coalesce(common, array()), coalesce(rare, array()))) AS entries"
        return common_entries.join(rare_entries, key, "full").selectExpr(
            key, entries_sql
        )

    def _odds(self, tokens: DataFrame) -> DataFrame:
        """Return the `lemmas` and per-tag log probabilities (`odds`) for a DataFrame of distinct tokens."""
        features = tokens.selectExpr(
            "token",
            "lemmas",
            f"posexplode(array({', '.join(_FEATURE_EXPRS)})) AS (cue, value)",
        )
        tag_counts_sql = f"array({', '.join(TAGS)})"
        total_sql = " + ".join(TAGS)
        feature_counts = self.cues.selectExpr(
            "cue",
            "value",
            f"struct(cue, {tag_counts_sql} AS counts, {total_sql} AS total) AS known",
        )
        by_token = lookup_join(
            features, feature_counts, ["cue", "value"], "left"
        ).groupBy("token", "lemmas")
        matched_features = by_token.agg(
            F.sort_array(F.collect_list("known")).alias("seen")
        )
        smoothed_sql = f"(own + {_SMOOTHING_PSEUDOCOUNT} * general) / (next.total + {_SMOOTHING_PSEUDOCOUNT})"
        merge_sql = f"(shares, next) -> zip_with(next.counts, shares, (own, general) -> {smoothed_sql})"
        finish_sql = "shares -> transform(shares, share -> float(ln(share)))"
        log_probs_sql = f"aggregate(seen, array_repeat(1 / {_BOUNDARY_TAG}, {_BOUNDARY_TAG}), {merge_sql}, {finish_sql}) AS odds"
        return matched_features.selectExpr("token", "lemmas", log_probs_sql)


def _with_pos_classes(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `lemmas` to distinct tokens, plus `classes`, a bit string of the POS classes the lexicon lists for each."""
    flags = (
        f"string(int(lemmas[{index}] IS NOT NULL))" for index in range(len(POS_CLASSES))
    )
    return tokens.join(get_lemmas_by_pos(lexicon), "token", "left").withColumn(
        "classes", F.expr(" || ".join(flags))
    )


def viterbi_decode(
    emission_scores: np.ndarray, lengths: np.ndarray, transition_scores: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences, given log emission and transition scores."""
    starts = np.cumsum(lengths) - lengths
    scores = emission_scores.astype(float)
    scores[starts] += transition_scores[-1, :-1]
    scores[starts + lengths - 1] += transition_scores[:-1, -1]
    for position in range(1, lengths.max()):
        indices = starts[lengths > position] + position
        scores[indices] += (
            scores[indices - 1, :, None] + transition_scores[:-1, :-1]
        ).max(axis=1)
    tags = scores.argmax(axis=1)
    for position in range(lengths.max() - 1, 0, -1):
        indices = starts[lengths > position] + position
        tags[indices - 1] = (
            scores[indices - 1] + transition_scores[:-1, tags[indices]].T
        ).argmax(axis=1)
    return tags
