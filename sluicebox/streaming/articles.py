"""Streaming term counts, topic assignment and anomaly scoring for articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.anomalies.flags import compute_exact_cutoff, flag_by_cutoff
from sluicebox.operators.anomalies.isolation import (
    fit_isolation_forest,
    compute_isolation_scores,
)
from sluicebox.operators.blocks import spread
from sluicebox.operators.clustering.centroids import (
    assign_to_nearest_centroid,
    summarize_clusters,
)
from sluicebox.operators.clustering.vectors import VectorSpace, VectorTable
from sluicebox.operators.joins import sum_by
from sluicebox.operators.text.weighting import Vectorizer
from sluicebox.plans.articles.job import (
    TOPIC_COUNT,
    TOPIC_VECTORIZER,
    RARE_CHAR_VECTORIZER,
    AnomalySettings,
    ClusteringSettings,
    cluster_articles,
)
from sluicebox.sources.tables import (
    read_stored_table,
    read_manifest_details,
    write_table,
)
from sluicebox.storage import materialize
from sluicebox.streaming.tables import AppendOnlyTable, SnapshotTable

_TERMS_SCHEMA = (
    "term STRING, doc_count BIGINT, term_count BIGINT, in_vocabulary BOOLEAN"
)
_ASSIGNMENTS_SCHEMA = "doc_id STRING, label INT, squared_distance DOUBLE"
_SCORES_SCHEMA = "doc_id STRING, score DOUBLE, flagged BOOLEAN"


class StreamingVocabulary:
    """Maintains the `terms` table: running counts and an `in_vocabulary` flag based on all articles seen so far."""

    def __init__(
        self,
        lexicon: DataFrame,
        output_dir: str,
        vectorizer: Vectorizer = TOPIC_VECTORIZER,
    ):
        spark = lexicon.sparkSession
        self._lexicon = lexicon
        self._vectorizer = vectorizer
        self._terms = SnapshotTable(spark, f"{output_dir}/terms", _TERMS_SCHEMA)
        self._total = SnapshotTable(
            spark, f"{output_dir}/article_total", "articles BIGINT"
        )

    def update(self, articles: DataFrame, batch_id: int) -> None:
        previous_total = self._total.rows_before(batch_id)
        total = previous_total.selectExpr(
            f"coalesce(sum(articles), 0) + {articles.count()} AS articles"
        )
        in_vocabulary = F.col("doc_count").between(
            *self._vectorizer.bounds(self._total.replace(total).first().articles)
        )
        batch_counts = self._vectorizer.count(articles, self._lexicon).selectExpr(
            "term", "1L AS doc_count", "term_count"
        )
        counts = sum_by(
            self._terms.rows_before(batch_id)
            .select(batch_counts.columns)
            .union(batch_counts),
            ["term"],
        )
        self._terms.replace(counts.withColumn("in_vocabulary", in_vocabulary))

    def read(self) -> DataFrame:
        return self._terms.read()


def fit_and_save_topic_model(
    articles: DataFrame,
    lexicon: DataFrame,
    model_dir: str,
    k: int = TOPIC_COUNT,
    vectorizer: Vectorizer = TOPIC_VECTORIZER,
) -> None:
    """Fit k-means and save the `vocabulary` with its IDF weights and the cluster centroids (`means`)."""
    matrix = vectorizer.fit(articles, lexicon)
    write_table(matrix.vocabulary, f"{model_dir}/vocabulary")
    clustering = cluster_articles(
        materialize(matrix.bags()), ClusteringSettings(["kmeans"], [k])
    )
    write_table(
        summarize_clusters(clustering.members(), clustering.vectors.space, ["label"]),
        f"{model_dir}/means",
    )


class StreamingTopicAssigner:
    """Appends each article's nearest cluster to `assignments`. `vectorizer` must match the one used for training."""

    def __init__(
        self,
        lexicon: DataFrame,
        model_dir: str,
        output_dir: str,
        vectorizer: Vectorizer = TOPIC_VECTORIZER,
    ):
        spark = lexicon.sparkSession
        self._lexicon = lexicon
        self._vectorizer = vectorizer
        self._vocabulary = read_stored_table(spark, f"{model_dir}/vocabulary")
        self._means = read_stored_table(spark, f"{model_dir}/means")
        self._space = VectorSpace.of_terms(self._vocabulary)
        self._assignments = AppendOnlyTable(
            spark, f"{output_dir}/assignments", _ASSIGNMENTS_SCHEMA
        )

    def update(self, articles: DataFrame, batch_id: int) -> None:
        vectors = self._vectorizer.apply(
            articles, self._lexicon, self._vocabulary
        ).bags()
        self._assignments.add(
            batch_id,
            assign_to_nearest_centroid(
                VectorTable(vectors, "doc_id", self._space), self._means
            ),
        )

    def read(self) -> DataFrame:
        return self._assignments.read()


def fit_and_save_anomaly_model(
    articles: DataFrame, model_dir: str, settings: AnomalySettings = AnomalySettings()
) -> None:
    """Fit and save the character vocabulary (`characters`) and the isolation `forest` with its score cutoff."""
    matrix = settings.vectorizer.fit(articles)
    write_table(matrix.vocabulary, f"{model_dir}/characters")
    vectors = spread(materialize(matrix.bags()), "doc_id")
    forest = materialize(fit_isolation_forest(vectors, "doc_id", settings.forest))
    cutoff = compute_exact_cutoff(
        compute_isolation_scores(vectors, "doc_id", forest), "doc_id", settings.share
    )
    write_table(forest, f"{model_dir}/forest", details={"cutoff": cutoff})


class StreamingAnomalyScorer:
    """Appends each article's isolation forest score to `scores`, flagging those that reach the saved cutoff."""

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        output_dir: str,
        vectorizer: Vectorizer = RARE_CHAR_VECTORIZER,
    ):
        self._vectorizer = vectorizer
        self._characters = read_stored_table(spark, f"{model_dir}/characters")
        self._forest = read_stored_table(spark, f"{model_dir}/forest")
        self._cutoff = read_manifest_details(spark, f"{model_dir}/forest")["cutoff"]
        self._scores = AppendOnlyTable(spark, f"{output_dir}/scores", _SCORES_SCHEMA)

    def update(self, articles: DataFrame, batch_id: int) -> None:
        vectors = self._vectorizer.apply(articles, None, self._characters).bags()
        scores = compute_isolation_scores(vectors, "doc_id", self._forest).select(
            "doc_id", "score"
        )
        self._scores.add(batch_id, flag_by_cutoff(scores, self._cutoff))

    def read(self) -> DataFrame:
        return self._scores.read()
