"""Article jobs: POS tagger training, term-based clustering, and character-based anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.anomalies.flags import CONTAMINATION, flag_top_fraction
from sluicebox.operators.anomalies.isolation import (
    IsolationSettings,
    fit_isolation_forest,
    compute_isolation_scores,
)
from sluicebox.operators.blocks import spread
from sluicebox.operators.clustering.algorithms import LabelledVectors, cluster_vectors
from sluicebox.operators.clustering.reports import score_runs, write_cluster_folders
from sluicebox.operators.clustering.vectors import SummarySizes, VectorTable
from sluicebox.operators.sampling import mark_holdout
from sluicebox.operators.text.tagging import (
    PosTagger,
    to_tagged_sequences,
    pos_class_sql,
)
from sluicebox.operators.text.weighting import TermMatrix, Vectorizer
from sluicebox.session import run_concurrently
from sluicebox.sources.csv_files import write_csv
from sluicebox.sources.tables import read_stored_table, read_table, write_table
from sluicebox.storage import materialize, scratch_scope

# Terms with a mid-range document frequency are the ones that distinguish topics.
TOPIC_VECTORIZER = Vectorizer()
TOPIC_COUNT = 6
# Hold out one in N annotated sentences to evaluate the tagger.
SENTENCE_HOLDOUT_PARTS = 5
# Characters with a low document frequency indicate spam and garbled text.
RARE_CHAR_VECTORIZER = Vectorizer(
    analyzer="character", weighting="count", min_df=1, max_df=0.4
)


@dataclass(frozen=True)
class ClusteringSettings:
    """Clustering job settings. With `pos_tagging`, lemmatization uses a tagger trained on `tagged_sentences`."""

    algorithms: Sequence[str] = ("kmeans", "hierarchical")
    cluster_counts: Sequence[int] = tuple(range(2, 11))
    seed: int = 1
    vectorizer: Vectorizer = TOPIC_VECTORIZER
    pos_tagging: bool = False
    resolution: SummarySizes = SummarySizes()


@dataclass(frozen=True)
class AnomalySettings:
    share: float | Fraction = CONTAMINATION
    forest: IsolationSettings = IsolationSettings()
    with_text: bool = False
    vectorizer: Vectorizer = RARE_CHAR_VECTORIZER


def fit_tagger(spark: SparkSession, data_dir: str) -> PosTagger:
    """Fit a POS tagger on all annotated sentences."""
    return PosTagger.fit(
        _read_sentences(spark, data_dir), read_table(spark, data_dir, "word_lists")
    )


def _read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_tagged_sequences(
        spread(read_table(spark, data_dir, "tagged_sentences"), "sentence_id")
    )


@scratch_scope()
def run_tagger_job(
    spark: SparkSession, data_dir: str, output_dir: str, seed: int = 1
) -> DataFrame:
    """Train and save a POS `tagger`, then evaluate it on held-out sentences.

    Writes the held-out tokens with `true_pos` and `pos` to `held_out` and returns them. Also writes
    the `accuracy` and the `confusion` matrix of token counts per true and predicted class.
    """
    lexicon = read_table(spark, data_dir, "word_lists")
    sentences = mark_holdout(
        _read_sentences(spark, data_dir), ["sentence_id"], SENTENCE_HOLDOUT_PARTS, seed
    )
    PosTagger.fit(sentences.filter("NOT is_test"), lexicon).save(f"{output_dir}/tagger")
    tagged = PosTagger.load(spark, f"{output_dir}/tagger").tag(
        sentences.filter("is_test"), lexicon, "sentence_id"
    )
    true_tags = sentences.filter("is_test").selectExpr(
        "sentence_id", "posexplode(tags) AS (position, tag)"
    )
    columns = (
        "sentence_id",
        "position",
        "token",
        f"{pos_class_sql('tag')} AS true_pos",
        "pos",
    )
    comparison = tagged.join(true_tags, ["sentence_id", "position"]).selectExpr(
        *columns
    )
    held_out = write_table(comparison, f"{output_dir}/held_out")
    confusion = (
        held_out.dropna(subset="true_pos")
        .groupBy("true_pos", "pos")
        .agg(F.count("*").alias("tokens"))
    )
    accuracy = F.expr(
        "try_divide(sum(IF(pos = true_pos, tokens, 0)), sum(tokens)) AS accuracy"
    )
    write_table(
        write_table(confusion, f"{output_dir}/confusion").agg(accuracy),
        f"{output_dir}/accuracy",
    )
    return held_out


def fit_term_matrix(
    spark: SparkSession,
    data_dir: str,
    vectorizer: Vectorizer,
    pos_tagging: bool = False,
) -> TermMatrix:
    if pos_tagging:
        vectorizer = replace(
            vectorizer,
            words=replace(vectorizer.words, tagger=fit_tagger(spark, data_dir)),
        )
    lexicon = (
        read_table(spark, data_dir, "word_lists") if vectorizer.needs_lexicon else None
    )
    return vectorizer.fit(read_table(spark, data_dir, "articles"), lexicon)


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    path: str,
    vectorizer: Vectorizer,
    reuse: bool,
    pos_tagging: bool = False,
) -> DataFrame:
    """Build each article's weighted bag of terms, write the table to `path` and return it.

    With `reuse`, load the existing table without reading the articles. A missing or incomplete table is an error.
    """
    if reuse:
        return read_stored_table(spark, path)
    return write_table(
        fit_term_matrix(spark, data_dir, vectorizer, pos_tagging).bags(), path
    )


def cluster_articles(
    features: DataFrame, settings: ClusteringSettings
) -> LabelledVectors:
    vectors = VectorTable.of_bags(features)
    return cluster_vectors(
        vectors,
        settings.algorithms,
        settings.cluster_counts,
        settings.seed,
        settings.resolution,
    )


@scratch_scope()
def run_clustering_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: ClusteringSettings = ClusteringSettings(),
    reuse_features: bool = False,
) -> DataFrame:
    """Write `term_weights` and one directory per algorithm, and return the labels for every algorithm and k.

    Each directory contains `labels` partitioned by k, `members` and `terms` by k and cluster, and `scores`.
    The labels are also exported to `labels.csv`, and the silhouette score per k to `silhouettes.csv`. Each
    output is fully overwritten, so earlier runs with other cluster counts leave no stale partitions.
    """
    path = f"{output_dir}/term_weights"
    features = load_or_build_features(
        spark, data_dir, path, settings.vectorizer, reuse_features, settings.pos_tagging
    )
    labelled = cluster_articles(features, settings)
    is_requested = F.col("k").isin(*settings.cluster_counts)
    members = labelled.name_runs(labelled.dealt_members()).filter(is_requested)

    def write_scores() -> None:
        scores = materialize(score_runs(labelled, settings.seed).filter(is_requested))
        for algorithm in settings.algorithms:
            algorithm_scores = write_table(
                scores.filter(F.col("algorithm") == algorithm),
                f"{output_dir}/{algorithm}/scores",
            )
            silhouettes = (
                algorithm_scores.select("k", "silhouette")
                .coalesce(1)
                .sortWithinPartitions("k")
            )
            write_csv(silhouettes, f"{output_dir}/{algorithm}/silhouettes.csv")

    def write_clusters(algorithm: str) -> DataFrame:
        algorithm_dir = f"{output_dir}/{algorithm}"
        algorithm_members = members.filter(F.col("algorithm") == algorithm)
        write_cluster_folders(
            algorithm_members.drop("algorithm"),
            ["k", "label"],
            algorithm_dir,
            gather=False,
        )
        labels = algorithm_members.select("algorithm", "k", "doc_id", "label").hint(
            "rebalance", "k"
        )
        labels = write_table(labels, f"{algorithm_dir}/labels", ["k"])
        write_csv(labels.drop("algorithm"), f"{algorithm_dir}/labels.csv", ["k"])
        return labels

    writers = [partial(write_clusters, algorithm) for algorithm in settings.algorithms]
    _, *labels = run_concurrently(spark, [write_scores, *writers])
    return reduce(DataFrame.unionByName, labels)


@scratch_scope()
def run_anomaly_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: AnomalySettings = AnomalySettings(),
    reuse_features: bool = False,
) -> DataFrame:
    """Write `character_profiles`, the `anomalies` with their scores and `anomalies.csv`; return the anomalies."""
    path = f"{output_dir}/character_profiles"
    profiles = spread(
        load_or_build_features(
            spark, data_dir, path, settings.vectorizer, reuse_features
        ),
        "doc_id",
    )
    scores = compute_isolation_scores(
        profiles, "doc_id", fit_isolation_forest(profiles, "doc_id", settings.forest)
    )
    flagged = flag_top_fraction(scores, "doc_id", settings.share).filter("flagged")
    anomalies = write_table(
        flagged.select("anomaly", "doc_id", "score"), f"{output_dir}/anomalies"
    )
    report = with_texts(spark, data_dir, anomalies) if settings.with_text else anomalies
    write_csv(report.drop("score").orderBy("anomaly"), f"{output_dir}/anomalies.csv")
    return anomalies


def with_texts(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    """Join the article `text` onto `df`, which is expected to be unique on `doc_id`."""
    return df.join(read_table(spark, data_dir, "articles"), "doc_id").select(
        *df.columns, "text"
    )
