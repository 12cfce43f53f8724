"""Queries over a data directory containing `articles` and their `word_lists`, or multilingual `documents`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.anomalies.flags import estimate_cutoff, flag_top_fraction
from sluicebox.operators.anomalies.isolation import (
    fit_isolation_forest,
    compute_isolation_scores,
)
from sluicebox.operators.blocks import spread
from sluicebox.operators.clustering.centroids import distances_to_centroid
from sluicebox.operators.clustering.vectors import VectorTable
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.text.terms import (
    PLAIN_ANALYZER,
    AnalyzerConfig,
    expand_contractions,
    build_term_lists,
    tokenize_documents,
)
from sluicebox.operators.text.weighting import Vectorizer
from sluicebox.plans.articles.job import (
    TOPIC_COUNT,
    TOPIC_VECTORIZER,
    RARE_CHAR_VECTORIZER,
    ClusteringSettings,
    cluster_articles,
    fit_term_matrix,
    fit_tagger,
    run_anomaly_job,
    run_clustering_job,
    run_tagger_job,
    load_or_build_features,
    with_texts,
)
from sluicebox.sources.csv_files import write_csv
from sluicebox.sources.tables import read_stored_table, read_table, write_table
from sluicebox.storage import materialize, resolve_output_folder

ANY_LANGUAGE = Vectorizer(words=PLAIN_ANALYZER)


def _read_articles_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "articles"), read_table(
        spark, data_dir, "word_lists"
    )


def _compute_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(fit_term_matrix(spark, data_dir, TOPIC_VECTORIZER).bags())


def _cluster_topics(spark: SparkSession, data_dir: str, algorithm: str) -> VectorTable:
    """Cluster the articles into six topics and return their term weights with the cluster `label`."""
    labelled = cluster_articles(
        _compute_term_weights(spark, data_dir),
        ClusteringSettings([algorithm], [TOPIC_COUNT]),
    )
    return labelled.vectors.with_frame(labelled.members())


def _with_cluster_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return lookup_join(members, sizes, "label").select(
        "doc_id", "label", "cluster_size"
    )


def _count_rare_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rare characters in each article as a model-free anomaly `score`."""
    profiles = fit_term_matrix(spark, data_dir, RARE_CHAR_VECTORIZER)
    char_counts = profiles.kept_counts().unionByName(
        profiles.documents, allowMissingColumns=True
    )
    return char_counts.groupBy("doc_id").agg(F.count("term").alias("score"))


def _cluster_with_silhouettes(
    spark: SparkSession, data_dir: str, folder: str, settings: ClusteringSettings
) -> DataFrame:
    labels = run_clustering_job(spark, data_dir, folder, settings)
    scores = reduce(
        DataFrame.union,
        (
            read_stored_table(spark, f"{folder}/{name}/scores")
            for name in settings.algorithms
        ),
    )
    return lookup_join(
        labels,
        scores.selectExpr("algorithm", "k", "silhouette AS mean_silhouette"),
        ["algorithm", "k"],
    )


def pos_tagger_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a tagger, and return the held-out tokens with their true and predicted parts of speech."""
    return run_tagger_job(spark, data_dir, resolve_output_folder(spark, output_dir))


def article_pos_clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return k-means and Ward cluster labels based on POS-aware lemmas, with each run's silhouette score."""
    settings = ClusteringSettings(pos_tagging=True)
    return _cluster_with_silhouettes(
        spark, data_dir, resolve_output_folder(spark, output_dir), settings
    )


def article_spectral_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each article's spectral cluster label for k = 2 to 10, with the silhouette score per k."""
    settings = ClusteringSettings(["spectral"])
    labels = _cluster_with_silhouettes(
        spark, data_dir, resolve_output_folder(spark, output_dir), settings
    )
    return labels.drop("algorithm")


def article_clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each article's k-means and Ward cluster labels for k = 2 to 10."""
    return run_clustering_job(spark, data_dir, resolve_output_folder(spark, output_dir))


def article_anomalies_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the articles with the most anomalous character profiles, with their score and text."""
    return with_texts(
        spark,
        data_dir,
        run_anomaly_job(spark, data_dir, resolve_output_folder(spark, output_dir)),
    )


def article_features_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both feature tables, reload them as a resumed run would, and summarise each article's features."""
    folder = resolve_output_folder(spark, output_dir)
    summaries = []
    for name, vectorizer in (
        ("terms", TOPIC_VECTORIZER),
        ("characters", RARE_CHAR_VECTORIZER),
    ):
        load_or_build_features(
            spark, data_dir, f"{folder}/{name}", vectorizer, reuse=False
        )
        reloaded = load_or_build_features(
            spark, data_dir, f"{folder}/{name}", vectorizer, reuse=True
        )
        summary = reloaded.selectExpr(
            f"'{name}' AS feature_set",
            "doc_id",
            "bigint(size(weights)) AS feature_count",
            "aggregate(weights, 0D, (total, weight) -> total + weight) AS value_sum",
            "coalesce(array_max(weights), 0D) AS value_max",
        )
        summaries.append(summary)
    return reduce(DataFrame.unionByName, summaries)


def article_contractions_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the articles and expand their contractions."""
    return expand_contractions(*_read_articles_and_lexicon(spark, data_dir))


def article_terms(
    spark: SparkSession, data_dir: str, rules: AnalyzerConfig = AnalyzerConfig()
) -> DataFrame:
    """Return the ordered list of terms for each article."""
    return build_term_lists(*_read_articles_and_lexicon(spark, data_dir), rules)


def article_lemmas_by_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its part of speech, predicted from context, and the corresponding lemma."""
    articles, lexicon = _read_articles_and_lexicon(spark, data_dir)
    return fit_tagger(spark, data_dir).tag(
        tokenize_documents(articles, lexicon), lexicon
    )


def article_vocabulary(
    spark: SparkSession,
    data_dir: str,
    min_df: int | float = 0.03,
    max_df: int | float = 0.7,
) -> DataFrame:
    """Index the terms with document frequency from `min_df` to `max_df` (ints are counts, floats are fractions)."""
    return fit_term_matrix(
        spark, data_dir, Vectorizer(min_df=min_df, max_df=max_df)
    ).indexed_vocabulary()


def article_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document frequency and total count, to show what the vocabulary thresholds exclude."""
    matrix = fit_term_matrix(spark, data_dir, TOPIC_VECTORIZER)
    terms = matrix.counts.groupBy("term").agg(
        F.count("*").alias("doc_count"), F.sum("term_count").alias("term_count")
    )
    return terms.withColumn(
        "in_vocabulary",
        F.col("doc_count").between(*TOPIC_VECTORIZER.bounds(matrix.documents.count())),
    )


def article_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fast approximation of the vocabulary, with document frequencies estimated to within 10%."""
    return TOPIC_VECTORIZER.estimate_vocabulary(
        *_read_articles_and_lexicon(spark, data_dir)
    )


def article_bow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term per article."""
    return fit_term_matrix(spark, data_dir, TOPIC_VECTORIZER).kept_counts()


def article_bow_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article as a sparse binary vector over the vocabulary."""
    return fit_term_matrix(spark, data_dir, TOPIC_VECTORIZER).index_lists()


def article_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed TF-IDF weights, L2-normalized per article."""
    return fit_term_matrix(spark, data_dir, TOPIC_VECTORIZER).weights()


def article_tfidf_by_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the articles' TF-IDF weights after POS-aware lemmatization."""
    return fit_term_matrix(
        spark, data_dir, TOPIC_VECTORIZER, pos_tagging=True
    ).weights()


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the multilingual documents, without a lexicon."""
    return ANY_LANGUAGE.fit(read_table(spark, data_dir, "documents")).weights()


def article_char_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-article counts of the characters that appear in at most 40% of the articles."""
    return (
        fit_term_matrix(spark, data_dir, RARE_CHAR_VECTORIZER)
        .kept_counts()
        .toDF("doc_id", "symbol", "symbol_count")
    )


def article_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the articles into six topics with k-means (best of ten initializations) and export the labels as CSV."""
    topics = _cluster_topics(spark, data_dir, "kmeans")
    write_csv(
        topics.frame.select("doc_id", "label"),
        f"{resolve_output_folder(spark, output_dir)}/labels.csv",
    )
    return distances_to_centroid(topics)


def article_ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the articles to six clusters using Ward's method."""
    return _with_cluster_sizes(_cluster_topics(spark, data_dir, "hierarchical").frame)


def article_spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the articles to six clusters using the leading eigenvectors of their similarity matrix."""
    return _with_cluster_sizes(_cluster_topics(spark, data_dir, "spectral").frame)


def article_isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each article's character profile with a 200-tree isolation forest."""
    profiles = spread(
        materialize(fit_term_matrix(spark, data_dir, RARE_CHAR_VECTORIZER).bags()),
        "doc_id",
    )
    return compute_isolation_scores(
        profiles, "doc_id", fit_isolation_forest(profiles, "doc_id")
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the articles with the most distinct rare characters, up to the expected contamination rate."""
    return flag_top_fraction(_count_rare_characters(spark, data_dir), "doc_id")


def contamination_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rare-character count threshold that corresponds to the expected contamination rate."""
    return estimate_cutoff(_count_rare_characters(spark, data_dir)).withColumnRenamed(
        "row_count", "article_count"
    )
