"""Registry and runner for streaming jobs, given directories for static tables, streaming input and output."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from sluicebox.sources.tables import is_table_complete, read_table
from sluicebox.streaming import articles, income, movies, shop
from sluicebox.streaming.feeds import start_foreach_batch, read_file_stream


class StreamingJob(Protocol):
    def update(self, batch: DataFrame, batch_id: int, /) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    def read(self) -> DataFrame:
        """Return the job's result as of the latest batch."""


class StreamSpec(NamedTuple):
    """A stream's source `table` and the factory (`open`) that builds its job from data and output directories."""

    table: str
    open: Callable[[SparkSession, str, str], StreamingJob]


def run_stream(
    spark: SparkSession,
    spec: StreamSpec,
    data_dir: str,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Process the files in `input_dir` that previous runs have not processed, and return the result.

    With an `interval`, the query polls for new files until it is stopped. A job that needs a model fits
    it on the tables in `data_dir` before the first batch and reuses it from then on.
    """
    job = spec.open(spark, data_dir, output_dir)
    start_foreach_batch(
        read_file_stream(spark, input_dir, spec.table), output_dir, job.update, interval
    ).awaitTermination()
    return job.read()


def _build_order_sample_job(
    spark: SparkSession, _: str, output_dir: str
) -> StreamingJob:
    return shop.LiveOrderSample(spark, output_dir)


def _baskets(spark: SparkSession, data_dir: str, output_dir: str) -> StreamingJob:
    return shop.LiveBaskets(read_table(spark, data_dir, "products"), output_dir)


def _build_pair_rules_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamingJob:
    return shop.LivePairRules(read_table(spark, data_dir, "products"), output_dir)


def _ratings(spark: SparkSession, _: str, output_dir: str) -> StreamingJob:
    return movies.LiveRatings(spark, output_dir)


def _build_cold_start_list_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamingJob:
    return movies.LiveColdStartList(read_table(spark, data_dir, "movies"), output_dir)


def _vocabulary(spark: SparkSession, data_dir: str, output_dir: str) -> StreamingJob:
    return articles.StreamingVocabulary(
        read_table(spark, data_dir, "word_lists"), output_dir
    )


def _build_topics_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamingJob:
    lexicon = read_table(spark, data_dir, "word_lists")
    model_dir = f"{output_dir}/model"
    if not is_table_complete(spark, f"{model_dir}/means"):
        articles.fit_and_save_topic_model(
            read_table(spark, data_dir, "articles"), lexicon, model_dir
        )
    return articles.StreamingTopicAssigner(lexicon, model_dir, output_dir)


def _build_anomalies_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamingJob:
    model_dir = f"{output_dir}/model"
    if not is_table_complete(spark, f"{model_dir}/forest"):
        articles.fit_and_save_anomaly_model(
            read_table(spark, data_dir, "articles"), model_dir
        )
    return articles.StreamingAnomalyScorer(spark, model_dir, output_dir)


def _build_income_labels_job(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamingJob:
    model_dir = f"{output_dir}/model"
    if not is_table_complete(spark, f"{model_dir}/forest/crown"):
        income.fit_and_save_forest_model(spark, data_dir, model_dir)
    return income.StreamingIncomeClassifier(spark, model_dir, output_dir)


STREAMS = {
    "order_sample": StreamSpec("shop_orders", _build_order_sample_job),
    "baskets": StreamSpec("order_products", _baskets),
    "pair_rules": StreamSpec("order_products", _build_pair_rules_job),
    "ratings": StreamSpec("movie_ratings", _ratings),
    "cold_start_list": StreamSpec("movie_ratings", _build_cold_start_list_job),
    "vocabulary": StreamSpec("articles", _vocabulary),
    "topics": StreamSpec("articles", _build_topics_job),
    "anomalies": StreamSpec("articles", _build_anomalies_job),
    "income_labels": StreamSpec("income_test", _build_income_labels_job),
}
