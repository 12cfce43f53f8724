"""Streaming classification of income records with a pretrained random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.classify.encoding import FittedPreprocessing
from sluicebox.operators.trees.forest import Forest
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.plans.income.models import TUNED_FOREST, predict_new_records
from sluicebox.plans.income.records import Study
from sluicebox.streaming.tables import AppendOnlyTable, BucketedMergeTable


def fit_and_save_forest_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ForestSettings = TUNED_FOREST,
) -> None:
    """Fit the preprocessing (`encoding`) and the `forest` on the labeled records, and save both."""
    dataset = Study.prepare(spark, data_dir)
    dataset.encoding.save(spark, f"{model_dir}/encoding")
    Forest.fit(dataset.train, settings).save(spark, f"{model_dir}/forest")


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    latest = predictions.groupBy("record_id").agg(
        F.expr("max(struct(batch_id, refused, income, p_high)) AS newest")
    )
    return latest.select("record_id", "newest.*")


class StreamingIncomeClassifier:
    """Upserts predictions by `record_id` and appends the validation errors of rejected records to `refusals`."""

    def __init__(self, spark: SparkSession, model_dir: str, output_dir: str):
        self._encoding = FittedPreprocessing.load(spark, f"{model_dir}/encoding")
        self._forest = Forest.load(spark, f"{model_dir}/forest")
        self._predictions = BucketedMergeTable(
            spark,
            f"{output_dir}/predictions",
            "record_id BIGINT, batch_id BIGINT, refused BOOLEAN, income STRING, p_high DOUBLE",
            "record_id",
            _get_latest_predictions,
        )
        self.refusals = AppendOnlyTable(
            spark,
            f"{output_dir}/refusals",
            "record_id BIGINT, column_name STRING, problem STRING, found_value STRING",
        )

    def update(self, records: DataFrame, batch_id: int) -> None:
        predictions = predict_new_records(
            self._forest, self._encoding.to_vectors(records)
        )
        self._predictions.add(
            batch_id,
            _get_latest_predictions(
                predictions.selectExpr("*", f"{batch_id}L AS batch_id")
            ),
        )
        self.refusals.add(
            batch_id, self._encoding.check(records).filter("blocking").drop("blocking")
        )

    def read(self) -> DataFrame:
        return self._predictions.read().drop("batch_id")
