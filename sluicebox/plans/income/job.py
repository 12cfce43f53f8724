"""Income jobs: end-to-end classification, validation of new records, and scoring with a saved model."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.classify.encoding import FittedPreprocessing, Preprocessing
from sluicebox.operators.classify.naive_bayes import GaussianNaiveBayes
from sluicebox.operators.classify.points import HAS_ALL_FEATURES
from sluicebox.operators.joins import fill_template
from sluicebox.operators.trees.forest import Forest
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.plans.income import explanations, models
from sluicebox.plans.income.classifiers import ClassifierSettings, classify
from sluicebox.plans.income.records import (
    DATASETS,
    DROP_SPARSE_PREPROCESSING,
    Study,
    write_processed,
)
from sluicebox.session import run_concurrently
from sluicebox.sources.csv_files import write_csv
from sluicebox.sources.tables import (
    is_table_complete,
    read_stored_table,
    read_table,
    write_table,
)
from sluicebox.storage import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncomeSettings:
    """Income job settings. The four flags select the steps to run; the other fields configure them."""

    compare: bool = False
    search: bool = False
    explain: bool = False
    predict: bool = True

    preprocessing: Preprocessing = DROP_SPARSE_PREPROCESSING
    forest: ForestSettings = models.TUNED_FOREST
    split_seed: int = 1
    test_share: float | None = None


@scratch_scope()
def run_income_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: IncomeSettings = IncomeSettings(),
) -> dict[str, DataFrame]:
    """Run the enabled steps, overwrite their tables in `output_dir` and return the tables by name.

    Both processed tables are always written. `compare` adds `model_report`; `search` adds
    `tree_search` and `forest_search`, each with a report for its best model; `explain` adds
    `feature_importance`, `attributions`, `attribution_details` and `attribution_summary`; `predict`
    adds `predictions` (also exported as CSV) and `refused`, the validation errors of rejected records.
    """
    dataset = Study.prepare(
        spark,
        data_dir,
        settings.preprocessing,
        settings.split_seed,
        settings.test_share,
    )

    def fit_forest() -> Forest | None:
        return (
            Forest.fit(dataset.train, settings.forest)
            if settings.explain or settings.predict
            else None
        )

    write_processed_tables = partial(
        write_processed, spark, data_dir, output_dir, dataset.encoding
    )
    forest, processed = run_concurrently(spark, [fit_forest, write_processed_tables])
    outputs = {
        f"{dataset_name}_processed": table for dataset_name, table in processed.items()
    }

    def write_output(name: str, df: DataFrame) -> DataFrame:
        outputs[name] = write_table(df, f"{output_dir}/{name}")
        return outputs[name]

    if settings.compare:
        write_output("model_report", models.compare_models(dataset))
    if settings.search:
        for name, base_settings, param_grid in (
            ("tree_search", models.UNPRUNED_TREE, models.TREE_PARAM_GRID),
            ("forest_search", models.UNPRUNED_FOREST, models.FOREST_PARAM_GRID),
        ):
            write_output(
                name,
                models.grid_search_trees(
                    dataset, base_settings, param_grid, f"{output_dir}/{name}_winner"
                ),
            )
    if settings.explain:
        write_output("feature_importance", explanations.rank_features(dataset, forest))
        attributions = write_output(
            "attributions", explanations.explain_test_records(dataset, forest)
        )
        write_output(
            "attribution_details",
            explanations.attribution_details(dataset, attributions),
        )
        write_output(
            "attribution_summary",
            explanations.summarize_attributions(dataset, attributions),
        )
    if settings.predict:
        unlabelled = dataset.encoding.gather(processed["unlabelled"])
        predictions = write_output(
            "predictions", models.predict_new_records(forest, unlabelled)
        )
        export_df = predictions.orderBy("record_id").selectExpr(
            "record_id AS id", "income"
        )
        write_csv(export_df, f"{output_dir}/predictions.csv")
        write_output(
            "refused",
            dataset.encoding.check(
                read_table(spark, data_dir, DATASETS["unlabelled"])
            ).filter("blocking"),
        )
        if rejected_count := predictions.filter("refused").count():
            log.warning(
                "%d records were refused; the reasons are in %s/refused",
                rejected_count,
                output_dir,
            )
    return outputs


@scratch_scope()
def run_labelling_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    classifiers: Mapping[str, ClassifierSettings],
    test_share: float | None = None,
    seed: int = 1,
) -> DataFrame:
    """Train each named classifier on the same train/test split and predict labels for the unlabelled records.

    Overwrites and returns `predictions`. Also overwrites `predictions.csv` (partitioned by model), the
    test set's `model_report`, and `refused`, the validation errors of rejected records.
    """
    dataset = Study.prepare(spark, data_dir, seed=seed, test_share=test_share)
    unlabelled = read_table(spark, data_dir, DATASETS["unlabelled"])
    # Unlabelled records belong to neither split, so their `is_test` is null.
    records = materialize(
        dataset.test.unionByName(
            dataset.encoding.to_vectors(unlabelled), allowMissingColumns=True
        )
    )

    def fit_and_predict(name: str) -> DataFrame:
        labelled = classify(
            dataset, [classifiers[name]], dataset.train, records
        ).withColumn("model", F.lit(name))
        return materialize(
            labelled.withColumn("refused", ~F.expr(HAS_ALL_FEATURES)).drop("features")
        )

    predictions_by_model = dict(
        zip(
            classifiers,
            run_concurrently(
                spark, [partial(fit_and_predict, name) for name in classifiers]
            ),
        )
    )
    write_table(
        models.build_model_report(dataset, predictions_by_model).drop("train_accuracy"),
        f"{output_dir}/model_report",
    )
    write_table(
        dataset.encoding.check(unlabelled).filter("blocking"), f"{output_dir}/refused"
    )
    labels = reduce(DataFrame.unionByName, predictions_by_model.values()).filter(
        "is_test IS NULL"
    )
    labels = labels.selectExpr("model", "record_id", "refused", "predicted AS income")
    predictions = write_table(labels, f"{output_dir}/predictions")
    export_df = predictions.selectExpr("model", "record_id AS id", "income").orderBy(
        "model", "id"
    )
    write_csv(export_df, f"{output_dir}/predictions.csv", ["model"])
    return predictions


def validate_records(
    encoding: FittedPreprocessing, records: DataFrame, output_dir: str
) -> DataFrame:
    """Write validation issues to `problems`, records with a blocking issue to `quarantine`, and the rest to `accepted`."""
    issues = write_table(encoding.check(records), f"{output_dir}/problems")
    rejected_keys = issues.filter("blocking").select(encoding.steps.key)
    write_table(
        records.join(rejected_keys, encoding.steps.key, "left_semi"),
        f"{output_dir}/quarantine",
    )
    write_table(
        records.join(rejected_keys, encoding.steps.key, "left_anti"),
        f"{output_dir}/accepted",
    )
    return issues


def fit_and_save_bayes_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> None:
    """Fit and save the preprocessing (including the label encoding) and the naive Bayes classifier."""
    dataset = Study.prepare(spark, data_dir)
    dataset.encoding.save(spark, f"{model_dir}/encoding")
    GaussianNaiveBayes.fit(dataset.train).save(spark, f"{model_dir}/naive_bayes")


def upsert_predictions(records: DataFrame, model_dir: str, path: str) -> DataFrame:
    """Score `records` with the saved classifier and upsert the predictions into the table at `path` by `record_id`.

    New IDs are inserted and existing rows are never deleted, so reruns are idempotent.
    """
    spark = records.sparkSession
    encoding = FittedPreprocessing.load(spark, f"{model_dir}/encoding")
    model = GaussianNaiveBayes.load(spark, f"{model_dir}/naive_bayes")
    predictions = encoding.to_vectors(records).select(
        "record_id", encoding.decode_label(model.predict()).alias("income")
    )
    target_df = records.selectExpr("record_id", "string(NULL) AS income")
    if is_table_complete(spark, path):
        existing_df = read_stored_table(spark, path)
        target_df = existing_df.unionByName(
            target_df.join(existing_df, "record_id", "left_anti")
        )
    return write_table(
        materialize(fill_template(target_df, predictions, "record_id")), path
    )
