"""Queries over a directory with the labelled `income_train` and unlabelled `income_test` tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.classify.encoding import Preprocessing
from sluicebox.operators.classify.missing import profile_missing
from sluicebox.operators.sampling import mark_holdout
from sluicebox.operators.trees.forest import Forest
from sluicebox.plans.income import models, records
from sluicebox.plans.income.classifiers import (
    CLASSIFIERS,
    NaiveBayesSettings,
    KnnSettings,
    search_classifiers,
)
from sluicebox.plans.income.job import (
    upsert_predictions,
    run_income_job,
    run_labelling_job,
    validate_records,
    fit_and_save_bayes_model,
)
from sluicebox.plans.income.records import (
    Study,
    fit_encoding,
    read_datasets,
    union_datasets,
)
from sluicebox.sources.tables import read_table, create_small_table, write_table
from sluicebox.storage import resolve_output_folder

# Approximate neighbours may be up to this factor farther away than the exact nearest neighbours.
NEIGHBOUR_SLACK = 1.1


def _processed(
    spark: SparkSession, data_dir: str, steps: Preprocessing, output_dir: str | None
) -> DataFrame:
    encoding = fit_encoding(spark, data_dir, steps)
    tables = records.write_processed(
        spark, data_dir, resolve_output_folder(spark, output_dir), encoding
    )
    return union_datasets(
        {dataset: encoding.gather(table) for dataset, table in tables.items()}
    )


def all_income_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and unlabelled records, with a `dataset` column identifying the source."""
    return union_datasets(read_datasets(spark, data_dir))


def income_features_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and write both datasets, dropping the two mostly null columns."""
    return _processed(spark, data_dir, records.DROP_SPARSE_PREPROCESSING, output_dir)


def income_features_filled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and write both datasets, imputing the two mostly null columns."""
    return _processed(spark, data_dir, records.FILL_SPARSE_PREPROCESSING, output_dir)


def income_model_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a decision tree, random forest, k-NN and naive Bayes on the same train/test split."""
    return models.compare_models(Study.prepare(spark, data_dir))


def income_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the income class of every unlabelled record with the tuned random forest."""
    return run_income_job(spark, data_dir, resolve_output_folder(spark, output_dir))[
        "predictions"
    ]


def income_any_model_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every unlabelled record with all four classifiers, holding out 30% of labelled records for evaluation."""
    classifiers = CLASSIFIERS | {"knn": KnnSettings(15)}
    folder = resolve_output_folder(spark, output_dir)
    return run_labelling_job(spark, data_dir, folder, classifiers, test_share=0.3)


def income_metric_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate five k-NN neighbour counts and five naive Bayes smoothing values on each of four metrics."""
    dataset, rows = Study.prepare(spark, data_dir), []
    for model, grid in (
        ("knn", {KnnSettings(count): count for count in (1, 5, 15, 25, 51)}),
        (
            "gaussian_nb",
            {
                NaiveBayesSettings(smoothing): smoothing
                for smoothing in (1e-9, 0.001, 0.01, 0.1, 1)
            },
        ),
    ):
        trials = search_classifiers(dataset, list(grid))
        rows += [
            (model, float(grid[classifier]), *scores) for classifier, *scores in trials
        ]
    schema = "model STRING, setting DOUBLE, metric STRING, cv_score DOUBLE, is_best BOOLEAN, test_score DOUBLE"
    return create_small_table(spark, rows, schema)


def income_saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert predictions from a saved naive Bayes model twice, simulating a rerun, and return the table."""
    folder = resolve_output_folder(spark, output_dir)
    unlabelled_df = read_table(spark, data_dir, "income_test")
    fit_and_save_bayes_model(spark, data_dir, f"{folder}/model")
    upsert_predictions(unlabelled_df, f"{folder}/model", f"{folder}/predictions")
    return upsert_predictions(unlabelled_df, f"{folder}/model", f"{folder}/predictions")


def income_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in every column of both datasets."""
    return union_datasets(
        {
            name: profile_missing(df)
            for name, df in read_datasets(spark, data_dir).items()
        }
    )


def income_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the two mostly null columns, filling `gave_birth_this_year` both by constant and by rule."""
    records_df = all_income_records(spark, data_dir)
    return records_df.select(
        "dataset",
        "record_id",
        records.ENGLISH_FILL.filled(records_df).alias("english_filled"),
        records.BIRTH_CONSTANT_FILL.filled(records_df).alias("birth_by_constant"),
        records.BIRTH_RULE_FILL.filled(records_df).alias("birth_by_rule"),
    )


def income_feature_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's index, name, and category or scaling range."""
    return fit_encoding(spark, data_dir).spec(spark)


def income_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the categorical columns of both datasets, leaving numeric columns unscaled."""
    steps = replace(records.ORDINAL_PREPROCESSING, scale=())
    records_df = all_income_records(spark, data_dir)
    keyed_df = records_df.selectExpr(
        "struct(dataset, record_id) AS record_id",
        *records.CATEGORICAL_COLUMNS,
        *records.NUMERIC_COLUMNS,
    )
    encoded_df = fit_encoding(spark, data_dir, steps).to_columns(keyed_df)
    return encoded_df.selectExpr(
        "record_id.*",
        *(f"{name} AS {name}_code" for name in records.CATEGORICAL_COLUMNS),
        *records.NUMERIC_COLUMNS,
    )


def income_input_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate unlabelled records against the fitted encoding, split them into two tables and return the issues."""
    unlabelled_df = read_table(spark, data_dir, "income_test")
    encoding = fit_encoding(spark, data_dir, records.ORDINAL_PREPROCESSING)
    return validate_records(
        encoding, unlabelled_df, resolve_output_folder(spark, output_dir)
    )


def income_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Deterministically flag a third of the usable labelled records as the test set."""
    usable_df = records.filter_usable_records(
        read_table(spark, data_dir, "income_train")
    )
    return mark_holdout(
        usable_df.select("record_id", "income"),
        ["record_id"],
        records.HOLDOUT_PARTS,
        seed,
    )


def income_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training records to five folds, stratified by income class."""
    return records.assign_stratified_folds(
        income_holdout_split(spark, data_dir).filter("NOT is_test").drop("is_test")
    )


def income_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the train and test records with an unpruned decision tree."""
    return models.classify_by_trees(
        Study.prepare(spark, data_dir), models.UNPRUNED_TREE
    )


def income_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the train and test records with the tuned 250-tree random forest."""
    return models.classify_by_trees(Study.prepare(spark, data_dir), models.TUNED_FOREST)


def income_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the train and test records by their five nearest neighbours in the training set."""
    dataset = Study.prepare(spark, data_dir)
    return models.classify_by_neighbours(dataset.train, dataset.records)


def income_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test records by five approximate nearest neighbours, at most 10% farther than the exact ones."""
    dataset = Study.prepare(spark, data_dir)
    return models.classify_by_neighbours(
        dataset.train, dataset.test, NEIGHBOUR_SLACK
    ).drop("is_test")


def income_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the train and test records with Gaussian naive Bayes, including the log score of each class."""
    return models.classify_by_bayes(Study.prepare(spark, data_dir))


def income_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes confusion matrix, accuracy, precision, recall and AUC for the train and test sets."""
    return models.compute_split_metrics(income_gaussian_nb(spark, data_dir))


def income_tree_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search 336 decision tree hyperparameter combinations with five-fold cross-validation."""
    dataset = Study.prepare(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return models.grid_search_trees(
        dataset, models.UNPRUNED_TREE, models.TREE_PARAM_GRID, f"{folder}/winner"
    )


def income_forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search 64 random forest hyperparameter combinations with five-fold cross-validation."""
    dataset = Study.prepare(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return models.grid_search_trees(
        dataset, models.UNPRUNED_FOREST, models.FOREST_PARAM_GRID, f"{folder}/winner"
    )
