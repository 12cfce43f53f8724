"""Train, compare and tune the income classifiers on a `Study`."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.classify.metrics import measure_classifier
from sluicebox.operators.classify.naive_bayes import GaussianNaiveBayes
from sluicebox.operators.classify.nearest import add_nearest_neighbours
from sluicebox.operators.classify.points import HAS_ALL_FEATURES
from sluicebox.operators.trees.forest import Forest
from sluicebox.operators.trees.search import cross_validate, settings_grid
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.plans.income.records import NUM_FOLDS, Study, assign_stratified_folds
from sluicebox.session import run_concurrently
from sluicebox.sources.tables import create_small_table, write_table

log = logging.getLogger(__name__)

UNPRUNED_TREE = ForestSettings()
UNPRUNED_FOREST = ForestSettings(n_estimators=100, bootstrap=True, max_features="sqrt")
TUNED_FOREST = ForestSettings(
    n_estimators=250,
    bootstrap=True,
    max_features="sqrt",
    max_depth=20,
    min_samples_split=20,
    min_samples_leaf=5,
)

# Hyperparameter grids for the tree and forest searches. A `max_depth` of 0 means unlimited.
TREE_PARAM_GRID = {
    "max_depth": (4, 6, 8, 10, 15, 20, 0),
    "max_features": ("all", "sqrt", "log2"),
    "min_samples_split": (5, 10, 15, 20),
    "min_samples_leaf": (5, 10, 15, 20),
}
FOREST_PARAM_GRID = {
    "n_estimators": (100, 150, 200, 250),
    "max_depth": (5, 10, 20, 25),
    "min_samples_split": (10, 20),
    "min_samples_leaf": (5, 10),
}

_GROUND_TRUTH_COLUMNS = ["record_id", "is_test", "income"]


def income_label_sql(condition: str) -> str:
    """Return SQL that maps `condition` to 'high' if true, 'low' if false, and null if null."""
    return f"CASE {condition} WHEN true THEN 'high' WHEN false THEN 'low' END"


def classify_by_trees(dataset: Study, settings: ForestSettings) -> DataFrame:
    """Fit a tree or forest on the training set and return the `predicted` income and `p_high` for all records."""
    scored = Forest.fit(dataset.train, settings).predict(dataset.records)
    return scored.selectExpr(
        *_GROUND_TRUTH_COLUMNS,
        f"{income_label_sql('p_positive >= 0.5')} AS predicted",
        "p_positive AS p_high",
    )


def classify_by_neighbours(
    train: DataFrame, records: DataFrame, slack: float = 1.0
) -> DataFrame:
    """Predict income by majority vote of the five nearest training records. Ties resolve to 'high'."""
    majority_vote_sql = income_label_sql(
        "2 * positive_votes >= nullif(size(neighbour_ids), 0)"
    )
    with_neighbours = add_nearest_neighbours(train, records, slack=slack)
    return with_neighbours.selectExpr(
        *_GROUND_TRUTH_COLUMNS,
        f"{majority_vote_sql} AS predicted",
        "positive_votes AS high_votes",
        "neighbour_ids",
    )


def classify_by_bayes(dataset: Study) -> DataFrame:
    """Return all records with their naive Bayes log score per class and the top-scoring class as `predicted`."""
    model = GaussianNaiveBayes.fit(dataset.train)
    label_codes = {
        income: code
        for code, income in enumerate(dataset.encoding.categories["income"])
    }
    score_cols = [
        model.score(label_codes.get(income)).alias(f"score_{income}")
        for income in ("high", "low")
    ]
    return dataset.records.select(
        *_GROUND_TRUTH_COLUMNS,
        dataset.encoding.decode_label(model.predict()).alias("predicted"),
        *score_cols,
    )


def predict_new_records(forest: Forest, vectors: DataFrame) -> DataFrame:
    """Predict `income` and `p_high` for encoded records. Records with a null feature are flagged as `refused`."""
    return forest.predict(vectors).selectExpr(
        "record_id",
        f"NOT {HAS_ALL_FEATURES} AS refused",
        f"{income_label_sql('p_positive >= 0.5')} AS income",
        "p_positive AS p_high",
    )


def compute_split_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics for the training and test sets, with low income as the positive class."""
    metric_names = [
        "true_low",
        "false_low",
        "true_high",
        "false_high",
        "accuracy",
        "precision_low",
        "recall_low",
        "auc",
    ]
    return measure_classifier(
        predictions, "income", "low", [*group_cols, "is_test"]
    ).toDF(*group_cols, "is_test", *metric_names)


def build_model_report(
    dataset: Study, predictions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per model with train and test accuracy, plus test AUC, precision and recall."""
    prediction_dfs = (
        df.select(F.lit(model).alias("model"), *_GROUND_TRUTH_COLUMNS, "predicted")
        for model, df in predictions.items()
    )
    split_metrics = compute_split_metrics(
        reduce(DataFrame.unionByName, prediction_dfs), ["model"]
    )
    model_names_df = create_small_table(
        split_metrics.sparkSession, zip(predictions), "model STRING"
    )
    split_sizes = dict(dataset.records.groupBy("is_test").count().collect())
    agg_exprs = [
        f"{split_sizes.get(False, 0)}L AS train_rows",
        f"{split_sizes.get(True, 0)}L AS test_rows",
        "max(accuracy) FILTER (WHERE NOT is_test) AS train_accuracy",
        "max(accuracy) FILTER (WHERE is_test) AS test_accuracy",
        "max(auc) FILTER (WHERE is_test) AS auc",
        "coalesce(max(precision_low) FILTER (WHERE is_test), 0) AS precision_low",
        "coalesce(max(recall_low) FILTER (WHERE is_test), 0) AS recall_low",
    ]
    return (
        split_metrics.unionByName(model_names_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(*map(F.expr, agg_exprs))
    )


def compare_models(dataset: Study) -> DataFrame:
    """Train four untuned classifiers on the same training set and return their model report."""
    models = {
        "decision_tree": lambda: classify_by_trees(dataset, UNPRUNED_TREE),
        "random_forest": lambda: classify_by_trees(dataset, UNPRUNED_FOREST),
        "knn": lambda: classify_by_neighbours(dataset.train, dataset.records),
        "gaussian_nb": lambda: classify_by_bayes(dataset),
    }
    predictions = run_concurrently(dataset.records.sparkSession, models.values())
    return build_model_report(dataset, dict(zip(models, predictions)))


def grid_search_trees(
    dataset: Study,
    base_settings: ForestSettings,
    param_grid: Mapping[str, Sequence],
    report_path: str,
) -> DataFrame:
    """Return the cross-validated accuracy of every combination in `param_grid`, using the training set only.

    The best model is then refit on the full training set and tested; its full report is written to `report_path`.
    """
    accuracies = cross_validate(
        assign_stratified_folds(dataset.train),
        settings_grid(base_settings, param_grid),
        NUM_FOLDS,
    )
    best = max(accuracies, key=lambda settings: accuracies[settings] or 0)
    report = write_table(
        build_model_report(dataset, {repr(best): classify_by_trees(dataset, best)}),
        report_path,
    ).first()
    log.info("Best of the search: %s", report)
    rows = []
    for candidate, accuracy in accuracies.items():
        param_values = [getattr(candidate, name) for name in param_grid]
        rows.append(
            (
                *param_values,
                accuracy,
                candidate == best,
                report.test_accuracy if candidate == best else None,
            )
        )
    schema_fields = [
        f"{name} {'STRING' if isinstance(values[0], str) else 'INT'}"
        for name, values in param_grid.items()
    ]
    schema_fields += ["cv_accuracy DOUBLE", "is_best BOOLEAN", "test_accuracy DOUBLE"]
    return create_small_table(
        dataset.records.sparkSession, rows, ", ".join(schema_fields)
    )
