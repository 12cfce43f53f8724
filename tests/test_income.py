"""Tests that evaluate the income models on held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from sluicebox.plans.income import models, queries
from sluicebox.plans.income.records import Study, assign_stratified_folds
from sluicebox.sources.tables import read_stored_table, read_table
from tests.plain_forest import predict_with_reference_forest


@pytest.fixture(scope="module")
def study(spark, medium_dir):
    return Study.prepare(spark, medium_dir)


def collect_column_arrays(df, *column_names: str) -> list[np.ndarray]:
    rows = df.toArrow().sort_by("record_id")
    return [np.array(rows[name].to_pylist()) for name in column_names]


def plain_neighbours(
    points: np.ndarray, classes: np.ndarray, asked: np.ndarray, count: int
) -> np.ndarray:
    neighbour_indices = (
        np.argsort(((points - point) ** 2).sum(axis=1).round(9), kind="stable")[:count]
        for point in asked
    )
    return np.array([classes[indices].mean() >= 0.5 for indices in neighbour_indices])


def plain_bayes(
    points: np.ndarray, classes: np.ndarray, asked: np.ndarray, smoothing: float
) -> np.ndarray:
    scores = []
    for class_points in (points[classes], points[~classes]):
        variances = class_points.var(axis=0) + smoothing * points.var(axis=0).max()
        nll_terms = (asked - class_points.mean(axis=0)) ** 2 / variances + np.log(
            variances
        )
        scores.append(np.log(len(class_points)) - nll_terms.sum(axis=1) / 2)
    return scores[0] >= scores[1]


def test_metric_search_matches_reference_cross_validation(spark, small_dir):
    folds_df = assign_stratified_folds(Study.prepare(spark, small_dir).train)
    points, classes, folds = collect_column_arrays(
        folds_df, "features", "is_positive", "fold"
    )
    rows = queries.income_metric_search(spark, small_dir).collect()
    assert len(rows) == 40 and sum(row.is_best for row in rows) == 8
    for row in rows:
        candidate_scores = [
            other.cv_score
            for other in rows
            if (other.model, other.metric) == (row.model, row.metric)
        ]
        assert (row.test_score is not None) == row.is_best
        assert not row.is_best or row.cv_score == pytest.approx(max(candidate_scores))
        fit_predict, param = (
            (plain_neighbours, int(row.setting))
            if row.model == "knn"
            else (plain_bayes, row.setting)
        )
        scores = []
        for held_out in (folds == fold for fold in range(5)):
            y_true = classes[held_out]
            y_pred = fit_predict(
                points[~held_out], classes[~held_out], points[held_out], param
            )
            is_correct = y_pred == y_true
            metric_masks = {
                "accuracy": [...],
                "recall_low": [~y_true],
                "precision_low": [~y_pred],
                "auc": [y_true, ~y_true],
            }
            scores.append(
                np.mean([is_correct[mask].mean() for mask in metric_masks[row.metric]])
            )
        assert row.cv_score == pytest.approx(np.mean(scores))


def test_classifier_predictions_match_reference_implementations(spark, medium_dir):
    dataset = Study.prepare(spark, medium_dir, test_share=0.3)
    assert dataset.test.count() / dataset.records.count() == pytest.approx(
        0.3, abs=0.02
    )
    train_arrays = collect_column_arrays(dataset.train, "features", "is_positive")
    vectors_df = dataset.encoding.to_vectors(
        read_table(spark, medium_dir, "income_test")
    )
    [test_points] = collect_column_arrays(
        vectors_df.filter("array_compact(features) = features"), "features"
    )
    predictions_df = queries.income_any_model_prediction_job(spark, medium_dir)
    assert (
        predictions_df.count() == 4 * vectors_df.count()
        and predictions_df.filter("refused = (income IS NOT NULL)").isEmpty()
    )
    for model, expected, min_agreement in (
        ("knn", plain_neighbours(*train_arrays, test_points, 15), 1),
        ("gaussian_nb", plain_bayes(*train_arrays, test_points, 1e-9), 1),
        (
            "decision_tree",
            predict_with_reference_forest(
                *train_arrays, test_points, models.UNPRUNED_TREE
            )
            >= 0.5,
            0.85,
        ),
        (
            "random_forest",
            predict_with_reference_forest(
                *train_arrays,
                test_points,
                replace(models.TUNED_FOREST, n_estimators=40),
            )
            >= 0.5,
            0.93,
        ),
    ):
        [actual] = collect_column_arrays(
            predictions_df.filter(f"model = '{model}' AND NOT refused"), "income"
        )
        assert ((actual == "high") == expected).mean() >= min_agreement


@pytest.mark.parametrize(
    "base", [models.UNPRUNED_TREE, replace(models.UNPRUNED_FOREST, n_estimators=20)]
)
def test_grid_search_accuracy_matches_reference_forest(study, tmp_path, base):
    points, classes, folds = collect_column_arrays(
        assign_stratified_folds(study.train), "features", "is_positive", "fold"
    )
    param_grid = {"max_depth": (5, 10), "min_samples_leaf": (20,)}
    for row in models.grid_search_trees(
        study, base, param_grid, str(tmp_path)
    ).collect():
        params = replace(base, max_depth=row.max_depth, min_samples_leaf=20)
        fold_accuracies = []
        for held_out in (folds == fold for fold in range(5)):
            probabilities = predict_with_reference_forest(
                points[~held_out], classes[~held_out], points[held_out], params
            )
            fold_accuracies.append(((probabilities >= 0.5) == classes[held_out]).mean())
        assert row.cv_accuracy == pytest.approx(np.mean(fold_accuracies), abs=0.02)


def test_random_forest_has_highest_test_accuracy(study):
    report = {row.model: row for row in models.compare_models(study).collect()}
    assert report["decision_tree"].train_accuracy > 0.99
    assert (
        max(report.values(), key=lambda row: row.test_accuracy).model == "random_forest"
    )
    assert report["random_forest"].test_accuracy > 0.8


def test_grid_search_selects_pruned_tree_and_scores_only_best_on_test_set(
    spark, study, tmp_path
):
    param_grid = {"max_depth": (1, 6, 0), "max_features": ("all",)}
    rows = models.grid_search_trees(
        study, models.UNPRUNED_TREE, param_grid, str(tmp_path)
    ).collect()
    best_result = read_stored_table(spark, str(tmp_path)).first()
    assert [row.is_best for row in rows] == [False, True, False]
    assert [row.test_accuracy for row in rows] == [
        None,
        best_result.test_accuracy,
        None,
    ]
    assert best_result.test_accuracy == pytest.approx(rows[1].cv_accuracy, abs=0.04)
