"""A common interface for the four income classifiers, with cross-validated model selection by any supported metric."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluicebox.functions.numeric import RANKING_DECIMALS
from sluicebox.operators.classify.naive_bayes import (
    VARIANCE_SMOOTHING,
    GaussianNaiveBayes,
)
from sluicebox.operators.classify.nearest import add_nearest_neighbours, positive_votes
from sluicebox.operators.trees.forest import Forest
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.plans.income.models import (
    TUNED_FOREST,
    UNPRUNED_TREE,
    income_label_sql,
    compute_split_metrics,
)
from sluicebox.plans.income.records import NUM_FOLDS, Study, assign_stratified_folds
from sluicebox.session import run_concurrently

METRICS = ("accuracy", "precision_low", "recall_low", "auc")


@dataclass(frozen=True)
class KnnSettings:
    neighbours: int = 5


@dataclass(frozen=True)
class NaiveBayesSettings:
    smoothing: float = VARIANCE_SMOOTHING


ClassifierSettings = ForestSettings | KnnSettings | NaiveBayesSettings

CLASSIFIERS: dict[str, ClassifierSettings] = {
    "decision_tree": UNPRUNED_TREE,
    "random_forest": TUNED_FOREST,
    "gaussian_nb": NaiveBayesSettings(),
    "knn": KnnSettings(),
}


def classify(
    study: Study,
    classifiers: Sequence[ClassifierSettings],
    train: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return one row per record and classifier, with the classifier index (`candidate`) and `predicted` income.

    All k-NN candidates share one neighbour search, and all naive Bayes candidates share one pass over `train`.
    """
    by_type = defaultdict(dict)
    for index, classifier in enumerate(classifiers):
        by_type[type(classifier)][index] = classifier

    def unpivot_predictions(
        scored: DataFrame, predictions: dict[int, Column]
    ) -> DataFrame:
        stacked = F.stack(
            F.lit(len(predictions)),
            *map(F.lit, chain.from_iterable(predictions.items())),
        )
        return scored.select(*records.columns, stacked.alias("candidate", "predicted"))

    prediction_dfs = [
        unpivot_predictions(
            Forest.fit(train, settings).predict(records),
            {index: F.expr(income_label_sql("p_positive >= 0.5"))},
        )
        for index, settings in by_type[ForestSettings].items()
    ]
    if neighbour_counts := {
        index: settings.neighbours for index, settings in by_type[KnnSettings].items()
    }:
        with_neighbours = add_nearest_neighbours(
            train, records, max(neighbour_counts.values())
        )
        prediction_dfs.append(
            unpivot_predictions(
                with_neighbours,
                {
                    index: _majority_vote(count)
                    for index, count in neighbour_counts.items()
                },
            )
        )
    if bayes_settings := by_type[NaiveBayesSettings]:
        models = GaussianNaiveBayes.fit_each(
            train, [settings.smoothing for settings in bayes_settings.values()]
        )
        for index, model in zip(bayes_settings, models):
            prediction_dfs.append(
                unpivot_predictions(
                    records, {index: study.encoding.decode_label(model.predict())}
                )
            )
    return reduce(DataFrame.union, prediction_dfs)


def _majority_vote(count: int) -> Column:
    return F.expr(
        income_label_sql(
            f"2 * {positive_votes(count)} >= nullif(least(size(neighbour_ids), {count}), 0)"
        )
    )


class TrialResult(NamedTuple):
    """A classifier's mean cross-validation score for one metric. Only the best classifier has a test score."""

    classifier: ClassifierSettings
    metric: str
    cv_score: float | None
    is_best: bool
    test_score: float | None


def search_classifiers(
    study: Study,
    candidates: Sequence[ClassifierSettings],
    metrics: Sequence[str] = METRICS,
) -> list[TrialResult]:
    """Cross-validate on the training set only and select the best candidate per metric. Ties go to the first."""
    if unknown := set(metrics) - set(METRICS):
        raise ValueError(f"unknown metrics {sorted(unknown)}; choose from {METRICS}")
    with_folds = assign_stratified_folds(study.train)
    splits = (
        (with_folds.filter(f"fold != {fold}"), with_folds.filter(f"fold = {fold}"))
        for fold in range(NUM_FOLDS)
    )
    fold_results = run_concurrently(
        with_folds.sparkSession,
        [partial(_evaluate_candidates, study, candidates, *split) for split in splits],
    )
    cv_scores, best_by_metric = {}, {}
    for metric in metrics:
        fold_scores = {
            candidate: [
                result[candidate][metric]
                for result in fold_results
                if candidate in result
            ]
            for candidate in candidates
        }
        non_null_scores = {
            candidate: [value for value in values if value is not None]
            for candidate, values in fold_scores.items()
        }
        mean_scores = cv_scores[metric] = {
            candidate: fmean(values)
            for candidate, values in non_null_scores.items()
            if values
        }
        best_by_metric[metric] = max(
            mean_scores,
            key=lambda candidate: round(mean_scores[candidate], RANKING_DECIMALS),
            default=None,
        )
    best_candidates = [
        candidate for candidate in candidates if candidate in best_by_metric.values()
    ]
    test_results = (
        _evaluate_candidates(study, best_candidates, study.train, study.test)
        if best_candidates
        else {}
    )

    def build_trial_result(candidate: ClassifierSettings, metric: str) -> TrialResult:
        is_best = candidate == best_by_metric[metric]
        test_score = (
            test_results[candidate][metric]
            if is_best and candidate in test_results
            else None
        )
        return TrialResult(
            candidate, metric, cv_scores[metric].get(candidate), is_best, test_score
        )

    return [
        build_trial_result(candidate, metric)
        for candidate in candidates
        for metric in metrics
    ]


def _evaluate_candidates(
    study: Study,
    candidates: Sequence[ClassifierSettings],
    train: DataFrame,
    test: DataFrame,
) -> dict[ClassifierSettings, Row]:
    """Return the metrics for each candidate that makes at least one prediction."""
    metrics_df = compute_split_metrics(
        classify(study, candidates, train, test), ["candidate"]
    )
    return {candidates[row.candidate]: row for row in metrics_df.collect()}
