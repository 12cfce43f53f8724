import math
from fractions import Fraction

import numpy as np
import pytest

from sluicebox.operators.anomalies.flags import (
    estimate_cutoff,
    compute_exact_cutoff,
    flag_top_fraction,
)
from sluicebox.operators.anomalies.isolation import (
    IsolationSettings,
    average_path_length,
    fit_isolation_forest,
    compute_isolation_scores,
)
from tests.comparing import collect_sorted_rows

BAG_OF_WORDS_SCHEMA = "id INT, terms ARRAY<STRING>, weights ARRAY<DOUBLE>"


def compute_anomaly_scores(
    features_df, settings: IsolationSettings = IsolationSettings()
) -> list[tuple]:
    return collect_sorted_rows(
        compute_isolation_scores(
            features_df, "id", fit_isolation_forest(features_df, "id", settings)
        )
    )


def compute_reference_path_lengths(
    sample: np.ndarray, points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> np.ndarray:
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if not max_depth or not len(splittable_features):
        return np.full(len(points), average_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    path_lengths = np.ones(len(points))
    for compare in (np.less, np.greater_equal):
        mask = compare(points[:, feature], threshold)
        path_lengths[mask] += compute_reference_path_lengths(
            sample[compare(sample[:, feature], threshold)],
            points[mask],
            max_depth - 1,
            rng,
        )
    return path_lengths


def test_average_path_length():
    assert [average_path_length(1), average_path_length(2)] == [0, 1]
    assert average_path_length(256) == pytest.approx(
        2 * (math.log(255) + 0.5772156649) - 2 * 255 / 256
    )


def test_scores_match_reference_isolation_forest(table):
    rng = np.random.default_rng(4)
    points = np.vstack(
        [rng.poisson([0.2, 1, 3, 0.05], size=(299, 4)), [9, 0, 20, 7]]
    ).astype(float)
    features_df = table(
        BAG_OF_WORDS_SCHEMA,
        [
            (row_id, [f"t{feature}" for feature in np.flatnonzero(p)], p[p > 0])
            for row_id, p in enumerate(points)
        ],
    )
    settings = IsolationSettings(sample_size=64)
    actual = compute_anomaly_scores(features_df, settings)
    path_lengths = [
        compute_reference_path_lengths(
            rng.choice(points, 64, replace=False), points, 6, rng
        )
        for _ in range(1_000)
    ]
    errors = np.abs(
        [row[2] for row in actual]
        - 0.5 ** (np.mean(path_lengths, axis=0) / average_path_length(64))
    )
    assert errors.max() < 0.05 and errors.mean() < 0.015
    assert max(actual, key=lambda row: row[2])[0] == 299
    assert actual == compute_anomaly_scores(features_df.repartition(5, "id"), settings)


def test_every_tree_gets_full_sample_on_large_table(spark):
    features_df = spark.range(50_000).selectExpr(
        "id", "array('t') AS terms", "array(1D) AS weights"
    )
    forest_df = fit_isolation_forest(features_df, "id", IsolationSettings(trees=20))
    assert [tree.paths[0] for tree in forest_df.collect()] == [
        average_path_length(256)
    ] * 20


def test_one_or_two_rows_get_neutral_scores(table):
    assert compute_anomaly_scores(table(BAG_OF_WORDS_SCHEMA, [(1, ["a"], [2.0])])) == [
        (1, 0.0, 0.5)
    ]
    assert compute_anomaly_scores(
        table(BAG_OF_WORDS_SCHEMA, [(1, ["a"], [2.0]), (2, [], [])])
    ) == [(1, 1.0, 0.5), (2, 1.0, 0.5)]


def test_anomalies_are_flagged_by_score_and_numbered_by_key(table):
    scores_df = table(
        "id INT, score DOUBLE",
        [(1, 0.1), (2, 0.3), (3, 0.1 + 0.2), (4, 0.9), (5, 0.0), (6, 0.0)],
    )
    flagged_df = flag_top_fraction(scores_df, "id", 0.25).filter("flagged")
    assert collect_sorted_rows(flagged_df.select("id", "anomaly")) == [(2, 1), (4, 2)]
    assert compute_exact_cutoff(scores_df, "id", 0.25) == 0.3
    assert compute_exact_cutoff(scores_df, "id", 0.01) is None


def test_estimated_cutoff_approximates_requested_fraction(spark):
    scores_df = spark.range(100_000).selectExpr("id DIV 3 AS score")
    total, _, num_above, num_equal = estimate_cutoff(scores_df, Fraction(1, 40)).first()
    assert total == 100_000 and num_equal == 3
    assert num_above <= 2_500 + 101 and num_above + num_equal >= 2_500 - 101
