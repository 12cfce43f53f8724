"""Tests for k-nearest neighbours, Gaussian naive Bayes and classifier metrics."""

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.operators.classify.cells import build_cell_tree
from sluicebox.operators.classify.naive_bayes import GaussianNaiveBayes
from sluicebox.operators.classify.nearest import _search_tile, add_nearest_neighbours
from tests.comparing import collect_sorted_rows

RECORDS_SCHEMA = "record_id BIGINT, features ARRAY<DOUBLE>, is_positive BOOLEAN"
# The coarse grid produces many distance ties, and a third of the points are duplicates of the origin.
POINTS = (
    np.random.default_rng(5).integers(0, 12, size=(1_500, 3))
    * (np.arange(1_500) % 3 > 0)[:, None]
    / 7
)
TRAIN_SIZE = 1_000


@pytest.fixture
def neighbours(table, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.classify.cells.RECORDS_PER_CELL", 40)
    monkeypatch.setattr(
        "sluicebox.operators.classify.cells.SAMPLED_NUMBERS_PER_TASK", 600
    )
    monkeypatch.setattr("sluicebox.operators.classify.nearest.RECORDS_PER_TASK", 25)
    monkeypatch.setattr("sluicebox.operators.classify.nearest.POINTS_PER_TASK", 40)
    monkeypatch.setattr("sluicebox.operators.blocks.PARTITION_LIMIT", 3)
    records_df = table(
        RECORDS_SCHEMA,
        [
            (record_id, point, record_id % 2 == 0)
            for record_id, point in enumerate(POINTS)
        ],
    )

    def search(train_size: int, slack: float) -> list[tuple]:
        result_df = add_nearest_neighbours(
            records_df.filter(f"record_id < {train_size}"), records_df, slack=slack
        )
        return collect_sorted_rows(
            result_df.select("record_id", "neighbour_ids", "positive_votes")
        )

    return search


@pytest.mark.parametrize("known", [TRAIN_SIZE, 3, 0])
def test_cell_based_neighbour_search_matches_brute_force(neighbours, known):
    rows = neighbours(known, slack=1.0)
    assert len(rows) == len(POINTS)
    for record_id, neighbour_ids, votes in rows:
        distances = ((POINTS[:known] - POINTS[record_id]) ** 2).sum(axis=1).round(9)
        assert neighbour_ids == np.argsort(distances, kind="stable")[:5].tolist()
        assert votes == sum(neighbour_id % 2 == 0 for neighbour_id in neighbour_ids)


def test_approximate_neighbours_are_within_slack_factor(neighbours):
    for record_id, neighbour_ids, _ in neighbours(TRAIN_SIZE, slack=1.5):
        distances = np.linalg.norm(POINTS[:TRAIN_SIZE] - POINTS[record_id], axis=1)
        assert (
            len(set(neighbour_ids)) == 5
            and distances[neighbour_ids].max() <= 1.5 * np.sort(distances)[4] + 1e-9
        )


def test_cell_size_is_bounded_when_sample_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.classify.cells.RECORDS_PER_CELL", 20)
    monkeypatch.setattr(
        "sluicebox.operators.classify.cells.SAMPLED_NUMBERS_PER_TASK", 200
    )
    monkeypatch.setattr("sluicebox.operators.blocks.PARTITION_LIMIT", 3)
    records_df = spark.range(5_000).selectExpr(
        "id AS record_id", "array(sin(id), cos(7 * id)) AS features"
    )
    assert (
        max(
            size
            for _, size in build_cell_tree(records_df)
            .place(records_df)
            .groupBy("cell")
            .count()
            .collect()
        )
        <= 20
    )


def test_naive_bayes_scores_match_hand_computed_values(table):
    # Class 0 has mean 1, variance 1 and prior 1/3. Class 1 has mean 6, variance 4 and prior 2/3.
    train_df = table(
        "features ARRAY<DOUBLE>, label INT",
        [([0.0], 0), ([2.0], 0)] + [([4.0], 1), ([8.0], 1)] * 2,
    )
    model = GaussianNaiveBayes.fit(train_df, smoothing=0)
    scores = (
        train_df.filter("features[0] = 2")
        .select(model.score(0), model.score(1), model.predict())
        .first()
    )
    assert scores == pytest.approx(
        (-1.098612 - 0.918939 - 0.5, -0.405465 - 1.612086 - 2, 0), abs=1e-5
    )


def test_naive_bayes_returns_null_for_zero_variance_features(table):
    train_df = table(
        "features ARRAY<DOUBLE>, label INT", [([0.1], 0)] * 3 + [([0.1], 1)] * 7
    )
    model = GaussianNaiveBayes.fit(train_df)
    assert set(
        collect_sorted_rows(train_df.select(model.predict(), model.score(0)))
    ) == {(None, None)}


def test_search_tile_returns_one_list_per_point_within_distance_limit():
    features = [[1.0], [-1.0], [2.0], [3.0]]
    candidates = pa.table(
        {"record_id": [7, 5, 6, 8], "is_positive": [True] * 4, "features": features}
    )
    query_points = pa.table(
        {
            "point_id": ["any", "near", "none"],
            "features": [[0.0]] * 3,
            "limit": [np.inf, 1.0, 0.5],
        }
    )
    [(ids, neighbour_lists)] = _search_tile(query_points, candidates, count=3)
    actual = {
        point_id: [entry["record_id"] for entry in entries]
        for point_id, entries in zip(ids.to_pylist(), neighbour_lists.to_pylist())
    }
    assert actual == {"any": [5, 7, 6], "near": [5, 7]}
