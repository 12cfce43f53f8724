from itertools import combinations

import numpy as np
import pytest

from sluicebox.operators.clustering.algorithms import cluster_vectors
from sluicebox.operators.clustering.spectral import fit_spectral
from sluicebox.operators.clustering.vectors import (
    SummarySizes,
    VectorSpace,
    VectorTable,
)
from sluicebox.operators.clustering.ward import fit_ward, merge_groups
from sluicebox.plans.articles.job import TOPIC_VECTORIZER, fit_term_matrix
from sluicebox.plans.articles.queries import (
    article_spectral_clusters,
    article_spectral_sweep,
)
from sluicebox.plans.vectors import queries, sql
from sluicebox.storage import materialize
from tests.comparing import collect_sorted_rows

K_VALUES = [2, 5, 6]
LOW_RESOLUTION = SummarySizes(candidates=300)


@pytest.fixture(scope="module")
def vectors_of(table):
    def build(points) -> VectorTable:
        return VectorTable(
            table("id BIGINT, weights ARRAY<DOUBLE>", enumerate(points)),
            "id",
            VectorSpace(len(points[0])),
        )

    return build


@pytest.fixture(scope="module")
def articles(spark, medium_dir) -> VectorTable:
    return VectorTable.of_bags(
        materialize(fit_term_matrix(spark, medium_dir, TOPIC_VECTORIZER).bags())
    )


@pytest.fixture(scope="module")
def labelled(articles):
    """Cluster the articles using far fewer candidates than rows, to simulate a large table."""
    return cluster_vectors(
        articles, ["kmeans", "hierarchical"], K_VALUES, resolution=LOW_RESOLUTION
    )


@pytest.fixture(scope="module")
def points_and_labels(labelled) -> tuple[np.ndarray, dict]:
    rows = labelled.vectors.frame.toArrow().sort_by("doc_id")
    return labelled.vectors.space.dense(rows), dict(
        zip(labelled.runs, np.array(rows["labels"].to_pylist()).T)
    )


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def explained(points: np.ndarray, labels: np.ndarray) -> float:
    return compute_inertia(points, np.zeros(len(points))) - compute_inertia(
        points, labels
    )


def compute_reference_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    silhouettes = []
    for point, label in zip(points, labels):
        distances, in_cluster = np.linalg.norm(points - point, axis=1), labels == label
        a = distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        silhouettes.append((b - a) / max(a, b) if in_cluster.sum() > 1 else 0)
    return np.array(silhouettes)


def run_reference_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, 1)
    while len(centroids) < k:
        min_sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
    for _ in range(30):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = compute_centroids(points, labels)
    return labels


def is_same_clustering(labels_a, labels_b) -> bool:
    return len(set(zip(labels_a, labels_b))) == len(set(labels_a)) == len(set(labels_b))


def test_ward_merges_pair_with_smallest_inertia_increase(vectors_of):
    points = np.random.default_rng(1).normal(size=(14, 3))[[*range(14), 0, 0, 0, 5]]
    result = cluster_vectors(vectors_of(points), ["hierarchical"], range(2, 8))
    actual = np.array(
        [
            labels
            for _, labels in collect_sorted_rows(
                result.vectors.frame.select("id", "labels")
            )
        ]
    )
    labels = np.arange(len(points))
    while len(set(labels)) > 2:
        merges = (
            np.where(labels == second, first, labels)
            for first, second in combinations(set(labels), 2)
        )
        labels = min(merges, key=lambda merged: compute_inertia(points, merged))
        assert len(set(labels)) > 7 or is_same_clustering(
            labels, actual[:, len(set(labels)) - 2]
        )


def test_labels_are_contiguous_and_ordered_by_first_occurrence(points_and_labels):
    for (_, k), labels in points_and_labels[1].items():
        assert list(dict.fromkeys(labels)) == list(range(k))


def test_kmeans_and_micro_clusters_approximate_exact_ward(articles, points_and_labels):
    points, labels = points_and_labels
    exact_labels = merge_groups(points, np.ones(len(points)), K_VALUES)
    approx_labels = fit_ward(
        articles.distinct(), K_VALUES, resolution=SummarySizes(groups=100)
    ).assign(points)
    for i, k in enumerate(K_VALUES):
        nearest = np.linalg.norm(
            points[:, None] - compute_centroids(points, labels["kmeans", k]), axis=2
        ).argmin(axis=1)
        assert (nearest == labels["kmeans", k]).mean() >= 0.99
        assert explained(points, labels["kmeans", k]) >= 0.9 * explained(
            points, exact_labels[:, i]
        )
        assert explained(points, approx_labels[:, i]) >= 0.85 * explained(
            points, exact_labels[:, i]
        )
    assert len(set(zip(approx_labels[:, 1], approx_labels[:, 2]))) == 6


def test_lower_memory_limits_do_not_change_labels(articles, labelled, monkeypatch):
    monkeypatch.setattr(
        "sluicebox.operators.clustering.vectors.DENSE_CELL_LIMIT", 1_000
    )
    monkeypatch.setattr(
        "sluicebox.operators.clustering.kmeans.CENTRE_CELLS_PER_PASS",
        100 * articles.space.dimension,
    )
    result = cluster_vectors(
        articles, ["kmeans", "hierarchical"], K_VALUES, resolution=LOW_RESOLUTION
    )
    assert collect_sorted_rows(result.vectors.frame) == collect_sorted_rows(
        labelled.vectors.frame
    )


def test_kmeans_finds_small_outlier_cluster_with_few_candidates(vectors_of):
    points = np.random.default_rng(4).normal(size=(3_000, 2))
    points[-2:] += 500
    result = cluster_vectors(
        vectors_of(points), ["kmeans"], [2], resolution=SummarySizes(candidates=16)
    )
    assert [row[-1] for row in collect_sorted_rows(result.vectors.frame)] == [
        [0]
    ] * 2_998 + [[1]] * 2


def test_spectral_labels_approximate_exact_spectral_clustering(
    spark, medium_dir, points_and_labels, tmp_path
):
    points = points_and_labels[0]
    rng = np.random.default_rng(5)
    affinity = np.exp(
        -np.array([((points - point) ** 2).sum(axis=1) for point in points])
    )
    inv_sqrt_degree = affinity.sum(axis=1) ** -0.5
    embedding = (
        np.linalg.eigh(inv_sqrt_degree[:, None] * affinity * inv_sqrt_degree)[1][
            :, ::-1
        ]
        * inv_sqrt_degree[:, None]
    )
    sweep = (
        article_spectral_sweep(spark, medium_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values("doc_id")
    )
    assert (
        sorted(set(sweep.k)) == list(range(2, 11))
        and len(list(tmp_path.glob("spectral/labels.csv/k=*"))) == 9
    )
    for k, rows in sweep.groupby("k"):
        best_score = max(
            explained(embedding[:, :k], run_reference_kmeans(embedding[:, :k], k, rng))
            for _ in range(10)
        )
        assert explained(embedding[:, :k], rows.label.to_numpy()) >= 0.85 * best_score
    k6_rows = sweep[sweep.k == 6]
    silhouette = compute_reference_silhouettes(points, k6_rows.label.to_numpy()).mean()
    assert k6_rows.mean_silhouette.iloc[0] == pytest.approx(silhouette, abs=0.005)
    assert [
        row[1]
        for row in collect_sorted_rows(article_spectral_clusters(spark, medium_dir))
    ] == k6_rows.label.tolist()


def test_k_is_capped_at_distinct_vector_count(vectors_of):
    points = [[1.0, 0.0]] * 50 + [[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    result = cluster_vectors(
        vectors_of(points), ["kmeans", "hierarchical", "spectral"], [5, 6]
    )
    assert [k for _, k in result.runs] == [3, 3, 3]
    assert [row[-1] for row in collect_sorted_rows(result.vectors.frame)] == [
        [label] * 3 for label in [0] * 50 + [1, 2, 1]
    ]


def test_spectral_clustering_separates_concentric_rings(vectors_of):
    angles = np.random.default_rng(2).uniform(0, 2 * np.pi, 600)
    ring_ids = np.arange(600) % 2
    points = np.column_stack([np.cos(angles), np.sin(angles)]) * (
        1 + 4 * ring_ids[:, None]
    )
    model = fit_spectral(
        vectors_of(points).distinct(), [2], resolution=SummarySizes(landmarks=200)
    )
    assert is_same_clustering(model.assign(points)[:, 0], ring_ids)
