"""Distributed k-means that fits multiple values of k and multiple restarts together.

Nine values of k with ten restarts each is ninety fits, and Spark's built-in k-means would rescan the
data for each one. Here the fits share each pass: tasks return per-cluster sums, and only centroids are
sent to the tasks. Each run first converges on a weighted summary of the data, so few passes are needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.functions.arrays import column, squared_distances
from sluicebox.operators.blocks import sum_over_batches
from sluicebox.operators.clustering.seeding import sample_candidates, init_centroids
from sluicebox.operators.clustering.vectors import (
    EMPTY_CLUSTERING,
    ClusteringModel,
    SummarySizes,
    VectorTable,
)

# A run has converged once at most this fraction of the vectors would be reassigned.
CONVERGENCE_TOLERANCE = 0.005
# Maximum total number of centroid coordinates across the runs that share a pass. Does not affect results.
CENTRE_CELLS_PER_PASS = 8_000_000


class ClusterSums(NamedTuple):
    """Per-cluster vector sums and sizes, plus the number of reassigned vectors (`moved`)."""

    sums: np.ndarray
    sizes: np.ndarray
    moved: float

    def means(self) -> np.ndarray:
        return self.sums / np.maximum(self.sizes, 1)[:, None]


@dataclass
class _KMeansRun:
    """State of a single k-means run. `centres` define the current clusters, and `means` are their means.

    The sum of squared errors (SSE) is the total squared norm of the vectors minus `explained`.
    """

    means: np.ndarray
    centres: np.ndarray | None = None
    explained: float = -math.inf
    is_settled: bool = False

    def step(self, stats: ClusterSums) -> None:
        """Update the centroids to the cluster means, or stop if the run has converged or a cluster would be empty."""
        if self.centres is not None and (
            stats.moved <= CONVERGENCE_TOLERANCE * stats.sizes.sum()
            or not stats.sizes.all()
        ):
            self.is_settled = True
        else:
            self.centres, self.means = self.means, stats.means()
            self.explained = round(float((stats.sums * self.means).sum()), 9)


def fit_kmeans(
    points: VectorTable,
    ks: Sequence[int],
    seed: int = 1,
    resolution: SummarySizes = SummarySizes(),
    starts: int = 10,
    max_passes: int = 300,
) -> ClusteringModel:
    """Fit k-means for each k and keep the restart with the lowest sum of squared errors.

    `points` must be deduplicated, cached and have a `copies` column.
    """
    candidates = sample_candidates(points, resolution.candidates, 2 * max(ks), seed)
    if not len(candidates):
        return EMPTY_CLUSTERING
    [stats] = compute_cluster_sums(points, [candidates])
    means = stats.means()[stats.sizes > 0]
    sizes = stats.sizes[stats.sizes > 0]
    runs = [
        _KMeansRun(centroids)
        for centroids in init_centroids(means, sizes, ks, starts, seed, max_passes)
    ]
    runs_per_pass = max(
        1, CENTRE_CELLS_PER_PASS // (max(ks) * max(points.space.dimension, 1))
    )
    for offset in range(0, len(runs), runs_per_pass):
        _run_lloyd(points, runs[offset : offset + runs_per_pass], max_passes)
    best_by_k = {
        len(run.centres): run.centres
        for run in sorted(runs, key=lambda run: run.explained)
    }
    centroid_sets = [best_by_k[k] for k in sorted(best_by_k)]
    return ClusteringModel(
        sorted(best_by_k), lambda batch: find_nearest_centroids(batch, centroid_sets)
    )


def _run_lloyd(points: VectorTable, runs: list[_KMeansRun], max_passes: int) -> None:
    previous_sets = None
    for _ in range(max_passes):
        for run, stats in zip(
            runs,
            compute_cluster_sums(points, [run.means for run in runs], previous_sets),
        ):
            run.step(stats)
        runs = [run for run in runs if not run.is_settled]
        previous_sets = [run.centres for run in runs]
        if not runs:
            break


def find_nearest_centroids(
    points: np.ndarray, centroid_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of each point's nearest centroid in each set. Ties go to the lowest index."""
    distances = squared_distances(points, np.vstack(centroid_sets)).round(12)
    end_offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
    return np.column_stack(
        [part.argmin(axis=1) for part in np.split(distances, end_offsets[:-1], axis=1)]
    )


def compute_cluster_sums(
    points: VectorTable,
    centroid_sets: Sequence[np.ndarray],
    previous_sets: Sequence[np.ndarray] | None = None,
) -> list[ClusterSums]:
    """Compute per-cluster sums and sizes for every centroid set in a single pass over the points."""
    space = points.space
    ks = [len(centroids) for centroids in centroid_sets]
    offsets = np.cumsum(ks) - ks

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros((sum(ks), space.dimension + 1))
        moved = np.zeros(len(ks))
        for rows, vectors in space.slices(batch, sum(ks)):
            copies = column(rows, "copies")
            labels = find_nearest_centroids(vectors, centroid_sets)
            membership = np.zeros((len(vectors), sum(ks)))
            np.put_along_axis(membership, labels + offsets, copies[:, None], axis=1)
            totals += membership.T @ np.column_stack([vectors, np.ones(len(vectors))])
            if previous_sets:
                moved += copies @ (
                    labels != find_nearest_centroids(vectors, previous_sets)
                )
        return np.append(totals, moved)

    flat_sums = sum_over_batches(
        points.frame.select(*space.columns, "copies"), aggregate_batch
    )
    totals = flat_sums[: -len(ks)].reshape(sum(ks), -1)
    moved = flat_sums[-len(ks) :]
    return [
        ClusterSums(part[:, :-1], part[:, -1], count)
        for part, count in zip(np.split(totals, offsets[1:]), moved)
    ]
