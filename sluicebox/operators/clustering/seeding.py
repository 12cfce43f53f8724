"""Centroid initialisation for k-means using scalable k-means++ (Bahmani et al., 2012).

Half of the candidates are sampled uniformly. The other half are sampled from the full table with
probability proportional to squared distance from the first half, so that outlying clusters are not
missed. One more pass assigns every vector to its nearest candidate.

Each restart then runs k-means++ and Lloyd's algorithm on the resulting group means, weighted by group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, squared_distances
from sluicebox.functions.hashing import hash_uniform
from sluicebox.operators.blocks import ColumnBatches, map_batches
from sluicebox.operators.clustering.vectors import VectorTable
from sluicebox.storage import cached

# Squared distances below this fraction of a vector's squared norm are treated as floating-point error.
_EPSILON = 1e-10


def sample_candidates(
    points: VectorTable, target_size: int, min_size: int, seed: int
) -> np.ndarray:
    """Sample about `target_size` candidate centroids, and at least `min_size` if there are enough distinct vectors."""
    samples_per_pass = max(target_size // 2, min_size)
    candidates = points.space.dense(points.sample(samples_per_pass, seed).toArrow())
    if len(candidates) < samples_per_pass:
        return candidates
    with cached(_with_costs(points, candidates)) as costs_df:
        # Round the total so that floating-point summation order cannot change the sample.
        total_cost = float(f"{costs_df.agg(F.sum('cost')).first()[0]:.6g}")
        sampled = costs_df.filter(
            hash_uniform([points.key], ~seed) * total_cost
            < F.col("cost") * samples_per_pass
        ).toArrow()
    return (
        np.vstack([candidates, points.space.dense(sampled.sort_by(points.key))])
        if len(sampled)
        else candidates
    )


def _with_costs(points: VectorTable, candidates: np.ndarray) -> DataFrame:
    """Add a `cost` column: the squared distance to the nearest candidate, weighted by `copies`."""
    space = points.space

    def add_costs(batch: pa.RecordBatch) -> ColumnBatches:
        for rows, vectors in space.slices(batch, len(candidates)):
            min_distances = squared_distances(vectors, candidates).min(axis=1)
            min_distances[
                min_distances <= _EPSILON * (1 + (vectors**2).sum(axis=1))
            ] = 0
            yield [*rows.columns, min_distances * column(rows, "copies")]

    return map_batches(
        points.frame, add_costs, f"{points.frame.schema.toDDL()}, cost DOUBLE"
    )


def init_centroids(
    means: np.ndarray,
    sizes: np.ndarray,
    ks: Sequence[int],
    num_starts: int,
    seed: int,
    max_iter: int,
) -> list[np.ndarray]:
    """Return initial centroids for every k and restart, given the means and sizes of the candidate groups."""
    runs = product(sorted(set(ks)), range(num_starts))
    initial_sets = (
        _kmeans_plus_plus(means, sizes, k, np.random.default_rng([seed, k, start]))
        for k, start in runs
    )
    return [
        _refine_centroids(means, sizes, centroids, max_iter)
        for centroids in initial_sets
    ]


def _kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k centroids with greedy k-means++, or fewer if there are not enough distinct vectors."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    selected = []
    min_distances = np.inf
    sampling_weights = weights
    while len(selected) < k and sampling_weights.any():
        num_trials = 2 + int(math.log(k)) if selected else 1
        trial_indices = rng.choice(
            len(vectors), num_trials, p=sampling_weights / sampling_weights.sum()
        )
        distances = (
            squared_norms
            + squared_norms[trial_indices, None]
            - 2 * vectors[trial_indices] @ vectors.T
        )
        distances[distances <= _EPSILON * (1 + squared_norms)] = 0
        trial_min_distances = np.minimum(min_distances, distances)
        best_trial = (trial_min_distances @ weights).argmin()
        selected.append(trial_indices[best_trial])
        min_distances = trial_min_distances[best_trial]
        sampling_weights = min_distances * weights
    return vectors[selected]


def _refine_centroids(
    vectors: np.ndarray, weights: np.ndarray, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run weighted Lloyd iterations and return the last centroids that leave no cluster empty.

    Cluster sums are updated incrementally, using only the reassigned vectors.
    """
    membership = np.zeros((len(centroids), len(vectors)))
    sums = np.zeros_like(centroids)
    valid_centroids = centroids
    for _ in range(max_iter):
        labels = (
            (centroids**2).sum(axis=1)[:, None] - 2 * centroids @ vectors.T
        ).argmin(axis=0)
        new_membership = (labels == np.arange(len(centroids))[:, None]) * weights
        if not new_membership.any(axis=1).all():
            break
        valid_centroids = centroids
        reassigned = np.flatnonzero((new_membership != membership).any(axis=0))
        if not len(reassigned):
            break
        sums += (new_membership[:, reassigned] - membership[:, reassigned]) @ vectors[
            reassigned
        ]
        membership = new_membership
        centroids = sums / new_membership.sum(axis=1)[:, None]
    return valid_centroids
