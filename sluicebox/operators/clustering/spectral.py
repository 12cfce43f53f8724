"""Spectral clustering without materializing the full affinity matrix.

Affinity is the RBF kernel, exp(-gamma * squared distance). The Nystrom method (Fowlkes et al., 2004)
builds a low-rank approximation of the affinity matrix from each vector's affinity to a small set of
landmarks. The degrees and the leading eigenvectors then need one distributed sum each, and k-means
clusters the embedded vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, squared_distances, to_list_array
from sluicebox.operators.blocks import ColumnBatches, map_batches, sum_over_batches
from sluicebox.operators.clustering.kmeans import fit_kmeans
from sluicebox.operators.clustering.vectors import (
    EMPTY_CLUSTERING,
    ClusteringModel,
    SummarySizes,
    VectorSpace,
    VectorTable,
)
from sluicebox.session import run_concurrently
from sluicebox.storage import cached

# Eigenvalues below this fraction of the largest are treated as floating-point error.
_EPSILON = 1e-10

Embedding = Callable[[np.ndarray], np.ndarray]


def fit_spectral(
    points: VectorTable,
    ks: Sequence[int],
    seed: int = 1,
    resolution: SummarySizes = SummarySizes(),
    gamma: float = 1.0,
) -> ClusteringModel:
    """Fit spectral clustering for each k, using the k leading eigenvectors.

    `points` must be deduplicated, cached and have a `copies` column.
    """
    landmarks = points.space.dense(
        points.sample(max(max(ks), resolution.landmarks), seed).toArrow()
    )
    if not len(landmarks):
        return EMPTY_CLUSTERING
    embed, rank = _fit_spectral_embedding(points, landmarks, gamma, max(ks))
    effective_ks = sorted({min(k, rank) for k in ks})
    with cached(_embed_points(points, embed, len(landmarks))) as embedded:
        dfs_by_k = {
            k: embedded.withColumn("weights", F.slice("weights", 1, k))
            for k in effective_ks
        }
        jobs = [
            partial(
                fit_kmeans,
                VectorTable(dfs_by_k[k], points.key, VectorSpace(k)),
                [k],
                seed,
                resolution,
            )
            for k in effective_ks
        ]
        models = dict(zip(effective_ks, run_concurrently(embedded.sparkSession, jobs)))

    def assign(batch: np.ndarray) -> np.ndarray:
        embedded = embed(batch)
        return np.hstack([model.assign(embedded[:, :k]) for k, model in models.items()])

    return ClusteringModel([k for model in models.values() for k in model.ks], assign)


def _fit_spectral_embedding(
    points: VectorTable, landmarks: np.ndarray, gamma: float, max_components: int
) -> tuple[Embedding, int]:
    """Return the embedding function and its dimension, based on the leading eigenvectors of the random-walk matrix."""

    def compute_affinities(batch: np.ndarray) -> np.ndarray:
        return np.exp(-gamma * squared_distances(batch, landmarks))

    whitening = _scaled_eigenvectors(compute_affinities(landmarks))
    affinity_sums = _sum_over_points(
        points, len(landmarks), lambda batch, copies: copies @ compute_affinities(batch)
    )
    degree_weights = whitening @ (whitening.T @ affinity_sums)

    def compute_degrees(affinities: np.ndarray) -> np.ndarray:
        # Self-affinity is 1, so the exact degree is never below 1.
        return np.maximum(affinities @ degree_weights, 1.0)[:, None]

    def compute_normalized_gram(batch: np.ndarray, copies: np.ndarray) -> np.ndarray:
        affinities = compute_affinities(batch)
        return (
            affinities.T @ (affinities * copies[:, None] / compute_degrees(affinities))
        ).ravel()

    gram = _sum_over_points(points, len(landmarks), compute_normalized_gram).reshape(
        len(landmarks), -1
    )
    components = _scaled_eigenvectors(whitening.T @ gram @ whitening)[
        :, :max_components
    ]
    # Scale by the square root of the total degree so that coordinates do not shrink as the table grows.
    projection = whitening @ components * np.sqrt(affinity_sums @ degree_weights)

    def embed(batch: np.ndarray) -> np.ndarray:
        affinities = compute_affinities(batch)
        return affinities @ projection / compute_degrees(affinities)

    return embed, projection.shape[1]


def _scaled_eigenvectors(symmetric_matrix: np.ndarray) -> np.ndarray:
    """Return eigenvectors in descending eigenvalue order, each divided by the square root of its eigenvalue."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    indices = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues[-1])[::-1]
    return eigenvectors[:, indices] / np.sqrt(eigenvalues[indices])


def _sum_over_points(
    points: VectorTable,
    extra_width: int,
    func: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    space = points.space
    return sum_over_batches(
        points.frame,
        lambda batch: sum(
            func(vectors, column(rows, "copies"))
            for rows, vectors in space.slices(batch, extra_width)
        ),
    )


def _embed_points(points: VectorTable, embed: Embedding, extra_width: int) -> DataFrame:
    space, key = points.space, points.key

    def embed_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for rows, vectors in space.slices(batch, extra_width):
            yield [rows[key], rows["copies"], to_list_array(embed(vectors))]

    return map_batches(
        points.frame,
        embed_batch,
        f"{points.key_schema}, copies BIGINT, weights ARRAY<DOUBLE>",
    )
