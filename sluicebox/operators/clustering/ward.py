"""Ward's hierarchical clustering on top of micro-clusters.

Exact Ward linkage compares all pairs, but the cost of merging two clusters depends only on their sizes
and means. A few distributed passes therefore reduce the data to a bounded number of micro-clusters,
which are then merged. The result is exact if there are no more distinct vectors than micro-clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sluicebox.functions.arrays import squared_distances
from sluicebox.operators.clustering.kmeans import (
    find_nearest_centroids,
    compute_cluster_sums,
)
from sluicebox.operators.clustering.vectors import (
    EMPTY_CLUSTERING,
    ClusteringModel,
    SummarySizes,
    VectorTable,
)

_PRECLUSTERING_PASSES = 3


def fit_ward(
    points: VectorTable,
    ks: Sequence[int],
    seed: int = 1,
    resolution: SummarySizes = SummarySizes(),
) -> ClusteringModel:
    """Fit nested Ward clusters for each k. `points` must be deduplicated, cached and have a `copies` column."""
    num_groups = max(2 * max(ks), resolution.groups)
    sampled = points.sample(num_groups, seed).toArrow()
    if not sampled.num_rows:
        return EMPTY_CLUSTERING
    means = points.space.dense(sampled.sort_by(points.key))
    for _ in range(_PRECLUSTERING_PASSES if sampled.num_rows == num_groups else 1):
        [stats] = compute_cluster_sums(points, [means])
        non_empty = stats.sizes > 0
        centroids, means, sizes = (
            means[non_empty],
            stats.means()[non_empty],
            stats.sizes[non_empty],
        )
    effective_ks = sorted({min(k, len(centroids)) for k in ks})
    labels = merge_groups(means, sizes, effective_ks)
    return ClusteringModel(
        effective_ks,
        lambda batch: labels[find_nearest_centroids(batch, [centroids])[:, 0]],
    )


def merge_groups(means: np.ndarray, sizes: np.ndarray, ks: Sequence[int]) -> np.ndarray:
    """Return each group's cluster label for each k, greedily merging the pair that adds the least squared error."""
    sizes = sizes.astype(float)
    costs = (
        squared_distances(means, means)
        * np.outer(sizes, sizes)
        / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    labels = np.arange(len(means))
    labels_by_k = {len(means): labels}
    for num_clusters in range(len(means) - 1, min(ks) - 1, -1):
        target, source = divmod(costs.argmin(), len(means))
        # The Lance-Williams update (1967) derives the merged cluster's costs from those of its two children.
        merged_costs = (sizes[target] + sizes) * costs[target] + (
            sizes[source] + sizes
        ) * costs[source]
        merged_costs = (merged_costs - sizes * costs[target, source]) / (
            sizes[target] + sizes[source] + sizes
        )
        costs[target] = costs[:, target] = merged_costs
        costs[source] = costs[:, source] = np.inf
        sizes[target] += sizes[source]
        labels_by_k[num_clusters] = labels = np.where(labels == source, target, labels)
    return np.column_stack([labels_by_k[k] for k in ks])
