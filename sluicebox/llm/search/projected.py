"""Approximate nearest-neighbour search with a small index of stable random projections (Sun et al., 2014).

Under m Gaussian projections, a squared distance is scaled by a chi-square variable with m degrees of
freedom. A kd-tree over the projections yields candidates by increasing projected distance, and each is
verified against the full vectors. The search terminates once any row closer than the k-th nearest
neighbour would have been seen with high probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.functions.arrays import list_column_to_matrix, iter_row_slices
from sluicebox.llm.search.kd_tree import LEAF_SIZE, KdTree
from sluicebox.llm.search.shards import TopKNeighbours, search_shards

# Growth factor of the squared search radius from one ring to the next.
_RING_GROWTH = 2.0
# Assumed rounding error in projected distances, as a fraction of the query's squared norm.
_ROUNDING_TOLERANCE = 1e-12
# Candidates verified per batch; small enough to fit in the CPU cache.
_VERIFY_BATCH_SIZE = 1024

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class ProjectedSearch:
    """Approximate search that finds each true neighbour with probability at least `confidence`, on any data."""

    projections: int = 12
    confidence: float = 0.95
    seed: int = 0

    def nearest(
        self, corpus_df: DataFrame, queries: DataFrame, count: int = 10
    ) -> DataFrame:
        """Return the `count` nearest rows found per query: `query_id`, 1-based `rank`, `vec_id` and `distance`.

        Both inputs need a `vec_id` and an `embedding`; other columns are ignored. Distances are Euclidean,
        computed on the full vectors in double precision, and ties are broken by the smaller id. A query
        never matches its own id and only matches vectors of the same dimension; if there are fewer than
        `count`, all are returned. Rows with a null id are dropped, as are vectors that are null, all
        zero, or contain a null or non-finite component. Identical rows are deduplicated. Different vectors
        with the same id are separate candidates in the corpus, but share one result list as queries.
        """
        select_exprs = (
            "bigint(vec_id) AS vec_id",
            "embedding AS value",
            "size(embedding) AS width",
        )
        corpus_df, queries = (
            df.filter(_IS_VALID_EMBEDDING).selectExpr(*select_exprs)
            for df in (corpus_df, queries)
        )
        critical_value = chi_square_quantile(self.confidence, self.projections)
        return search_shards(
            corpus_df,
            queries,
            count,
            partial(_search, self.projections, self.seed, critical_value),
        )


def _search(
    projections: int,
    seed: int,
    critical: float,
    shard: pa.Table,
    queries: pa.Table,
    nearest: TopKNeighbours,
) -> None:
    vectors, query_vectors = (
        list_column_to_matrix(table, "value").astype(float)
        for table in (shard, queries)
    )
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], projections)
    )
    tree = KdTree(vectors @ projection_matrix)
    projected_queries = query_vectors @ projection_matrix
    tolerance = (
        _ROUNDING_TOLERANCE * (projected_queries**2).sum(axis=1) + np.finfo(float).tiny
    )
    for query_slice in iter_row_slices(len(query_vectors), LEAF_SIZE):
        active = np.arange(query_slice.start, query_slice.stop)
        inner_radii = np.full(len(active), -1.0)
        outer_radii = (
            tree.first_radius(projected_queries[query_slice], nearest.count + 1)
            + tolerance[query_slice]
        )
        while len(active):
            for query_indices, row_indices in tree.ring(
                projected_queries[active], inner_radii, outer_radii
            ):
                nearest.offer(
                    active[query_indices],
                    row_indices,
                    _distances(
                        query_vectors, active[query_indices], vectors, row_indices
                    ),
                )
            # Stop once the ratio of the outer radius to the k-th neighbour's squared distance reaches the critical value.
            required_radii = np.minimum(
                critical * nearest.limits[active] ** 2,
                tree.farthest(projected_queries[active]),
            )
            required_radii += tolerance[active]
            is_unfinished = outer_radii < required_radii
            active = active[is_unfinished]
            inner_radii = outer_radii[is_unfinished]
            outer_radii = np.minimum(
                _RING_GROWTH * inner_radii, required_radii[is_unfinished]
            )


def _distances(
    query_vectors: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    row_indices: np.ndarray,
) -> np.ndarray:
    squared_distances = np.empty(len(row_indices))
    for start in range(0, len(row_indices), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        diffs = vectors.take(row_indices[batch], axis=0)
        diffs -= query_vectors.take(queries[batch], axis=0)
        squared_distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(squared_distances)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series for the lower incomplete gamma function."""
    if not 0 < probability < 1:
        raise ValueError(
            f"a confidence lies strictly between 0 and 1, not at {probability}"
        )
    shape, low, high = degrees_of_freedom / 2, 0.0, 2.0 * degrees_of_freedom + 50
    for _ in range(40):
        mid = (low + high) / 2
        exponents = (shape + i for i in range(int(2 * high) + 20))
        cdf = sum(
            math.exp(exponent * math.log(mid) - mid - math.lgamma(exponent + 1))
            for exponent in exponents
        )
        low, high = (mid, high) if cdf < probability else (low, mid)
    return 2 * high
