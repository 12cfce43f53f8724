"""Cluster centroids, squared errors and nearest-centroid assignment."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import ArrowData, squared_distances, top_k_indices
from sluicebox.functions.numeric import ranking_key
from sluicebox.operators.blocks import (
    BlockedTable,
    ColumnBatches,
    map_with_model_blocks,
)
from sluicebox.operators.clustering.vectors import VectorSpace, VectorTable
from sluicebox.storage import materialize

VECTORS_PER_BLOCK = 65_536


def summarize_clusters(
    members: DataFrame, space: VectorSpace, cluster_columns: Sequence[str]
) -> DataFrame:
    """Compute `cluster_size`, `sse` and the centroid (a vector in `space`), grouped by `cluster_columns`.

    Each axis is aggregated separately, so a large cluster is never collected into a single task.
    """
    by_axis = _explode_weights(members, space, cluster_columns).groupBy(
        *cluster_columns, "axis"
    )
    moments_sql = "struct(axis, count(weight) AS n, avg(weight) AS mean, var_pop(weight) AS variance)"
    axis_stats = by_axis.agg(
        F.count_if("is_first").alias("members"), F.expr(f"{moments_sql} AS moments")
    )
    clusters = axis_stats.groupBy(*cluster_columns).agg(
        F.sum("members").alias("cluster_size"),
        F.expr("sort_array(collect_list(IF(axis IS NULL, NULL, moments))) AS axes"),
    )
    # The second term accounts for members with no stored entry on an axis, which are implicitly zero there.
    axis_sse_sql = "x.n * (x.variance + x.mean * x.mean * (1 - x.n / cluster_size))"
    summaries = clusters.selectExpr(
        "*",
        f"aggregate(axes, 0D, (total, x) -> total + {axis_sse_sql}) AS sse",
        "axes.axis AS terms",
        "transform(axes, x -> x.mean * (x.n / cluster_size)) AS weights",
    )
    return summaries.select(*cluster_columns, "cluster_size", "sse", *space.columns)


def _explode_weights(
    members: DataFrame, space: VectorSpace, cluster_columns: Sequence[str]
) -> DataFrame:
    """Explode to one row per stored `weight` and its `axis`. Each member has one `is_first` row, even with no weights."""
    axes_sql = "terms" if space.terms is not None else f"sequence(1, {space.dimension})"
    arrays_df = members.selectExpr(
        *cluster_columns, f"{axes_sql} AS axis", "weights AS weight"
    )
    exploded_df = arrays_df.selectExpr(
        *cluster_columns, "posexplode_outer(arrays_zip(axis, weight)) AS (place, cell)"
    )
    return exploded_df.selectExpr(
        *cluster_columns, "coalesce(place, 0) = 0 AS is_first", "cell.*"
    )


def distances_to_centroid(vectors: VectorTable) -> DataFrame:
    """Return each labelled vector's key, `label` and `squared_distance` to its cluster's centroid."""
    space, key = vectors.space, vectors.key

    def compute_distances(batch: ArrowData, centroid_block: pa.Table) -> ColumnBatches:
        centroid_matrix = space.dense(centroid_block)
        for rows, points in space.slices(
            batch.filter(pc.is_in(batch["label"], centroid_block["label"]))
        ):
            assigned_centroids = centroid_matrix[
                pc.index_in(rows["label"], centroid_block["label"]).to_numpy()
            ]
            yield [
                rows[key],
                rows["label"],
                ((points - assigned_centroids) ** 2).sum(axis=1),
            ]

    centroids = materialize(summarize_clusters(vectors.frame, space, ["label"]))
    return _map_against_centroids(vectors, centroids, compute_distances)[0]


def assign_to_nearest_centroid(vectors: VectorTable, centroids: DataFrame) -> DataFrame:
    """Return each vector's key, nearest centroid `label` and `squared_distance`. Ties go to the smaller label."""
    space, key = vectors.space, vectors.key

    def find_nearest(batch: ArrowData, centroid_block: pa.Table) -> ColumnBatches:
        centroid_block = centroid_block.sort_by("label")
        centroid_matrix = space.dense(centroid_block)
        # Shift the origin to the mean of the centroids to avoid losing precision when values are far from zero.
        origin = centroid_matrix.mean(axis=0)
        for rows, points in space.slices(batch, len(centroid_matrix)):
            nearest = top_k_indices(
                -squared_distances(points - origin, centroid_matrix - origin), 1
            )[:, 0]
            yield [
                rows[key],
                centroid_block["label"].take(nearest),
                ((points - centroid_matrix[nearest]) ** 2).sum(axis=1),
            ]

    nearest_per_block, num_blocks = _map_against_centroids(
        vectors, centroids, find_nearest
    )
    if num_blocks == 1:
        return nearest_per_block
    nearest = F.min(
        F.struct(ranking_key("squared_distance"), "label", "squared_distance")
    ).alias("nearest")
    return (
        nearest_per_block.groupBy(key)
        .agg(nearest)
        .select(key, "nearest.label", "nearest.squared_distance")
    )


def _map_against_centroids(
    vectors: VectorTable, centroids: DataFrame, func: Callable
) -> tuple[DataFrame, int]:
    rows_per_block = vectors.space.block_rows(VECTORS_PER_BLOCK)
    return map_with_model_blocks(
        BlockedTable(vectors.frame, vectors.key, rows_per_block),
        BlockedTable(
            centroids.select("label", *vectors.space.columns), "label", rows_per_block
        ),
        func,
        f"{vectors.key_schema}, {centroids.select('label').schema.toDDL()}, squared_distance DOUBLE",
    )
