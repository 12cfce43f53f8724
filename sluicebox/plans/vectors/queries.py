"""Queries over the `embeddings` table, whose `label` column holds a precomputed cluster assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.clustering.centroids import (
    assign_to_nearest_centroid,
    summarize_clusters,
)
from sluicebox.operators.clustering.vectors import VectorSpace, VectorTable
from sluicebox.sources.tables import read_table
from sluicebox.storage import materialize

SPACE = VectorSpace(dimension=64)
_IS_USABLE = f"(size(embedding) = {SPACE.dimension} AND forall(embedding, x -> abs(x) < double('inf'))) IS TRUE"


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> VectorTable:
    """Read the embeddings that have the expected dimension and only finite, non-null values."""
    valid_df = read_table(spark, data_dir, "embeddings").filter(_IS_USABLE)
    return VectorTable(
        valid_df.selectExpr(
            "vec_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS weights"
        ),
        "vec_id",
        SPACE,
    )


def _read_labelled_embeddings(spark: SparkSession, data_dir: str) -> VectorTable:
    vectors = _read_valid_embeddings(spark, data_dir)
    return vectors.with_frame(
        vectors.frame.filter("label IS NOT NULL").withColumn("labels", F.array("label"))
    )


def _compute_cluster_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        summarize_clusters(
            _read_labelled_embeddings(spark, data_dir).frame, SPACE, ["label"]
        )
    )


def nearest_centroid_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding the label of its nearest centroid, or null if the embedding is invalid."""
    centroids = _compute_cluster_summaries(spark, data_dir)
    assigned = assign_to_nearest_centroid(
        _read_valid_embeddings(spark, data_dir), centroids
    ).withColumnRenamed("label", "assigned_label")
    unassigned = read_table(spark, data_dir, "embeddings")
    unassigned = (
        unassigned if centroids.isEmpty() else unassigned.filter(f"NOT ({_IS_USABLE})")
    )
    return assigned.unionByName(unassigned.select("vec_id"), allowMissingColumns=True)


def cluster_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, centroid and sum of squared errors (SSE), plus the total SSE."""
    clusters = _compute_cluster_summaries(spark, data_dir)
    total_sse = (
        F.lit(clusters.agg(F.sum("sse")).first()[0]).cast("double").alias("total_sse")
    )
    return clusters.select(
        "label", "cluster_size", F.col("weights").alias("centroid"), "sse", total_sse
    )
