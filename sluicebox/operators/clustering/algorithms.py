"""Common entry point for all clustering algorithms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.blocks import repartition_by_unique_key, spread
from sluicebox.operators.clustering.kmeans import fit_kmeans
from sluicebox.operators.clustering.spectral import fit_spectral
from sluicebox.operators.clustering.vectors import (
    SummarySizes,
    VectorTable,
    assign_cluster_labels,
)
from sluicebox.operators.clustering.ward import fit_ward
from sluicebox.session import core_count, run_concurrently
from sluicebox.storage import cached

ALGORITHMS = {"kmeans": fit_kmeans, "hierarchical": fit_ward, "spectral": fit_spectral}
# Number of cluster member rows that one task can sort in memory.
MEMBERS_PER_TASK = 300_000


@dataclass(frozen=True)
class LabelledVectors:
    """Vectors with a `labels` array that holds one cluster label per (algorithm, k) pair in `runs`."""

    vectors: VectorTable
    runs: Sequence[tuple[str, int]]

    def members(self) -> DataFrame:
        """Explode to one row per vector and `run` (an index into `runs`), with that run's `label`."""
        return self.vectors.frame.selectExpr(
            "*", "posexplode(labels) AS (run, label)"
        ).drop("labels")

    def dealt_members(self) -> DataFrame:
        """Return `members` in bounded-size partitions. Each vector is shuffled once, regardless of the number of runs."""
        repartitioned_df = repartition_by_unique_key(
            self.vectors.frame,
            self.vectors.key,
            F.lit(len(self.runs)),
            MEMBERS_PER_TASK,
        )
        return LabelledVectors(
            self.vectors.with_frame(repartitioned_df), self.runs
        ).members()

    def name_runs(self, df: DataFrame) -> DataFrame:
        """Replace the `run` column with `algorithm` and `k`."""
        runs_sql = ", ".join(f"('{algorithm}', {k})" for algorithm, k in self.runs)
        named_df = df.withColumn(
            "run",
            F.expr(
                f"CAST(array({runs_sql}) AS ARRAY<STRUCT<algorithm STRING, k INT>>)[run]"
            ),
        )
        return named_df.select("run.*", *(name for name in df.columns if name != "run"))


def cluster_vectors(
    vectors: VectorTable,
    algorithms: Sequence[str],
    k_values: Sequence[int],
    seed: int = 1,
    resolution: SummarySizes = SummarySizes(),
) -> LabelledVectors:
    """Cluster the vectors with each algorithm, for each cluster count in `k_values`.

    Identical vectors are deduplicated and weighted by their count for fitting, and always share a label.
    Each k is capped at the number of distinct vectors.
    """
    unknown = [name for name in algorithms if name not in ALGORITHMS]
    if unknown:
        raise ValueError(
            f"unknown algorithms {unknown}; choose from {list(ALGORITHMS)}"
        )
    # Every pass scans every partition, so base the partition count on the input rather than the shuffle setting.
    num_partitions = max(
        vectors.frame.rdd.getNumPartitions(), core_count(vectors.frame.sparkSession)
    )
    with cached(
        vectors.distinct().frame.repartition(num_partitions, vectors.key)
    ) as distinct_df:
        points = vectors.with_frame(distinct_df)
        fit_calls = [
            partial(ALGORITHMS[name], points, k_values, seed, resolution)
            for name in algorithms
        ]
        models = run_concurrently(distinct_df.sparkSession, fit_calls)
    labelled = assign_cluster_labels(
        vectors.with_frame(spread(vectors.frame, vectors.key)), models
    )
    return LabelledVectors(
        labelled,
        [(name, k) for name, model in zip(algorithms, models) for k in model.ks],
    )
