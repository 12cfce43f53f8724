"""Vector tables and cluster label assignment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    ArrowData,
    flatten_list_column,
    list_parent_indices,
    lookup_list_elements,
    list_column_to_matrix,
    iter_row_slices,
    to_list_array,
)
from sluicebox.functions.hashing import hash_uniform
from sluicebox.operators.blocks import ColumnBatches, map_batches
from sluicebox.storage import materialize

# Centroids are dense and are sent to every task, so the dimension must be bounded.
MAX_DIMENSION = 100_000
# Maximum number of elements in a dense block of vectors.
DENSE_CELL_LIMIT = 8_000_000
_EXTRA_CANDIDATES = 200
# Columns reserved for a point's distances to all centroids of one model.
_ASSIGNMENT_WIDTH = 512


@dataclass(frozen=True)
class VectorSpace:
    """Describes how vectors are stored: dense in `weights`, or sparse in `terms` and `weights`."""

    dimension: int
    terms: pa.Array | None = None

    @classmethod
    def of_terms(cls, terms_df: DataFrame) -> VectorSpace:
        """Build a space with one dimension per distinct `term`, in code point order."""
        term_rows = (
            terms_df.select("term")
            .distinct()
            .orderBy("term")
            .limit(MAX_DIMENSION + 1)
            .collect()
        )
        if len(term_rows) > MAX_DIMENSION:
            raise ValueError(
                f"more than {MAX_DIMENSION} terms; prune the vocabulary before clustering"
            )
        return cls(
            len(term_rows), pa.array([term for (term,) in term_rows], pa.string())
        )

    @property
    def columns(self) -> list[str]:
        return ["weights"] if self.terms is None else ["terms", "weights"]

    def block_rows(self, max_rows: int) -> int:
        """Return the number of dense vectors per block, capped at `max_rows`. Block size does not affect results."""
        return max(1, min(max_rows, DENSE_CELL_LIMIT // max(self.dimension, 1)))

    def dense(self, rows: ArrowData) -> np.ndarray:
        """Convert the rows to a dense matrix, ignoring out-of-vocabulary terms."""
        if self.terms is None:
            return list_column_to_matrix(rows, "weights")
        term_indices = lookup_list_elements(rows, "terms", self.terms)
        matrix = np.zeros((rows.num_rows, self.dimension))
        in_vocab = term_indices >= 0
        matrix[list_parent_indices(rows, "terms")[in_vocab], term_indices[in_vocab]] = (
            flatten_list_column(rows, "weights")[in_vocab]
        )
        return matrix

    def slices(
        self, rows: ArrowData, extra_width: int = 0
    ) -> Iterator[tuple[ArrowData, np.ndarray]]:
        """Yield chunks of rows with their dense vectors, sized to allow `extra_width` extra values per row."""
        for row_slice in iter_row_slices(rows.num_rows, self.dimension + extra_width):
            yield rows[row_slice], self.dense(rows[row_slice])


@dataclass(frozen=True)
class VectorTable:
    """A DataFrame with a unique `key` column and one vector in `space` per row."""

    frame: DataFrame
    key: str
    space: VectorSpace

    @classmethod
    def of_bags(cls, bags: DataFrame, key: str = "doc_id") -> VectorTable:
        return cls(
            bags, key, VectorSpace.of_terms(bags.selectExpr("explode(terms) AS term"))
        )

    @property
    def key_schema(self) -> str:
        return self.frame.select(self.key).schema.toDDL()

    def with_frame(self, df: DataFrame) -> VectorTable:
        return replace(self, frame=df)

    def distinct(self, *group_cols: str) -> VectorTable:
        """Deduplicate by vector and `group_cols`, keeping the smallest key and the row count as `copies`."""
        grouped = self.frame.groupBy(*self.space.columns, *group_cols)
        return self.with_frame(
            grouped.agg(F.min(self.key).alias(self.key), F.count("*").alias("copies"))
        )

    def sample(self, size: int, seed: int) -> DataFrame:
        """Draw a priority sample (Duffield, Lund and Thorup, 2007) of distinct vectors, weighted by `copies`."""
        priority_df = self.frame.withColumn(
            "priority", F.col("copies") / hash_uniform([self.key], seed)
        )
        # Prefilter to limit the rows sent to the final top-N; over twice `size` are expected to pass.
        threshold = self.frame.count() / (2 * size + _EXTRA_CANDIDATES)
        return (
            priority_df.filter(F.col("priority") >= threshold)
            .orderBy(F.desc("priority"), self.key)
            .limit(size)
        )


@dataclass(frozen=True)
class SummarySizes:
    """Number of vectors each algorithm uses to summarise the table, regardless of its size or dimension.

    K-means initialises from `candidates`, Ward's method merges `groups`, and spectral clustering computes
    affinities to `landmarks`. Each task holds that many dense vectors in memory.
    """

    candidates: int = 1_024
    groups: int = 1_024
    landmarks: int = 512


@dataclass(frozen=True)
class ClusteringModel:
    """A fitted model. `assign` maps a matrix of points to one column of cluster labels per entry of `ks`.

    `ks` holds the cluster counts actually fitted, which never exceed the number of distinct vectors.
    """

    ks: Sequence[int]
    assign: Callable[[np.ndarray], np.ndarray]


EMPTY_CLUSTERING = ClusteringModel((), lambda points: np.zeros((len(points), 0), int))


def assign_cluster_labels(
    vectors: VectorTable, models: Sequence[ClusteringModel]
) -> VectorTable:
    """Add a `labels` array ordered by model, then by k. Clusters are numbered in order of their smallest key."""
    space = vectors.space
    assigners = [model.assign for model in models]

    def assign_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for rows, points in space.slices(batch, _ASSIGNMENT_WIDTH):
            yield [
                *rows.columns,
                to_list_array(np.hstack([assigner(points) for assigner in assigners])),
            ]

    labeled_df = materialize(
        map_batches(
            vectors.frame,
            assign_batch,
            f"{vectors.frame.schema.toDDL()}, labels ARRAY<INT>",
        )
    )
    return vectors.with_frame(_renumber_by_min_key(labeled_df, vectors.key))


def _renumber_by_min_key(labeled_df: DataFrame, key: str) -> DataFrame:
    assignments = labeled_df.selectExpr(key, "posexplode(labels) AS (run, cluster)")
    min_keys = assignments.groupBy("run", "cluster").agg(F.min(key).alias("first"))
    clusters_by_run = defaultdict(list)
    for run, _, cluster in sorted(min_keys.select("run", "first", "cluster").collect()):
        clusters_by_run[run].append(str(cluster))
    label_exprs = [
        f"array_position(array({', '.join(clusters)}), labels[{run}]) - 1"
        for run, clusters in clusters_by_run.items()
    ]
    return labeled_df.withColumn(
        "labels", F.expr(f"CAST(array({', '.join(label_exprs)}) AS ARRAY<INT>)")
    )
