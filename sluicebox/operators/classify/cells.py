"""Partition the feature space into k-d tree cells so that a search can prune most of it."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, list_column_to_matrix
from sluicebox.functions.hashing import hash_uniform
from sluicebox.operators.blocks import ColumnBatches, map_batches, map_blocks
from sluicebox.operators.trees.nodes import LEAF, find_leaves

RECORDS_PER_CELL = 8_192
# The tree is built from a sample. These set the sampled records per cell and the sampled feature values per task.
_SAMPLES_PER_CELL = 64
SAMPLED_NUMBERS_PER_TASK = 8_000_000


class BoundingBoxes(NamedTuple):
    """The per-feature minimum and maximum of the records in each node's subtree."""

    low: np.ndarray
    high: np.ndarray

    def squared_distances(self, node: int, points: np.ndarray) -> np.ndarray:
        axis_distances = np.maximum(
            np.maximum(self.low[node] - points, points - self.high[node]), 0
        )
        return (axis_distances**2).sum(axis=1)


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose leaves are the cells. Children are stored after their parent, the right child at `left + 1`."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def __len__(self) -> int:
        return len(self.left)

    @classmethod
    def halving(cls, sample: np.ndarray) -> CellTree:
        """Build a tree by repeatedly splitting at the mean of the highest-variance feature until each leaf is small."""
        nodes, queue = [], deque([sample])
        while queue:
            subset = queue.popleft()
            node = (LEAF, np.inf, len(nodes))
            if len(subset) > min(_SAMPLES_PER_CELL, RECORDS_PER_CELL):
                feature = subset.var(axis=0).argmax()
                threshold = subset[:, feature].mean()
                right_mask = subset[:, feature] > threshold
                if right_mask.any() and not right_mask.all():
                    node = (feature, threshold, len(nodes) + len(queue) + 1)
                    queue += [subset[~right_mask], subset[right_mask]]
            nodes.append(node)
        return cls(*map(np.array, zip(*nodes)))

    def refined(self, subtrees: dict[int, CellTree]) -> CellTree:
        """Return a new tree with the given cells replaced by their subtrees."""
        offsets = np.cumsum([len(self), *map(len, subtrees.values())])[:-1]
        shifted = [
            (subtree.feature, subtree.threshold, subtree.left + offset)
            for subtree, offset in zip(subtrees.values(), offsets)
        ]
        fields = list(
            map(
                np.concatenate, zip((self.feature, self.threshold, self.left), *shifted)
            )
        )
        for values in fields:
            values[list(subtrees)] = values[offsets]
        return CellTree(*fields)

    def place(self, df: DataFrame) -> DataFrame:
        """Add a `cell` column identifying the leaf that contains each row's features."""

        def add_cell(batch: pa.RecordBatch) -> ColumnBatches:
            [cells] = find_leaves(
                self, list_column_to_matrix(batch, "features"), roots=np.zeros(1, int)
            )
            yield [*batch.columns, cells]

        return map_batches(df, add_cell, f"{df.schema.toDDL()}, cell INT")

    def measure(self, assigned_df: DataFrame) -> BoundingBoxes:
        """Compute each node's bounding box from its records, which is far tighter than the split thresholds alone."""
        values_by_cell = assigned_df.selectExpr(
            "cell", "posexplode(features) AS (feature, value)"
        ).groupBy("cell", "feature")
        bounds = values_by_cell.agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        ).toArrow()
        cell = column(bounds, "cell")
        feature = column(bounds, "feature")
        shape = len(self), feature.max(initial=0) + 1
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[cell, feature], high[cell, feature] = column(bounds, "low"), column(
            bounds, "high"
        )
        for node in np.flatnonzero(self.feature != LEAF)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return BoundingBoxes(low, high)

    def within_radius(self, points: DataFrame, boxes: BoundingBoxes) -> DataFrame:
        """Return one row per point and `cell`, other than its own, whose bounding box is within its squared `radius`."""

        def find_candidate_cells(batch: pa.RecordBatch) -> ColumnBatches:
            features = list_column_to_matrix(batch, "features")
            radius = column(batch, "radius")
            own_cell = column(batch, "cell")
            stack = [(0, np.arange(batch.num_rows))]
            while stack:
                node, rows = stack.pop()
                rows = rows[
                    (boxes.squared_distances(node, features[rows]) <= radius[rows])
                    & (own_cell[rows] != node)
                ]
                if len(rows) and self.feature[node] == LEAF:
                    matched_points = batch.select(
                        ["point_id", "features", "radius"]
                    ).take(rows)
                    yield [*matched_points.columns, np.full(len(rows), node)]
                elif len(rows):
                    stack += [(self.left[node], rows), (self.left[node] + 1, rows)]

        return map_batches(
            points,
            find_candidate_cells,
            "point_id STRING, features ARRAY<DOUBLE>, radius DOUBLE, cell INT",
        )


def build_cell_tree(records: DataFrame) -> CellTree:
    """Build a tree with about `RECORDS_PER_CELL` records per cell, for any input size.

    Each cell is split repeatedly in its own task. If its sample is too large for one task, a lower
    sampling fraction produces coarser cells, which are split further in the next pass.
    """
    max_cell_size, dimension = records.agg(
        F.count("*"), F.expr("coalesce(max(size(features)), 1)")
    ).first()
    tree = CellTree.halving(np.empty((0, dimension)))
    assigned_df = records.withColumn("cell", F.lit(0))
    target_fraction = min(_SAMPLES_PER_CELL / RECORDS_PER_CELL, 1)
    while True:
        fraction = min(
            target_fraction,
            SAMPLED_NUMBERS_PER_TASK / max(max_cell_size * dimension, 1),
        )
        sample = assigned_df.filter(
            hash_uniform(["record_id"], len(tree)) < fraction
        ).withColumnRenamed("cell", "block")
        schema = (
            "cell INT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, left ARRAY<INT>"
        )
        subtree_rows = sorted(
            map_blocks(sample, len(tree), _split_cell, schema).collect()
        )
        tree = tree.refined(
            {cell: CellTree(*map(np.array, fields)) for cell, *fields in subtree_rows}
        )
        if fraction == target_fraction or not subtree_rows:
            return tree
        assigned_df = tree.place(records)
        max_cell_size = (
            assigned_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        )


def _split_cell(sample: pa.Table) -> ColumnBatches:
    subtree = CellTree.halving(
        list_column_to_matrix(sample.sort_by("record_id"), "features")
    )
    if len(subtree) > 1:
        yield [
            sample["block"][:1],
            [subtree.feature],
            [subtree.threshold],
            [subtree.left],
        ]
