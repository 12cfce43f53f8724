"""Prediction, feature importance and persistence for a trained random forest or single decision tree."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.arrays import iter_row_slices
from sluicebox.operators.blocks import ColumnBatches, map_batches
from sluicebox.operators.classify.points import join_point_columns, distinct_points
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.trees.crown import ForestSpec
from sluicebox.operators.trees.grove import (
    DistributedForests,
    ensure_packed_subtrees,
    train_forests,
    aggregate_training_rows,
)
from sluicebox.operators.trees.nodes import (
    NODE_SCHEMA,
    PACKED_NODE_SCHEMA,
    Nodes,
    find_leaves,
)
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.sources.tables import read_stored_table, create_small_table, write_table
from sluicebox.storage import materialize

# Leaf probabilities are summed as fixed-point integers with this scale, so the result is order-independent.
VOTE_SCALE = 2**44
# Working memory, in array cells, per point per tree.
_CELLS_PER_VISIT = 16


def compute_leaf_votes(probabilities: np.ndarray, nodes: Nodes) -> np.ndarray:
    """Return fixed-point votes per node: one full vote followed by its `probabilities`, or zeros if it has no rows."""
    votes = np.rint(
        np.column_stack([np.ones(len(probabilities)), probabilities]) * VOTE_SCALE
    ).astype(np.int64)
    return votes * (nodes.rows[:, None] > 0)


def add_votes(
    nodes: Nodes, votes: np.ndarray, points: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Sum, for each point, the `votes` of the leaves it reaches from `roots`."""
    totals = np.zeros((len(points), votes.shape[1]), np.int64)
    for root_slice in iter_row_slices(len(roots), _CELLS_PER_VISIT * len(points)):
        totals += votes.take(find_leaves(nodes, points, roots[root_slice]), axis=0).sum(
            axis=0
        )
    return totals


@dataclass(frozen=True)
class Forest:
    """A single forest, held in `grove`. Its subtrees stay in a DataFrame, so it need not fit in one process's memory."""

    grove: DistributedForests

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ForestSettings) -> Forest:
        """Train on `features`, which must not contain nulls, and the boolean label `is_positive`."""
        return cls(
            train_forests(
                aggregate_training_rows(train_df.select("features", "is_positive")),
                [ForestSpec(settings)],
            )
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `p_positive`, the positive rate of the record's leaf averaged over trees; null if any feature is null."""
        return join_point_columns(
            records,
            self.predict_points(materialize(distinct_points(records))).drop("trees"),
        )

    def predict_points(self, points: DataFrame) -> DataFrame:
        """Return `p_positive` for each `point_id`, and the number of `trees` that had any training rows."""

        def make_vote_fn(
            nodes: Nodes, roots: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            return partial(
                add_votes, nodes, compute_leaf_votes(nodes.shares(), nodes), roots=roots
            )

        return self.grove.visit(points, make_vote_fn, 2, "BIGINT").selectExpr(
            "point_id",
            "try_divide(totals[1], totals[0]) AS p_positive",
            f"totals[0] DIV {VOTE_SCALE} AS trees",
        )

    def importances(self) -> DataFrame:
        """Return the `importance` of each `feature_index` with positive gain: its mean normalized impurity decrease."""

        def compute_gains(batch: pa.RecordBatch) -> ColumnBatches:
            for index in range(batch.num_rows):
                yield list(Nodes.unpack(batch, index).feature_gains())

        subtrees_df = self.grove.branches
        top_df = create_small_table(
            subtrees_df.sparkSession, [self.grove.crowns[0].pack()], PACKED_NODE_SCHEMA
        )
        packed_nodes_df = subtrees_df.select(top_df.columns).unionByName(top_df)
        gains = map_batches(
            packed_nodes_df, compute_gains, "tree INT, feature_index INT, gain DOUBLE"
        ).filter("gain > 0")
        gains = materialize(
            gains.groupBy("tree", "feature_index").agg(F.sum("gain").alias("gain"))
        )
        tree_totals = gains.groupBy("tree").agg(F.sum("gain").alias("total"))
        by_feature = lookup_join(gains, tree_totals, "tree").groupBy("feature_index")
        return by_feature.agg(
            F.expr(f"sum(gain / total) / {tree_totals.count()} AS importance")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.grove.branches, f"{path}/branches")
        write_table(self._crown_table(spark), f"{path}/crown")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        top_table = read_stored_table(spark, f"{path}/crown").toArrow()
        bundles = top_table["bundle"][0].values.to_numpy()
        subtrees_df = ensure_packed_subtrees(
            read_stored_table(spark, f"{path}/branches")
        )
        return cls(
            DistributedForests([Nodes.from_row(top_table, 0)], [bundles], subtrees_df)
        )

    def _crown_table(self, spark: SparkSession) -> DataFrame:
        row = (self.grove.bundles[0], *self.grove.crowns[0])
        return create_small_table(spark, [row], f"bundle ARRAY<BIGINT>, {NODE_SCHEMA}")
