"""Grow the top levels of trees by distributed aggregation, and route rows through them."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.functions.arrays import (
    column,
    gather,
    list_column_to_matrix,
    iter_row_slices,
    find_run_starts,
)
from sluicebox.operators.blocks import ColumnBatches, map_batches
from sluicebox.operators.trees.coded_rows import BinnedRows
from sluicebox.operators.trees.cuts import VALUE_COUNTS_SCHEMA, find_best_splits
from sluicebox.operators.trees.growth import TreeBuilder
from sluicebox.operators.trees.histograms import NodeSamples, Histogram, Splits
from sluicebox.operators.trees.nodes import Nodes, find_leaves
from sluicebox.operators.trees.settings import ForestSettings

# Forest tops are sent to every task, so they stop growing at this many nodes. Tasks then build larger subtrees,
# which produces the same trees.
CROWN_NODES = 4_000_000
# Even for small tables, distributed splitting covers the roots and enough levels to allow this many subtrees.
MIN_SUBTREES = 8
# Working memory, in array cells, per row per tree. Determines how many trees a task processes at once.
_CELLS_PER_ENTRY = 8


@dataclass(frozen=True)
class ForestSpec:
    """Specification of one forest to train. `left_out` is the fold held out for cross-validation, if any."""

    settings: ForestSettings
    left_out: int = -1


class ForestTop:
    """The top levels of a forest. `waiting` holds, per node, the number of distinct rows a task still has to split."""

    def __init__(self, spec: ForestSpec, num_distinct_rows: int):
        self.planting = spec
        self.growth = TreeBuilder.start(spec.settings)
        self.waiting = np.full(spec.settings.n_estimators, num_distinct_rows)

    def count_values(
        self, rows: BinnedRows, range_ids_by_bin: list[np.ndarray]
    ) -> ColumnBatches:
        """Yield partial counts for `VALUE_COUNTS_SCHEMA`, identifying each node by its index in the open node list."""
        codes, bins = rows.codes, rows.bins
        open_indices = self.growth.places()
        candidates = self.growth.candidates(codes.shape[1])
        for leaves, samples in self.entries(rows, open_indices >= 0):
            leaf_candidates = candidates[open_indices[leaves]]
            weighted_hist = Histogram.of(samples, leaf_candidates, codes, bins)
            distinct_hist = Histogram.of(
                samples._replace(weight=np.ones(len(samples.row))),
                leaf_candidates,
                codes,
                bins,
            )
            leaf, candidate = np.divmod(weighted_hist.slot, leaf_candidates.shape[1])
            range_id, value = (
                bins.pick(by_bin, leaf_candidates[leaf, candidate], weighted_hist.bin)
                for by_bin in (range_ids_by_bin, bins.values)
            )
            min_leaf = np.full(len(leaf), self.planting.settings.min_samples_leaf)
            counts = weighted_hist.rows, weighted_hist.positives, distinct_hist.rows
            yield [
                open_indices[leaves[leaf]],
                candidate,
                range_id,
                min_leaf,
                value,
                *counts,
            ]

    def split(
        self,
        best_splits: pa.Table,
        num_features: int,
        max_subtree_rows: int,
        min_depth: int,
    ) -> None:
        """Apply the output of `find_best_splits`. Nodes that are too large for one task or too shallow stay open."""
        builder = self.growth
        self.waiting[builder.open] = 0
        # A root with no sampled rows has no split.
        builder.open = builder.open[column(best_splits, "node")]
        splits = Splits(*(column(best_splits, name) for name in Splits._fields))
        successors = builder.advance(
            splits, builder.candidates(num_features), num_features
        )
        left_counts = column(best_splits, "left_points")
        total_counts = column(best_splits, "points")
        distinct_counts = np.bincount(
            successors.ravel(),
            np.column_stack([left_counts, total_counts - left_counts]).ravel(),
            len(builder.state),
        )
        self.waiting = np.pad(self.waiting, (0, len(builder.state) - len(self.waiting)))
        self.waiting[builder.open] = distinct_counts[builder.open]
        builder.open = builder.open[
            (
                (distinct_counts > max_subtree_rows)
                | (builder.state["depth"] < min_depth)
            )[builder.open]
        ]

    def entries(
        self, rows: BinnedRows, leaf_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, NodeSamples]]:
        """Yield, per batch of trees, the selected leaves that sampled rows reach, and samples that index into them."""
        nodes = rows.bins.coded(self.growth.nodes())
        train_indices = np.flatnonzero(rows.fold != self.planting.left_out)

        def sample_rows(trees: np.ndarray, row_indices: np.ndarray) -> NodeSamples:
            leaf_ids = find_leaves(nodes, rows.codes.take(row_indices, axis=0), trees)
            weights = self.planting.settings.row_weights(
                trees, rows.row_hash[row_indices], rows.copies[row_indices]
            )
            selected = np.flatnonzero(leaf_mask[leaf_ids] & (weights > 0))
            return NodeSamples(
                gather(row_indices, selected % len(row_indices)),
                gather(leaf_ids, selected),
                gather(weights, selected).astype(float),
            )

        selected_trees = np.unique(nodes.tree[leaf_mask]) if len(train_indices) else []
        for tree_slice in iter_row_slices(
            len(selected_trees), _CELLS_PER_ENTRY * len(train_indices)
        ):
            row_slices = iter_row_slices(len(train_indices), _CELLS_PER_ENTRY)
            samples = NodeSamples.joined(
                sample_rows(selected_trees[tree_slice], train_indices[row_slice])
                for row_slice in row_slices
            )
            has_samples = np.bincount(samples.node) > 0
            if has_samples.any():
                yield np.flatnonzero(has_samples), samples._replace(
                    node=gather(np.cumsum(has_samples) - 1, samples.node)
                )

    def branches(
        self, rows: BinnedRows, leaves: np.ndarray, rows_per_batch: int
    ) -> Iterator[tuple[np.ndarray, Nodes]]:
        """Build the subtrees under `leaves` from all rows that reach them, about `rows_per_batch` rows at a time."""
        leaves = leaves[np.argsort(self.growth.state["tree"][leaves], kind="stable")]
        for leaf_batch in np.split(
            leaves,
            find_run_starts(np.cumsum(self.waiting[leaves]) // rows_per_batch)[1:],
        ):
            for subtree_roots, samples in self.entries(
                rows, np.bincount(leaf_batch, minlength=len(self.waiting)) > 0
            ):
                builder = TreeBuilder(
                    self.planting.settings, self.growth.state[subtree_roots]
                )
                builder.finish(samples, rows.codes, rows.bins)
                yield subtree_roots, builder.nodes()


def grow_forest_tops(
    tops: Sequence[ForestTop],
    train_df: DataFrame,
    range_boundaries: np.ndarray,
    max_subtree_rows: int,
) -> None:
    """Split all nodes with more than `max_subtree_rows` distinct rows, in one pass per level across all forests."""
    num_trees = sum(top.planting.settings.n_estimators for top in tops)
    min_depth = max(1, math.ceil(math.log2(MIN_SUBTREES / num_trees)))

    def count_batch(batch: pa.RecordBatch) -> ColumnBatches:
        rows = BinnedRows.of(batch)
        range_ids_by_bin = list(
            map(np.searchsorted, range_boundaries, rows.bins.values)
        )
        for forest_id, top in enumerate(tops):
            for counts in top.count_values(rows, range_ids_by_bin):
                yield [np.full(len(counts[0]), forest_id), *counts]

    builders = [top.growth for top in tops]
    while (
        any(len(builder.open) for builder in builders)
        and sum(len(builder.state) for builder in builders) < CROWN_NODES
    ):
        best_splits = (
            find_best_splits(
                map_batches(train_df, count_batch, VALUE_COUNTS_SCHEMA),
                range_boundaries.shape[1] + 1,
            )
            .toArrow()
            .sort_by("node")
        )
        for forest_id, top in enumerate(tops):
            top.split(
                best_splits.filter(column(best_splits, "forest") == forest_id),
                len(range_boundaries),
                max_subtree_rows,
                min_depth,
            )


def route_to_bundles(
    df: DataFrame, tops: Sequence[Nodes], bundles: Sequence[np.ndarray]
) -> DataFrame:
    """Emit each row once per `bundle` containing a leaf that the row reaches. Leaves with bundle -1 are skipped."""

    def route_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for bundle_id, row_indices in group_rows_by_bundle(batch, tops, bundles):
            yield [
                *batch.take(row_indices).columns,
                np.full(len(row_indices), bundle_id),
            ]

    return map_batches(df, route_batch, f"{df.schema.toDDL()}, bundle INT")


def group_rows_by_bundle(
    batch: pa.RecordBatch, tops: Sequence[Nodes], bundles: Sequence[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bundle ID with the indices of the rows routed to it."""
    rows_by_bundle = defaultdict(list)
    for row_slice in iter_row_slices(
        batch.num_rows, sum(len(top.roots()) for top in tops)
    ):
        points = list_column_to_matrix(batch[row_slice], "features")
        reached_bundles = np.vstack(
            [
                node_bundles[find_leaves(top, points, top.roots())]
                for top, node_bundles in zip(tops, bundles)
            ]
        )
        bundle_row_keys = np.sort(
            (reached_bundles.astype(np.int64) * len(points) + np.arange(len(points)))[
                reached_bundles >= 0
            ]
        )
        bundle_ids, row_offsets = np.divmod(
            bundle_row_keys[find_run_starts(bundle_row_keys)], len(points)
        )
        starts = find_run_starts(bundle_ids)
        for bundle_id, row_indices in zip(
            bundle_ids[starts],
            np.split((row_offsets + row_slice.start).astype(np.int32), starts[1:]),
        ):
            rows_by_bundle[bundle_id].append(row_indices)
    return (
        (bundle_id, np.concatenate(chunks))
        for bundle_id, chunks in rows_by_bundle.items()
    )
