"""Class histograms that can be summed across tasks, and histogram-based split finding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sluicebox.functions.arrays import (
    MAX_CHUNK_CELLS,
    gather,
    iter_row_slices,
    find_run_starts,
)
from sluicebox.operators.trees.nodes import LEAF, Nodes

# Sentinel purity scores for invalid splits. A valid score is never negative.
LEAF_TOO_SMALL = -1.0
EMPTY_RIGHT_CHILD = -2.0
# Above this many bins, build a sparse histogram by sorting to avoid allocating empty bins.
MAX_DENSE_BINS = 2 * MAX_CHUNK_CELLS
# Samples are processed in slices of the chunk size divided by this, so each fits in the CPU cache.
_ENTRY_SLICES = 64


class NodeSamples(NamedTuple):
    """Training samples across multiple trees: each `row` is assigned to a `node` and was sampled `weight` times."""

    row: np.ndarray
    node: np.ndarray
    weight: np.ndarray

    def take(self, indices: np.ndarray) -> NodeSamples:
        return NodeSamples(*(gather(values, indices) for values in self))

    def slices(self) -> Iterator[NodeSamples]:
        return (
            NodeSamples(*(values[row_slice] for values in self))
            for row_slice in iter_row_slices(len(self.row), _ENTRY_SLICES)
        )

    @classmethod
    def joined(cls, chunks: Iterable[NodeSamples]) -> NodeSamples:
        return cls(*map(np.concatenate, zip(*chunks)))


def get_code_dtype(bin_counts: np.ndarray) -> np.dtype:
    """Return the smallest dtype that can hold the codes of features with the given bin counts."""
    return np.min_scalar_type(2 * bin_counts.max())


class Bins:
    """Per-feature bins, with one bin for each distinct value in a set of points."""

    def __init__(self, values_by_feature: Iterable[np.ndarray]):
        self.values = [np.unique(values) for values in values_by_feature]
        self.sizes = np.array([len(bin_values) for bin_values in self.values])
        self._starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, points: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
        """Encode each value as `2 * bin + label`, which is its index in a class histogram."""
        bin_indices = np.column_stack(
            [
                np.searchsorted(bin_values, values)
                for bin_values, values in zip(self.values, points.T)
            ]
        )
        return (2 * bin_indices + is_positive[:, None]).astype(
            get_code_dtype(self.sizes)
        )

    def coded(self, nodes: Nodes) -> Nodes:
        """Return the nodes with encoded thresholds, so that a point's codes follow the same path as its raw values."""
        threshold = nodes.threshold.copy()
        for feature in np.unique(nodes.feature[nodes.feature != LEAF]):
            node_ids = np.flatnonzero(nodes.feature == feature)
            threshold[node_ids] = (
                2 * np.searchsorted(self.values[feature], threshold[node_ids], "right")
                - 1
            )
        return nodes._replace(threshold=threshold)

    def pick(
        self,
        values_by_bin: list[np.ndarray],
        feature: np.ndarray,
        bin_indices: np.ndarray,
    ) -> np.ndarray:
        """Look up the given bins in `values_by_bin`, which must have the same shape as `self.values`."""
        return gather(
            np.concatenate(values_by_bin), self._starts[feature] + bin_indices
        )


class Splits(NamedTuple):
    """The best split for each `node`, with whether one was `found` and whether any candidate feature `varies`.

    `candidate` indexes the node's candidate features. The split separates the bins or values `below` and `above`.
    """

    node: np.ndarray
    found: np.ndarray
    varies: np.ndarray
    candidate: np.ndarray
    below: np.ndarray
    above: np.ndarray
    rows: np.ndarray
    positives: np.ndarray
    left_rows: np.ndarray
    left_positives: np.ndarray


class Histogram(NamedTuple):
    """A sparse histogram of non-empty bins in sorted order. `slot` is `node * candidates_per_node + candidate`."""

    slot: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(
        cls, samples: NodeSamples, candidates: np.ndarray, codes: np.ndarray, bins: Bins
    ) -> Histogram:
        """Build a weighted histogram of each sample's `codes` for the features in its node's row of `candidates`."""
        slot_sizes = bins.sizes[candidates].ravel()
        slot_starts = np.cumsum(slot_sizes) - slot_sizes
        by_candidate = list(
            zip(candidates.T.copy(), 2 * slot_starts.reshape(candidates.shape).T.copy())
        )

        def iter_weighted_cells() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for row, node, weight in samples.slices():
                row_starts = row * codes.shape[1]
                for features, cell_offsets in by_candidate:
                    yield gather(cell_offsets, node) + gather(
                        codes, row_starts + gather(features, node)
                    ), weight

        if slot_sizes.sum() <= MAX_DENSE_BINS:
            counts = np.zeros(2 * slot_sizes.sum())
            for cell, weight in iter_weighted_cells():
                np.add.at(counts, cell, weight)
            nonempty_bins = np.flatnonzero(counts[::2] + counts[1::2])
            negatives = counts[::2][nonempty_bins]
            positives = counts[1::2][nonempty_bins]
        else:
            cell, weight = map(np.concatenate, zip(*iter_weighted_cells()))
            nonempty_bins, inverse = np.unique(cell >> 1, return_inverse=True)
            negatives, positives = (
                np.bincount(2 * inverse + (cell & 1), weight, 2 * len(nonempty_bins))
                .reshape(-1, 2)
                .T
            )
        slot = np.repeat(
            np.arange(len(slot_sizes)),
            np.diff(
                np.searchsorted(nonempty_bins, slot_starts), append=len(nonempty_bins)
            ),
        )
        return cls(
            slot, nonempty_bins - slot_starts[slot], negatives + positives, positives
        )

    def running(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each bin, the inclusive cumulative sum of `values` within its slot and the slot total."""
        starts = find_run_starts(self.slot)
        lengths = np.diff(starts, append=len(values))
        cumulative = np.cumsum(values)
        cumulative -= np.repeat(cumulative[starts] - values[starts], lengths)
        return cumulative, np.repeat(cumulative[starts + lengths - 1], lengths)

    def best_splits(self, candidates_per_node: int, min_samples_leaf: int) -> Splits:
        """Find the split with the lowest Gini impurity for each node."""
        left_rows, rows = self.running(self.rows)
        left_positives, positives = self.running(self.positives)
        right_rows = rows - left_rows
        right_positives = positives - left_positives
        # Maximizing this score minimizes the Gini impurity.
        purity = left_positives**2 / left_rows + right_positives**2 / np.maximum(
            right_rows, 1
        )
        purity[np.minimum(left_rows, right_rows) < min_samples_leaf] = LEAF_TOO_SMALL
        purity[right_rows == 0] = EMPTY_RIGHT_CHILD

        node, candidate = np.divmod(self.slot, candidates_per_node)
        best = _argmax_per_run(purity, node)
        return Splits(
            node=node[best],
            found=purity[best] > LEAF_TOO_SMALL,
            varies=purity[best] > EMPTY_RIGHT_CHILD,
            candidate=candidate[best],
            below=self.bin[best],
            above=self.bin.take(best + 1, mode="clip"),
            rows=rows[best],
            positives=positives[best],
            left_rows=left_rows[best],
            left_positives=left_positives[best],
        )


def best_splits(
    samples: NodeSamples,
    candidates: np.ndarray,
    codes: np.ndarray,
    bins: Bins,
    min_samples_leaf: int,
) -> Splits:
    """Find each node's best split, building histograms for chunks of nodes with about `MAX_CHUNK_CELLS` bins."""
    bin_counts = bins.sizes[candidates]
    if bin_counts.sum() <= MAX_CHUNK_CELLS:
        return Histogram.of(samples, candidates, codes, bins).best_splits(
            candidates.shape[1], min_samples_leaf
        )
    # When there are more bins than the samples can fill, cap each node's bin counts at its sample count.
    if bin_counts.sum() > len(samples.row) * candidates.shape[1]:
        bin_counts = np.minimum(bin_counts, np.bincount(samples.node)[:, None])
    results = []
    for start, end in pairwise(
        [
            *find_run_starts(np.cumsum(bin_counts.sum(axis=1)) // MAX_CHUNK_CELLS),
            len(candidates),
        ]
    ):
        chunk = samples.take(
            np.flatnonzero((samples.node >= start) & (samples.node < end))
        )
        histogram = Histogram.of(
            chunk._replace(node=chunk.node - start), candidates[start:end], codes, bins
        )
        splits = histogram.best_splits(candidates.shape[1], min_samples_leaf)
        results.append(splits._replace(node=splits.node + start))
    return Splits(*map(np.concatenate, zip(*results)))


def _argmax_per_run(values: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    starts = find_run_starts(run_ids)
    maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(run_ids))
    )
    max_indices = np.flatnonzero(values == maxima)
    return max_indices[find_run_starts(run_ids[max_indices])]
