"""In-memory representation of decision trees as parallel arrays, for use within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from sluicebox.functions.arrays import ArrowData, gather

LEAF = -1
NODE_SCHEMA = (
    "tree ARRAY<INT>, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, left ARRAY<INT>, "
    "rows ARRAY<BIGINT>, positives ARRAY<BIGINT>"
)
# Each field is one compressed blob. Spark reads thousands of rows per batch and would decode every node of array columns.
PACKED_NODE_SCHEMA = "node_count INT, tree BINARY, feature BINARY, threshold BINARY, left BINARY, rows BINARY, positives BINARY"
_FIELD_TYPES = tuple(map(np.dtype, ("<i4", "<i4", "<f8", "<i4", "<i8", "<i8")))
_CODEC = "zstd"
# Filter out points that have reached a leaf once per this many levels, rather than at every level.
_LEVELS_PER_SWEEP = 4


class TreeStructure(Protocol):
    """The minimal set of fields needed to traverse a tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray


class Nodes(NamedTuple):
    """The nodes of one or more trees, with the roots stored first.

    A point goes to node `left` if its `feature` value is at most `threshold`, and to node `left + 1`
    otherwise. A leaf has an infinite threshold and points to itself. `rows` and `positives` count the
    training rows that reached the node.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def from_row(cls, table: ArrowData, index: int) -> Nodes:
        return cls(*(table[name][index].values.to_numpy() for name in cls._fields))

    def pack(self) -> tuple:
        """Serialize all nodes into a single row matching `PACKED_NODE_SCHEMA`."""
        buffers = (
            values.astype(dtype).tobytes() for values, dtype in zip(self, _FIELD_TYPES)
        )
        return len(self.left), *(
            pa.compress(buffer, _CODEC, asbytes=True) for buffer in buffers
        )

    @classmethod
    def unpack(cls, table: ArrowData, index: int) -> Nodes:
        node_count = table["node_count"][index].as_py()

        def decode_field(name: str, dtype: np.dtype) -> np.ndarray:
            buffer = pa.decompress(
                table[name][index].as_buffer(),
                node_count * dtype.itemsize,
                _CODEC,
                asbytes=True,
            )
            return np.frombuffer(buffer, dtype)

        return cls(*map(decode_field, cls._fields, _FIELD_TYPES))

    def roots(self) -> np.ndarray:
        """Return the root indices. Assumes a complete forest with trees numbered from 0."""
        return np.arange(self.tree.max() + 1)

    def shares(self) -> np.ndarray:
        """Return each node's fraction of positive rows, or 0 for an empty node."""
        return self.positives / np.maximum(self.rows, 1)

    def gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the split nodes and the decrease in row-weighted Gini impurity at each one."""
        impurity = 2 * self.positives * (1 - self.shares())
        split_nodes = np.flatnonzero(self.feature != LEAF)
        left = self.left[split_nodes]
        gains = impurity[split_nodes] - impurity[left] - impurity[left + 1]
        return split_nodes, np.where(gains > 1e-12 * impurity[split_nodes], gains, 0)

    def feature_gains(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum `gains` by tree and split feature, returning arrays of trees, features and total gains."""
        split_nodes, gains = self.gains()
        keys = (self.tree[split_nodes].astype(np.int64) << 32) | self.feature[
            split_nodes
        ]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return unique_keys >> 32, unique_keys & 0xFFFFFFFF, np.bincount(inverse, gains)

    def levels(self, roots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse breadth-first, yielding aligned parent and child arrays per level, with left and right interleaved."""
        while len(parents := roots[self.feature[roots] != LEAF]):
            roots = (self.left[parents, None] + np.arange(2)).ravel()
            yield np.repeat(parents, 2), roots

    def graft(self, subtrees: Sequence[tuple[np.ndarray, Nodes]]) -> Nodes:
        """Attach subtrees by replacing the given leaves with their roots. All other leaves get zero row counts."""
        is_internal = self.feature != LEAF
        parts = [
            self._replace(
                rows=self.rows * is_internal, positives=self.positives * is_internal
            )
        ]
        offsets = np.cumsum(
            [len(self.left), *(len(subtree.left) for _, subtree in subtrees)]
        )
        parts += [
            subtree._replace(left=subtree.left + offset)
            for (_, subtree), offset in zip(subtrees, offsets)
        ]
        merged = Nodes(*map(np.concatenate, zip(*parts)))
        for (leaves, _), offset in zip(subtrees, offsets):
            for values in merged:
                values[leaves] = values[offset : offset + len(leaves)]
            unsplit = leaves[merged.feature[leaves] == LEAF]
            merged.left[unsplit] = unsplit
        return merged


def find_leaves(
    nodes: TreeStructure, points: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return the leaf that each point reaches from each root, as a matrix of shape (roots, points)."""
    node_ids = np.repeat(roots, len(points)).astype(np.int64)
    active = np.flatnonzero(nodes.feature[node_ids] != LEAF)
    row_offsets = np.tile(np.arange(len(points)) * points.shape[1], len(roots))
    while len(active):
        current = gather(node_ids, active)
        active_offsets = gather(row_offsets, active)
        for _ in range(_LEVELS_PER_SWEEP):
            goes_right = gather(
                points, active_offsets + gather(nodes.feature, current)
            ) > gather(nodes.threshold, current)
            current = np.add(gather(nodes.left, current), goes_right, dtype=np.int64)
        node_ids[active] = current
        active = gather(active, np.flatnonzero(gather(nodes.feature, current) != LEAF))
    return node_ids.reshape(len(roots), len(points))
