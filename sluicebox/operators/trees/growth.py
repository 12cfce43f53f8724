"""Level-wise tree building, shared by forest tops and subtrees so that both produce the same tree."""

from __future__ import annotations

import numpy as np

from sluicebox.functions.arrays import gather
from sluicebox.functions.hashing import mix_hash64
from sluicebox.operators.trees.histograms import Bins, NodeSamples, Splits, best_splits
from sluicebox.operators.trees.nodes import LEAF, Nodes
from sluicebox.operators.trees.settings import ForestSettings

# The fields of `Nodes`, plus the node's path hash, depth and number of features sampled so far.
_NODE_STATE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("rows", "i8"),
        ("positives", "i8"),
        ("key", "u8"),
        ("depth", "i4"),
        ("drawn", "i4"),
    ]
)
_CHILD_OFFSETS = np.arange(2)


class TreeBuilder:
    """Builds trees level by level. `state` holds all nodes so far; `open` indexes those that need histograms next."""

    def __init__(self, settings: ForestSettings, roots: np.ndarray):
        self.settings = settings
        self.open = np.arange(len(roots))
        self.state = roots.copy()
        self.state["left"] = self.open

    @classmethod
    def start(cls, settings: ForestSettings) -> TreeBuilder:
        """Create a builder with one unsplit root per tree."""
        roots = _allocate_leaves(settings.n_estimators)
        roots["tree"] = np.arange(len(roots))
        roots["key"] = settings.root_keys(roots["tree"])
        return cls(settings, roots)

    def nodes(self) -> Nodes:
        return Nodes(
            *(np.ascontiguousarray(self.state[name]) for name in Nodes._fields)
        )

    def places(self) -> np.ndarray:
        """Return each node's position in `open`, or -1 if it is not open."""
        positions = np.full(len(self.state), -1)
        positions[self.open] = np.arange(len(self.open))
        return positions

    def candidates(self, num_features: int) -> np.ndarray:
        """Sample candidate split features for each open node. The sample depends only on the node's path from the root."""
        sort_keys = mix_hash64(
            self.state["key"][self.open, None],
            len(_CHILD_OFFSETS) + np.arange(num_features),
        )
        ranks = self.state["drawn"][self.open, None] + np.arange(
            self.settings.features_per_split(num_features)
        )
        return np.take_along_axis(
            np.argsort(sort_keys, axis=1), np.minimum(ranks, num_features - 1), axis=1
        )

    def advance(
        self, splits: Splits, candidates: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Apply the splits to the open nodes. Returns each one's left and right child, or the node itself if unsplit."""
        state, open_nodes = self.state, self.open
        state["rows"][open_nodes] = splits.rows
        state["positives"][open_nodes] = splits.positives
        state["drawn"][open_nodes] += candidates.shape[1]
        can_split = self.settings.may_split(
            state["depth"][open_nodes], splits.rows, splits.positives
        )
        nodes_to_resample = open_nodes[
            can_split & ~splits.varies & (state["drawn"][open_nodes] < num_features)
        ]

        selected = np.flatnonzero(splits.found & can_split)
        parents = open_nodes[selected]
        features = candidates[selected, splits.candidate[selected]]
        children = self._children(
            parents, splits.left_rows[selected], splits.left_positives[selected]
        )
        state["feature"][parents] = features
        state["threshold"][parents] = _midpoint_thresholds(
            splits.below[selected], splits.above[selected]
        )
        state["left"][parents] = children["left"][:, 0]

        child_can_split = self.settings.may_split(
            children["depth"], children["rows"], children["positives"]
        )
        # Concatenate as raw bytes, which is much faster than copying field by field.
        self.state = np.concatenate(
            [state.view(np.uint8), children.ravel().view(np.uint8)]
        ).view(_NODE_STATE_DTYPE)
        self.open = np.concatenate(
            [nodes_to_resample, children["left"][child_can_split]]
        )
        successors = np.column_stack([open_nodes, open_nodes])
        successors[selected] = children["left"]
        return successors

    def finish(self, samples: NodeSamples, codes: np.ndarray, bins: Bins) -> None:
        """Build the remaining levels locally. The task must hold all samples of the open nodes."""
        num_features = codes.shape[1]
        while len(self.open):
            candidates = self.candidates(num_features)
            splits = best_splits(
                samples, candidates, codes, bins, self.settings.min_samples_leaf
            )
            features = candidates[splits.node, splits.candidate]
            below, above = bins.pick(
                bins.values, features, np.stack([splits.below, splits.above])
            )
            successors = self.advance(
                splits._replace(below=below, above=above), candidates, num_features
            )
            thresholds, positions = 2 * splits.below + 1, self.places()[successors]
            samples = NodeSamples.joined(
                _route_to_children(chunk, codes, features, thresholds, positions)
                for chunk in samples.slices()
            )

    def _children(
        self, parents: np.ndarray, left_rows: np.ndarray, left_positives: np.ndarray
    ) -> np.ndarray:
        parent_state = self.state[parents, None]
        children = _allocate_leaves((len(parents), len(_CHILD_OFFSETS)))
        children["left"] = len(self.state) + np.arange(children.size).reshape(
            children.shape
        )
        children["tree"] = parent_state["tree"]
        children["depth"] = parent_state["depth"] + 1
        children["key"] = mix_hash64(parent_state["key"], _CHILD_OFFSETS)
        for name, left_counts in (("rows", left_rows), ("positives", left_positives)):
            children[name] = np.column_stack(
                [left_counts, parent_state[name][:, 0] - left_counts]
            )
        return children


def _route_to_children(
    samples: NodeSamples,
    codes: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    positions: np.ndarray,
) -> NodeSamples:
    """Route each sample to its node's left or right entry in `positions`, dropping samples routed to -1."""
    sample_codes = gather(
        codes, samples.row * codes.shape[1] + gather(features, samples.node)
    )
    routed = samples._replace(
        node=gather(
            positions,
            2 * samples.node + (sample_codes > gather(thresholds, samples.node)),
        )
    )
    return routed.take(np.flatnonzero(routed.node >= 0))


def _midpoint_thresholds(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return thresholds that separate `low` from `high`, even when they are adjacent floats."""
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)


def _allocate_leaves(shape: int | tuple[int, int]) -> np.ndarray:
    leaves = np.zeros(shape, _NODE_STATE_DTYPE)
    leaves["feature"] = LEAF
    leaves["threshold"] = np.inf
    return leaves
