"""Hyperparameters for decision trees and random forests."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np

from sluicebox.functions.hashing import mix_hash64, bits_to_poisson


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. The defaults train a single unpruned tree on all rows and features.

    Each split minimizes Gini impurity over `max_features` randomly sampled features; if all of them
    are constant in the node, more are sampled. A `max_depth` of 0 means unlimited depth.
    """

    n_estimators: int = 1
    bootstrap: bool = False
    max_features: Literal["all", "sqrt", "log2"] = "all"
    max_depth: int = 0
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    seed: int = 1

    def __post_init__(self):
        if self.max_features not in ("all", "sqrt", "log2"):
            raise ValueError(
                f"max_features is 'all', 'sqrt' or 'log2', not {self.max_features!r}"
            )
        if min(self.n_estimators, self.min_samples_leaf) < 1 or self.max_depth < 0:
            raise ValueError(
                "a forest needs a tree, a leaf needs a row, and a depth is not negative"
            )

    def features_per_split(self, num_features: int) -> int:
        counts = {
            "all": num_features,
            "sqrt": math.isqrt(num_features),
            "log2": num_features.bit_length() - 1,
        }
        return max(1, counts[self.max_features])

    def may_split(
        self,
        depth: np.ndarray | int,
        row_counts: np.ndarray,
        positive_counts: np.ndarray,
    ) -> np.ndarray:
        has_enough_rows = row_counts >= max(
            self.min_samples_split, 2 * self.min_samples_leaf
        )
        is_impure = (positive_counts > 0) & (positive_counts < row_counts)
        return has_enough_rows & is_impure & (depth < (self.max_depth or np.inf))

    def root_keys(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the hash that seeds all random choices for each tree."""
        return mix_hash64(mix_hash64(self.seed, 0), tree_ids)

    def row_weights(
        self, tree_ids: np.ndarray, row_hashes: np.ndarray, row_counts: np.ndarray
    ) -> np.ndarray:
        """Return each distinct row's sample weight per tree. The Poisson bootstrap samples each row independently."""
        if not self.bootstrap:
            return np.tile(row_counts, (len(tree_ids), 1))
        return bits_to_poisson(
            mix_hash64(row_hashes, self.root_keys(tree_ids)[:, None]), row_counts
        )
