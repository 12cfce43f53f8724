"""Isolation forest (Liu, Ting and Zhou, 2008) over bags of `terms` and `weights`.

By design, each tree is fitted on a small subsample. Spark draws the subsamples and fits the trees
in parallel. The forest's size depends only on its settings, so it is sent to every task for scoring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    column,
    gather,
    lookup_list_elements,
    list_column_to_matrix,
    find_run_starts,
)
from sluicebox.functions.hashing import hash_uniform
from sluicebox.operators.blocks import ColumnBatches, map_batches, map_blocks
from sluicebox.operators.clustering.vectors import VectorSpace
from sluicebox.session import core_count

# Maximum number of sampled rows, and therefore leaves, across the whole forest.
MAX_TOTAL_SAMPLES = 2_000_000
# Temporary array cells needed to score one row against one tree.
_CELLS_PER_VISIT = 8

# Each tree is stored as a complete binary tree in level order. Below an early leaf, traversal always goes left.
_TREE_SCHEMA = "tree INT, sample_size INT, terms ARRAY<STRING>, thresholds ARRAY<DOUBLE>, paths ARRAY<DOUBLE>"


@dataclass(frozen=True)
class IsolationSettings:
    trees: int = 200
    sample_size: int = 256
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.trees, self.sample_size) < 1
            or self.trees * self.sample_size > MAX_TOTAL_SAMPLES
        ):
            raise ValueError(
                f"trees times sample_size must lie from 1 to {MAX_TOTAL_SAMPLES}"
            )


def average_path_length(num_rows: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `num_rows` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def fit_isolation_forest(
    bags: DataFrame, key: str, settings: IsolationSettings = IsolationSettings()
) -> DataFrame:
    """Fit each tree on its own sample, drawn without replacement, and return one row per tree."""
    row_count = max(bags.count(), 1)
    seed = settings.seed
    sample_size = min(settings.sample_size, row_count)
    # Each tree uses the rows with its lowest `draw` values. These thresholds oversample by ten standard
    # deviations per tree and filter out the rest of the table before rows are exploded across trees.
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 50
    pool_size = min(row_count, oversample_size * settings.trees)
    candidates = bags.filter(hash_uniform([key], seed) < pool_size / row_count).select(
        key, "terms", "weights"
    )
    candidates = candidates.withColumn(
        "tree", F.expr(f"explode(sequence(0, {settings.trees - 1}))")
    )
    sampled = candidates.withColumn("draw", hash_uniform([key, "tree"], seed)).filter(
        F.col("draw") < oversample_size / pool_size
    )
    num_blocks = min(settings.trees, core_count(bags.sparkSession))

    def fit_trees(rows: pa.Table) -> ColumnBatches:
        rows = rows.sort_by([("tree", "ascending"), ("draw", "ascending")])
        tree_ids = column(rows, "tree")
        for start, end in pairwise([*find_run_starts(tree_ids), len(tree_ids)]):
            rng = np.random.default_rng([seed, tree_ids[start]])
            terms, thresholds, path_lengths = _fit_tree(
                rows[start:end][:sample_size], sample_size, rng
            )
            yield [
                [tree_ids[start]],
                [sample_size],
                [terms],
                [thresholds],
                [path_lengths],
            ]

    return map_blocks(
        sampled.withColumn("block", F.col("tree") % num_blocks),
        num_blocks,
        fit_trees,
        _TREE_SCHEMA,
    )


def _build_term_space(rows: pa.Table) -> VectorSpace:
    terms = pc.unique(pc.list_flatten(rows["terms"])).drop_null().sort()
    return VectorSpace(len(terms), terms)


def _fit_tree(
    sample: pa.Table, sample_size: int, rng: np.random.Generator
) -> tuple[list, np.ndarray, np.ndarray]:
    space = _build_term_space(sample)
    height = math.ceil(math.log2(sample_size))
    terms = [None] * (2**height - 1)
    thresholds = np.full(2**height - 1, np.inf)
    path_lengths = np.zeros(2**height)
    stack = [(0, 0, space.dense(sample))]
    while stack:
        depth, position, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == height or not len(splittable_features):
            path_lengths[position << (height - depth)] = depth + average_path_length(
                len(points)
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        node = 2**depth - 1 + position
        terms[node] = space.terms[feature].as_py()
        thresholds[node] = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], low[feature]),
        )
        goes_right = points[:, feature] > thresholds[node]
        stack += [
            (depth + 1, 2 * position, points[~goes_right]),
            (depth + 1, 2 * position + 1, points[goes_right]),
        ]
    return terms, thresholds, path_lengths


def compute_isolation_scores(bags: DataFrame, key: str, forest: DataFrame) -> DataFrame:
    """Compute each row's `mean_path` across the trees and its anomaly `score`. Shorter paths score closer to 1."""
    scorer = _ForestScorer(forest.toArrow().sort_by("tree"))

    def score_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for rows, points in scorer.space.slices(
            batch, _CELLS_PER_VISIT * scorer.tree_count
        ):
            mean_paths = scorer.mean_paths(points)
            yield [rows[key], mean_paths, scorer.scores(mean_paths)]

    schema = f"{bags.select(key).schema.toDDL()}, mean_path DOUBLE, score DOUBLE"
    return map_batches(bags.select(key, "terms", "weights"), score_batch, schema)


class _ForestScorer:
    """Scores points against a forest stored as (trees x nodes) matrices, over the vector `space` of its split terms."""

    def __init__(self, trees: pa.Table):
        self.space = _build_term_space(trees)
        self.tree_count = trees.num_rows
        self._axes = lookup_list_elements(trees, "terms", self.space.terms)
        self._thresholds = list_column_to_matrix(trees, "thresholds")
        self._paths = list_column_to_matrix(trees, "paths")
        self._height = (
            self._paths.shape[1].bit_length() - 1 if self.space.dimension else 0
        )
        self._usual_path = average_path_length(
            pc.max(trees["sample_size"]).as_py() or 0
        )

    def mean_paths(self, points: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(self.tree_count)
        positions = np.zeros((len(points), self.tree_count), np.int64)
        for depth in range(self._height):
            nodes = positions + (
                tree_indices * self._thresholds.shape[1] + 2**depth - 1
            )
            values = np.take_along_axis(points, gather(self._axes, nodes), axis=1)
            positions = 2 * positions + (values > gather(self._thresholds, nodes))
        return self._paths[tree_indices, positions].mean(axis=1)

    def scores(self, mean_paths: np.ndarray) -> np.ndarray:
        """Convert mean path lengths to scores. A one-row sample has no baseline path length, so all scores are 0.5."""
        return (
            0.5 ** (mean_paths / self._usual_path)
            if self._usual_path
            else np.full(len(mean_paths), 0.5)
        )
