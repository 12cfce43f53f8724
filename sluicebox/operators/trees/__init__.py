"""Binary decision trees and random forests of any depth, with hyperparameter search and feature attribution.

Spark's built-in trees are limited to depth 30, have no minimum node size for splitting, and hold the
whole model in one process. This package follows PLANET (Panda et al., 2009) instead. The top of each tree
(`crown`), meaning its first levels and any nodes with too many rows for one task, is split level by level
using counts aggregated by Spark. The rows of each remaining subtree (`branch`) are then shuffled to a task
that builds it locally, and the subtrees are kept in a DataFrame. Both phases evaluate every possible
split, so the resulting tree does not depend on where the first phase ends.
"""
