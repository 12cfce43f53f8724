"""Exact best-split search for nodes whose rows are distributed across the cluster.

Spark aggregates class counts for every value of every candidate feature, and cumulative sums over the
values give the impurity of every possible split. High-cardinality features are partitioned into value
ranges (the `stretch` column), each summed by its own task and offset by the totals of the preceding
ranges. Ranges only parallelize the work: every split within them is still evaluated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluicebox.operators.blocks import block_count
from sluicebox.operators.joins import sum_by
from sluicebox.operators.trees.histograms import LEAF_TOO_SMALL, EMPTY_RIGHT_CHILD

VALUES_PER_STRETCH = 2_000_000

VALUE_COUNTS_SCHEMA = (
    "forest INT, node INT, candidate INT, stretch INT, min_leaf INT, value DOUBLE, "
    "rows DOUBLE, positives DOUBLE, points DOUBLE"
)
_SLOT_KEY = ["forest", "node", "candidate"]
_RANGE_KEY = [*_SLOT_KEY, "stretch"]
# Counts of sampled rows, positive sampled rows and distinct rows.
_COUNT_COLUMNS = ["rows", "positives", "points"]

# Maximizing this score minimizes the Gini impurity.
_PURITY_SQL = f"""CASE
    WHEN left_rows = rows THEN {EMPTY_RIGHT_CHILD}D
    WHEN least(left_rows, rows - left_rows) < min_leaf THEN {LEAF_TOO_SMALL}D
    ELSE pow(left_positives, 2) / left_rows + pow(positives - left_positives, 2) / (rows - left_rows)
END"""


def compute_range_boundaries(
    train_df: DataFrame, num_rows: int, num_features: int
) -> np.ndarray:
    """Return boundaries that partition each feature's distinct values into ranges of bounded size."""
    num_ranges = block_count(num_rows, VALUES_PER_STRETCH)
    if num_ranges == 1:
        return np.empty((num_features, 0))
    distinct_values = train_df.selectExpr(
        "posexplode(features) AS (feature, value)"
    ).distinct()
    quantiles = F.percentile_approx(
        "value", [i / num_ranges for i in range(1, num_ranges)], 100 * num_ranges
    )
    return np.array(
        [
            boundaries
            for _, boundaries in sorted(
                distinct_values.groupBy("feature").agg(quantiles).collect()
            )
        ]
    )


def find_best_splits(partial_counts: DataFrame, num_ranges: int) -> DataFrame:
    """Reduce `VALUE_COUNTS_SCHEMA` rows to the best split per `forest` and `node`: the `Splits` fields plus `points`."""
    counts = sum_by(partial_counts, [*_RANGE_KEY, "min_leaf", "value"])
    running_window, total_window = _running_and_total_windows(_RANGE_KEY, "value")
    splits = _with_cross_range_counts(counts, num_ranges).select(
        *_SLOT_KEY,
        "min_leaf",
        F.col("value").alias("below"),
        F.coalesce(F.lead("value").over(running_window), "next_value", "value").alias(
            "above"
        ),
        *(
            (F.col(f"other_{name}") + F.sum(name).over(total_window)).alias(name)
            for name in _COUNT_COLUMNS
        ),
        *(
            (F.col(f"earlier_{name}") + F.sum(name).over(running_window)).alias(
                f"left_{name}"
            )
            for name in _COUNT_COLUMNS
        ),
    )
    # Break ties by first candidate feature, then lowest threshold, to match the split search within a task.
    sort_key = F.struct(
        (-F.expr(_PURITY_SQL)).alias("cost"),
        *splits.drop("forest", "node", "min_leaf").columns,
    )
    best_splits = (
        splits.groupBy("forest", "node")
        .agg(F.min(sort_key).alias("best"))
        .select("forest", "node", "best.*")
    )
    return best_splits.selectExpr(
        "*",
        f"-cost > {LEAF_TOO_SMALL} AS found",
        f"-cost > {EMPTY_RIGHT_CHILD} AS varies",
    )


def _with_cross_range_counts(counts: DataFrame, num_ranges: int) -> DataFrame:
    """Add, per node and candidate, the totals of all other ranges and of earlier ranges, and the next range's first value."""
    if num_ranges == 1:
        zero_counts = {
            f"{prefix}_{name}": F.lit(0)
            for prefix in ("other", "earlier")
            for name in _COUNT_COLUMNS
        }
        return counts.withColumns({"next_value": F.lit(None), **zero_counts})
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    running_window, total_window = _running_and_total_windows(_SLOT_KEY, "stretch")
    range_totals = counts.groupBy(_RANGE_KEY).agg(
        F.min("value").alias("first_value"), *sums
    )
    cross_range_counts = range_totals.select(
        *_RANGE_KEY,
        F.lead("first_value").over(running_window).alias("next_value"),
        *(
            (F.sum(name).over(total_window) - F.col(name)).alias(f"other_{name}")
            for name in _COUNT_COLUMNS
        ),
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"earlier_{name}")
            for name in _COUNT_COLUMNS
        ),
    )
    return counts.join(cross_range_counts.hint("merge"), _RANGE_KEY)


def _running_and_total_windows(
    partition_cols: list[str], order_col: str
) -> tuple[WindowSpec, WindowSpec]:
    running_window = Window.partitionBy(partition_cols).orderBy(order_col)
    return running_window, running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
