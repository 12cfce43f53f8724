"""Derive association rules from itemsets, and count, evaluate and apply them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import ArrowData, column, iter_row_slices, top_k_indices
from sluicebox.functions.numeric import ranking_key
from sluicebox.operators.baskets.itemsets import (
    BASKETS_PER_BLOCK,
    SETS_PER_BLOCK,
    Itemsets,
    encode_itemsets,
    build_item_matrix,
)
from sluicebox.operators.blocks import (
    BlockedTable,
    ColumnBatches,
    map_with_model_blocks,
)
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.sources.tables import create_small_table
from sluicebox.storage import materialize

THRESHOLD_COLUMNS = ["min_support", "min_confidence"]
_RULE_ITEMSET_SQL = "sort_array(concat(antecedent, consequent))"


@dataclass(frozen=True)
class ThresholdGrid:
    """Parameter grid of all combinations of minimum support and minimum confidence."""

    supports: Sequence[float] = (0.005, 0.01, 0.05, 0.1, 0.2)
    confidences: Sequence[float] = (0.05, 0.1, 0.2, 0.3)

    def pairs(self) -> list[tuple[float, float]]:
        return sorted(
            set(product(map(float, self.supports), map(float, self.confidences)))
        )


def derive_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Return every split of a frequent itemset into antecedent and consequent that meets `min_confidence`.

    The consequent may have multiple items. The antecedent may be empty, in which case it matches every basket.
    """
    masks = itemsets.table.selectExpr(
        "*", "explode(sequence(0L, shiftleft(1L, size(items)) - 2)) AS mask"
    )
    candidate_rules = masks.selectExpr(
        "filter(items, (item, place) -> bit_get(mask, place) = 1) AS antecedent",
        "filter(items, (item, place) -> bit_get(mask, place) = 0) AS consequent",
        "basket_count",
    )
    return _add_rule_metrics(candidate_rules, itemsets).filter(
        F.col("confidence") >= min_confidence
    )


def evaluate_rules(rules: DataFrame, itemsets: Itemsets) -> DataFrame:
    """Add `basket_count`, `support`, `confidence` and `lift` from the counts in `itemsets`. Division by zero yields null."""
    with_counts = lookup_join(
        rules.withColumn("items", F.expr(_RULE_ITEMSET_SQL)),
        itemsets.table,
        "items",
        "left",
    )
    return _add_rule_metrics(
        with_counts.drop("items").fillna(0, "basket_count"), itemsets
    )


def _add_rule_metrics(rules: DataFrame, itemsets: Itemsets) -> DataFrame:
    basket_total = itemsets.basket_total
    with_counts = rules
    for side in ("antecedent", "consequent"):
        with_counts = lookup_join(
            with_counts, itemsets.table.toDF(side, f"{side}_count"), side, "left"
        )
    confidence_expr = f"try_divide(basket_count, IF(size(antecedent) = 0, {basket_total}, antecedent_count))"
    return with_counts.selectExpr(
        *rules.columns,
        f"try_divide(basket_count, {basket_total}) AS support",
        f"{confidence_expr} AS confidence",
        f"try_divide({confidence_expr}, try_divide(consequent_count, {basket_total})) AS lift",
    )


def derive_rules_per_threshold(itemsets: Itemsets, grid: ThresholdGrid) -> DataFrame:
    """Derive the rules for each threshold pair, reusing itemsets mined once at the lowest support."""
    thresholds_sql = ", ".join(
        f"({support!r}D, {confidence!r}D)" for support, confidence in grid.pairs()
    )
    rules = derive_rules(itemsets, min(grid.confidences)).drop("basket_count")
    with_thresholds = rules.selectExpr(
        f"inline(array({thresholds_sql})) AS (min_support, min_confidence)", "*"
    )
    return with_thresholds.filter(
        "support >= min_support AND confidence >= min_confidence"
    )


def count_rules_per_threshold(rules: DataFrame, grid: ThresholdGrid) -> DataFrame:
    """Count the rules and their distinct itemsets for each threshold pair. Pairs with no rules get counts of 0."""
    thresholds = create_small_table(
        rules.sparkSession, grid.pairs(), "min_support DOUBLE, min_confidence DOUBLE"
    )
    rule_itemsets = rules.selectExpr(
        *THRESHOLD_COLUMNS, f"{_RULE_ITEMSET_SQL} AS items"
    ).unionByName(thresholds, allowMissingColumns=True)
    return rule_itemsets.groupBy(*THRESHOLD_COLUMNS).agg(
        F.count_distinct("items").alias("itemset_count"),
        F.count("items").alias("rule_count"),
    )


def suggest_items(
    baskets: DataFrame, key: str, rules: DataFrame, count: int
) -> DataFrame:
    """Recommend up to `count` items not already in each basket, ranked by the highest confidence of a matching rule."""
    rules = rules.filter("size(antecedent) > 0 AND size(consequent) = 1")
    rules = materialize(
        rules.selectExpr("antecedent", "consequent[0] AS item", "confidence")
    )
    suggestions, num_blocks = map_with_model_blocks(
        BlockedTable(baskets.select(key, "items"), key, BASKETS_PER_BLOCK),
        BlockedTable(rules, "antecedent", SETS_PER_BLOCK),
        partial(_top_missing_items, key=key, count=count),
        f"{baskets.select(key).schema.toDDL()}, item_rank INT, item STRING, confidence DOUBLE",
    )
    if num_blocks == 1:
        return suggestions
    deduplicated = suggestions.groupBy(key, "item").agg(
        F.max("confidence").alias("confidence")
    )
    order_by = [ranking_key("confidence").desc(), "item"]
    return top_n_per_group(deduplicated, [key], order_by, count, "item_rank").select(
        suggestions.columns
    )


def _top_missing_items(
    baskets: ArrowData, rules: pa.Table, key: str, count: int
) -> ColumnBatches:
    # Sort ascending so that higher-confidence rules overwrite lower ones. The sorted vocabulary breaks ties by item name.
    rules = rules.sort_by("confidence")
    vocabulary = (
        pa.chunked_array(
            rules["item"].chunks + pc.list_flatten(rules["antecedent"]).chunks
        )
        .unique()
        .sort()
    )
    antecedents = encode_itemsets(rules, "antecedent", vocabulary)
    consequents = pc.index_in(rules["item"], vocabulary).to_numpy()
    for row_slice in iter_row_slices(baskets.num_rows, len(vocabulary)):
        item_matrix = build_item_matrix(baskets[row_slice], vocabulary)
        confidences = np.zeros(item_matrix.shape)
        for antecedent, consequent, confidence in zip(
            antecedents, consequents, column(rules, "confidence")
        ):
            confidences[consequent, item_matrix[antecedent].all(axis=0)] = confidence
        scores = np.ascontiguousarray(np.where(item_matrix, 0, confidences).T)
        top_indices = top_k_indices(scores, count)
        basket_indices, ranks = np.nonzero(
            np.take_along_axis(scores, top_indices, axis=1)
        )
        item_codes = top_indices[basket_indices, ranks]
        yield [
            baskets[key][row_slice].take(basket_indices),
            ranks + 1,
            vocabulary.take(item_codes),
            scores[basket_indices, item_codes],
        ]
