"""Streaming jobs that maintain the order sample, baskets and pairwise association rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.baskets.building import merge_by_bucket, build_product_baskets
from sluicebox.operators.baskets.itemsets import (
    Itemsets,
    count_pairs,
    min_support_count,
)
from sluicebox.operators.baskets.rules import derive_rules
from sluicebox.operators.blocks import spread
from sluicebox.operators.joins import sum_by
from sluicebox.operators.sampling import threshold_sample
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import create_small_table
from sluicebox.storage import materialize
from sluicebox.streaming.tables import UniqueKeyTable, SnapshotTable, BucketedMergeTable

_BASKETS_SCHEMA = "order_id BIGINT, items ARRAY<STRING>"
# The row with a null `item` holds the total basket count.
_ITEM_COUNTS_SCHEMA = "item STRING, basket_count BIGINT"
# A row with a null `second` marks `first` as a tracked item.
_PAIR_COUNTS_SCHEMA = "first STRING, second STRING, basket_count BIGINT"
_PAIR_COLUMNS = ["first", "second"]
_RULES_SCHEMA = "antecedent STRING, consequent STRING, basket_count BIGINT, support DOUBLE, confidence DOUBLE, lift DOUBLE"


class LiveOrderSample:
    """Samples approximately `share` of incoming orders into `sample`, dropping duplicates however late they arrive.

    Deduplication happens in the table merge, so executors hold no state for previously seen IDs.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, share: float = 0.25, seed: int = 1
    ):
        self._share, self._seed = share, seed
        self._sample = BucketedMergeTable(
            spark,
            f"{output_dir}/sample",
            SCHEMAS["shop_orders"],
            "order_id",
            lambda rows: rows.distinct(),
        )

    def update(self, orders: DataFrame, batch_id: int) -> None:
        self._sample.add(
            batch_id,
            threshold_sample(orders, "order_id", self._share, self._seed).distinct(),
        )

    def read(self) -> DataFrame:
        return self._sample.read()


class LiveBaskets:
    """Merges incoming order lines into the `baskets` table."""

    def __init__(self, products: DataFrame, output_dir: str):
        self._products = products
        merge_fn = partial(merge_by_bucket, key="order_id")
        self._baskets = UniqueKeyTable(
            products.sparkSession,
            f"{output_dir}/baskets",
            _BASKETS_SCHEMA,
            "order_id",
            merge_fn,
        )

    def merge(
        self, order_lines: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a batch and return the affected buckets' baskets before and after, including unchanged ones."""
        return self._baskets.revise(
            batch_id,
            build_product_baskets(spread(order_lines, "order_id"), self._products),
        )

    def update(self, order_lines: DataFrame, batch_id: int) -> None:
        self.merge(order_lines, batch_id)

    def read(self) -> DataFrame:
        return self._baskets.read()


class LivePairRules:
    """Maintains pairwise association `rules` between products from running counts.

    Each batch retracts its baskets' previous contributions and adds their current contents. Pairs are
    counted only among tracked items: those with at least half the minimum support at the last full recount.
    The number of tracked items is bounded by twice the mean basket size divided by the minimum support.
    A full recount is needed only when an untracked item becomes frequent.
    """

    def __init__(
        self,
        products: DataFrame,
        output_dir: str,
        min_support: float = 0.005,
        min_confidence: float = 0.05,
    ):
        spark = products.sparkSession
        self._min_support = min_support
        self._min_confidence = min_confidence
        self._orders = LiveBaskets(products, output_dir)
        self._items = SnapshotTable(
            spark, f"{output_dir}/item_counts", _ITEM_COUNTS_SCHEMA
        )
        self._pairs = SnapshotTable(
            spark, f"{output_dir}/pair_counts", _PAIR_COUNTS_SCHEMA
        )
        self._rules = SnapshotTable(spark, f"{output_dir}/rules", _RULES_SCHEMA)

    def update(self, order_lines: DataFrame, batch_id: int) -> None:
        basket_deltas = self._merge_lines(order_lines, batch_id)
        item_deltas = basket_deltas.selectExpr(
            "explode(array_append(items, NULL)) AS item", "sign AS basket_count"
        )
        counts = self._items.replace(
            sum_by(self._items.rows_before(batch_id).unionByName(item_deltas), ["item"])
        )
        total_baskets = (
            counts.filter("item IS NULL").agg(F.sum("basket_count")).first()[0] or 0
        )
        item_counts = counts.filter("item IS NOT NULL")
        min_count = min_support_count(self._min_support, total_baskets)
        pair_counts = self._pairs.replace(
            sum_by(
                self._count_pairs(basket_deltas, item_counts, min_count, batch_id),
                _PAIR_COLUMNS,
            )
        )

        itemsets = pair_counts.filter("second IS NOT NULL").selectExpr(
            "array(first, second) AS items", "basket_count"
        )
        itemsets = itemsets.unionByName(
            item_counts.selectExpr("array(item) AS items", "basket_count")
        )
        rules = derive_rules(
            Itemsets(itemsets.filter(f"basket_count >= {min_count}"), total_baskets),
            self._min_confidence,
        )
        scalar_columns = {side: F.get(side, 0) for side in ("antecedent", "consequent")}
        self._rules.replace(
            rules.filter("size(antecedent) = 1").withColumns(scalar_columns)
        )

    def read(self) -> DataFrame:
        return self._rules.read()

    def _merge_lines(self, order_lines: DataFrame, batch_id: int) -> DataFrame:
        """Update the baskets and return the rewritten ones as deltas: `sign` is -1 for old rows and 1 for new rows.

        Unchanged baskets cancel out, which is cheaper than the joins needed to filter them out.
        """
        before, after = self._orders.merge(order_lines, batch_id)
        return before.selectExpr("items", "-1L AS sign").unionByName(
            after.selectExpr("items", "1L AS sign")
        )

    def _count_pairs(
        self,
        basket_deltas: DataFrame,
        item_counts: DataFrame,
        min_count: int,
        batch_id: int,
    ) -> DataFrame:
        """Return rows that sum to the updated pair counts, covering every pair in at least `min_count` baskets."""
        candidates = item_counts.filter(f"2 * basket_count >= {min_count}").collect()
        previous_counts = self._pairs.rows_before(batch_id)
        tracked_items = {
            row["first"] for row in previous_counts.filter("second IS NULL").collect()
        }
        if all(
            row.item in tracked_items
            for row in candidates
            if row.basket_count >= min_count
        ):
            return previous_counts.unionByName(
                count_pairs(basket_deltas, tracked_items, "sign")
            )

        tracked_items = [row.item for row in candidates]
        marker_rows = create_small_table(
            basket_deltas.sparkSession,
            [(item, None, 0) for item in tracked_items],
            _PAIR_COUNTS_SCHEMA,
        )
        return marker_rows.unionByName(
            count_pairs(
                self._orders.read().selectExpr("*", "1 AS sign"), tracked_items, "sign"
            )
        )
