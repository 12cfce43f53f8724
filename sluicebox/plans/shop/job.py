"""The market basket job: sample orders, group their line items into baskets and mine association rules."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.baskets.building import build_baskets
from sluicebox.operators.baskets.itemsets import frequent_itemsets
from sluicebox.operators.baskets.rules import (
    THRESHOLD_COLUMNS,
    ThresholdGrid,
    count_rules_per_threshold,
    derive_rules_per_threshold,
)
from sluicebox.operators.blocks import spread
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.sampling import exact_sample
from sluicebox.sources.stages import StageRunner
from sluicebox.sources.tables import read_table
from sluicebox.storage import scratch_scope


@dataclass(frozen=True)
class BasketSettings:
    """Job settings. `item_columns` may come from the order line, order, product, aisle or department tables."""

    sample_share: float = 0.25
    seed: int = 1
    basket_key: str = "order_id"
    item_columns: Sequence[str] = ("product_name",)
    thresholds: ThresholdGrid = ThresholdGrid()


def sample_orders(orders_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample exactly `fraction` of the orders and drop duplicate rows."""
    return exact_sample(
        spread(orders_df, "order_id"), "order_id", fraction, seed
    ).distinct()


def join_lines_to_orders(
    lines_df: DataFrame, orders_df: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Inner join order lines to `orders_df`, which must be deduplicated, adding `order_columns`."""
    joined_df = lookup_join(
        lines_df, orders_df.select("order_id", *order_columns), "order_id"
    )
    return joined_df.select(*lines_df.columns, *order_columns)


def read_catalogue(
    spark: SparkSession, data_dir: str, requested_columns: Sequence[str]
) -> DataFrame:
    """Read `product_id` and any `requested_columns` that describe a product, its aisle or its department."""
    catalogue_df = read_table(spark, data_dir, "products")
    for name in ("aisle", "department"):
        if name in requested_columns:
            catalogue_df = lookup_join(
                catalogue_df,
                read_table(spark, data_dir, f"{name}s"),
                f"{name}_id",
                "left",
            )
    return catalogue_df.select(
        [
            name
            for name in dict.fromkeys(["product_id", *requested_columns])
            if name in catalogue_df.columns
        ]
    )


def prepare_baskets(
    spark: SparkSession, data_dir: str, stages: StageRunner, settings: BasketSettings
) -> Iterator[DataFrame]:
    """Run the `sample`, `lines` and `baskets` stages, yielding each output table as its stage completes."""
    requested_columns = [settings.basket_key, *settings.item_columns]

    def compute_sample() -> DataFrame:
        return sample_orders(
            read_table(spark, data_dir, "shop_orders"),
            settings.sample_share,
            settings.seed,
        )

    sample_df = stages.table(
        "sample",
        compute_sample,
        {"data": data_dir, "share": settings.sample_share, "seed": settings.seed},
    )
    yield sample_df

    order_columns = [
        name
        for name in sample_df.columns
        if name != "order_id" and name in ("order_dow", *requested_columns)
    ]

    def compute_lines() -> DataFrame:
        return join_lines_to_orders(
            read_table(spark, data_dir, "order_products"), sample_df, order_columns
        )

    lines_df = stages.table("lines", compute_lines, {"order_columns": order_columns})
    yield lines_df

    def compute_baskets() -> DataFrame:
        catalogue_df = read_catalogue(spark, data_dir, requested_columns)
        enriched_df = lookup_join(
            spread(lines_df, "order_id"), catalogue_df, "product_id"
        )
        return build_baskets(enriched_df, settings.basket_key, settings.item_columns)

    yield stages.table("baskets", compute_baskets, {"columns": requested_columns})


@scratch_scope()
def run_basket_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: BasketSettings = BasketSettings(),
    resume: bool = False,
) -> DataFrame:
    """Write the `sample`, `lines`, `baskets`, `rules` and `rule_counts` tables, and return the rules.

    All five are overwritten by default. With `resume`, tables that an earlier run completed with
    the same settings are reused, so changing the thresholds only reruns rule mining.
    """
    stages = StageRunner(spark, output_dir, rebuild=not resume)
    *_, baskets_df = prepare_baskets(spark, data_dir, stages, settings)
    grid = settings.thresholds

    def mine_rules() -> DataFrame:
        return derive_rules_per_threshold(
            frequent_itemsets(baskets_df, min(grid.supports)), grid
        )

    rules_df = stages.table(
        "rules", mine_rules, asdict(grid), partition_by=THRESHOLD_COLUMNS
    )
    stages.table("rule_counts", lambda: count_rules_per_threshold(rules_df, grid))
    return rules_df
