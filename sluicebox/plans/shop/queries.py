"""Market basket analysis queries over the shop tables in a data directory."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.baskets import itemsets as mining
from sluicebox.operators.baskets.building import build_baskets, build_product_baskets
from sluicebox.operators.baskets.rules import (
    ThresholdGrid,
    count_rules_per_threshold,
    derive_rules,
    evaluate_rules,
    derive_rules_per_threshold,
    suggest_items,
)
from sluicebox.operators.blocks import spread
from sluicebox.operators.joins import lookup_join
from sluicebox.plans.shop.job import (
    BasketSettings,
    join_lines_to_orders,
    prepare_baskets,
    read_catalogue,
    run_basket_job,
    sample_orders,
)
from sluicebox.sources.basket_csv import load_baskets, write_baskets
from sluicebox.sources.stages import StageRunner
from sluicebox.sources.tables import read_table, create_small_table, write_table
from sluicebox.storage import materialize, resolve_output_folder

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.05


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "order_products"), "order_id")


def basket_rules_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine product association rules from a 25% order sample for 20 support/confidence threshold pairs."""
    return run_basket_job(spark, data_dir, resolve_output_folder(spark, output_dir))


def basket_weekday_rules_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the basket job with the weekday as an extra item, to find what sells on which day."""
    settings = BasketSettings(item_columns=("product_name", "order_dow"))
    return run_basket_job(
        spark, data_dir, resolve_output_folder(spark, output_dir), settings
    )


def basket_stages_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each stage's action and row count for a run stopped after `lines`, a resumed run and a rebuild."""
    folder = resolve_output_folder(spark, output_dir)
    report_rows = []
    for run_no, (stop_after, rebuild) in enumerate(
        [(2, False), (None, False), (None, True)], start=1
    ):
        runner = StageRunner(spark, folder, rebuild)
        tables = list(
            islice(
                prepare_baskets(spark, data_dir, runner, BasketSettings()), stop_after
            )
        )
        report_rows += [
            (run_no, *stage_action, df.count())
            for stage_action, df in zip(runner.actions.items(), tables)
        ]
    return create_small_table(
        spark, report_rows, "run_no INT, stage STRING, action STRING, row_count BIGINT"
    )


def order_sample(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.25,
    seed: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return a deterministic sample containing exactly the fraction `share` of the orders."""
    sample = sample_orders(read_table(spark, data_dir, "shop_orders"), share, seed)
    return write_table(sample, f"{resolve_output_folder(spark, output_dir)}/sample")


def sampled_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of the sampled orders, with each order's weekday."""
    lines = read_table(spark, data_dir, "order_products")
    return join_lines_to_orders(lines, order_sample(spark, data_dir), ["order_dow"])


def described_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order line with its customer, weekday, product, aisle and department (null if unmatched)."""
    lines = read_table(spark, data_dir, "order_products")
    orders = (
        read_table(spark, data_dir, "shop_orders")
        .select("order_id", "user_id", "order_dow")
        .distinct()
    )
    catalogue_columns = ["product_name", "aisle", "department"]
    lines_with_orders = lookup_join(lines, orders, "order_id", "left")
    enriched = lookup_join(
        lines_with_orders,
        read_catalogue(spark, data_dir, catalogue_columns),
        "product_id",
        "left",
    )
    return enriched.select(*lines.columns, "user_id", "order_dow", *catalogue_columns)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product names in each order."""
    return build_product_baskets(
        _read_order_lines(spark, data_dir), read_table(spark, data_dir, "products")
    )


def baskets_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the baskets through CSV, one field per item set, as a downstream consumer would read them."""
    folder = resolve_output_folder(spark, output_dir)
    write_baskets(order_baskets(spark, data_dir), f"{folder}/baskets.csv")
    return load_baskets(spark, f"{folder}/baskets.csv", folder).table


def customer_department_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct departments and order weekdays as one basket, with their order count."""
    departments = read_catalogue(spark, data_dir, ["department"]).dropna()
    orders = (
        read_table(spark, data_dir, "shop_orders")
        .select("order_id", "user_id", "order_dow")
        .distinct()
    )
    baskets = build_baskets(
        lookup_join(_read_order_lines(spark, data_dir), departments, "product_id"),
        "order_id",
        ["department"],
    )
    # Both sides have one row per order, so customers with many orders do not skew the join.
    customer_items = baskets.join(orders, "order_id").selectExpr(
        "user_id", "posexplode(array_append(items, string(order_dow))) AS (place, item)"
    )
    return customer_items.groupBy("user_id").agg(
        F.expr("sort_array(collect_set(item)) AS items"),
        F.expr("count_if(place = 0) AS order_count"),
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product itemsets that occur in at least 0.5% of all baskets."""
    return mining.frequent_itemsets(
        order_baskets(spark, data_dir), MIN_SUPPORT
    ).with_support()


def frequent_itemsets_approx(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return frequent product itemsets with support estimated from a sample of the baskets."""
    product_names = read_catalogue(spark, data_dir, ["product_name"]).dropna()
    lines = lookup_join(
        read_table(spark, data_dir, "order_products"), product_names, "product_id"
    )
    sample = spread(mining.sample_for_estimates(lines, "order_id", seed), "order_id")
    itemsets = mining.frequent_itemsets(
        build_baskets(sample, "order_id", ["product_name"]), MIN_SUPPORT
    )
    return itemsets.with_support().selectExpr("items", "support AS estimated_support")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product association rules with support, confidence and lift over all baskets."""
    return derive_rules(
        mining.frequent_itemsets(order_baskets(spark, data_dir), MIN_SUPPORT),
        MIN_CONFIDENCE,
    )


def rule_count_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules for each of 20 support/confidence pairs, to help tune the thresholds."""
    grid = ThresholdGrid()
    itemsets = mining.frequent_itemsets(
        order_baskets(spark, data_dir), min(grid.supports)
    )
    return count_rules_per_threshold(derive_rules_per_threshold(itemsets, grid), grid)


def aisle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules between aisles, using higher thresholds because aisle baskets are dense."""
    lines = lookup_join(
        _read_order_lines(spark, data_dir),
        read_catalogue(spark, data_dir, ["aisle"]),
        "product_id",
    )
    itemsets = mining.frequent_itemsets(
        build_baskets(lines, "order_id", ["aisle"]), min_support=0.01
    )
    return derive_rules(itemsets, min_confidence=0.3)


def rules_on_unsampled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from the 25% order sample and compare their metrics on the sample and the holdout orders."""
    sampled_orders = order_sample(spark, data_dir).selectExpr(
        "order_id", "true AS is_sampled"
    )
    all_orders = read_table(spark, data_dir, "shop_orders").selectExpr(
        "order_id", "false AS is_sampled"
    )
    sample_flags = (
        all_orders.unionByName(sampled_orders)
        .groupBy("order_id")
        .agg(F.max("is_sampled").alias("is_sampled"))
    )
    # The hash join reuses the baskets' partitioning, so flagging them needs no extra shuffle or sort of the baskets.
    baskets = materialize(
        order_baskets(spark, data_dir).join(
            sample_flags.hint("shuffle_hash"), "order_id"
        )
    )
    itemsets = mining.frequent_itemsets(baskets.filter("is_sampled"), MIN_SUPPORT)
    rules = derive_rules(itemsets, MIN_CONFIDENCE).selectExpr(
        "antecedent",
        "consequent",
        "support AS sample_support",
        "confidence AS sample_confidence",
    )
    evaluated_rules = evaluate_rules(
        rules, mining.recount(itemsets, baskets.filter("NOT is_sampled"), "order_id")
    )
    return evaluated_rules.selectExpr(
        *rules.columns,
        "support AS rest_support",
        "confidence AS rest_confidence",
        "lift AS rest_lift",
    )


def basket_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend up to three products not already in each basket."""
    baskets = materialize(order_baskets(spark, data_dir))
    rules = derive_rules(mining.frequent_itemsets(baskets, MIN_SUPPORT), MIN_CONFIDENCE)
    return suggest_items(baskets, "order_id", rules, count=3)
