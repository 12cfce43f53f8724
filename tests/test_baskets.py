import math
import random
from collections import Counter
from itertools import combinations

import pytest

from sluicebox.operators.baskets.building import build_baskets
from sluicebox.operators.baskets.itemsets import frequent_itemsets
from sluicebox.operators.baskets.rules import ThresholdGrid, derive_rules, suggest_items
from sluicebox.plans.shop import queries, sql
from sluicebox.plans.shop.job import BasketSettings, run_basket_job
from sluicebox.sources.tables import read_stored_table, read_manifest_details
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def make_random_baskets() -> list[list[str]]:
    rng = random.Random(3)
    item_probabilities = dict(
        zip("abcdefghi", [0.9, 0.6, 0.5, 0.4, 0.4, 0.3, 0.1, 0.05, 0.01])
    )
    return [
        [
            "bag",
            *(
                item
                for item, probability in item_probabilities.items()
                if rng.random() < probability
            ),
        ]
        for _ in range(300)
    ]


def test_baskets_combine_columns_as_strings_and_require_a_purchased_item(table):
    rows = [(1, "3", 3), (1, "b", None), (1, "b", 4), (2, None, 5), (None, "x", 1)]
    order_lines_df = table("id INT, name STRING, day INT", rows)
    assert collect_sorted_rows(
        build_baskets(order_lines_df, "id", ["name", "day"])
    ) == [(1, ["3", "4", "b"])]


@pytest.mark.parametrize("max_size", [None, 2])
@pytest.mark.parametrize(
    "limit, value",
    [
        ("SHARED_PASS_LIMIT", 20_000),
        ("SHARED_PASS_LIMIT", 0),
        ("CANDIDATES_PER_PASS", 20),
    ],
)
def test_frequent_itemsets_match_brute_force_regardless_of_pass_limits(
    table, monkeypatch, limit, value, max_size
):
    monkeypatch.setattr(f"sluicebox.operators.baskets.itemsets.{limit}", value)
    baskets = make_random_baskets()
    counts = Counter()
    for basket in baskets:
        for size in range(max_size or len(basket)):
            counts.update(combinations(sorted(basket), size + 1))
    itemsets = frequent_itemsets(
        table("items ARRAY<STRING>", zip(baskets)), 0.07, max_size
    )
    assert collect_sorted_rows(itemsets.table) == sorted(
        (list(items), count) for items, count in counts.items() if count >= 21
    )


def test_rules_include_empty_antecedents_and_multi_item_consequents(table):
    itemsets = frequent_itemsets(
        table("items ARRAY<STRING>", zip([["a", "b", "c"]] * 2 + [["a"], ["d"]])), 0.5
    )
    rules = derive_rules(itemsets, 0.5).collect()
    metrics_by_rule = {
        ("".join(rule.antecedent), "".join(rule.consequent)): rule[3:] for rule in rules
    }
    assert metrics_by_rule["", "abc"] == (0.5, 0.5, 1.0)
    assert metrics_by_rule["a", "bc"] == pytest.approx((0.5, 2 / 3, 4 / 3))
    assert len(metrics_by_rule) == 3 + 3 * 3 + 7


@pytest.mark.parametrize(
    "name", ["basket_rule_suggestions", "rules_on_unsampled_orders"]
)
def test_large_rule_sets_are_applied_in_blocks(spark, odd_dir, monkeypatch, name):
    for module in ("itemsets", "rules"):
        monkeypatch.setattr(f"sluicebox.operators.baskets.{module}.SETS_PER_BLOCK", 300)
        monkeypatch.setattr(
            f"sluicebox.operators.baskets.{module}.BASKETS_PER_BLOCK", 1_000
        )
    assert_same_rows(
        getattr(queries, name)(spark, odd_dir).toArrow(),
        run_sql(getattr(sql, name.upper()), odd_dir),
    )


def test_suggests_items_for_very_large_basket(table):
    large_basket = ["a", *map(str, range(200_000))]
    baskets_df = table(
        "id INT, items ARRAY<STRING>", enumerate([large_basket, *[["a", "b"]] * 9])
    )
    rules_df = derive_rules(frequent_itemsets(baskets_df, 0.5), 0.5)
    assert collect_sorted_rows(suggest_items(baskets_df, "id", rules_df, 3)) == [
        (0, 1, "b", 0.9)
    ]


def test_estimated_supports_are_within_tolerance(spark, medium_dir):
    baskets = [
        set(items)
        for items in run_sql(sql.ORDER_BASKETS, medium_dir)["items"].to_pylist()
    ]
    estimates = {
        tuple(items): estimate
        for items, estimate in queries.frequent_itemsets_approx(
            spark, medium_dir
        ).collect()
    }

    def compute_tolerance(support: float) -> float:
        return max(0.0005, 10 * math.sqrt(support / len(baskets)))

    for items, estimate in estimates.items():
        support = sum(map(set(items).issubset, baskets)) / len(baskets)
        assert abs(estimate - support) <= compute_tolerance(support)
    for exact_row in run_sql(sql.FREQUENT_ITEMSETS, medium_dir).to_pylist():
        assert tuple(exact_row["items"]) in estimates or exact_row[
            "support"
        ] <= 0.005 + compute_tolerance(exact_row["support"])


def test_resuming_with_new_thresholds_reruns_only_mining(spark, small_dir, tmp_path):
    def run_and_get_versions(confidence: float, resume: bool) -> list[str]:
        settings = BasketSettings(
            item_columns=["department"],
            thresholds=ThresholdGrid([0.2, 1], [confidence]),
        )
        run_basket_job(spark, small_dir, str(tmp_path), settings, resume)
        return [
            read_manifest_details(spark, f"{tmp_path}/{stage}")["version"]
            for stage in ("baskets", "rules")
        ]

    initial_versions = run_and_get_versions(0.5, resume=False)
    resumed_versions = run_and_get_versions(0.6, resume=True)
    assert (
        initial_versions[0] == resumed_versions[0]
        and initial_versions[1] != resumed_versions[1]
    )
    low_support_row, high_support_row = collect_sorted_rows(
        read_stored_table(spark, f"{tmp_path}/rule_counts")
    )
    assert (
        low_support_row[3] == read_stored_table(spark, f"{tmp_path}/rules").count() > 0
    )
    assert high_support_row == (1.0, 0.6, 0, 0)


def test_validating_rules_on_unsampled_orders_does_not_shuffle_stored_baskets(
    spark, odd_dir, monkeypatch
):
    original_frequent_itemsets = queries.mining.frequent_itemsets
    original_recount = queries.mining.recount
    captured_dfs = []
    monkeypatch.setattr(
        queries.mining,
        "frequent_itemsets",
        lambda *args: captured_dfs.append(args[0]) or original_frequent_itemsets(*args),
    )
    monkeypatch.setattr(
        queries.mining,
        "recount",
        lambda *args: captured_dfs.append(args[1]) or original_recount(*args),
    )
    actual = queries.rules_on_unsampled_orders(spark, odd_dir).toArrow()
    assert len(captured_dfs) == 2 and not any(
        "Exchange" in get_physical_plan(baskets_df) for baskets_df in captured_dfs
    )
    assert_same_rows(actual, run_sql(sql.RULES_ON_UNSAMPLED_ORDERS, odd_dir))
