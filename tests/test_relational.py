"""Tests for joins, ranking, sampling and batch aggregation."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column
from sluicebox.operators.blocks import sum_over_batches
from sluicebox.operators.joins import fill_template, lookup_join
from sluicebox.operators.ranking import add_row_numbers, top_n_per_group
from sluicebox.operators.sampling import assign_folds, exact_sample, threshold_sample
from sluicebox.storage import materialize
from tests.comparing import get_physical_plan, collect_sorted_rows


def digest(key: int, seed: int) -> str:
    return hashlib.md5(f"{key}:{seed}".encode()).hexdigest()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_across_tasks(
    spark, table, without_broadcasts, how
):
    facts_df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, nullif(id % 500, 0), 1) AS key"
    )
    lookup_df = table(
        "key BIGINT, name STRING",
        [(1, "hot"), (3, "cold"), (900, "unused"), (None, "nobody")],
    )
    joined_df = lookup_join(facts_df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(F.broadcast(lookup_df), "key", how)
    )
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_join_broadcasts_only_within_threshold(spark):
    facts_df = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, spark.range(10), "id")
    )
    large_df = materialize(
        spark.range(500_000).selectExpr("id", "sha2(string(id), 256) AS payload")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(spark.range(5_000_000), large_df, "id", "left")
    )


@pytest.mark.parametrize(
    "payload", ["wide", "array(array(wide))", "struct(wide)", "map(1, wide)"]
)
def test_lookup_join_uses_uncompressed_size_for_broadcast_threshold(spark, payload):
    df = spark.range(100_000).selectExpr("id", "repeat('x', 1000) AS wide")
    compressible_df = materialize(df.selectExpr("id", f"{payload} AS payload"))
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(spark.range(10**9), compressible_df, "id", "left")
    )


def test_lookup_join_evaluates_fact_table_once(spark, without_broadcasts):
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_count.add(batch.num_rows)
            yield batch

    facts_df = spark.range(1_000).mapInArrow(count_rows, "id BIGINT")
    assert (
        lookup_join(
            lookup_join(facts_df, spark.range(10), "id", "left"), spark.range(20), "id"
        ).count()
        == 20
    )
    assert row_count.value == 1_000


def test_fill_template_preserves_template_rows_and_columns(table):
    template_df = table(
        "id INT, answer STRING, note STRING",
        [(1, None, "a"), (2, "old", "b"), (3, "old", "c")],
    )
    values_df = table(
        "id INT, answer STRING, extra INT",
        [(1, "new", 0), (3, None, 0), (4, "stray", 0)],
    )
    assert collect_sorted_rows(fill_template(template_df, values_df, "id")) == [
        (1, "new", "a"),
        (2, "old", "b"),
        (3, None, "c"),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS side"),
        ["side"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1_000).selectExpr("id", "IF(id < 900, 0, id % 3) AS part")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        global_df = add_row_numbers(df, [F.desc("id")], "number")
        grouped_df = add_row_numbers(df, ["id"], "number", within=["part"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(row.number == 1_000 - row.id for row in global_df.collect())
    group_counts = Counter()
    for _, group, row_number in collect_sorted_rows(
        grouped_df.select("id", "part", "number")
    ):
        group_counts[group] += 1
        assert row_number == group_counts[group]


@pytest.mark.parametrize(
    "keys, share, size",
    [(0, 0.25, 0), (2, 0.25, 0), (6, 0.25, 2), (10, 0.25, 2), (7, 1.0, 7)],
)
def test_exact_sample_size_rounds_half_to_even(spark, keys, share, size):
    sample_df = exact_sample(spark.range(keys), "id", share, seed=1)
    assert {row.id for row in sample_df.collect()} == set(
        sorted(range(keys), key=lambda key: digest(key, 1))[:size]
    )


def test_exact_sample_refines_oversized_hash_buckets_and_counts_distinct_keys(
    spark, monkeypatch
):
    monkeypatch.setattr("sluicebox.operators.sampling.SORTED_KEY_LIMIT", 1)
    df = spark.range(30_000).selectExpr("least(id, 19999) AS id")
    expected = sorted(range(20_000), key=lambda key: digest(key, 5))[:6_000]
    assert {row.id for row in exact_sample(df, "id", 0.3, seed=5).collect()} == set(
        expected
    )


def test_threshold_sample_keeps_keys_with_hash_below_threshold(spark):
    sampled_ids = {
        row.id
        for row in threshold_sample(spark.range(500), "id", 0.25, seed=1).collect()
    }
    assert sampled_ids == {key for key in range(500) if digest(key, 1)[0] in "0123"}


def test_folds_are_balanced_per_stratum_and_independent_of_row_order(spark):
    df = spark.range(103).selectExpr(
        "id", "IF(id < 3, 'rare', string(id % 2)) AS class"
    )
    assignments = collect_sorted_rows(
        assign_folds(df, ["id"], 5, seed=1, strata=["class"])
    )
    fold_sizes = Counter((stratum, fold) for _, stratum, fold in assignments)
    for stratum in ("rare", "0", "1"):
        assert np.ptp([fold_sizes[stratum, fold] for fold in range(5)]) <= 1
    assert assignments == collect_sorted_rows(
        assign_folds(df.orderBy(F.desc("id")), ["id"], 5, seed=1, strata=["class"])
    )


def test_sum_over_batches_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.blocks.SUM_FAN_IN", 3)
    df = spark.range(0, 100, numPartitions=20).filter("id >= 10")
    total = sum_over_batches(
        df, lambda batch: np.array([column(batch, "id").sum(), batch.num_rows], float)
    )
    assert total.tolist() == [sum(range(10, 100)), 90]
