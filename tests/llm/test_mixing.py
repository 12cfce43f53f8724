"""Tests for source targets against a naive reference, and for the balance and unbiasedness of cube sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicebox.llm.mixing import cube
from sluicebox.llm.mixing.sample import TrainingMix
from sluicebox.llm.mixing.targets import weights_by_name
from sluicebox.llm.queries import balanced_source_mix
from tests.comparing import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def compute_reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in weights
            if scale * weights[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def make_heavy_tailed_loads(count: int) -> np.ndarray:
    sizes = np.sort(np.random.default_rng(1).lognormal(4, 1, count).round())[::-1]
    return np.column_stack([sizes, np.ones(count)])


def test_flight_phase_preserves_both_balancing_totals():
    loads = make_heavy_tailed_loads(5_000)
    probabilities = np.random.default_rng(2).random(5_000)
    updated_probabilities = cube.run_flight_phase(
        probabilities, loads, 2, np.random.default_rng(3)
    )
    assert cube.is_undecided(updated_probabilities).sum() <= 2
    assert updated_probabilities @ loads == pytest.approx(probabilities @ loads)


def test_sampling_preserves_inclusion_probabilities():
    loads = make_heavy_tailed_loads(120)
    probabilities = np.tile([0.1, 0.5, 0.8], 40)
    rng = np.random.default_rng(4)
    samples = np.array(
        [
            cube.finalize_sample(
                cube.run_flight_phase(probabilities, loads, 16, rng), loads, rng
            )
            for _ in range(1_000)
        ]
    )
    assert not cube.is_undecided(samples).any()
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.06
    independent_totals = (rng.random(samples.shape) < probabilities) @ loads
    assert ((samples @ loads).std(axis=0) < independent_totals.std(axis=0) / 5).all()


def test_sampled_source_sizes_are_close_to_targets(spark, corpus, corpus_dir):
    doc_sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split()) for row in corpus
    }
    source_sizes = Counter()
    mix_rows = balanced_source_mix(spark, corpus_dir).collect()
    for row in corpus:
        source_sizes[row["source"]] += doc_sizes[row["doc_id"]]
    assert {row.doc_id: row.size for row in mix_rows} == doc_sizes and len(
        mix_rows
    ) == len(corpus)
    for source, target in compute_reference_targets(source_sizes).items():
        rows = [row for row in mix_rows if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == source_sizes[source]
            for row in rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_multilevel_sampling_of_skewed_source_meets_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("sluicebox.llm.mixing.sample.BLOCK_UNITS", 100)
    monkeypatch.setattr("sluicebox.llm.mixing.sample.OPEN_UNITS", 10)
    columns = (
        "id AS doc_id",
        "repeat('w ', 1 + pmod(hash(id), 200)) AS text",
        "IF(id % 4 = 0, 'b', 'a') AS source",
    )
    documents_df = spark.range(8_000).selectExpr(*columns)
    mix = TrainingMix(weights_by_name({"a": 1, "b": 1}), share=0.7)
    plan_df = mix.plan(documents_df)
    error_exprs = (
        F.expr("sum(size * copies) - first(target)"),
        F.expr("sum(copies - target / source_size)"),
    )
    for _, word_count_error, doc_count_error in (
        plan_df.groupBy("source").agg(*error_exprs).collect()
    ):
        assert abs(word_count_error) <= 100 and abs(doc_count_error) < 2
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        mix.plan(documents_df.orderBy(F.desc("text")).repartition(5))
    )


def test_mix_replicates_rows_and_drops_zero_weight_sources(table):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", None),
        (2, "e " * 100, "unwanted"),
        (3, None, "empty"),
    ]
    documents_df = with_conflicting_columns(
        table("doc_id INT, text STRING, source STRING", rows)
    )
    mixed_df = TrainingMix(
        weights_by_name({"unwanted": 0}, default=1), max_repeats=2
    ).apply(documents_df)
    assert mixed_df.columns == documents_df.columns
    assert (
        collect_sorted_rows(mixed_df.select("doc_id", "copies"))
        == [(None, "extra")] * 2 + [(1, "extra")] * 4
    )
