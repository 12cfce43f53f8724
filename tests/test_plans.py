"""Tests that physical plans avoid unnecessary reads and shuffles."""

import pytest

from sluicebox.operators.baskets.building import build_product_baskets
from sluicebox.operators.clustering.algorithms import LabelledVectors
from sluicebox.operators.clustering.vectors import VectorTable
from sluicebox.operators.recommend.cold_start import aggregate_centered_ratings
from sluicebox.operators.text.tagging import PosTagger, to_tagged_sequences
from sluicebox.operators.text.terms import PLAIN_ANALYZER, expand_contractions
from sluicebox.operators.text.weighting import Vectorizer
from sluicebox.sources.tables import read_table
from sluicebox.streaming.shop import LiveBaskets
from sluicebox.streaming.tables import SnapshotTable
from tests.comparing import get_physical_plan, collect_sorted_rows


@pytest.fixture
def read(spark, small_dir):
    return lambda name: read_table(spark, small_dir, name)


def test_baskets_are_partially_aggregated_before_single_shuffle(read):
    plan = get_physical_plan(
        build_product_baskets(read("order_products"), read("products"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_collect_set")
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan


def test_rating_centering_pushes_down_filter_and_avoids_window(read):
    plan = get_physical_plan(aggregate_centered_ratings(read("movie_ratings")))
    assert "LessThan(rating,Infinity)" in plan
    assert "Window" not in plan and "rated_at" not in plan


def test_term_counting_avoids_python_udfs_and_shuffles_documents_once(read):
    plan = get_physical_plan(Vectorizer().count(read("articles"), read("word_lists")))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange hashpartitioning(doc_id") == 1


def test_plain_analyzer_tokenises_once(read):
    assert (
        get_physical_plan(
            Vectorizer(words=PLAIN_ANALYZER).count(read("documents"))
        ).count("regexp_extract_all")
        == 1
    )


def test_expand_contractions_sizes_partitions_by_text_bytes(read, monkeypatch):
    articles_df = read("articles")
    lexicon_df = read("word_lists")
    expected = collect_sorted_rows(expand_contractions(articles_df, lexicon_df))
    total_bytes = articles_df.selectExpr("sum(octet_length(text))").first()[0]
    monkeypatch.setattr(
        "sluicebox.operators.text.terms.TEXT_BYTES_PER_TASK", total_bytes // 11 + 1
    )
    expanded_df = expand_contractions(articles_df, lexicon_df)
    assert (
        expanded_df.rdd.getNumPartitions() == 11
        and collect_sorted_rows(expanded_df) == expected
    )


def test_tagging_shuffles_only_token_arrays_and_rare_token_scores(read, monkeypatch):
    sentences_df = to_tagged_sequences(read("tagged_sentences"))
    lexicon_df = read("word_lists")
    tagger = PosTagger.fit(sentences_df, lexicon_df)
    tagged_df = tagger.tag(sentences_df, lexicon_df, "sentence_id")
    assert (
        "Exchange hashpartitioning"
        not in get_physical_plan(tagged_df).partition("Generate posexplode(tokens")[0]
    )
    monkeypatch.setattr("sluicebox.operators.text.tagging.COMMON_TOKENS", 20)
    assert collect_sorted_rows(
        tagger.tag(sentences_df, lexicon_df, "sentence_id")
    ) == collect_sorted_rows(tagged_df)


def test_vectors_are_shuffled_once_for_all_clustering_runs(table):
    rows = [(doc_id, ["a"], [1.0], [doc_id % 2, doc_id % 3]) for doc_id in range(6)]
    df = table(
        "doc_id BIGINT, terms ARRAY<STRING>, weights ARRAY<DOUBLE>, labels ARRAY<INT>",
        rows,
    )
    labelled = LabelledVectors(
        VectorTable.of_bags(df.drop("labels")).with_frame(df),
        [("kmeans", 2), ("kmeans", 3)],
    )
    plan = get_physical_plan(labelled.dealt_members())
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )
    assert collect_sorted_rows(labelled.dealt_members()) == collect_sorted_rows(
        labelled.members()
    )


def test_large_term_matrix_is_repartitioned_to_bound_task_size(read, monkeypatch):
    matrix = Vectorizer(words=PLAIN_ANALYZER).fit(read("articles"))
    expected = collect_sorted_rows(matrix.weights())
    monkeypatch.setattr(
        "sluicebox.operators.text.weighting.CELLS_PER_TASK",
        matrix.counts.count() // 7 + 1,
    )
    weights_df = matrix.weights()
    assert (
        weights_df.rdd.getNumPartitions() == 7
        and collect_sorted_rows(weights_df) == expected
    )


def test_streaming_baskets_are_merged_and_written_with_one_shuffle(
    read, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        SnapshotTable,
        "_replace_partitions",
        lambda _, rows, partition: plans.append(get_physical_plan(rows)),
    )
    LiveBaskets(read("products"), str(tmp_path)).update(read("order_products"), 0)
    assert plans[0].count("Exchange") == 1 and "Generate" not in plans[0]
