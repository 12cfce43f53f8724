from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.operators.baskets.building import merge_by_bucket
from sluicebox.operators.joins import sum_by
from sluicebox.plans.articles import queries as article_queries
from sluicebox.plans.income.models import TUNED_FOREST
from sluicebox.plans.income.queries import income_prediction_job
from sluicebox.plans.movies import sql as movie_sql
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import read_table
from sluicebox.streaming.articles import (
    StreamingAnomalyScorer,
    StreamingTopicAssigner,
    StreamingVocabulary,
    fit_and_save_anomaly_model,
    fit_and_save_topic_model,
)
from sluicebox.streaming.feeds import start_foreach_batch, read_file_stream
from sluicebox.streaming.income import (
    StreamingIncomeClassifier,
    fit_and_save_forest_model,
)
from sluicebox.streaming.movies import LiveColdStartList, LiveRatings
from sluicebox.streaming.shop import LiveOrderSample, LivePairRules
from sluicebox.streaming.tables import (
    BATCH_IDS_PER_RUN,
    AppendOnlyTable,
    BucketedMergeTable,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

COUNTS_SCHEMA = "key BIGINT, n BIGINT"


def run_two_batches_with_replay(job, df) -> None:
    """Process `df` as two micro-batches, replaying the second to simulate a retry after a failure."""
    for batch_id in (0, 1, 1):
        job.update(df.filter(f"_metadata.row_index % 2 = {batch_id}"), batch_id)


def make_counts_table(spark, path) -> BucketedMergeTable:
    return BucketedMergeTable(
        spark, str(path), COUNTS_SCHEMA, "key", partial(sum_by, keys=["key"])
    )


def test_merge_table_retains_two_versions_and_exposes_unique_keys_after_restarts(
    spark, table, tmp_path
):
    assert (
        collect_sorted_rows(make_counts_table(spark, tmp_path / "counts").read()) == []
    )
    for batch_id in sorted([*range(7), 1, 2, 6]):
        _, previous_df = make_counts_table(spark, tmp_path / "counts").add(
            batch_id, table(COUNTS_SCHEMA, [(1, 1), (2, batch_id)])
        )
    assert collect_sorted_rows(previous_df) == [(1, 6), (2, 15)]
    assert pq.read_table(tmp_path / "counts", columns=["n"]).sort_by("n")[
        "n"
    ].to_pylist() == [7, 21]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 4
    )


def test_merge_rewrites_only_affected_buckets(spark, table, tmp_path):
    counts = make_counts_table(spark, tmp_path / "counts")
    counts.add(
        0, table(COUNTS_SCHEMA, [(run * BATCH_IDS_PER_RUN, 1) for run in range(30)])
    )
    initial_files = set(tmp_path.glob("counts/*/*.parquet"))
    counts.add(1, table(COUNTS_SCHEMA, [(0, 1)]))
    counts.add(2, table(COUNTS_SCHEMA, []))
    assert (
        len(initial_files) == 3
        and len(initial_files & set(tmp_path.glob("counts/*/*.parquet"))) == 2
    )
    assert [n for _, n in collect_sorted_rows(counts.read())] == [2] + [1] * 29


def test_append_is_idempotent_per_batch_id(spark, table, tmp_path):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), COUNTS_SCHEMA)
    for batch_id in (0, 1, 1):
        log.add(batch_id, table(COUNTS_SCHEMA, [(batch_id, 5)]))
    assert collect_sorted_rows(log.read()) == [(0, 5), (1, 5)]


def test_stream_resumes_after_post_write_failure_without_double_counting(
    spark, table, tmp_path
):
    source_dir = f"{tmp_path}/feed"
    output_dir = f"{tmp_path}/output"
    for doc_id, text in enumerate(["tea tea jam", "tea", None]):
        table(SCHEMAS["articles"], [(str(doc_id), text)]).write.mode("append").parquet(
            source_dir
        )
    articles = read_file_stream(spark, source_dir, "articles", files_per_batch=1)
    lexicon = table(SCHEMAS["word_lists"], [])

    def update_then_fail(batch_df, batch_id: int) -> None:
        StreamingVocabulary(lexicon, output_dir).update(batch_df, batch_id)
        assert batch_id == 0

    with pytest.raises(StreamingQueryException):
        start_foreach_batch(articles, output_dir, update_then_fail).awaitTermination()
    vocabulary = StreamingVocabulary(lexicon, output_dir)
    start_foreach_batch(articles, output_dir, vocabulary.update).awaitTermination()
    assert collect_sorted_rows(vocabulary.read()) == [
        ("jam", 1, 1, True),
        ("tea", 2, 3, True),
    ]


def test_order_sample_deduplicates_orders_redelivered_after_restart(
    spark, table, tmp_path
):
    for start_id in (0, 20):
        orders = table(
            SCHEMAS["shop_orders"],
            [(order_id, 1) for order_id in range(start_id, start_id + 40)],
        )
        orders.write.mode("append").parquet(f"{tmp_path}/feed")
        order_stream = read_file_stream(spark, f"{tmp_path}/feed", "shop_orders")
        job = LiveOrderSample(spark, str(tmp_path), share=1.0)
        start_foreach_batch(order_stream, str(tmp_path), job.update).awaitTermination()
    assert [row[0] for row in collect_sorted_rows(job.read())] == list(range(60))


def test_pair_rules_handle_late_order_lines_and_newly_frequent_items(table, tmp_path):
    products = table(SCHEMAS["products"], [(1, "bag"), (2, "jam"), (3, "tea")])
    job = LivePairRules(products, str(tmp_path), min_support=0.4, min_confidence=0.9)
    batches = [
        [*((order_id, 1) for order_id in range(10)), (0, 2), (1, 2), (2, 2), (9, 3)],
        [(0, 2), (3, 2), (3, None), (3, 99)],
        [(6, 3), (7, 3), (8, 3)],
    ]
    expected = [("jam", "bag", 4, 0.4, 1.0, 1.0), ("tea", "bag", 4, 0.4, 1.0, 1.0)]
    for batch_id in (0, 1, 1, 2):
        job.update(table(SCHEMAS["order_products"], batches[batch_id]), batch_id)
        assert collect_sorted_rows(job.read()) == expected[:batch_id]


def test_streaming_ratings_and_cold_start_list_match_batch(spark, odd_dir, tmp_path):
    ratings_job = LiveRatings(spark, str(tmp_path))
    cold_start_job = LiveColdStartList(
        read_table(spark, odd_dir, "movies"), str(tmp_path)
    )
    for job in (ratings_job, cold_start_job):
        run_two_batches_with_replay(job, read_table(spark, odd_dir, "movie_ratings"))
    assert_same_rows(
        ratings_job.read().toArrow(), run_sql(movie_sql.CURRENT_RATINGS, odd_dir)
    )
    assert_same_rows(
        cold_start_job.read().toArrow(), run_sql(movie_sql.COLD_START_LIST, odd_dir)
    )


def test_streaming_topic_assignments_match_batch(spark, small_dir, tmp_path):
    articles, lexicon = (
        read_table(spark, small_dir, name) for name in ("articles", "word_lists")
    )
    fit_and_save_topic_model(articles, lexicon, f"{tmp_path}/model")
    job = StreamingTopicAssigner(lexicon, f"{tmp_path}/model", str(tmp_path))
    run_two_batches_with_replay(job, articles)
    assert_same_rows(
        job.read().toArrow(), article_queries.article_kmeans(spark, small_dir).toArrow()
    )


def test_streaming_anomaly_scores_match_batch(spark, odd_dir, tmp_path):
    articles = read_table(spark, odd_dir, "articles")
    fit_and_save_anomaly_model(articles, f"{tmp_path}/model")
    job = StreamingAnomalyScorer(spark, f"{tmp_path}/model", str(tmp_path))
    run_two_batches_with_replay(job, articles)
    streaming_scores = job.read()
    batch_scores = article_queries.article_isolation_scores(spark, odd_dir)
    assert collect_sorted_rows(streaming_scores.drop("flagged")) == collect_sorted_rows(
        batch_scores.drop("mean_path")
    )
    batch_anomalies = article_queries.article_anomalies_job(spark, odd_dir)
    assert collect_sorted_rows(
        streaming_scores.filter("flagged").select("doc_id")
    ) == collect_sorted_rows(batch_anomalies.select("doc_id"))


def test_streaming_income_predictions_match_batch(spark, odd_dir, tmp_path):
    fit_and_save_forest_model(spark, odd_dir, f"{tmp_path}/model", TUNED_FOREST)
    job = StreamingIncomeClassifier(spark, f"{tmp_path}/model", str(tmp_path))
    run_two_batches_with_replay(job, read_table(spark, odd_dir, "income_test"))
    predictions = collect_sorted_rows(job.read())
    assert predictions == collect_sorted_rows(income_prediction_job(spark, odd_dir))
    assert (
        {row.record_id for row in job.refusals.read().collect()}
        == {row[0] for row in predictions if row[1]}
        >= {-2, -3}
    )


def test_pair_rules_avoid_order_id_join_and_do_not_double_count_unchanged_baskets(
    table, tmp_path, monkeypatch
):
    products = table(SCHEMAS["products"], [(1, "bag"), (2, "jam")])
    join_keys, original_join = [], type(products).join
    monkeypatch.setattr(
        type(products),
        "join",
        lambda *args: join_keys.append(args[2]) or original_join(*args),
    )
    job = LivePairRules(products, str(tmp_path), min_support=0.5, min_confidence=0.9)
    for batch_id, order_lines in enumerate(
        [[(0, 1), (0, 2), (1, 1), (2, 1), (5 * BATCH_IDS_PER_RUN, 1)], [(1, 2)]]
    ):
        job.update(table(SCHEMAS["order_products"], order_lines), batch_id)
    assert collect_sorted_rows(job.read()) == [("jam", "bag", 2, 0.5, 1.0, 1.0)]
    assert "order_id" not in join_keys


def test_merge_by_bucket_unions_items_across_batches_and_shards(table, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.baskets.building.BASKETS_PER_TASK", 3)
    rows = [
        (order_id, order_id % 2, items)
        for items in (["é", "b"], ["b", "Z", None])
        for order_id in range(-4, 9)
    ]
    rows += [(20, 0, []), (21, 1, None), (None, 0, ["b"])]
    merged = merge_by_bucket(
        table("order_id BIGINT, bucket INT, items ARRAY<STRING>", rows), "order_id"
    )
    assert collect_sorted_rows(merged) == [
        (order_id, order_id % 2, ["Z", "b", "é"]) for order_id in range(-4, 9)
    ]
