"""End-to-end tests that run jobs through the CLI and check their output files."""

import csv
from pathlib import Path

import pytest

from sluicebox.cli import main
from sluicebox.plans.movies import sql as movie_sql
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import IncompleteTableError, read_stored_table
from sluicebox.storage import scratch_scope
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return lambda command, data=odd_dir: main(
        [*command.split(), "--data", data, "--output", str(tmp_path)]
    )


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_loaded_files_can_be_queried(spark, run, tmp_path, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    (data_dir / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,2,3.0,10\n1,2,1.5,20\n"
    )
    main(["load", "movie_ratings", f"{data_dir}/ratings.csv", "--data", str(data_dir)])
    run("query current_ratings", str(data_dir))
    assert collect_sorted_rows(
        read_stored_table(spark, f"{tmp_path}/current_ratings").drop("rated_at")
    ) == [(1, 2, 1.5)]


def test_stream_resumes_from_previous_run(
    spark, table, run, tmp_path, tmp_path_factory
):
    feed_dir = tmp_path_factory.mktemp("feed")
    for rating in (4.0, 2.0):
        table(
            SCHEMAS["movie_ratings"], [(1, 1, rating), (1, int(rating), 3.0)]
        ).write.mode("append").parquet(str(feed_dir))
        run(f"stream ratings --feed {feed_dir}")
    current_df = spark.read.parquet(f"{tmp_path}/ratings")
    assert collect_sorted_rows(current_df.select("movie_id", "rating")) == [
        (1, 4.0),
        (2, 3.0),
        (4, 3.0),
    ]


def test_baskets_partitions_rules_by_support_and_confidence(run, tmp_path):
    run(
        "baskets --basket-key user_id --item-columns aisle --supports 0.3 --confidences 0.5 0.6"
    )
    partitions = sorted(path.name for path in tmp_path.glob("rules/min_support=0.3/*"))
    assert partitions == ["min_confidence=0.5", "min_confidence=0.6"]


def test_recommend_uses_cold_start_list_for_new_users(spark, run, odd_dir, tmp_path):
    run("recommend --factors 8 --evaluate")
    recommendations = {
        int(row.pop("userId")): list(map(int, row.values()))
        for row in read_csv_rows(tmp_path / "recommendations.csv")
    }
    assert list(recommendations) == sorted(
        run_sql("FROM target_users", odd_dir)["user_id"].to_pylist()
    )
    assert (
        recommendations[-2]
        == run_sql(movie_sql.COLD_START_LIST, odd_dir)
        .sort_by("list_rank")["movie_id"]
        .to_pylist()
    )
    unseen_ids = run_sql(
        f"FROM ({movie_sql.UNSEEN_MOVIE_CANDIDATES}) WHERE user_id = -1", odd_dir
    )["movie_id"].to_pylist()
    assert len(set(recommendations[-1]) & set(unseen_ids)) == 10
    factorization_metrics, knn_metrics = collect_sorted_rows(
        read_stored_table(spark, f"{tmp_path}/evaluation")
    )
    assert factorization_metrics[1] == knn_metrics[1] > 0


def test_cluster_reuses_stored_features_and_removes_stale_output(spark, run, tmp_path):
    with pytest.raises(IncompleteTableError):
        run("cluster --reuse-features")
    run(
        "cluster --algorithms hierarchical --cluster-counts 3 --weighting binary --min-df 5 --no-base-forms"
    )
    run(
        "cluster --algorithms hierarchical --cluster-counts 2 --reuse-features",
        data="nowhere",
    )
    for name in ("members", "terms"):
        partitions = sorted(
            path.parts[-2:]
            for path in tmp_path.glob(f"hierarchical/{name}/k=*/label=*")
        )
        assert partitions == [("k=2", "label=0"), ("k=2", "label=1")]
    assert [
        row.k
        for row in read_stored_table(spark, f"{tmp_path}/hierarchical/scores").collect()
    ] == [2]
    assert [
        row["k"] for row in read_csv_rows(tmp_path / "hierarchical/silhouettes.csv")
    ] == ["2"]
    [labels_dir] = tmp_path.glob("hierarchical/labels.csv/k=*")
    assert labels_dir.name == "k=2" and list(read_csv_rows(labels_dir)[0]) == [
        "doc_id",
        "label",
    ]


def test_query_side_outputs_persist_in_output_directory(spark, run, tmp_path):
    with scratch_scope():
        run("query income_input_check")
        run("query cluster_folders_export")
    assert (
        read_stored_table(spark, f"{tmp_path}/income_input_check_outputs/quarantine")
        .filter("record_id = -3")
        .count()
        == 1
    )
    assert list(
        tmp_path.glob("cluster_folders_export_outputs/members/cluster=en/*.parquet")
    )


def test_item_knn_evaluation_respects_test_share(spark, run, tmp_path):
    run(
        "recommend --no-recommend --evaluate --models item_knn --test-share 0.5 --neighbours 5 --scale 3 3"
    )
    [row] = read_stored_table(spark, f"{tmp_path}/evaluation").collect()
    assert row.test_ratings == pytest.approx(
        read_stored_table(spark, f"{tmp_path}/combined").count() / 2, rel=0.1
    )
    assert (row.model, row.recall_at_10) == ("item_knn", 0)


def test_tune_and_label_use_selected_classifier(spark, run, tmp_path):
    run('tune gaussian_nb {"smoothing":[0.1,1000]} --metrics auc')
    assert [
        row.settings
        for row in read_stored_table(spark, f"{tmp_path}/gaussian_nb_search").collect()
        if row.is_best
    ] == ["NaiveBayes(smoothing=0.1)"]
    run("label knn --neighbours 3 --test-share 0.1")
    assert len(read_csv_rows(tmp_path / "predictions.csv/model=knn")) == 103
    assert read_stored_table(spark, f"{tmp_path}/model_report").first().test_rows < 60


def test_anomalies_are_numbered_by_doc_id_and_include_text(run, tmp_path):
    run("anomalies --share 0.1 --trees 20 --with-text")
    rows = read_csv_rows(tmp_path / "anomalies.csv")
    assert list(rows[0]) == ["anomaly", "doc_id", "text"]
    assert [row["anomaly"] for row in sorted(rows, key=lambda row: row["doc_id"])] == [
        str(n) for n in range(1, 13)
    ]


def test_income_writes_predictions_and_feature_attributions(spark, run, tmp_path):
    run("income --explain --fill-sparse --n-estimators 10")
    predictions = {
        row["id"]: row["income"] for row in read_csv_rows(tmp_path / "predictions.csv")
    }
    assert (
        len(predictions) == 103
        and predictions["-3"] == ""
        and {"high", "low"} < set(predictions.values())
    )
    assert (
        read_stored_table(spark, f"{tmp_path}/attribution_details")
        .select("record_id")
        .distinct()
        .count()
        == 10
    )
    importances = read_stored_table(spark, f"{tmp_path}/feature_importance").collect()
    assert sum(row.importance for row in importances) == pytest.approx(1)
    education = (
        read_stored_table(spark, f"{tmp_path}/attribution_summary")
        .filter("feature_name = 'education'")
        .first()
    )
    assert education.impact_rank <= 3 and education.value_correlation > 0.5
