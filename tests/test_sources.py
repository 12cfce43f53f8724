"""Tests for table storage, pipeline stages and CSV I/O. The malformed files here are synthetic."""

import ast
import math
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sluicebox.session import run_concurrently
from sluicebox.sources.basket_csv import format_item_set, load_baskets, write_baskets
from sluicebox.sources.csv_files import HeaderMismatchError
from sluicebox.sources.deliveries import (
    CSV_LAYOUTS,
    export_csv,
    load_csv,
    load_csv_tables,
)
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.stages import StageRunner
from sluicebox.sources.tables import (
    MissingColumnsError,
    IncompleteTableError,
    read_stored_table,
    read_table,
    write_table,
)
from sluicebox.storage import create_scratch_path, scratch_scope, get_shared_folder
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_rows import EDGE_CASE_TEXTS

INCOME_HEADER = "age,workclass,education,marital status,occupation,workinghours,sex,ability to speak english,gave birth this year"
CSV_EDGE_CASE_TEXTS = (
    EDGE_CASE_TEXTS
    + ["".join(chars) for chars in product("\"',\\ \r\n\0x", repeat=3)]
    + ["long, " * 50_000]
)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert create_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_paths(spark):
    outer_path = Path(create_scratch_path(spark, "trial"))
    with scratch_scope():
        scoped_paths = [
            create_scratch_path(spark, "trial"),
            *run_concurrently(spark, [lambda: create_scratch_path(spark, "trial")]),
        ]
        assert all(Path(path).exists() for path in scoped_paths)
    assert outer_path.exists() and not any(Path(path).exists() for path in scoped_paths)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_drops_old_partitions_and_preserves_partition_column_type(
    spark, table, tmp_path
):
    write_table(table("part STRING, n INT", [("old", 1)]), str(tmp_path), ["part"])
    write_table(table("part STRING, n INT", [("007", 2)]), str(tmp_path), ["part"])
    assert collect_sorted_rows(read_stored_table(spark, str(tmp_path))) == [("007", 2)]


def test_reading_incomplete_or_missing_table_raises(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/half")
    for name in ("half", "absent"):
        with pytest.raises(IncompleteTableError):
            read_stored_table(spark, f"{tmp_path}/{name}")


def test_stages_are_rebuilt_when_incomplete_changed_or_stale(spark, tmp_path):
    def run_stages(
        size: int, rebuild: bool = False, stop_early: bool = False
    ) -> list[str]:
        runner = StageRunner(spark, str(tmp_path), rebuild)
        first_df = runner.table("first", lambda: spark.range(size), {"size": size})
        if not stop_early:
            assert runner.table("second", lambda: first_df).count() == size
        return list(runner.actions.values())

    assert run_stages(3, stop_early=True) == ["built"]
    spark.range(99).write.parquet(f"{tmp_path}/second")
    assert run_stages(3) == ["reused", "built"]
    assert run_stages(3) == ["reused", "reused"]
    assert run_stages(4) == ["built", "built"]
    assert run_stages(4, rebuild=True, stop_early=True) == ["built"]
    assert run_stages(4) == ["reused", "built"]


def test_every_table_round_trips_through_its_csv_layout(spark, odd_dir, tmp_path):
    paths = {name: f"{tmp_path}/{name}.csv" for name in CSV_LAYOUTS}
    for name, path in paths.items():
        export_csv(read_table(spark, odd_dir, name), name, path)
    for name, loaded in load_csv_tables(spark, paths, str(tmp_path)).items():
        assert loaded.reject_count == 0
        assert_same_rows(
            read_table(spark, str(tmp_path), name).toArrow(),
            read_table(spark, odd_dir, name).toArrow(),
        )


def test_edge_case_text_round_trips_through_csv(spark, table, tmp_path):
    articles = table(
        SCHEMAS["articles"],
        [
            (str(doc_id), text)
            for doc_id, text in enumerate([None, *CSV_EDGE_CASE_TEXTS])
        ],
    )
    export_csv(articles, "articles", f"{tmp_path}/files")
    assert collect_sorted_rows(
        load_csv(spark, "articles", f"{tmp_path}/files", str(tmp_path)).table
    ) == collect_sorted_rows(articles)


def test_export_floors_timestamps_to_epoch_seconds(spark, tmp_path):
    ratings = spark.sql(
        "SELECT 1L user_id, 2L movie_id, 3D rating, timestamp_millis(-1500) rated_at"
    )
    export_csv(ratings, "movie_ratings", str(tmp_path))
    assert (
        next(tmp_path.glob("*.csv")).read_text()
        == "userId,movieId,rating,timestamp\n1,2,3.0,-2\n"
    )


def test_malformed_records_are_quarantined_with_source_file(spark, tmp_path):
    csv_path = tmp_path / "ratings.csv"
    csv_path.write_text(
        "movieId,userId,rating,timestamp\r\n2,1,NaN,\r\n2,1,good,0\r\n2,1\r\n2,1,3,0,extra\r\n"
    )
    loaded = load_csv(spark, "movie_ratings", str(csv_path), str(tmp_path))
    [(user_id, movie_id, rating, rated_at)] = collect_sorted_rows(loaded.table)
    assert (user_id, movie_id, rated_at) == (1, 2, None) and math.isnan(rating)
    assert loaded.reject_count == 3
    assert sorted(row.unfit_record for row in loaded.rejects.collect()) == [
        "2,1",
        "2,1,3,0,extra",
        "2,1,good,0",
    ]
    assert all(row.file.endswith("ratings.csv") for row in loaded.rejects.collect())


@pytest.mark.parametrize(
    "headers", [["aisle_id,shelf"], ["aisle_id,aisle", "aisle,aisle_id"]]
)
def test_header_mismatch_in_any_file_raises(spark, tmp_path, headers):
    (tmp_path / "files").mkdir()
    for index, header in enumerate(headers):
        (tmp_path / "files" / f"{index}.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(HeaderMismatchError):
        load_csv(spark, "aisles", f"{tmp_path}/files", str(tmp_path))


def test_income_records_get_sequential_ids_and_training_data_requires_label(
    spark, tmp_path
):
    csv_path = tmp_path / "income.csv"
    csv_path.write_text(
        f'{INCOME_HEADER}\n50,a,1,"b, c",d,40,Male,,\n30,a,1,b,d,40,Female,2.0,No\n'
    )
    loaded = load_csv(spark, "income_test", str(csv_path), str(tmp_path))
    assert collect_sorted_rows(
        loaded.table.select("record_id", "age", "marital_status")
    ) == [(0, 50, "b, c"), (1, 30, "b")]
    with pytest.raises(MissingColumnsError, match="income"):
        load_csv(spark, "income_train", str(csv_path), str(tmp_path))


def test_record_ids_follow_file_order_across_partitions(spark, tmp_path):
    csv_path = tmp_path / "income.csv"
    csv_path.write_text(
        "\n".join([INCOME_HEADER, *(f"{age},a,1,b,c,40,Male,," for age in range(500))])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        loaded = load_csv(
            spark, "income_test", str(csv_path), str(tmp_path), one_line_records=True
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(loaded.table.select("record_id", "age")) == [
        (age, age) for age in range(500)
    ]


def test_byte_order_mark_and_empty_template_columns_are_ignored(spark, tmp_path):
    (tmp_path / "users.csv").write_text(
        "userId,recommendation1,recommendation2\n7,,\n", encoding="utf-8-sig"
    )
    (tmp_path / "aisles.csv").write_text(
        "aisle_id,aisle\n1,tea\n", encoding="utf-8-sig"
    )
    assert collect_sorted_rows(
        load_csv(spark, "target_users", f"{tmp_path}/users.csv", str(tmp_path)).table
    ) == [(7,)]
    assert collect_sorted_rows(
        load_csv(spark, "aisles", f"{tmp_path}/aisles.csv", str(tmp_path)).table
    ) == [(1, "tea")]


def test_item_sets_round_trip_through_csv_as_python_literals(spark, table, tmp_path):
    rows = [
        (order_id, sorted({text, "Tea"}))
        for order_id, text in enumerate(CSV_EDGE_CASE_TEXTS)
    ]
    baskets = table(
        "order_id BIGINT, items ARRAY<STRING>",
        [*rows, (-1, sorted(map(str, range(20_000))))],
    )
    write_baskets(baskets, f"{tmp_path}/files")
    assert collect_sorted_rows(
        load_baskets(spark, f"{tmp_path}/files", str(tmp_path)).table
    ) == collect_sorted_rows(baskets)
    for items, text in baskets.select("items", format_item_set(F.col("items"))).take(
        len(EDGE_CASE_TEXTS)
    ):
        assert ast.literal_eval(text) == set(items)


def test_load_baskets_parses_python_set_literals_and_rejects_malformed_ones(
    spark, tmp_path
):
    fields = [repr({"Kim's", "a b\t", 3}), "{'open", "['list']", "{'a' 'b'}", ""]
    lines = [
        f'{order_id},"' + field.replace('"', '""') + '"'
        for order_id, field in enumerate(fields)
    ]
    (tmp_path / "sets.csv").write_text("\n".join(["order_id,items", *lines]))
    loaded = load_baskets(spark, f"{tmp_path}/sets.csv", str(tmp_path))
    assert collect_sorted_rows(loaded.table) == [(0, ["3", "Kim's", "a b\t"])]
    assert sorted(row.order_id for row in loaded.rejects.collect()) == [1, 2, 3, 4]
