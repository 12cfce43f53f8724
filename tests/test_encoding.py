import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sluicebox.operators.classify.encoding import FittedPreprocessing, Preprocessing
from sluicebox.operators.classify.missing import Imputation
from sluicebox.plans.income.records import fit_encoding
from sluicebox.sources.tables import MissingColumnsError, read_table
from tests.comparing import collect_sorted_rows

PEOPLE_SCHEMA = "id INT, `Shoe Size` DOUBLE, town STRING, rank STRING, floor INT, pets INT, pay STRING"
PREPROCESSING = Preprocessing(
    key="id",
    label="pay",
    fills=[Imputation("Shoe Size", rule="30 + pets")],
    drop=["never there"],
    one_hot=["town"],
    ordinal=["rank"],
    scale=["Shoe Size", "floor"],
)


@pytest.fixture(scope="module")
def people(table):
    return table(
        PEOPLE_SCHEMA,
        [
            (1, 40.0, "Old, Town", "b", 2, 1, "low"),
            (2, math.nan, "Bay", "a", 2, 0, "high"),
        ],
    )


def test_column_order_is_encoded_then_scaled_then_passthrough(people):
    encoded_df = PREPROCESSING.fit(people).to_columns(people)
    assert encoded_df.columns == [
        "id",
        "town_old_town",
        "rank",
        "shoe_size",
        "floor",
        "pets",
        "pay",
    ]
    assert collect_sorted_rows(encoded_df) == [
        (1, 1.0, 1, 1.0, 0.0, 1, 1),
        (2, 0.0, 0, 0.0, 0.0, 0, 0),
    ]
    assert (
        "pets"
        not in replace(PREPROCESSING, pass_through=False)
        .fit(people)
        .to_columns(people)
        .columns
    )


def test_loaded_encoding_does_not_clip_and_maps_unseen_categories_to_null(
    spark, table, people, tmp_path
):
    PREPROCESSING.fit(people).save(spark, str(tmp_path))
    encoding = FittedPreprocessing.load(spark, str(tmp_path))
    unseen_df = table(PEOPLE_SCHEMA, [(3, None, "bay", "c", 5, 20, None)]).drop("pay")
    assert collect_sorted_rows(encoding.to_vectors(unseen_df)) == [
        (3, [None, None, 2.0, 3.0, 20.0], None)
    ]
    assert {
        row.column_name
        for row in encoding.check(unseen_df).filter("blocking").collect()
    } == {"town", "rank"}


def test_imputation_rule_accepts_column_expression(people):
    imputation = Imputation("Shoe Size", rule=F.length("town"))
    assert collect_sorted_rows(people.select(imputation.filled(people))) == [
        (3.0,),
        (40.0,),
    ]


def test_invalid_preprocessing_config_raises(people):
    with pytest.raises(ValueError, match="value or a rule"):
        Imputation("town")
    with pytest.raises(ValueError, match="town"):
        replace(PREPROCESSING, scale=["town"])
    with pytest.raises(MissingColumnsError, match="pay"):
        PREPROCESSING.fit(people.drop("pay"))


def test_fit_encoding_raises_when_label_column_is_missing(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "income_test").write.parquet(
        f"{tmp_path}/income_train.parquet"
    )
    with pytest.raises(MissingColumnsError, match="income"):
        fit_encoding(spark, str(tmp_path))
