"""Feature encoding, storage and train/test splitting for the income datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.blocks import spread
from sluicebox.operators.classify.encoding import FittedPreprocessing, Preprocessing
from sluicebox.operators.classify.missing import Imputation
from sluicebox.operators.sampling import assign_folds, mark_holdout
from sluicebox.sources.tables import read_table, require_stored_columns, write_table
from sluicebox.storage import materialize

DATASETS = {"labelled": "income_train", "unlabelled": "income_test"}
CATEGORICAL_COLUMNS = ("workclass", "marital_status", "occupation", "sex")
NUMERIC_COLUMNS = ("age", "education", "workinghours")
# Hold out 1 / HOLDOUT_PARTS of the records for testing.
HOLDOUT_PARTS = 3
NUM_FOLDS = 5

# These two columns are null in most records.
ENGLISH_FILL = Imputation("ability_to_speak_english", value=0.0)
BIRTH_CONSTANT_FILL = Imputation("gave_birth_this_year", value="No")
BIRTH_RULE_FILL = Imputation(
    "gave_birth_this_year", rule="IF(sex = 'Male', 'No', 'Maybe')"
)

DROP_SPARSE_PREPROCESSING = Preprocessing(
    key="record_id",
    label="income",
    drop=(ENGLISH_FILL.column, BIRTH_RULE_FILL.column),
    one_hot=CATEGORICAL_COLUMNS,
    scale=NUMERIC_COLUMNS,
)
# Ordinal codes are kept in a lookup table, so there is no limit on cardinality.
ORDINAL_PREPROCESSING = replace(
    DROP_SPARSE_PREPROCESSING, one_hot=(), ordinal=CATEGORICAL_COLUMNS
)
FILL_SPARSE_PREPROCESSING = replace(
    DROP_SPARSE_PREPROCESSING,
    drop=(),
    fills=(ENGLISH_FILL, BIRTH_RULE_FILL),
    one_hot=(*CATEGORICAL_COLUMNS, BIRTH_RULE_FILL.column),
    scale=(*NUMERIC_COLUMNS, ENGLISH_FILL.column),
)


def read_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset: read_table(spark, data_dir, table)
        for dataset, table in DATASETS.items()
    }


def union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, adding a leading `dataset` column with each one's key."""
    tagged_dfs = (
        df.select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in datasets.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def fit_encoding(
    spark: SparkSession, data_dir: str, steps: Preprocessing = DROP_SPARSE_PREPROCESSING
) -> FittedPreprocessing:
    """Fit the preprocessing steps on all labelled records, raising an error if the label column is missing."""
    require_stored_columns(spark, data_dir, DATASETS["labelled"], [steps.label])
    return steps.fit(read_table(spark, data_dir, DATASETS["labelled"]))


def write_processed(
    spark: SparkSession, data_dir: str, output_dir: str, encoding: FittedPreprocessing
) -> dict[str, DataFrame]:
    """Overwrite the `labelled_processed` and `unlabelled_processed` tables, with one column per feature."""
    return {
        dataset: write_table(
            encoding.to_columns(df), f"{output_dir}/{dataset}_processed"
        )
        for dataset, df in read_datasets(spark, data_dir).items()
    }


def filter_usable_records(
    labelled_df: DataFrame, steps: Preprocessing = DROP_SPARSE_PREPROCESSING
) -> DataFrame:
    """Keep records labelled `high` or `low` that have no missing values in the encoded columns after imputation."""
    return (
        steps.prepare(labelled_df)
        .filter("income IN ('high', 'low')")
        .dropna(subset=steps.encoded)
    )


def assign_stratified_folds(train_df: DataFrame, seed: int = 1) -> DataFrame:
    return assign_folds(train_df, ["record_id"], NUM_FOLDS, seed, strata=["income"])


@dataclass(frozen=True)
class Study:
    """The input shared by all models: usable records, encoded and split into train and test sets.

    `records` has the columns `record_id`, `features`, `is_test`, `income` (the class name),
    `label` (the encoded class) and `is_positive` (true for high income).
    """

    encoding: FittedPreprocessing
    records: DataFrame

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        data_dir: str,
        steps: Preprocessing = DROP_SPARSE_PREPROCESSING,
        seed: int = 1,
        test_share: float | None = None,
    ) -> Study:
        encoding = fit_encoding(spark, data_dir, steps)
        usable_df = filter_usable_records(
            spread(read_table(spark, data_dir, DATASETS["labelled"]), "record_id"),
            steps,
        )
        features_df = encoding.to_vectors(usable_df).withColumn(
            "income", encoding.decode_label("label")
        )
        records_df = features_df.selectExpr("*", "income = 'high' AS is_positive")
        return cls(
            encoding,
            materialize(
                mark_holdout(records_df, ["record_id"], HOLDOUT_PARTS, seed, test_share)
            ),
        )

    @property
    def train(self) -> DataFrame:
        return self.records.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.records.filter("is_test")
