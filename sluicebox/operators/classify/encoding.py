"""Declarative preprocessing that is fitted on labelled records and can then be applied to any records."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.naming import deduplicate_names, quoted, to_snake_case
from sluicebox.functions.numeric import sql_double
from sluicebox.operators.classify.missing import Imputation, nan_to_null
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.sources.tables import (
    read_stored_table,
    require_columns,
    create_small_table,
    read_manifest_details,
    write_table,
)

# One-hot encoding adds a column per category. Use ordinal encoding for higher-cardinality columns.
MAX_CATEGORIES = 10_000


class Feature(NamedTuple):
    """An encoded column. `category` is set for one-hot indicators, and `low` and `high` for min-max scaled values."""

    name: str
    source: str
    sql: str
    category: str | None = None
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class Preprocessing:
    """Per-column preprocessing steps, applied in order: impute, drop, encode.

    Features are ordered `one_hot`, `ordinal`, `scale` and then, if `pass_through` is set, all remaining
    columns unchanged. Columns in `drop` that do not exist are ignored.
    """

    key: str
    label: str
    fills: Sequence[Imputation] = ()
    drop: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    scale: Sequence[str] = ()
    pass_through: bool = True

    def __post_init__(self):
        duplicates = [
            name
            for name, count in Counter([*self.encoded, self.label]).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"these columns are encoded or scaled more than once: {duplicates}"
            )

    @property
    def encoded(self) -> list[str]:
        return [*self.one_hot, *self.ordinal, *self.scale]

    def prepare(self, records: DataFrame) -> DataFrame:
        """Apply the steps that need no fitting: imputation and dropping columns."""
        for imputation in self.fills:
            records = records.withColumn(imputation.column, imputation.filled(records))
        records = records.drop(*self.drop)
        require_columns(records.columns, [self.key, *self.encoded], "the records")
        return records

    def fit(self, labelled_df: DataFrame) -> FittedPreprocessing:
        """Learn the categories, ranges and label codes from all non-missing values."""
        require_columns(labelled_df.columns, [self.label], "the labelled records")
        records = self.prepare(labelled_df)
        categories = _collect_categories(records, [*self.one_hot, self.label])
        ranges = _collect_ranges(records, self.scale) if self.scale else {}
        ordinal_codes = None
        if self.ordinal:
            ordinal_codes = add_row_numbers(
                _distinct_values(records, self.ordinal),
                ["category"],
                "code",
                within=["source"],
            )
        remaining_columns = [
            name
            for name in records.columns
            if name not in (self.key, self.label, *self.encoded)
        ]
        return FittedPreprocessing(
            self,
            categories,
            ranges,
            remaining_columns if self.pass_through else [],
            ordinal_codes,
        )


def _collect_categories(
    records: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    category_rows = (
        _distinct_values(records, columns)
        .orderBy("category")
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"more than {MAX_CATEGORIES} categories; use ordinal codes for the widest columns"
        )
    return {
        name: [row.category for row in category_rows if row.source == name]
        for name in columns
    }


def _collect_ranges(
    records: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    values = [nan_to_null(records, name).cast("double") for name in columns]
    return dict(
        zip(
            columns,
            records.agg(
                *(F.array(F.min(value), F.max(value)) for value in values)
            ).first(),
        )
    )


def _distinct_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings_df = records.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    return strings_df.unpivot([], None, "source", "category").dropna().distinct()


@dataclass(frozen=True)
class FittedPreprocessing:
    """A fitted `Preprocessing`. Missing values and unseen categories produce null features instead of errors."""

    steps: Preprocessing
    categories: Mapping[str, Sequence[str]]
    ranges: Mapping[str, Sequence[float | None]]
    passed: Sequence[str]
    ordinal_codes: DataFrame | None

    def features(self) -> list[Feature]:
        """Return the feature definitions. Categories are in code point order; binary one-hot columns drop the first."""
        features = []
        for source in self.steps.one_hot:
            indexed_categories = list(enumerate(self.categories[source], start=1))
            for code, category in (
                indexed_categories[1:]
                if len(indexed_categories) == 2
                else indexed_categories
            ):
                indicator = f"double({_code_column_name(source)} = {code})"
                features.append(
                    Feature(
                        to_snake_case(f"{source}_{category}"),
                        source,
                        indicator,
                        category,
                    )
                )
        features += [
            Feature(to_snake_case(name), name, f"int({_code_column_name(name)} - 1)")
            for name in self.steps.ordinal
        ]
        for source in self.steps.scale:
            low, high = self.ranges[source]
            shifted = f"(nanvl(double({quoted(source)}), NULL) - {sql_double(low)})"
            scaled = f"{shifted} / {sql_double(high - low if high != low else 1)}"
            features.append(
                Feature(to_snake_case(source), source, scaled, None, low, high)
            )
        return features + [
            Feature(to_snake_case(name), name, quoted(name)) for name in self.passed
        ]

    def spec(self, spark: SparkSession) -> DataFrame:
        """Return the feature definitions as a DataFrame."""
        return create_small_table(
            spark,
            [
                (index, f.name, f.source, f.category, f.low, f.high)
                for index, f in enumerate(self.features())
            ],
            "feature_index INT, feature_name STRING, source_column STRING, category STRING, "
            "min_value DOUBLE, max_value DOUBLE",
        )

    def to_columns(self, records: DataFrame) -> DataFrame:
        """Encode records as the key, one snake-case column per feature, and the label code if they are labelled."""
        steps = self.steps
        columns = [
            (steps.key, quoted(steps.key)),
            *((feature.name, feature.sql) for feature in self.features()),
        ]
        if steps.label in records.columns:
            columns.append(
                (
                    to_snake_case(steps.label),
                    f"int({_code_column_name(steps.label)} - 1)",
                )
            )
        names, expressions = zip(*columns)
        return (
            self._with_codes(records)
            .selectExpr(*expressions)
            .toDF(*deduplicate_names(names))
        )

    def gather(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the output of `to_columns` into the key, a `features` array and the `label` code."""
        key, *value_columns = map(quoted, encoded_df.columns)
        num_features = len(self.features())
        features = ", ".join(f"double({name})" for name in value_columns[:num_features])
        label = (
            value_columns[num_features]
            if len(value_columns) > num_features
            else "int(NULL)"
        )
        return encoded_df.selectExpr(
            key,
            f"CAST(array({features}) AS ARRAY<DOUBLE>) AS features",
            f"{label} AS label",
        )

    def to_vectors(self, records: DataFrame) -> DataFrame:
        """Encode records as the key, a `features` array and the `label` code, which is null if unlabelled."""
        return self.gather(self.to_columns(records))

    def decode_label(self, code: Column | str) -> Column:
        return F.get(_string_array_literal(self.categories[self.steps.label]), code)

    def check(self, records: DataFrame) -> DataFrame:
        """Return one row per record and encoded column with a `problem`. `blocking` problems produce null features."""
        coded_df = self._with_codes(records)
        check_results = F.inline(
            F.array([self._finding(coded_df, name) for name in self.steps.encoded])
        )
        problems_df = coded_df.select(self.steps.key, check_results).filter(
            "problem IS NOT NULL"
        )
        return problems_df.selectExpr("*", "problem != 'out_of_range' AS blocking")

    def save(self, spark: SparkSession, path: str) -> None:
        if any(isinstance(imputation.rule, Column) for imputation in self.steps.fills):
            raise ValueError("only fill rules written in SQL can be stored")
        if self.ordinal_codes is not None:
            write_table(self.ordinal_codes, f"{path}/ordinal_codes")
        fitted_params = {
            "categories": self.categories,
            "ranges": self.ranges,
            "passed": self.passed,
        }
        write_table(
            self.spec(spark).coalesce(1),
            f"{path}/features",
            details={"steps": asdict(self.steps), **fitted_params},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedPreprocessing:
        fitted_params = read_manifest_details(spark, f"{path}/features")
        steps_config = fitted_params.pop("steps")
        steps = Preprocessing(
            **{
                **steps_config,
                "fills": [Imputation(**fill) for fill in steps_config["fills"]],
            }
        )
        ordinal_codes = (
            read_stored_table(spark, f"{path}/ordinal_codes") if steps.ordinal else None
        )
        return cls(steps, **fitted_params, ordinal_codes=ordinal_codes)

    def _finding(self, coded_df: DataFrame, name: str) -> Column:
        value = nan_to_null(coded_df, name)
        problem = F.when(value.isNull(), "missing")
        if name in self.ranges:
            problem = problem.when(
                ~value.between(*map(F.lit, self.ranges[name])), "out_of_range"
            )
        else:
            problem = problem.when(
                F.expr(f"{_code_column_name(name)} IS NULL"), "unseen_category"
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            problem.alias("problem"),
            value.cast("string").alias("found_value"),
        )

    def _with_codes(self, records: DataFrame) -> DataFrame:
        """Add a one-based code for each categorical column, or null for an unseen value."""
        records = self.steps.prepare(records)
        code_columns = {
            f"_code_{name}": F.nullifzero(
                F.array_position(
                    _string_array_literal(categories), F.expr(f"string({quoted(name)})")
                )
            )
            for name, categories in self.categories.items()
            if name in records.columns
        }
        records = records.withColumns(code_columns)
        for name in self.steps.ordinal:
            codes_df = self.ordinal_codes.filter(F.col("source") == name)
            codes_df = codes_df.selectExpr(
                "category AS _category", f"code AS {_code_column_name(name)}"
            )
            keyed_df = records.selectExpr("*", f"string({quoted(name)}) AS _category")
            records = lookup_join(keyed_df, codes_df, "_category", "left").drop(
                "_category"
            )
        return records


def _code_column_name(name: str) -> str:
    return quoted(f"_code_{name}")


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
