"""Profile and impute missing values. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sluicebox.functions.naming import quoted


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the named column with NaN replaced by null."""
    is_floating = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return F.expr(f"nanvl({quoted(name)}, NULL)" if is_floating else quoted(name))


@dataclass(frozen=True)
class Imputation:
    """Fills a column's missing values with a constant `value` or a `rule` (a Column or SQL expression over the row)."""

    column: str
    value: float | str | None = None
    rule: Column | str | None = None

    def __post_init__(self):
        if (self.value is None) == (self.rule is None):
            raise ValueError(f"filling {self.column} takes either a value or a rule")

    def filled(self, df: DataFrame) -> Column:
        rule = F.expr(self.rule) if isinstance(self.rule, str) else self.rule
        return F.coalesce(
            nan_to_null(df, self.column), F.lit(self.value) if rule is None else rule
        )


def profile_missing(df: DataFrame) -> DataFrame:
    """Compute `row_count`, `missing_count` and `missing_share` for each `column_name` in a single scan."""
    missing_counts = [
        (F.count("*") - F.count(nan_to_null(df, name))).alias(name)
        for name in df.columns
    ]
    counts_df = df.agg(F.count("*").alias("_rows"), *missing_counts).unpivot(
        "_rows", None, "column_name", "missing_count"
    )
    return counts_df.selectExpr(
        "column_name",
        "_rows AS row_count",
        "missing_count",
        "try_divide(missing_count, _rows) AS missing_share",
    )
