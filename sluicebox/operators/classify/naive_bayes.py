"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.numeric import sql_double, sql_sum
from sluicebox.sources.tables import read_stored_table, create_small_table, write_table

# Fraction of the largest feature variance that is added to every variance, so that none is zero.
VARIANCE_SMOOTHING = 1e-9


class ClassProfile(NamedTuple):
    label: int
    prior: float
    means: list[float]
    variances: list[float]

    def log_score(self) -> str:
        constant = (
            math.log(self.prior)
            - sum(math.log(2 * math.pi * variance) for variance in self.variances) / 2
        )
        terms = [
            f"pow(features[{index}] - {sql_double(mean)}, 2) / {sql_double(2 * variance)}"
            for index, (mean, variance) in enumerate(zip(self.means, self.variances))
        ]
        return f"{sql_double(constant)} - {sql_sum(terms)}"


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """A model with one `ClassProfile` per label code in the training data, or none if all features are constant."""

    classes: Sequence[ClassProfile]

    @classmethod
    def fit(
        cls, train_df: DataFrame, smoothing: float = VARIANCE_SMOOTHING
    ) -> GaussianNaiveBayes:
        """Fit a model on the `features` and integer `label` columns."""
        return cls.fit_each(train_df, [smoothing])[0]

    @classmethod
    def fit_each(
        cls, train_df: DataFrame, smoothing_values: Sequence[float]
    ) -> list[GaussianNaiveBayes]:
        """Fit one model per smoothing value in a single pass over the data."""
        grouped = train_df.selectExpr(
            "label", "posexplode(features) AS (feature, value)"
        ).groupBy("label", "feature")
        moments = sorted(
            grouped.agg(F.count("value"), F.avg("value"), F.var_pop("value")).collect()
        )
        moments_by_label = {
            label: [row[2:] for row in rows]
            for label, rows in groupby(moments, key=lambda row: row.label)
        }
        if not moments_by_label:
            return [cls([])] * len(smoothing_values)
        counts, means, variances = np.moveaxis(
            np.array(list(moments_by_label.values())), 2, 0
        )
        priors = counts[:, 0] / counts[:, 0].sum()
        if not variances.any() and np.allclose(means, means[0], rtol=1e-12, atol=0):
            return [cls([])] * len(smoothing_values)
        max_variance = (priors @ (variances + (means - priors @ means) ** 2)).max()
        smoothed_variances = (
            (variances + smoothing * max_variance).tolist()
            for smoothing in smoothing_values
        )
        return [
            cls(
                list(
                    map(
                        ClassProfile,
                        moments_by_label,
                        priors.tolist(),
                        means.tolist(),
                        smoothed,
                    )
                )
            )
            for smoothed in smoothed_variances
        ]

    def score(self, label: int | None) -> Column:
        """Return the joint log-likelihood of the class and a row's `features`, or null for an unknown class."""
        return F.expr(
            next(
                (
                    profile.log_score()
                    for profile in self.classes
                    if profile.label == label
                ),
                "double(NULL)",
            )
        )

    def predict(self) -> Column:
        """Return the highest-scoring label code, or null if any feature is null. Ties go to the smaller code."""
        if not self.classes:
            return F.expr("int(NULL)")
        class_costs = ", ".join(
            f"struct(-({profile.log_score()}) AS cost, {profile.label} AS label)"
            for profile in self.classes
        )
        return F.expr(
            f"array_min(filter(array({class_costs}), entry -> entry.cost IS NOT NULL)).label"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "label INT, prior DOUBLE, means ARRAY<DOUBLE>, variances ARRAY<DOUBLE>"
        write_table(create_small_table(spark, self.classes, schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GaussianNaiveBayes:
        return cls(
            sorted(
                ClassProfile(*row) for row in read_stored_table(spark, path).collect()
            )
        )
