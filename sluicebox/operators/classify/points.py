"""Deduplicate feature vectors so that each is processed only once.

Tabular data has many duplicate feature vectors, and one vector may account for a large fraction of
all records. Models therefore score distinct points, and the results are joined back to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.joins import lookup_join

HAS_ALL_FEATURES = "forall(features, value -> value IS NOT NULL)"


def with_point_id(records: DataFrame) -> DataFrame:
    """Add `point_id`, a 128-bit hash shared by records with identical `features`."""
    return records.withColumn(
        "point_id",
        F.expr("hex(xxhash64(1, features)) || ':' || hex(xxhash64(2, features))"),
    )


def distinct_points(records: DataFrame) -> DataFrame:
    """Return `point_id` and `features` for each distinct vector that contains no nulls."""
    return with_point_id(
        records.filter(HAS_ALL_FEATURES).select("features")
    ).dropDuplicates(["point_id"])


def join_point_columns(records: DataFrame, point_results: DataFrame) -> DataFrame:
    """Left join `point_results` to the records on `point_id`. Records without a matching point get nulls."""
    return lookup_join(with_point_id(records), point_results, "point_id", "left").drop(
        "point_id"
    )
