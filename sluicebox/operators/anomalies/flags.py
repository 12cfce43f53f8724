"""Flag anomalies from a per-row `score`, given the expected fraction of anomalous rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import to_exact_fraction, ranking_key
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.storage import materialize

# Default expected fraction of anomalies: 50 in 2,164 articles.
CONTAMINATION = Fraction(50, 2164)
# The relative rank error of the estimated cutoff is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _rank_scores(
    scores: DataFrame, key: str, fraction: float | Fraction
) -> tuple[DataFrame, int]:
    """Return the rows with a `score_rank` column, and `fraction` of the row count, rounded half up."""
    ranked = add_row_numbers(
        materialize(scores), [ranking_key("score").desc(), key], "score_rank"
    )
    return ranked, math.floor(
        to_exact_fraction(fraction) * ranked.count() + Fraction(1, 2)
    )


def flag_top_fraction(
    scores: DataFrame, key: str, fraction: float | Fraction = CONTAMINATION
) -> DataFrame:
    """Set `flagged` for exactly `fraction` of the rows, and number those rows in key order in `anomaly`.

    The highest scores are flagged, with ties broken by ascending key.
    """
    ranked, num_flagged = _rank_scores(scores, key, fraction)
    with_flags = ranked.withColumn("flagged", F.col("score_rank") <= num_flagged).drop(
        "score_rank"
    )
    anomalies = add_row_numbers(with_flags.filter("flagged"), [key], "anomaly")
    return anomalies.unionByName(
        with_flags.filter("NOT flagged"), allowMissingColumns=True
    )


def compute_exact_cutoff(
    scores: DataFrame, key: str, fraction: float | Fraction = CONTAMINATION
) -> float | None:
    """Return the lowest score that `flag_top_fraction` flags, or None if it flags no rows."""
    ranked, num_flagged = _rank_scores(scores, key, fraction)
    return (
        ranked.filter(F.col("score_rank") == num_flagged).agg(F.max("score")).first()[0]
    )


def flag_by_cutoff(scores: DataFrame, cutoff: float | None) -> DataFrame:
    """Set `flagged` for rows that score at or above a precomputed cutoff. A cutoff of None flags no rows."""
    with_cutoff = scores.withColumn("cutoff", F.lit(cutoff).cast("double"))
    is_flagged = F.coalesce(ranking_key("score") >= ranking_key("cutoff"), F.lit(False))
    return with_cutoff.withColumn("flagged", is_flagged).drop("cutoff")


def estimate_cutoff(
    scores: DataFrame, fraction: float | Fraction = CONTAMINATION
) -> DataFrame:
    """Return one row with `row_count`, an approximate-quantile `cutoff`, and the exact counts above and equal to it."""
    scores = materialize(scores.select("score"))
    quantile = F.percentile_approx(
        "score", float(1 - to_exact_fraction(fraction)), _QUANTILE_ACCURACY
    )
    cutoff = F.lit(scores.agg(quantile).first()[0]).cast(
        scores.schema["score"].dataType
    )
    return scores.agg(
        F.count("*").alias("row_count"),
        cutoff.alias("cutoff"),
        F.count_if(F.col("score") > cutoff).alias("above_count"),
        F.count_if(F.col("score") == cutoff).alias("equal_count"),
    )
