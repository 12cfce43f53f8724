"""Bias-only rating model, used as a baseline for evaluating the other models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import clip, zero_if_tiny
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.recommend.ratings import RATING_SCALE


def predict_baseline(
    train_df: DataFrame, pairs_df: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Add `estimate` to each user-movie pair: the global mean plus `movie_bias` and `user_bias`, clipped to `scale`.

    Movie bias is the mean deviation from the global mean, and user bias is the mean residual after that.
    Movies and users without training ratings have a bias of 0.
    """
    global_mean = F.lit(train_df.agg(F.avg("rating")).first()[0]).cast("double")
    deviation = F.col("rating") - global_mean
    movie_biases = train_df.groupBy("movie_id").agg(
        zero_if_tiny(F.avg(deviation)).alias("movie_bias")
    )
    by_user = lookup_join(train_df, movie_biases, "movie_id").groupBy("user_id")
    user_biases = by_user.agg(
        zero_if_tiny(F.avg(deviation - F.col("movie_bias"))).alias("user_bias")
    )
    joined_df = lookup_join(
        lookup_join(pairs_df, movie_biases, "movie_id", "left"),
        user_biases,
        "user_id",
        "left",
    )
    estimate = clip(
        global_mean + F.col("movie_bias") + F.col("user_bias"), scale
    ).alias("estimate")
    bias_cols = ["movie_bias", "user_bias"]
    return joined_df.fillna(0.0, bias_cols).select(
        *pairs_df.columns, estimate, *bias_cols
    )
