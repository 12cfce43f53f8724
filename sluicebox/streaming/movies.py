"""Streaming jobs that maintain the latest ratings and the cold-start recommendation list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.joins import lookup_join, sum_by
from sluicebox.operators.recommend.cold_start import select_genre_cover
from sluicebox.operators.recommend.ratings import (
    USER_MOVIE_KEY,
    latest_ratings,
    filter_valid_ratings,
)
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.streaming.tables import SnapshotTable, BucketedMergeTable

_RATING_SUMS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating_count BIGINT, rating_sum DOUBLE"
)
_MOVIE_TOTALS_SCHEMA = "movie_id BIGINT, rating_count BIGINT, centered_sum DOUBLE"
_COLD_START_LIST_SCHEMA = (
    "list_rank INT, movie_id BIGINT, mean_centered DOUBLE, new_genres ARRAY<STRING>"
)


class LiveRatings:
    """Upserts the latest rating per user and movie into `ratings`. An older rating never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._ratings = BucketedMergeTable(
            spark,
            f"{output_dir}/ratings",
            SCHEMAS["movie_ratings"],
            "user_id",
            latest_ratings,
        )

    def update(self, ratings: DataFrame, batch_id: int) -> None:
        self._ratings.add(batch_id, latest_ratings(ratings))

    def read(self) -> DataFrame:
        return self._ratings.read()


class LiveColdStartList:
    """Overwrites the cold-start `list` table after each batch.

    A new rating changes its user's mean and therefore all of that user's mean-centered ratings. Each batch
    retracts its users' previous contributions to the per-movie totals and adds the recomputed ones.
    """

    def __init__(self, movies: DataFrame, output_dir: str):
        spark, self._movies = movies.sparkSession, movies
        merge_fn = partial(sum_by, keys=USER_MOVIE_KEY)
        self._history = BucketedMergeTable(
            spark, f"{output_dir}/rating_sums", _RATING_SUMS_SCHEMA, "user_id", merge_fn
        )
        self._totals = SnapshotTable(
            spark, f"{output_dir}/movie_totals", _MOVIE_TOTALS_SCHEMA
        )
        self._list = SnapshotTable(spark, f"{output_dir}/list", _COLD_START_LIST_SCHEMA)

    def update(self, ratings: DataFrame, batch_id: int) -> None:
        valid_ratings = filter_valid_ratings(ratings).selectExpr(
            *USER_MOVIE_KEY, "1L AS rating_count", "rating AS rating_sum"
        )
        batch_sums, previous_bucket_rows = self._history.add(
            batch_id, sum_by(valid_ratings, USER_MOVIE_KEY)
        )
        previous_sums = lookup_join(
            previous_bucket_rows,
            batch_sums.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        totals = sum_by(
            self._totals.rows_before(batch_id).unionByName(
                _compute_centered_rating_deltas(previous_sums, batch_sums)
            ),
            ["movie_id"],
        )
        self._list.replace(
            select_genre_cover(self._totals.replace(totals), self._movies)
        )

    def read(self) -> DataFrame:
        return self._list.read()


def _compute_centered_rating_deltas(
    previous_sums: DataFrame, batch_sums: DataFrame
) -> DataFrame:
    """Return deltas that retract previous ratings centered on the old user means and add all ratings centered on the new."""
    signed_previous = previous_sums.selectExpr("*", "explode(array(-1, 1)) AS sign")
    signed_sums = signed_previous.unionByName(batch_sums.selectExpr("*", "1 AS sign"))
    user_means = signed_sums.groupBy("user_id", "sign").agg(
        F.expr("sum(rating_sum) / sum(rating_count) AS mean")
    )
    return lookup_join(signed_sums, user_means, ["user_id", "sign"]).selectExpr(
        "movie_id",
        "sign * (rating_sum - rating_count * mean) AS centered_sum",
        "sign * rating_count AS rating_count",
    )
