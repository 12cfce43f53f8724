"""Queries over a directory with the `movie_ratings`, `movies` and `target_users` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluicebox.functions.numeric import ranking_key
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.operators.recommend.baseline import predict_baseline
from sluicebox.operators.recommend.cold_start import (
    aggregate_centered_ratings,
    select_genre_cover,
    rank_movies,
)
from sluicebox.operators.recommend.ratings import (
    USER_MOVIE_KEY,
    pack_genre_flags,
    latest_ratings,
    get_unseen_movies,
)
from sluicebox.operators.sampling import mark_holdout
from sluicebox.plans.movies.job import (
    NEIGHBOUR_MODELS,
    EVALUATION_FACTORIZATION,
    EvaluationSettings,
    RecommenderSettings,
    compare_recommenders,
    read_current_ratings,
    run_recommendation_job,
    write_combined_ratings,
)
from sluicebox.sources.tables import read_table, write_table
from sluicebox.storage import materialize, resolve_output_folder


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def _materialize_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_current_ratings(spark, data_dir))


def ratings_combined_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ratings with titles and mean-centred ratings, and return them with genre flags packed into an array."""
    return pack_genre_flags(
        write_combined_ratings(
            spark, data_dir, resolve_output_folder(spark, output_dir)
        )
    )


def movie_recommendations_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten movies per target user by matrix factorization, using the cold-start list for new users."""
    return run_recommendation_job(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )["recommendations"]


def recommender_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user-based k-NN and matrix factorization on the same holdout set."""
    return compare_recommenders(read_current_ratings(spark, data_dir)).drop(
        "fallback_count"
    )


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each rating to its movie's title and genres, which are null for unmatched movies."""
    ratings_df = _ratings(spark, data_dir)
    joined_df = lookup_join(
        ratings_df, read_table(spark, data_dir, "movies"), "movie_id", "left"
    )
    return joined_df.select(*ratings_df.columns, "title", "genres")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, with its timestamp."""
    return latest_ratings(_ratings(spark, data_dir))


def movie_centered_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by average rating, after centring each rating on its user's mean."""
    return rank_movies(aggregate_centered_ratings(_ratings(spark, data_dir)))


def cold_start_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten highly rated movies for users without ratings, each covering a new genre."""
    return select_genre_cover(
        aggregate_centered_ratings(_ratings(spark, data_dir)),
        read_table(spark, data_dir, "movies"),
    )


def cold_start_list_filled(
    spark: SparkSession, data_dir: str, length: int = 25
) -> DataFrame:
    """Build a longer cold-start list, padded with the top remaining movies once all genres are covered."""
    totals_df = aggregate_centered_ratings(_ratings(spark, data_dir))
    return select_genre_cover(
        totals_df, read_table(spark, data_dir, "movies"), length, fill=True
    )


def unseen_movie_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target user with ratings, return the candidate movies they have not yet rated."""
    return get_unseen_movies(
        _ratings(spark, data_dir), read_table(spark, data_dir, "target_users")
    )
