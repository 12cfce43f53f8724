"""Cold-start movie rankings for users with no rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.numeric import ranking_key, zero_if_tiny
from sluicebox.operators.joins import lookup_join
from sluicebox.operators.ranking import SortOrder, add_row_numbers, top_n_rows
from sluicebox.operators.recommend.ratings import (
    center_on_user_mean,
    parse_genres,
    filter_valid_ratings,
)


def aggregate_centered_ratings(ratings: DataFrame) -> DataFrame:
    """Compute `rating_count` and `centered_sum` per movie over all finite ratings, including duplicates."""
    by_movie = center_on_user_mean(filter_valid_ratings(ratings)).groupBy("movie_id")
    return by_movie.agg(
        F.count("*").alias("rating_count"),
        F.sum("centered_rating").alias("centered_sum"),
    )


def _means(movie_totals: DataFrame) -> DataFrame:
    mean = zero_if_tiny(F.expr("centered_sum / rating_count"))
    return movie_totals.select("movie_id", "rating_count", mean.alias("mean_centered"))


def _ranking_order() -> SortOrder:
    return [ranking_key("mean_centered").desc(), "movie_id"]


def rank_movies(movie_totals: DataFrame) -> DataFrame:
    """Rank all movies by descending mean centred rating, in the `movie_rank` column."""
    return add_row_numbers(_means(movie_totals), _ranking_order(), "movie_rank")


def select_genre_cover(
    movie_totals: DataFrame, movies: DataFrame, length: int = 10, fill: bool = False
) -> DataFrame:
    """Select the top-rated movies that each add a genre to the list, with those genres in `new_genres`.

    A greedy scan of the ranking selects a movie if and only if it ranks first in one of its genres, so
    a per-genre aggregation replaces the scan. Once all genres are covered, the list may be shorter
    than `length`, unless `fill` pads it with the best remaining movies.
    """
    movie_means = _means(movie_totals)
    with_genres = lookup_join(
        movie_means, parse_genres(movies).select("movie_id", "genres"), "movie_id"
    )
    sort_key = F.struct(-ranking_key("mean_centered"), "movie_id", "mean_centered")
    best_by_genre = (
        with_genres.withColumn("genre", F.explode("genres"))
        .groupBy("genre")
        .agg(F.min(sort_key).alias("best"))
    )
    candidates = best_by_genre.select("best.movie_id", "best.mean_centered", "genre")
    if fill:
        fallback_movies = (
            movie_means.orderBy(*_ranking_order()).limit(length).drop("rating_count")
        )
        candidates = candidates.unionByName(fallback_movies, allowMissingColumns=True)
    unique_candidates = candidates.groupBy("movie_id").agg(
        F.max("mean_centered").alias("mean_centered"),
        F.sort_array(F.collect_list("genre")).alias("new_genres"),
    )
    top_movies = top_n_rows(
        unique_candidates,
        [F.size("new_genres") == 0, *_ranking_order()],
        length,
        "list_rank",
    )
    return top_movies.select("list_rank", *unique_candidates.columns)
