"""Rating preprocessing: cleaning, mean-centring, genre encoding and candidate generation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.hashing import assign_block
from sluicebox.functions.naming import deduplicate_names, quoted
from sluicebox.functions.numeric import is_finite
from sluicebox.operators.blocks import block_count
from sluicebox.operators.joins import lookup_join
from sluicebox.session import core_count

USER_MOVIE_KEY = ["user_id", "movie_id"]
# Estimates are clipped to this range.
RATING_SCALE = (1.0, 5.0)

COMBINED_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "rated_at",
    "title",
    "avg_user_rating",
    "centered_rating",
]
# Genres beyond this limit share one array column, since a wider table would be impractical.
GENRE_COLUMNS = 2_000

MOVIES_PER_BLOCK = 4_096
CANDIDATES_PER_TASK = 20_000_000


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a finite rating."""
    return ratings.filter(is_finite("rating"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid rating per user and movie.

    Null timestamps count as oldest, and ties go to the highest rating.
    """
    latest_df = (
        filter_valid_ratings(ratings)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.expr("max(struct(rated_at, rating)) AS latest"))
    )
    return latest_df.select(*USER_MOVIE_KEY, "latest.rating", "latest.rated_at")


def center_on_user_mean(ratings: DataFrame) -> DataFrame:
    """Add `avg_user_rating` and `centered_rating`, which removes each user's rating bias.

    The means are aggregated and joined back because a window would put all of a user's rows in one task.
    """
    user_means = ratings.groupBy("user_id").agg(
        F.avg("rating").alias("avg_user_rating")
    )
    return lookup_join(ratings, user_means, "user_id").selectExpr(
        "*", "rating - avg_user_rating AS centered_rating"
    )


def parse_genres(movies: DataFrame) -> DataFrame:
    """Split the pipe-delimited `genres` column into an array of distinct, non-empty names."""
    return movies.withColumn(
        "genres", F.expr("array_except(split(coalesce(genres, ''), '[|]'), array(''))")
    )


def combine_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Enrich every rating row with its title, its centred rating and a 0/1 indicator column per rated genre.

    The indicator columns are named after their genres and follow `COMBINED_COLUMNS` in code point order.
    Indicators beyond the `GENRE_COLUMNS` limit go in the `further_genres` array.
    """
    movies = parse_genres(movies)
    genres = _collect_rated_genres(ratings, movies)
    flags = F.transform(
        F.lit(genres).cast("array<string>"),
        lambda genre: F.array_contains("genres", genre),
    )
    movie_details = movies.select("movie_id", "title", flags.alias("flags"))
    cleaned_df = ratings.withColumn(
        "rating", F.when(is_finite("rating"), F.col("rating"))
    )
    combined_df = lookup_join(
        center_on_user_mean(cleaned_df), movie_details, "movie_id", "left"
    )
    genre_cols, num_overflow = genres[:GENRE_COLUMNS], len(genres[GENRE_COLUMNS:])
    indicators = [
        f"int(coalesce(flags[{index}], false))" for index in range(len(genre_cols))
    ]
    if num_overflow:
        overflow_sql = f"coalesce(slice(flags, {len(genre_cols) + 1}, {num_overflow}), array_repeat(false, {num_overflow}))"
        genre_cols, indicators = [*genre_cols, "further_genres"], [
            *indicators,
            f"CAST({overflow_sql} AS ARRAY<INT>)",
        ]
    return combined_df.selectExpr(*COMBINED_COLUMNS, *indicators).toDF(
        *deduplicate_names([*COMBINED_COLUMNS, *genre_cols])
    )


def _collect_rated_genres(ratings: DataFrame, movies: DataFrame) -> list[str]:
    rated_movies = movies.join(
        ratings.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return sorted(
        row.genre
        for row in rated_movies.select(F.explode("genres").alias("genre"))
        .distinct()
        .collect()
    )


def pack_genre_flags(combined_df: DataFrame) -> DataFrame:
    """Pack the genre columns into a single `genre_flags` array so that the schema is fixed."""
    array_exprs = ["CAST(array() AS ARRAY<INT>)"]
    for name, dtype in combined_df.dtypes[len(COMBINED_COLUMNS) :]:
        array_exprs.append(f"array({quoted(name)})" if dtype == "int" else quoted(name))
    return combined_df.selectExpr(
        *COMBINED_COLUMNS, f"concat({', '.join(array_exprs)}) AS genre_flags"
    )


def filter_known_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the users with at least one finite rating. `users` must be distinct."""
    return users.join(
        filter_valid_ratings(ratings).select("user_id").distinct(),
        "user_id",
        "left_semi",
    )


def get_unseen_movies(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Pair each known user in `users` with every rated movie for which that user has no row, valid or not.

    Movies are hashed into blocks of bounded size, and each user's seen movies are subtracted from each
    block. Only the blocks and seen movies are shuffled; the large result is exploded last.
    """
    movies = filter_valid_ratings(ratings).select("movie_id").distinct()
    num_movies = movies.count()
    num_blocks = block_count(num_movies, MOVIES_PER_BLOCK)
    block_id = assign_block(["movie_id"], num_blocks).alias("shelf")
    movie_blocks = movies.groupBy(block_id).agg(
        F.collect_list("movie_id").alias("stock")
    )

    known_users = filter_known_users(ratings, users.select("user_id"))
    user_blocks = known_users.selectExpr(
        "user_id", f"explode(sequence(0, {num_blocks - 1})) AS shelf"
    )
    seen_movies = lookup_join(ratings, known_users, "user_id", "left_semi").select(
        "user_id", block_id, "movie_id"
    )
    by_user_block = seen_movies.unionByName(
        user_blocks, allowMissingColumns=True
    ).groupBy("user_id", "shelf")
    seen_by_block = by_user_block.agg(F.collect_set("movie_id").alias("seen"))

    # Size the partitions by the row count after the explode, not by the much smaller input.
    num_partitions = block_count(
        users.count() * num_movies,
        CANDIDATES_PER_TASK,
        core_count(ratings.sparkSession),
    )
    joined_df = lookup_join(
        seen_by_block.repartition(num_partitions, "user_id"), movie_blocks, "shelf"
    )
    return joined_df.selectExpr(
        "user_id", "explode(array_except(stock, seen)) AS movie_id"
    )
