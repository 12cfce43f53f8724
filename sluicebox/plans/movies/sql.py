"""DuckDB SQL equivalents of the movie queries that have exact results."""

_CURRENT = """
    valid AS (SELECT * FROM movie_ratings WHERE isfinite(rating)),
    latest AS (
        SELECT * FROM valid QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
    )"""


def _holdout_split_sql(seed: int = 1, share: float = 0.2) -> str:
    return f"""{_CURRENT},
    marked AS (
        SELECT user_id, movie_id, rating,
               (digest % 5 + digest / 2 ** 32) / 5 < {share} AS is_test
        FROM (SELECT *, ('0x' || md5(user_id || ':' || movie_id || ':{seed}')[1:8])::BIGINT AS digest FROM latest)
    ),
    train AS (SELECT user_id, movie_id, rating FROM marked WHERE NOT is_test),
    test AS (SELECT user_id, movie_id, rating FROM marked WHERE is_test)"""


def _similarities_sql(ratings: str, entity_key: str, join_key: str) -> str:
    return f"""
    cosines AS (
        SELECT a.{entity_key} AS own, b.{entity_key} AS other, count(*) AS shared,
               coalesce(sum(a.rating * b.rating)
                        / nullif(sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)), 0), 0) AS similarity
        FROM {ratings} a JOIN {ratings} b ON a.{join_key} = b.{join_key} AND a.{entity_key} <> b.{entity_key} GROUP BY ALL
    )"""


def _clip_sql(value: str, min_rating: float = 1) -> str:
    return f"CASE WHEN {value} < {min_rating} THEN {min_rating} WHEN {value} > 5 THEN 5 ELSE {value} END"


def _neighbour_predictions_sql(
    entity_key: str,
    join_key: str,
    sizes: str = "[40]",
    min_neighbours: int = 1,
    min_rating: float = 1,
) -> str:
    """Build the CTEs that compute k-NN `predictions` for `test` from `train`, for each neighbourhood size `k`."""
    return f"""{_similarities_sql("train", entity_key, join_key)},
    means AS (SELECT {entity_key}, avg(rating) AS mean FROM train GROUP BY ALL),
    sizes AS (SELECT unnest({sizes})::INT AS k),
    ranked AS (
        SELECT test.user_id, test.movie_id, similarity, train.rating - mean AS deviation,
               row_number() OVER (
                   PARTITION BY test.user_id, test.movie_id ORDER BY round(similarity, 9) DESC, other) AS place
        FROM test JOIN train ON test.{join_key} = train.{join_key} JOIN means ON means.{entity_key} = train.{entity_key}
        JOIN cosines ON own = test.{entity_key} AND other = train.{entity_key}
        WHERE similarity > 0
    ),
    shifts AS (
        SELECT k, user_id, movie_id, count(*) AS found, sum(similarity * deviation) / sum(similarity) AS shift
        FROM ranked JOIN sizes ON place <= k GROUP BY ALL
    ),
    unclipped AS (
        SELECT k, user_id, movie_id, rating, coalesce(found, 0)::INT AS neighbour_count,
               coalesce(if({join_key} IN (SELECT {join_key} FROM train), mean + if(found >= {min_neighbours}, shift, 0), NULL),
                        (SELECT avg(rating) FROM train)) AS raw
        FROM (SELECT * FROM test, sizes) LEFT JOIN shifts USING (k, user_id, movie_id)
        LEFT JOIN means USING ({entity_key})
    ),
    predictions AS (SELECT *, {_clip_sql("raw", min_rating)} AS estimate FROM unclipped)"""


_PER_USER = """
    listed AS (
        SELECT *, round(estimate, 9) >= 3.5 AND row_number() OVER (
            PARTITION BY k, user_id ORDER BY round(estimate, 9) DESC, movie_id) <= 10 AS recommended
        FROM predictions
    ),
    per_user AS (
        SELECT k, user_id, count(*) FILTER (rating >= 3.5) AS relevant_count,
               count(*) FILTER (recommended) AS recommended_count,
               count(*) FILTER (recommended AND rating >= 3.5) AS hit_count,
               coalesce(hit_count / nullif(recommended_count, 0), 0) AS precision_at_10,
               coalesce(hit_count / nullif(relevant_count, 0), 0) AS recall_at_10
        FROM listed GROUP BY k, user_id
    )"""

_GENRES = """
    tagged AS (
        SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        WHERE genre <> ''
    )"""

_RANKING = """
    centered AS (
        SELECT movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS value
        FROM movie_ratings WHERE isfinite(rating)
    ),
    ranking AS (
        SELECT *, row_number() OVER (ORDER BY round(mean_centered, 9) DESC, movie_id) AS movie_rank FROM (
            SELECT movie_id, count(*) AS rating_count, if(abs(avg(value)) <= 1e-9, 0, avg(value)) AS mean_centered
            FROM centered GROUP BY movie_id)
    )"""

_BASELINE = f"""{_holdout_split_sql()},
    overall AS (SELECT avg(rating) AS mean FROM train),
    by_movie AS (SELECT movie_id, avg(rating - mean) AS of_movie FROM train, overall GROUP BY ALL),
    by_user AS (
        SELECT user_id, avg(rating - mean - of_movie) AS of_user
        FROM train JOIN by_movie USING (movie_id), overall GROUP BY ALL
    ),
    biased AS (
        SELECT user_id, movie_id, rating, coalesce(of_movie, 0) AS movie_bias, coalesce(of_user, 0) AS user_bias,
               mean + movie_bias + user_bias AS raw
        FROM test LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id), overall
    ),
    predictions AS (SELECT 0 AS k, *, {_clip_sql("raw")} AS estimate FROM biased)"""

RATINGS_COMBINED_JOB = f"""
WITH {_GENRES},
    found AS (
        SELECT coalesce(list_sort(list(DISTINCT genre)), []) AS names
        FROM tagged SEMI JOIN movie_ratings USING (movie_id)
    ),
    cleaned AS (SELECT * REPLACE (if(isfinite(rating), rating, NULL) AS rating) FROM movie_ratings)
SELECT cleaned.*, title, avg(rating) OVER (PARTITION BY user_id) AS avg_user_rating,
       rating - avg_user_rating AS centered_rating,
       [coalesce(list_contains(string_split(genres, '|'), name), false)::INT FOR name IN names] AS genre_flags
FROM cleaned LEFT JOIN movies USING (movie_id), found"""

TITLED_RATINGS = "SELECT movie_ratings.*, title, genres FROM movie_ratings LEFT JOIN movies USING (movie_id)"

MOVIE_CENTERED_RANKING = f"WITH {_RANKING} SELECT * FROM ranking"

COLD_START_LIST = f"""
WITH {_RANKING}, {_GENRES},
    leaders AS (
        SELECT * FROM ranking JOIN tagged USING (movie_id)
        QUALIFY movie_rank = min(movie_rank) OVER (PARTITION BY genre)
    )
SELECT row_number() OVER (ORDER BY movie_rank)::INT AS list_rank, movie_id, mean_centered,
       list(genre ORDER BY genre) AS new_genres
FROM leaders GROUP BY movie_rank, movie_id, mean_centered QUALIFY list_rank <= 10"""

COLD_START_LIST_FILLED = f"""
WITH {_RANKING}, {_GENRES},
    leaders AS (SELECT genre, min(movie_rank) AS movie_rank FROM ranking JOIN tagged USING (movie_id) GROUP BY genre)
SELECT row_number() OVER (ORDER BY count(genre) = 0, movie_rank)::INT AS list_rank, movie_id, mean_centered,
       coalesce(list(genre ORDER BY genre) FILTER (genre IS NOT NULL), []) AS new_genres
FROM ranking LEFT JOIN leaders USING (movie_rank)
GROUP BY movie_rank, movie_id, mean_centered QUALIFY list_rank <= 25"""

CURRENT_RATINGS = f"WITH {_CURRENT} SELECT * FROM latest"

_UNSEEN = """
    SELECT user_id, movie_id
    FROM (SELECT * FROM target_users SEMI JOIN valid USING (user_id)), (SELECT DISTINCT movie_id FROM valid)
    EXCEPT SELECT user_id, movie_id FROM movie_ratings"""

UNSEEN_MOVIE_CANDIDATES = f"WITH {_CURRENT} {_UNSEEN}"

RATINGS_HOLDOUT_SPLIT = f"WITH {_holdout_split_sql()} SELECT * FROM marked"

USER_COSINE_NEIGHBOURS = f"""
WITH {_CURRENT}, {_similarities_sql("latest", "user_id", "movie_id")}
SELECT own AS user_id,
       row_number() OVER (PARTITION BY own ORDER BY round(similarity, 9) DESC, other)::INT AS neighbour_rank,
       other AS neighbour_id, shared AS shared_movies, similarity
FROM cosines WHERE shared >= 5 QUALIFY neighbour_rank <= 40"""

MOVIE_COSINE_SIMILARITY = f"""
WITH {_CURRENT}, {_similarities_sql("latest", "movie_id", "user_id")}
SELECT own AS movie_a, other AS movie_b, shared AS shared_users, similarity FROM cosines WHERE own < other"""

_ESTIMATES = (
    "SELECT user_id, movie_id, rating, estimate, neighbour_count FROM predictions"
)

USER_KNN_PREDICTIONS = f"WITH {_holdout_split_sql()}, {_neighbour_predictions_sql('user_id', 'movie_id')} {_ESTIMATES}"

ITEM_KNN_PREDICTIONS = f"WITH {_holdout_split_sql()}, {_neighbour_predictions_sql('movie_id', 'user_id')} {_ESTIMATES}"

BIAS_BASELINE_PREDICTIONS = f"""
WITH {_BASELINE} SELECT user_id, movie_id, rating, estimate, movie_bias, user_bias FROM predictions"""

USER_PRECISION_RECALL = (
    f"WITH {_BASELINE}, {_PER_USER} SELECT * EXCLUDE (k) FROM per_user"
)


def _recommendations_sql(entity_key: str, join_key: str) -> str:
    return f"""
WITH {_CURRENT},
    train AS (SELECT user_id, movie_id, rating FROM latest),
    test AS (SELECT *, NULL::DOUBLE AS rating FROM ({_UNSEEN})),
    {_neighbour_predictions_sql(entity_key, join_key)}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(estimate, 9) DESC, movie_id)::INT AS list_rank,
       movie_id, estimate
FROM predictions QUALIFY list_rank <= 10"""


ITEM_KNN_RECOMMENDATIONS = _recommendations_sql("movie_id", "user_id")

USER_KNN_RECOMMENDATIONS = _recommendations_sql("user_id", "movie_id")


def _sweep_run_sql(seed: int) -> str:
    return f"""(
    WITH {_holdout_split_sql(seed)}, {_neighbour_predictions_sql("user_id", "movie_id", "range(5, 141, 15)")}, {_PER_USER}
    SELECT * FROM (
        SELECT k, sqrt(avg((rating - estimate) ** 2)) AS rmse, avg(abs(rating - estimate)) AS mae
        FROM predictions GROUP BY k
    ) JOIN (
        SELECT k, avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10
        FROM per_user GROUP BY k
    ) USING (k) WHERE rmse IS NOT NULL)"""


KNN_K_SWEEP = f"""
SELECT k::INT AS k, avg(rmse) AS rmse, avg(mae) AS mae,
       avg(precision_at_10) AS precision_at_10, avg(recall_at_10) AS recall_at_10
FROM range(5, 141, 15) sizes(k) LEFT JOIN ({" UNION ALL ".join(map(_sweep_run_sql, range(1, 11)))}) USING (k)
GROUP BY k"""


def _evaluation_sql(
    model: str,
    setting: str,
    share: float,
    size: int,
    min_neighbours: int,
    min_rating: float,
) -> str:
    key_columns = (
        ("user_id", "movie_id") if model == "user_knn" else ("movie_id", "user_id")
    )
    return f"""(
    WITH {_holdout_split_sql(share=share)}, {_neighbour_predictions_sql(*key_columns, f"[{size}]", min_neighbours, min_rating)}, {_PER_USER}
    SELECT '{model}' AS model, '{setting}' AS setting, count(*) AS test_ratings,
           count(*) FILTER (neighbour_count < {min_neighbours}) AS fallback_count,
           sqrt(avg((rating - estimate) ** 2)) AS rmse, avg(abs(rating - estimate)) AS mae,
           if(rmse IS NULL, NULL, (SELECT avg(precision_at_10) FROM per_user)) AS precision_at_10,
           if(rmse IS NULL, NULL, (SELECT avg(recall_at_10) FROM per_user)) AS recall_at_10
    FROM predictions)"""


NEIGHBOUR_EVALUATION_JOB = " UNION ALL ".join(
    _evaluation_sql(model, *setting)
    for model in ("user_knn", "item_knn")
    for setting in (("default", 0.2, 40, 1, 1), ("chosen", 0.3, 20, 3, 0.5))
)
