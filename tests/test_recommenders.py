import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicebox.operators.blocks import BlockPartitionedFrame, map_block_pairs
from sluicebox.operators.recommend.baseline import predict_baseline
from sluicebox.operators.recommend.cold_start import select_genre_cover
from sluicebox.plans.movies import queries, sql
from sluicebox.plans.movies.job import read_current_ratings
from sluicebox.sources.tables import read_table
from sluicebox.storage import cached, materialize
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"


@pytest.fixture(scope="module")
def current(spark, odd_dir):
    return materialize(read_current_ratings(spark, odd_dir))


def predict_rating_offset(user_vector: np.ndarray, movie_vector: np.ndarray) -> float:
    return user_vector[0] + movie_vector[0] + user_vector[1:] @ movie_vector[1:]


def test_genre_flags_are_unchanged_when_genres_exceed_column_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("sluicebox.operators.recommend.ratings.GENRE_COLUMNS", 5)
    assert_same_rows(
        queries.ratings_combined_job(spark, odd_dir).toArrow(),
        run_sql(sql.RATINGS_COMBINED_JOB, odd_dir),
    )


def test_baseline_biases_match_hand_computed_values(table):
    # The global mean is 3, movie 2 has bias -1, and user 2 has bias -1.5 after adjusting for movie 1's bias.
    train_df = table(RATINGS_SCHEMA, [(1, 1, 5.0), (2, 1, 2.0), (1, 2, 2.0)])
    predictions_df = predict_baseline(
        train_df, table(RATINGS_SCHEMA, [(2, 2, 1.0), (9, 2, 1.0), (1, 9, 1.0)])
    )
    assert [row[3:] for row in collect_sorted_rows(predictions_df)] == [
        (3.75, 0.0, 0.75),
        (1.0, -1.0, -1.5),
        (2.0, -1.0, 0.0),
    ]


def test_cached_block_partitioned_ratings_are_not_reshuffled(current):
    blocked_df = current.withColumn("block", F.expr("int(pmod(user_id, 3))"))
    with cached(BlockPartitionedFrame.of(blocked_df, 3).frame) as partitioned_df:
        partitioned_df.count()
        paired_df = map_block_pairs(
            BlockPartitionedFrame(partitioned_df),
            blocked_df.limit(9),
            3,
            lambda left, _: iter([[[len(left)]]]),
            "size INT",
        )
        downstream_plan = get_physical_plan(paired_df).partition("InMemoryTableScan")[0]
    assert (
        "FlatMapCoGroupsInArrow" in downstream_plan
        and "Exchange" not in downstream_plan
    )


@pytest.mark.parametrize("seed", range(3))
def test_genre_cover_matches_greedy_reference(table, seed):
    rng = random.Random(seed)
    genre_names = "abcdefghijklmn"
    movies = [
        (movie_id, rng.randint(-4, 4) / 4, rng.sample(genre_names, rng.randint(0, 3)))
        for movie_id in range(60)
    ]
    expected, covered_genres = [], set()
    for movie_id, _, genres in sorted(movies, key=lambda movie: (-movie[1], movie[0])):
        if not covered_genres.issuperset(genres):
            expected.append((movie_id, sorted(set(genres) - covered_genres)))
            covered_genres.update(genres)
    totals_rows = [(movie_id, 2, centered_sum) for movie_id, centered_sum, _ in movies]
    totals_df = table(
        "movie_id BIGINT, rating_count BIGINT, centered_sum DOUBLE", totals_rows
    )
    movies_df = table(
        "movie_id BIGINT, genres STRING",
        [(movie_id, "|".join(genres)) for movie_id, _, genres in movies],
    )
    assert [
        (row[1], row[3])
        for row in collect_sorted_rows(
            select_genre_cover(totals_df, movies_df, length=5)
        )
    ] == expected[:5]
    padded_rows = collect_sorted_rows(
        select_genre_cover(totals_df, movies_df, length=20, fill=True)
    )
    assert [(row[1], row[3]) for row in padded_rows[: len(expected)]] == expected
    assert len({row[1] for row in padded_rows}) == 20
