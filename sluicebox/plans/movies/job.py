"""The recommendation job: prepare ratings, optionally evaluate and tune, train and recommend."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.blocks import spread
from sluicebox.operators.recommend.cold_start import (
    aggregate_centered_ratings,
    select_genre_cover,
)
from sluicebox.operators.recommend.factor_model import FactorModel
from sluicebox.operators.recommend.factorization import Factorization, factorize
from sluicebox.operators.recommend.metrics import (
    LIST_LENGTH,
    MEASURES,
    measure_predictions,
)
from sluicebox.operators.recommend.movie_based import predict_from_movies
from sluicebox.operators.recommend.neighbourhood import Neighbourhood
from sluicebox.operators.recommend.ratings import (
    USER_MOVIE_KEY,
    combine_ratings,
    latest_ratings,
)
from sluicebox.operators.recommend.tuning import (
    compare_neighbourhood_sizes,
    search_factorizations,
    split_ratings,
)
from sluicebox.operators.recommend.user_based import predict_from_users
from sluicebox.session import run_concurrently
from sluicebox.sources.csv_files import write_csv
from sluicebox.sources.tables import read_table, write_table
from sluicebox.storage import materialize, scratch_scope

# Smaller than the final model to keep model comparison fast.
EVALUATION_FACTORIZATION = Factorization(factors=100, max_passes=20)
NEIGHBOUR_MODELS = {"user_knn": predict_from_users, "item_knn": predict_from_movies}


@dataclass(frozen=True)
class EvaluationSettings:
    """The models to evaluate, their shared holdout split and the settings for the two k-NN models."""

    models: Sequence[str] = ("user_knn", "mf")
    test_share: float = 0.2
    split_seed: int = 1
    neighbourhood: Neighbourhood = Neighbourhood()


@dataclass(frozen=True)
class RecommenderSettings:
    """Job settings. The first four flags enable the stages; the remaining fields configure them."""

    evaluate: bool = False
    sweep_neighbourhoods: bool = False
    search_factors: bool = False
    recommend: bool = True

    factorization: Factorization = Factorization()
    evaluation: EvaluationSettings = EvaluationSettings()
    list_length: int = LIST_LENGTH
    fill_cold_start_list: bool = False
    neighbourhood_sizes: Sequence[int] = tuple(range(5, 141, 15))
    sweep_seeds: Sequence[int] = tuple(range(1, 11))
    factor_counts: Sequence[int] = (200, 400, 600, 800, 1000)
    pass_limits: Sequence[int] = (50, 100, 150)
    regularizations: Sequence[float] = ()


def read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest rating per user and movie, which is the training input for every model."""
    return latest_ratings(
        spread(read_table(spark, data_dir, "movie_ratings"), *USER_MOVIE_KEY)
    ).select(*USER_MOVIE_KEY, "rating")


def write_combined_ratings(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the `combined` table: ratings with titles, mean-centred ratings and one column per genre."""
    ratings_df = spread(read_table(spark, data_dir, "movie_ratings"), *USER_MOVIE_KEY)
    combined_df = combine_ratings(ratings_df, read_table(spark, data_dir, "movies"))
    return write_table(combined_df, f"{output_dir}/combined")


def compare_recommenders(
    ratings_df: DataFrame, evaluation: EvaluationSettings = EvaluationSettings()
) -> DataFrame:
    """Train and evaluate each model on the same split, returning one row of metrics per model.

    `fallback_count` is the number of test ratings for which a k-NN model found too few neighbours.
    """
    train_df, test_df = split_ratings(
        ratings_df, evaluation.split_seed, evaluation.test_share
    )

    def evaluate_model(model_name: str) -> DataFrame:
        if model_name == "mf":
            predictions_df = factorize(train_df, EVALUATION_FACTORIZATION).predict(
                test_df
            )
            num_fallbacks = None
        else:
            predictions_df = materialize(
                NEIGHBOUR_MODELS[model_name](
                    train_df, test_df, evaluation.neighbourhood
                )
            )
            num_fallbacks = predictions_df.filter(
                F.col("neighbour_count") < evaluation.neighbourhood.min_size
            ).count()
        fallback_count = F.lit(num_fallbacks).cast("bigint").alias("fallback_count")
        metrics_df = measure_predictions(predictions_df)
        return metrics_df.select(
            F.lit(model_name).alias("model"), "test_ratings", fallback_count, *MEASURES
        )

    results = run_concurrently(
        ratings_df.sparkSession,
        [partial(evaluate_model, model_name) for model_name in evaluation.models],
    )
    return reduce(DataFrame.union, results)


def build_recommendations(
    model: FactorModel,
    ratings_df: DataFrame,
    movies_df: DataFrame,
    users_df: DataFrame,
    settings: RecommenderSettings,
) -> DataFrame:
    """Return one row of recommendations per target user, using the cold-start list for users not in the model."""
    length = settings.list_length
    cold_start_df = select_genre_cover(
        aggregate_centered_ratings(ratings_df),
        movies_df,
        length,
        settings.fill_cold_start_list,
    )
    cold_start_movies = F.lit(
        [row.movie_id for row in sorted(cold_start_df.collect())]
    ).cast("array<bigint>")
    personalized = model.recommend(ratings_df, length, users_df).groupBy("user_id")
    personalized = personalized.agg(
        F.expr(
            "sort_array(collect_list(struct(list_rank, movie_id))).movie_id AS movies"
        )
    )
    known_users_df = model.users.selectExpr("id AS user_id", "false AS cold_start")
    result_df = (
        users_df.join(known_users_df, "user_id", "left")
        .fillna(True, "cold_start")
        .join(personalized, "user_id", "left")
    )
    result_df = result_df.withColumn(
        "movies",
        F.when(F.col("cold_start"), cold_start_movies).otherwise(F.col("movies")),
    )
    recommendation_exprs = (
        f"get(movies, {index}) AS recommendation{index + 1}" for index in range(length)
    )
    return result_df.selectExpr("user_id", "cold_start", *recommendation_exprs)


@scratch_scope()
def run_recommendation_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: RecommenderSettings = RecommenderSettings(),
) -> dict[str, DataFrame]:
    """Run the enabled stages, overwrite their tables in `output_dir` and return the tables by name.

    `combined` is always written. The flags in `settings` add `evaluation`, `neighbourhood_sizes`,
    `factor_search`, and `model` with `recommendations`, which is also exported as CSV.
    """
    outputs = {}
    ratings_df = materialize(read_current_ratings(spark, data_dir))

    def write_output(name: str, df: DataFrame, **details) -> DataFrame:
        outputs[name] = write_table(df, f"{output_dir}/{name}", details=details)
        return outputs[name]

    def write_combined() -> None:
        outputs["combined"] = write_combined_ratings(spark, data_dir, output_dir)

    def write_recommendations(model: FactorModel) -> None:
        inputs = [
            read_table(spark, data_dir, name)
            for name in ("movie_ratings", "movies", "target_users")
        ]
        recommendations_df = write_output(
            "recommendations", build_recommendations(model, *inputs, settings)
        )
        export_df = (
            recommendations_df.drop("cold_start")
            .orderBy("user_id")
            .withColumnRenamed("user_id", "userId")
        )
        write_csv(export_df, f"{output_dir}/recommendations.csv")

    def train_and_recommend() -> None:
        model = factorize(ratings_df, settings.factorization)
        save_model = partial(
            write_output, "model", model.to_table(), passes=model.passes
        )
        run_concurrently(spark, [save_model, partial(write_recommendations, model)])

    if settings.evaluate:
        write_output(
            "evaluation", compare_recommenders(ratings_df, settings.evaluation)
        )
    if settings.sweep_neighbourhoods:
        sweep_df = compare_neighbourhood_sizes(
            ratings_df, settings.neighbourhood_sizes, settings.sweep_seeds
        )
        write_output("neighbourhood_sizes", sweep_df)
    if settings.search_factors:
        grid = (
            settings.factor_counts,
            settings.pass_limits,
            settings.factorization,
            settings.regularizations,
        )
        write_output(
            "factor_search",
            search_factorizations(ratings_df, *grid, with_train_error=True),
        )
    run_concurrently(
        spark,
        (
            [write_combined, train_and_recommend]
            if settings.recommend
            else [write_combined]
        ),
    )
    return outputs
