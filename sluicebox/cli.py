"""Command-line interface to load CSV files, run a batch or streaming job, or save a query result."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.clustering.algorithms import ALGORITHMS
from sluicebox.operators.trees.search import settings_grid
from sluicebox.plans.articles import queries as article_queries
from sluicebox.plans.articles.job import (
    AnomalySettings,
    ClusteringSettings,
    run_anomaly_job,
    run_clustering_job,
    run_tagger_job,
)
from sluicebox.plans.income import queries as income_queries
from sluicebox.plans.income.classifiers import CLASSIFIERS, METRICS, search_classifiers
from sluicebox.plans.income.job import IncomeSettings, run_income_job, run_labelling_job
from sluicebox.plans.income.records import FILL_SPARSE_PREPROCESSING, Study
from sluicebox.plans.movies import queries as movie_queries
from sluicebox.plans.movies.job import (
    NEIGHBOUR_MODELS,
    RecommenderSettings,
    run_recommendation_job,
)
from sluicebox.plans.shop import queries as shop_queries
from sluicebox.plans.shop.job import BasketSettings, run_basket_job
from sluicebox.plans.vectors import queries as vector_queries
from sluicebox.session import build_session
from sluicebox.sources.deliveries import CSV_LAYOUTS, load_csv
from sluicebox.sources.tables import create_small_table, write_table
from sluicebox.streaming.jobs import STREAMS, run_stream

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        shop_queries,
        movie_queries,
        article_queries,
        vector_queries,
        income_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sluicebox").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in options.conf)
    options.run(build_session(options.master, spark_conf), options)


def _apply_cli_overrides(settings, options: Namespace, **nested_settings):
    """Return a copy of `settings` with command-line overrides applied; other fields keep their defaults."""
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(settings)
    } | nested_settings
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    load_csv(
        spark, options.table, options.files, options.data, options.one_line_records
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    query = QUERIES[options.name]
    path = f"{options.output}/{options.name}"
    query_kwargs = (
        {"output_dir": f"{path}_outputs"}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    write_table(query(spark, options.data, **query_kwargs), path)


def _stream(spark: SparkSession, options: Namespace) -> None:
    run_stream(
        spark,
        STREAMS[options.name],
        options.data,
        options.feed,
        options.output,
        options.interval,
    )


def _baskets(spark: SparkSession, options: Namespace) -> None:
    settings = _apply_cli_overrides(
        BasketSettings(),
        options,
        thresholds=_apply_cli_overrides(BasketSettings.thresholds, options),
    )
    run_basket_job(spark, options.data, options.output, settings, options.resume)


def _recommend(spark: SparkSession, options: Namespace) -> None:
    factorization = _apply_cli_overrides(RecommenderSettings.factorization, options)
    defaults = RecommenderSettings.evaluation
    evaluation = _apply_cli_overrides(
        defaults,
        options,
        neighbourhood=_apply_cli_overrides(defaults.neighbourhood, options),
    )
    settings = _apply_cli_overrides(
        RecommenderSettings(),
        options,
        factorization=factorization,
        evaluation=evaluation,
    )
    run_recommendation_job(spark, options.data, options.output, settings)


def _cluster(spark: SparkSession, options: Namespace) -> None:
    defaults = ClusteringSettings.vectorizer
    vectorizer = _apply_cli_overrides(
        defaults, options, words=_apply_cli_overrides(defaults.words, options)
    )
    resolution = _apply_cli_overrides(ClusteringSettings.resolution, options)
    settings = _apply_cli_overrides(
        ClusteringSettings(), options, vectorizer=vectorizer, resolution=resolution
    )
    run_clustering_job(
        spark, options.data, options.output, settings, options.reuse_features
    )


def _anomalies(spark: SparkSession, options: Namespace) -> None:
    settings = _apply_cli_overrides(
        AnomalySettings(),
        options,
        forest=_apply_cli_overrides(AnomalySettings.forest, options),
    )
    run_anomaly_job(
        spark, options.data, options.output, settings, options.reuse_features
    )


def _income(spark: SparkSession, options: Namespace) -> None:
    settings = _apply_cli_overrides(
        IncomeSettings(),
        options,
        forest=_apply_cli_overrides(IncomeSettings.forest, options),
    )
    run_income_job(spark, options.data, options.output, settings)


def _tagger(spark: SparkSession, options: Namespace) -> None:
    run_tagger_job(spark, options.data, options.output, options.seed)


def _label(spark: SparkSession, options: Namespace) -> None:
    classifiers = {
        name: _apply_cli_overrides(CLASSIFIERS[name], options)
        for name in options.models
    }
    run_labelling_job(
        spark,
        options.data,
        options.output,
        classifiers,
        options.test_share,
        options.seed,
    )


def _tune(spark: SparkSession, options: Namespace) -> None:
    dataset = Study.prepare(spark, options.data, test_share=options.test_share)
    trials = search_classifiers(
        dataset,
        settings_grid(CLASSIFIERS[options.model], options.grid),
        options.metrics,
    )
    rows = [(repr(classifier), *scores) for classifier, *scores in trials]
    schema = "settings STRING, metric STRING, cv_score DOUBLE, is_best BOOLEAN, test_score DOUBLE"
    write_table(
        create_small_table(spark, rows, schema),
        f"{options.output}/{options.model}_search",
    )


def _count_or_share(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("sluicebox", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has chosen one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, description: str, has_output: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        if has_output:
            subparser.add_argument(
                "--output", required=True, help="folder for the results"
            )
        return subparser.add_argument

    add_arg = add_command(
        "load", _load, "load CSV files as one of the input tables", has_output=False
    )
    add_arg("table", choices=CSV_LAYOUTS)
    add_arg("files", help="a CSV file, or a folder of them")
    add_arg(
        "--one-line-records",
        action="store_true",
        help="no text holds a line break, so files can be split",
    )

    add_arg = add_command(
        "query",
        _query,
        "store the result of a query as a table, and what else it writes beside it",
    )
    add_arg("name", choices=QUERIES, metavar="name", help="one of: %(choices)s")

    add_arg = add_command("stream", _stream, "keep a result current as files arrive")
    add_arg("name", choices=STREAMS)
    add_arg("--feed", required=True, help="folder in which the Parquet files arrive")
    add_arg(
        "--interval",
        help="how often to look, such as '1 minute'; without it, stop when caught up",
    )

    add_arg = add_command(
        "baskets", _baskets, "mine association rules from a sample of the orders"
    )
    add_arg("--sample-share", type=float)
    add_arg("--seed", type=int)
    add_arg(
        "--basket-key", help="what a basket belongs to, such as order_id or user_id"
    )
    add_arg(
        "--item-columns",
        nargs="+",
        help="what goes into a basket, such as: product_name order_dow",
    )
    add_arg("--supports", nargs="+", type=float)
    add_arg("--confidences", nargs="+", type=float)
    add_arg(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )

    add_arg = add_command(
        "recommend", _recommend, "recommend movies to the requested users"
    )
    add_arg(
        "--evaluate", action="store_true", help="compare models on held-out ratings"
    )
    add_arg(
        "--models",
        nargs="+",
        choices=[*NEIGHBOUR_MODELS, "mf"],
        help="the models to compare",
    )
    add_arg("--test-share", type=float)
    add_arg("--split-seed", type=int)
    add_arg("--neighbours", dest="size", type=int)
    add_arg("--min-neighbours", dest="min_size", type=int)
    add_arg(
        "--scale",
        nargs=2,
        type=float,
        help="lowest and highest estimate of the neighbour models",
    )
    add_arg(
        "--sweep-neighbourhoods",
        action="store_true",
        help="compare neighbourhood sizes",
    )
    add_arg(
        "--search-factors",
        action="store_true",
        help="compare factor counts and training lengths",
    )
    add_arg("--no-recommend", dest="recommend", action="store_false")
    add_arg("--factors", type=int)
    add_arg("--regularization", type=float)
    add_arg("--max-passes", type=int)
    add_arg(
        "--tolerance",
        type=float,
        help="stop once a pass lowers the loss by less than this share",
    )
    for flag, value_type in (
        ("--factor-counts", int),
        ("--pass-limits", int),
        ("--regularizations", float),
    ):
        add_arg(flag, nargs="+", type=value_type, help="values for --search-factors")
    add_arg("--list-length", type=int)
    add_arg("--fill-cold-start-list", action="store_true")

    add_arg = add_command("cluster", _cluster, "cluster the articles by their terms")
    add_arg("--algorithms", nargs="+", choices=ALGORITHMS)
    add_arg("--cluster-counts", nargs="+", type=int)
    add_arg("--seed", type=int)
    size_help = {
        "candidates": "k-means starts from",
        "groups": "Ward merges",
        "landmarks": "spectral clustering uses",
    }
    for size_option, help_suffix in size_help.items():
        add_arg(f"--{size_option}", type=int, help=f"how many vectors {help_suffix}")
    add_arg("--weighting", choices=["tfidf", "count", "binary"])
    for flag in ("--min-df", "--max-df"):
        add_arg(
            flag,
            type=_count_or_share,
            help="a number of articles such as 5, or a share such as 0.5",
        )
    add_arg("--tokens", help="pattern of a token")
    add_arg(
        "--pos-tagging", action="store_true", help="choose base forms by part of speech"
    )
    for step in ("contractions", "base_forms", "stop_words", "signature_words"):
        add_arg(f"--no-{step.replace('_', '-')}", dest=step, action="store_false")
    add_arg(
        "--reuse-features",
        action="store_true",
        help="start from the stored term weights",
    )

    add_arg = add_command(
        "tagger", _tagger, "learn word classes from annotated sentences"
    )
    add_arg("--seed", type=int, default=1)

    add_arg = add_command(
        "anomalies", _anomalies, "list the articles with the most unusual characters"
    )
    add_arg("--share", type=float, help="share of the articles to flag")
    add_arg("--trees", type=int)
    add_arg("--seed", type=int)
    add_arg("--with-text", action="store_true")
    add_arg(
        "--reuse-features",
        action="store_true",
        help="start from the stored character profiles",
    )

    add_arg = add_command(
        "income", _income, "predict the income of the unlabelled records"
    )
    add_arg("--compare", action="store_true", help="compare four classifiers")
    add_arg("--search", action="store_true", help="tune the tree and the forest")
    add_arg("--explain", action="store_true", help="write importances and attributions")
    add_arg("--no-predict", dest="predict", action="store_false")
    add_arg(
        "--fill-sparse",
        dest="preprocessing",
        action="store_const",
        const=FILL_SPARSE_PREPROCESSING,
    )
    add_arg("--n-estimators", type=int)
    add_arg("--max-depth", type=int)
    add_arg("--test-share", type=float)
    add_arg("--seed", type=int)

    add_arg = add_command(
        "label", _label, "predict incomes with any of the four classifiers"
    )
    add_arg("models", nargs="+", choices=CLASSIFIERS)
    for flag in (
        "--neighbours",
        "--n-estimators",
        "--max-depth",
        "--min-samples-split",
        "--min-samples-leaf",
    ):
        add_arg(flag, type=int)
    add_arg(
        "--smoothing",
        type=float,
        help="share of the largest variance that naive Bayes adds to all",
    )
    add_arg("--test-share", type=float)
    add_arg("--seed", type=int, default=1)

    add_arg = add_command(
        "tune",
        _tune,
        "cross-validate a grid of settings for any of the four classifiers",
    )
    add_arg("model", choices=CLASSIFIERS)
    add_arg(
        "grid",
        type=json.loads,
        help='settings and their values as JSON, such as {"neighbours": [5, 25]}',
    )
    add_arg("--metrics", nargs="+", choices=METRICS, default=METRICS[:1])
    add_arg("--test-share", type=float)
    return parser
