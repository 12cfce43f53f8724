"""Check that every query with a reference SQL statement matches DuckDB on edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sluicebox.cli import QUERIES
from sluicebox.plans.articles import sql as article_sql
from sluicebox.plans.income import sql as income_sql
from sluicebox.plans.movies import sql as movie_sql
from sluicebox.plans.shop import sql as shop_sql
from sluicebox.plans.vectors import sql as vector_sql
from tests.comparing import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (shop_sql, movie_sql, article_sql, vector_sql, income_sql)
    for name, statement in vars(module).items()
    if not name.startswith("_")
}


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir"])
def results(spark, request):
    """Yield the data directory and a future per query. Queries run concurrently because each uses few cores."""
    data_dir = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in SQL_STATEMENTS
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(results, name):
    data_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(SQL_STATEMENTS[name], data_dir))


@pytest.mark.parametrize(
    "name", ["order_baskets", "ratings_combined_job", "article_tfidf"]
)
def test_query_matches_sql_without_broadcast_joins(
    spark, odd_dir, without_broadcasts, name
):
    assert_same_rows(
        QUERIES[name](spark, odd_dir).toArrow(), run_sql(SQL_STATEMENTS[name], odd_dir)
    )
