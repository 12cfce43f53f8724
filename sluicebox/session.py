"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_CALLS = 8

# These settings do not affect results; they only improve performance and reduce console output.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small shuffles feed expensive stages, so keep AQE from coalescing them into a single partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterations and batches repeat the same plans, so let them reuse generated code and workers.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sluicebox").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks the cluster can run at once."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent callables in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(func))
            for func in funcs
        ]
        return [future.result() for future in futures]
