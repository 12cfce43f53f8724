"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluicebox.session import build_session
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import create_small_table
from tests.odd_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Short jobs on small tables run faster with the optimizing (C2) JIT compiler disabled.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing an empty copy of each table."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_table(spark, rows, schema)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and lower the AQE size thresholds so that frequent keys produce skewed partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    monkeypatch.setattr("sluicebox.operators.joins.BROADCAST_BYTES", -1)
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
