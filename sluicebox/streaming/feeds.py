"""Helpers for reading file streams and starting `foreachBatch` queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicebox.sources.schemas import SCHEMAS
from sluicebox.storage import scratch_scope


def read_file_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files in `input_dir` using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID. A failed batch is replayed on restart.

    The checkpoint is stored under `output_dir`. The query triggers every `interval`, such as
    '1 minute'; without an interval it processes all available data and stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/progress")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(scratch_scope()(process_batch)).start()
