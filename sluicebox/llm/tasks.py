"""Helpers for running vectorized text processing in Spark tasks with bounded memory.

Spark batches have a fixed row count regardless of row size. These helpers slice batches by byte size,
so a task's working memory depends only on the slice size and the largest row.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.functions.arrays import column, raise_mmap_threshold, find_run_starts
from sluicebox.operators.blocks import ColumnBatches, map_batches

ArrayFunction = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_slices_by_bytes(
    rows: pa.Array | pa.RecordBatch, target_bytes: int
) -> Iterator:
    """Yield consecutive slices of about `target_bytes` bytes. Oversized rows are never split."""
    row_sizes = _estimate_row_bytes(
        rows.to_struct_array() if isinstance(rows, pa.RecordBatch) else rows
    )
    starts = find_run_starts(
        (np.cumsum(row_sizes) - row_sizes) // target_bytes
    ).tolist()
    return (rows[start:end] for start, end in zip(starts, [*starts[1:], len(rows)]))


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_row_bytes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_nested(values.type):
        return 8 + 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    return 8 + pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def map_column(
    values: Column,
    func_factory: Callable[[], ArrayFunction],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to slices of a column. Each task calls `func_factory` once to create the function."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        raise_mmap_threshold()
        func = func_factory()
        for batch in batches:
            yield from map(func, iter_slices_by_bytes(batch, target_bytes))

    # The UDF is deterministic, but marking it otherwise stops the optimiser from duplicating it in every filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(values)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatches],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of each partition, without a shuffle."""

    def apply_to_slices(batch: pa.RecordBatch) -> ColumnBatches:
        for rows in iter_slices_by_bytes(batch, target_bytes):
            yield from func(rows)

    return map_batches(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], ColumnBatches],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of complete groups, grouped and sorted by the integer column `key`.

    Small groups are batched into one call. The caller must ensure that no single group is large.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_groups(batches):
        raise_mmap_threshold()
        slices = (
            rows
            for batch in batches
            for rows in iter_slices_by_bytes(batch, target_bytes)
        )
        for rows in _align_batches_to_groups(slices, key):
            for columns in func(rows):
                yield from pa.table(columns, names=arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_groups, schema)
    )


def _align_batches_to_groups(
    slices: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for rows in slices:
        if buffered:
            group_end = int(
                np.searchsorted(
                    column(rows, key), buffered[-1][key][-1].as_py(), "right"
                )
            )
            if group_end < len(rows):
                yield pa.concat_batches([*buffered, rows[:group_end]])
                buffered, rows = [], rows[group_end:]
        buffered.append(rows)
    if buffered:
        yield pa.concat_batches(buffered)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, make Spark delete each action's shuffle files as soon as the action completes.

    Useful when each step materializes its result: only one step's shuffle files are on disk at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
