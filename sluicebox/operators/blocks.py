"""Partition DataFrames into bounded-size blocks for matrix operations inside tasks.

Similarities, distances and model scores are matrix products. Spark partitions the rows into blocks
and co-locates matching blocks; each task multiplies them and returns only the filtered result, such
as the top-k matches per row. This avoids shuffling individual pairs that would later be discarded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.functions.arrays import ArrowData, raise_mmap_threshold
from sluicebox.functions.hashing import assign_block
from sluicebox.session import core_count

# A task function yields its result in batches, each a list of columns in output schema order.
ColumnBatches = Iterator[list]

# Maximum partition count. Above this, each task processes several blocks sequentially.
PARTITION_LIMIT = 100_000
# Maximum number of partial sums combined by a single task or by the driver.
SUM_FAN_IN = 16
_SPREAD_PARTITIONS = 8


def block_count(size: int, block_size: int, min_blocks: int = 1) -> int:
    """Return the number of blocks needed so that none exceeds `block_size`."""
    return max(min_blocks, math.ceil(size / block_size))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input (a few megabytes) by `keys` so that it uses several cores.

    Larger inputs are returned unchanged, so they still benefit from partial aggregation before the shuffle.
    """
    num_partitions = min(core_count(df.sparkSession), _SPREAD_PARTITIONS)
    return (
        df.repartition(num_partitions, *keys)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )


def repartition_by_unique_key(
    df: DataFrame, key: str, row_size: Column, size_per_task: int
) -> DataFrame:
    """Repartition rows by their unique key before they are exploded, so that regrouping needs no shuffle.

    Each task gets rows whose `row_size` sums to about `size_per_task`. Exploding a whole file split would exceed its memory.
    """
    min_partitions = min(core_count(df.sparkSession), _SPREAD_PARTITIONS)
    num_partitions = block_count(
        df.agg(F.sum(row_size)).first()[0] or 0, size_per_task, min_partitions
    )
    return df.repartition(min(num_partitions, PARTITION_LIMIT), key)


def _to_record_batches(
    column_batches: ColumnBatches, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    raise_mmap_threshold()
    for columns in column_batches:
        yield from pa.table(columns, names=schema.names).cast(schema).to_batches()


def _parse_schemas(ddl: str) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


class BlockPartitionedFrame(NamedTuple):
    """A DataFrame already partitioned by `block`. When cached, multiple steps can reuse one shuffle."""

    frame: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame | BlockPartitionedFrame, num_blocks: int
    ) -> BlockPartitionedFrame:
        return (
            df
            if isinstance(df, BlockPartitionedFrame)
            else cls(df.repartitionById(min(num_blocks, PARTITION_LIMIT), "block"))
        )


def _group_by_block(
    df: DataFrame | BlockPartitionedFrame, num_blocks: int
) -> GroupedData:
    return BlockPartitionedFrame.of(df, num_blocks).frame.groupBy("block")


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], ColumnBatches], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch, without a shuffle."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_partition(batches):
        for batch in batches:
            if batch.num_rows:
                yield from _to_record_batches(func(batch), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Group rows by the zero-based `block` column and apply `func` to each group."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_block(rows):
        return pa.Table.from_batches(
            _to_record_batches(func(rows), arrow_schema), arrow_schema
        )

    return _group_by_block(df, num_blocks).applyInArrow(process_block, spark_schema)


def stream_blocks(
    df: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Like `map_blocks`, but emit each output batch as it is produced. Use for results larger than the block."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            func(pa.Table.from_batches(batches)), arrow_schema
        )

    return _group_by_block(df, num_blocks).applyInArrow(process_block, spark_schema)


def map_block_pairs(
    left: DataFrame | BlockPartitionedFrame,
    right: DataFrame,
    num_blocks: int,
    func: Callable[[pa.Table, pa.Table], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Cogroup `left` and `right` by `block` and apply `func` to each block present on both sides."""
    spark_schema, arrow_schema = _parse_schemas(schema)

    def process_block_pair(left_rows, right_rows):
        column_batches = (
            func(left_rows, right_rows)
            if left_rows.num_rows and right_rows.num_rows
            else ()
        )
        return pa.Table.from_batches(
            _to_record_batches(column_batches, arrow_schema), arrow_schema
        )

    # Re-alias the columns to avoid ambiguous references, since both sides often derive from the same DataFrame.
    right = right.toDF(*right.columns)
    return (
        _group_by_block(left, num_blocks)
        .cogroup(_group_by_block(right, num_blocks))
        .applyInArrow(process_block_pair, spark_schema)
    )


@dataclass(frozen=True)
class TileGrid:
    """The tile layout of a block matrix product, with one tile per pair of row block and column block."""

    rows: int
    columns: int

    @classmethod
    def for_cluster(cls, spark: SparkSession, rows: int, columns: int) -> TileGrid:
        """Create a grid of at least the given size, adding rows if needed so that every core gets a tile."""
        return cls(max(rows, math.ceil(core_count(spark) / columns)), columns)

    @property
    def tiles(self) -> int:
        return self.rows * self.columns

    def along_row(self, df: DataFrame, row: Column) -> DataFrame:
        """Replicate each record to every tile in its grid row."""
        return self._send(
            df, row, f"block * {self.columns}, (block + 1) * {self.columns} - 1"
        )

    def along_column(self, df: DataFrame, column: Column) -> DataFrame:
        """Replicate each record to every tile in its grid column."""
        return self._send(df, column, f"block, {self.tiles - 1}, {self.columns}")

    def at(self, df: DataFrame, row: Column, column: Column) -> DataFrame:
        """Assign each record to a single tile."""
        return df.withColumn("block", row * self.columns + column)

    @staticmethod
    def _send(df: DataFrame, grid_index: Column, sequence_args: str) -> DataFrame:
        return df.withColumn("block", grid_index).withColumn(
            "block", F.expr(f"explode(sequence({sequence_args}))")
        )


class BlockedTable(NamedTuple):
    """A table to be hash-partitioned by `key` into blocks of about `block_rows` rows."""

    frame: DataFrame
    key: str
    block_rows: int

    def blocks(self) -> int:
        return block_count(self.frame.count(), max(self.block_rows, 1))


def map_with_model_blocks(
    data: BlockedTable,
    model: BlockedTable,
    func: Callable[[ArrowData, pa.Table], ColumnBatches],
    schema: str,
) -> tuple[DataFrame, int]:
    """Apply `func` to all rows of `data` with each block of `model`; return the result and the model's block count.

    A model whose row count fits in one block is collected and shipped to every task. A larger one is
    cogrouped with the data on a tile grid.
    """
    num_blocks = model.blocks()
    if num_blocks == 1:
        model_table = model.frame.toArrow()
        data_df = data.frame if model_table.num_rows else data.frame.limit(0)
        return (
            map_batches(data_df, lambda batch: func(batch, model_table), schema),
            num_blocks,
        )
    grid = TileGrid(data.blocks(), num_blocks)
    left = grid.along_row(data.frame, assign_block([data.key], grid.rows))
    right = grid.along_column(model.frame, assign_block([model.key], grid.columns))
    return map_block_pairs(left, right, grid.tiles, func, schema), num_blocks


def sum_over_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    dtype: type = float,
    max_collected: int | None = None,
) -> np.ndarray:
    """Sum the equal-length float vectors that `func` returns for each batch of a non-empty DataFrame.

    Each partition emits one partial sum of type `dtype`, and these are tree-aggregated in a fixed order.
    The driver collects at most `max_collected` partial sums (`SUM_FAN_IN` by default).
    """
    schema = "part INT, total BINARY"

    def sum_partition(batches):
        raise_mmap_threshold()
        total = sum(func(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch({"part": partition_id, "total": [total.tobytes()]})

    def sum_block(rows: pa.Table) -> ColumnBatches:
        yield [rows["block"][:1], [_sum_partials(rows, dtype).tobytes()]]

    partials = df.mapInArrow(sum_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > (max_collected or SUM_FAN_IN):
        num_partials = block_count(num_partials, SUM_FAN_IN)
        partials = map_blocks(
            partials.withColumn("block", F.col("part") % num_partials),
            num_partials,
            sum_block,
            schema,
        )
    return _sum_partials(partials.toArrow(), dtype)


def _sum_partials(partials: pa.Table, dtype: type) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer(), dtype)
        for total in partials.sort_by("part")["total"]
    )
