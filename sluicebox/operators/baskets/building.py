"""Aggregate order lines into baskets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    column,
    list_parent_indices,
    lookup_list_elements,
    serialize_table,
    find_run_starts,
    unpack_table,
)
from sluicebox.functions.hashing import assign_block
from sluicebox.functions.naming import quoted
from sluicebox.operators.blocks import ColumnBatches, block_count, map_blocks
from sluicebox.operators.joins import lookup_join
from sluicebox.session import core_count

# Approximate number of baskets that a task serializes or merges at a time.
BASKETS_PER_TASK = 200_000


def build_baskets(lines: DataFrame, key: str, item_columns: Sequence[str]) -> DataFrame:
    """Return one row per `key` with `items`, the distinct values of the item columns as a sorted string array.

    The first item column identifies the purchased item; lines where it is null are dropped. Additional
    columns add context, such as the weekday. Sets are partially aggregated before the shuffle, so a
    basket's size is bounded by the number of distinct items, regardless of its line count.
    """
    lines = lines.dropna(subset=[quoted(key), quoted(item_columns[0])])
    set_exprs = [
        f"collect_set(CAST({quoted(name)} AS STRING))" for name in item_columns
    ]
    items_expr = (
        set_exprs[0]
        if len(set_exprs) == 1
        else f"array_distinct(concat({', '.join(set_exprs)}))"
    )
    return lines.groupBy(key).agg(F.expr(f"sort_array({items_expr}) AS items"))


def build_product_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the set of product names in each order."""
    lines_with_names = lookup_join(
        lines, products.select("product_id", "product_name"), "product_id"
    )
    return build_baskets(lines_with_names, "order_id", ["product_name"])


def merge_by_bucket(baskets: DataFrame, key: str) -> DataFrame:
    """Merge the few partial baskets per integer key. Assumes the key determines `bucket` and each task holds few buckets.

    Item names repeat across baskets, so the baskets are shuffled as compressed batches.
    """
    baskets = baskets.select(key, "bucket", "items").dropna(subset=[quoted(key)])
    row_count, max_bucket_size = (
        baskets.groupBy("bucket").count().agg(F.sum("count"), F.max("count")).first()
    )
    batch_size = BASKETS_PER_TASK
    num_shards = block_count(max_bucket_size or 0, BASKETS_PER_TASK)
    sharded = baskets.dropna().withColumn(
        "block", F.col("bucket") * num_shards + assign_block([key], num_shards)
    )

    def serialize_partition(batches):
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= batch_size:
                yield _serialize_by_block(buffered)
                buffered = []
        if buffered:
            yield _serialize_by_block(buffered)

    num_tasks = block_count(
        row_count or 0, batch_size, core_count(baskets.sparkSession)
    )
    serialized = sharded.mapInArrow(serialize_partition, "block INT, content BINARY")
    return map_blocks(
        serialized,
        num_tasks,
        partial(_merge_partial_baskets, key=key),
        baskets.schema.toNullable().toDDL(),
    )


def _serialize_by_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).sort_by("block")
    block_ids = column(rows, "block")
    starts = find_run_starts(block_ids)
    payloads = [
        serialize_table(rows[start:end])
        for start, end in pairwise([*starts, len(block_ids)])
    ]
    return pa.record_batch(
        {"block": block_ids[starts], "content": pa.array(payloads, pa.binary())}
    )


def _merge_partial_baskets(packs: pa.Table, key: str) -> ColumnBatches:
    rows = pa.concat_tables(map(unpack_table, packs["content"]))
    vocabulary = pc.list_flatten(rows["items"]).unique().drop_null().sort()
    _, first_rows, basket_indices = np.unique(
        column(rows, key), return_index=True, return_inverse=True
    )
    codes = lookup_list_elements(rows, "items", vocabulary)
    basket_item_keys = np.sort(
        (basket_indices[list_parent_indices(rows, "items")] << 32 | codes)[codes >= 0]
    )
    basket_indices, codes = np.divmod(
        basket_item_keys[find_run_starts(basket_item_keys)], 1 << 32
    )
    starts = find_run_starts(basket_indices)
    items = pa.ListArray.from_arrays(
        np.r_[starts, len(codes)].astype(np.int32), vocabulary.take(codes)
    )
    yield [
        *rows.select([key, "bucket"]).take(first_rows[basket_indices[starts]]).columns,
        items,
    ]
