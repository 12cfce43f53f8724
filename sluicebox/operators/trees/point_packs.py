"""Compressed batches of points (packs), used to shuffle points to forest partitions and aggregate their totals.

A pack's IDs are stored once and are not sent to the partitions. Points are identified only by their index in the pack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    column,
    list_column_to_matrix,
    pack_matrix,
    serialize_table,
    find_run_starts,
    to_list_array,
    unpack_matrix,
    unpack_table,
)
from sluicebox.functions.hashing import assign_block
from sluicebox.operators.blocks import ColumnBatches, map_batches, map_block_pairs
from sluicebox.operators.trees.crown import group_rows_by_bundle
from sluicebox.operators.trees.nodes import Nodes
from sluicebox.storage import materialize

# `members` is a bitmask of the pack's points that the row covers, or null if it covers all of them.
PARTIAL_TOTALS_SCHEMA = "pack BIGINT, part INT, members BINARY, totals BINARY"
_ROUTED_POINTS_SCHEMA = "pack BIGINT, part INT, members BINARY, size INT, points BINARY"


def pack_points(points: DataFrame) -> DataFrame:
    """Compress a DataFrame of `point_id` and `features` into packs and materialize them."""

    def pack_batch(batch: pa.RecordBatch) -> ColumnBatches:
        # Sort so that similar points are adjacent, which improves compression.
        sorted_rows = pa.table(batch).take(
            np.lexsort(
                [np.zeros(batch.num_rows), *list_column_to_matrix(batch, "features").T]
            )
        )
        yield [
            [sorted_rows.num_rows],
            [serialize_table(sorted_rows.select(["point_id"]))],
            [pack_matrix(list_column_to_matrix(sorted_rows, "features"))],
        ]

    packs = map_batches(
        points.select("point_id", "features"),
        pack_batch,
        "size INT, ids BINARY, points BINARY",
    )
    return materialize(packs.withColumn("pack", F.monotonically_increasing_id()))


def replicate_to_partitions(packs: DataFrame, num_partitions: int) -> DataFrame:
    """Replicate each pack in full to every forest partition (`part`)."""
    partition_expr = f"explode(sequence(0, {num_partitions - 1})) AS part"
    return packs.selectExpr(
        "pack", partition_expr, "binary(NULL) AS members", "size", "points"
    )


def route_to_partitions(
    packs: DataFrame, tops: Sequence[Nodes], leaf_partitions: Sequence[np.ndarray]
) -> DataFrame:
    """For each pack and forest partition (`part`), select the points that reach a forest-top leaf in that partition."""

    def route_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for pack_id, points in zip(
            column(batch, "pack"), map(unpack_matrix, batch["points"])
        ):
            for partition_id, row_indices in group_rows_by_bundle(
                pa.record_batch({"features": to_list_array(points)}),
                tops,
                leaf_partitions,
            ):
                bitmask = np.packbits(
                    np.bincount(row_indices, minlength=len(points))
                ).tobytes()
                yield [
                    [pack_id],
                    [partition_id],
                    [bitmask],
                    [len(row_indices)],
                    [pack_matrix(points[row_indices])],
                ]

    return map_batches(
        packs.select("pack", "points"), route_batch, _ROUTED_POINTS_SCHEMA
    )


def compute_partial_totals(
    routed_packs: pa.Table,
    score: Callable[[np.ndarray], np.ndarray],
    points_per_batch: int,
) -> ColumnBatches:
    """Score the routed points, unpacking about `points_per_batch` at a time, and yield `PARTIAL_TOTALS_SCHEMA` rows."""
    sizes = column(routed_packs, "size")
    for start, end in pairwise(
        [*find_run_starts(np.cumsum(sizes) // points_per_batch), len(sizes)]
    ):
        batch = routed_packs[start:end]
        totals = score(np.vstack(list(map(unpack_matrix, batch["points"]))))
        totals_by_pack = np.split(totals, np.cumsum(sizes[start : end - 1]))
        yield [
            batch["pack"],
            batch["part"],
            batch["members"],
            list(map(pack_matrix, totals_by_pack)),
        ]


def sum_partial_totals(
    packs: DataFrame, partial_totals: DataFrame, num_blocks: int, element_type: str
) -> DataFrame:
    """Return each `point_id` with its `totals`, an array of SQL `element_type`. Partitions are summed in a fixed order."""

    def sum_block(block_packs: pa.Table, block_partials: pa.Table) -> ColumnBatches:
        for pack_id, ids in zip(
            column(block_packs, "pack"), map(unpack_table, block_packs["ids"])
        ):
            pack_partials = block_partials.filter(
                column(block_partials, "pack") == pack_id
            ).sort_by("part")
            totals = None
            for bitmask, values in zip(
                pack_partials["members"].to_pylist(),
                map(unpack_matrix, pack_partials["totals"]),
            ):
                if totals is None:
                    totals = np.zeros((ids.num_rows, values.shape[1]), values.dtype)
                row_indices = (
                    np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8)))
                    if bitmask
                    else slice(None)
                )
                totals[row_indices] += values
            yield [ids["point_id"], to_list_array(totals)]

    keyed_dfs = (
        df.withColumn("block", assign_block(["pack"], num_blocks))
        for df in (packs.select("pack", "ids"), partial_totals)
    )
    return map_block_pairs(
        *keyed_dfs,
        num_blocks,
        sum_block,
        f"point_id STRING, totals ARRAY<{element_type}>",
    )
