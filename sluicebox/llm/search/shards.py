"""Distributed top-k search: run each block of queries against each corpus shard, then merge the results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, find_run_starts
from sluicebox.functions.hashing import assign_block
from sluicebox.operators.blocks import (
    TileGrid,
    ColumnBatches,
    block_count,
    map_block_pairs,
)
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.storage import materialize

# Target sizes of a shard and of a query block, in vector components or code bytes.
CELLS_PER_SHARD = 1 << 22
QUERY_CELLS = 1 << 20
_MIN_SHARDS = 3


class TopKNeighbours:
    """Tracks the `count` nearest rows seen so far for each query. Rows are indexed in id order."""

    def __init__(self, query_ids: np.ndarray, row_ids: np.ndarray, count: int):
        self._query_ids = query_ids
        self._ids = row_ids
        self.count = count
        self._distances = np.full((len(query_ids), count), np.inf)
        self._rows = np.tile(np.arange(-count, 0), (len(query_ids), 1))

    @property
    def limits(self) -> np.ndarray:
        """The distance to each query's `count`-th neighbour, or infinity until it has that many."""
        return self._distances[:, -1]

    def offer(
        self, queries: np.ndarray, row_indices: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge verified candidates into the top k, ignoring duplicates and matches on a query's own id."""
        candidates = np.flatnonzero(distances <= self.limits[queries])
        candidates = candidates[
            self._query_ids[queries[candidates]] != self._ids[row_indices[candidates]]
        ]
        affected_queries = np.unique(queries[candidates])
        queries = np.concatenate(
            [np.repeat(affected_queries, self.count), queries[candidates]]
        )
        row_indices = np.concatenate(
            [self._rows[affected_queries].ravel(), row_indices[candidates]]
        )
        distances = np.concatenate(
            [self._distances[affected_queries].ravel(), distances[candidates]]
        )
        order = np.lexsort((row_indices, distances, queries))
        order = order[
            np.union1d(
                find_run_starts(queries[order]), find_run_starts(row_indices[order])
            )
        ]
        top_k = order[find_run_starts(queries[order])[:, None] + np.arange(self.count)]
        self._rows[affected_queries], self._distances[affected_queries] = (
            row_indices[top_k],
            distances[top_k],
        )

    def columns(self) -> list[np.ndarray]:
        is_filled = self._rows >= 0
        return [
            self._query_ids[np.nonzero(is_filled)[0]],
            self._ids[self._rows[is_filled]],
            self._distances[is_filled],
        ]


# Callback that indexes a shard's `value` column and adds each query's neighbours to the `TopKNeighbours`.
ShardSearch = Callable[[pa.Table, pa.Table, TopKNeighbours], None]


def search_shards(
    corpus_df: DataFrame, queries: DataFrame, count: int, search: ShardSearch
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `distance`, given inputs with `vec_id`, `value` and its `width`."""
    if count < 1:
        raise ValueError(f"a search needs at least one neighbour, not {count}")
    # Ties are broken by the smaller id, so only the first `count + 1` duplicates of a value can appear in a result.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("value").orderBy("vec_id"))
    corpus_df, queries = (
        df.filter("vec_id IS NOT NULL AND width > 0") for df in (corpus_df, queries)
    )
    corpus_df = materialize(
        corpus_df.withColumn("copy", duplicate_rank)
        .filter(f"copy <= {count + 1:d}")
        .drop("copy")
        .distinct()
    )
    queries = materialize(queries.distinct())
    num_shards = block_count(_count_cells(corpus_df), CELLS_PER_SHARD, _MIN_SHARDS)
    grid = TileGrid.for_cluster(
        corpus_df.sparkSession,
        block_count(_count_cells(queries), QUERY_CELLS),
        num_shards,
    )
    candidates_df = map_block_pairs(
        grid.along_column(corpus_df, assign_block(["vec_id"], grid.columns)),
        grid.along_row(queries, assign_block(["vec_id"], grid.rows)),
        grid.tiles,
        partial(_search_tile, search, count),
        "query_id BIGINT, vec_id BIGINT, distance DOUBLE",
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], ["distance", "vec_id"], count, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "distance")


def _count_cells(df: DataFrame) -> int:
    return df.agg(F.sum("width")).first()[0] or 0


def _search_tile(
    search: ShardSearch, count: int, shard: pa.Table, queries: pa.Table
) -> ColumnBatches:
    for width in np.intersect1d(column(shard, "width"), column(queries, "width")):
        shard_rows, query_rows = (
            table.filter(pc.field("width") == width).sort_by("vec_id")
            for table in (shard, queries)
        )
        nearest = TopKNeighbours(
            column(query_rows, "vec_id"), column(shard_rows, "vec_id"), count
        )
        search(shard_rows, query_rows, nearest)
        yield nearest.columns()
