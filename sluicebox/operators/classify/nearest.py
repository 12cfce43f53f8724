"""K-nearest-neighbour search over training records, using a two-phase spatial join.

The feature space is partitioned into cells of a few thousand training records. Each query point first
searches its own cell, which gives a search radius. It is then replicated only to the other cells whose
bounding box lies within that radius. The result is exact, and most points need only their own cell.
Neighbours are shuffled as one list per point and cell, after pruning those too distant to affect the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    column,
    list_column_to_matrix,
    iter_row_slices,
    squared_distances,
    top_k_indices,
)
from sluicebox.functions.numeric import RANKING_DECIMALS, ranking_key
from sluicebox.operators.blocks import ColumnBatches, block_count, map_block_pairs
from sluicebox.operators.classify.cells import build_cell_tree
from sluicebox.operators.classify.points import (
    join_point_columns,
    distinct_points,
    with_point_id,
)
from sluicebox.operators.joins import sum_by
from sluicebox.operators.ranking import top_n_per_group
from sluicebox.sources.tables import create_small_table
from sluicebox.storage import materialize

# A cell with more training records or query points than these limits is split across tasks.
RECORDS_PER_TASK = 32_768
POINTS_PER_TASK = 200_000

# Neighbours sort by their first two fields. `steps` is the squared `distance` quantized to the ranking precision.
_NEIGHBOUR_FIELDS = {
    "steps": "DOUBLE",
    "record_id": "BIGINT",
    "is_positive": "BOOLEAN",
    "distance": "DOUBLE",
}
_NEIGHBOUR_LIST_SCHEMA = f"point_id STRING, found ARRAY<STRUCT<{', '.join(map(' '.join, _NEIGHBOUR_FIELDS.items()))}>>"


def add_nearest_neighbours(
    train_df: DataFrame, records: DataFrame, count: int = 5, slack: float = 1.0
) -> DataFrame:
    """Add `neighbour_ids` (ordered by distance, then id), `neighbour_classes` and `positive_votes` to each record.

    `train_df` must have `record_id`, `features` and `is_positive`. A `slack` above 1 makes the search approximate:
    fewer cells are searched, and no returned neighbour is more than `slack` times as far as the true k-th neighbour.
    """
    # Among records with identical features, only the first `count` can ever be returned as neighbours.
    candidates = top_n_per_group(
        with_point_id(train_df), ["point_id"], ["record_id"], count, "copy"
    )
    candidates = materialize(candidates.select("record_id", "is_positive", "features"))
    tree = build_cell_tree(candidates)
    candidates = materialize(tree.place(candidates))
    points = materialize(tree.place(distinct_points(records)))

    neighbours = _merge_neighbour_lists(
        _search_cells(points.withColumn("limit", F.lit(np.inf)), candidates, count),
        count,
    )
    if len(tree) > 1:
        own_cell_neighbours = materialize(neighbours)
        points_with_radius = points.join(
            _compute_search_radii(own_cell_neighbours, count, slack), "point_id"
        )
        cross_cell_queries = materialize(
            tree.within_radius(points_with_radius, tree.measure(candidates))
        )
        cross_cell_queries = cross_cell_queries.withColumn(
            "limit", F.col("radius") * max(slack, 1) ** 2
        ).drop("radius")
        neighbours = _merge_neighbour_lists(
            own_cell_neighbours.unionByName(
                _search_cells(cross_cell_queries, candidates, count)
            ),
            count,
        )

    array_columns = {
        "neighbour_ids": "found.record_id",
        "neighbour_classes": "found.is_positive",
    }
    joined_df = join_point_columns(records, neighbours).withColumns(
        {name: F.coalesce(field, F.array()) for name, field in array_columns.items()}
    )
    return joined_df.drop("found").withColumn(
        "positive_votes", F.expr(positive_votes(count))
    )


def positive_votes(count: int) -> str:
    """Return a SQL expression that counts the positives among a record's first `count` neighbours."""
    return f"size(array_remove(slice(neighbour_classes, 1, {count:d}), false))"


def _merge_neighbour_lists(neighbours: DataFrame, count: int) -> DataFrame:
    """Merge each point's sorted neighbour lists, keeping the `count` nearest."""
    lists_sql = "collect_list(found)"
    merge_sql = f"IF(size({lists_sql}) = 1, {lists_sql}[0], slice(sort_array(flatten({lists_sql})), 1, {count:d})) AS found"
    return neighbours.repartition("point_id").groupBy("point_id").agg(F.expr(merge_sql))


def _compute_search_radii(neighbours: DataFrame, count: int, slack: float) -> DataFrame:
    """Compute the squared `radius` within which a record could still displace or tie with a point's k-th neighbour."""
    radius_sql = f"array_max(found.distance) / {slack**2} + 2e-{RANKING_DECIMALS}"
    return neighbours.selectExpr(
        "point_id", f"IF(size(found) < {count}, double('inf'), {radius_sql}) AS radius"
    )


def _search_cells(points: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """For each point and each shard of its `cell`, list the `count` nearest candidates within the point's `limit`.

    Each cell has its own tile grid.
    """
    cell_counts = points.selectExpr("cell", "1 AS asking", "0 AS offered").union(
        candidates.selectExpr("cell", "0", "1")
    )
    grids, num_tiles = [], 0
    for cell, num_points, num_candidates in sorted(
        sum_by(cell_counts, ["cell"]).filter("asking > 0").collect()
    ):
        rows = block_count(num_points, POINTS_PER_TASK)
        columns = block_count(num_candidates, RECORDS_PER_TASK)
        grids.append((cell, num_tiles, rows, columns))
        num_tiles += rows * columns
    grids = F.broadcast(
        create_small_table(
            points.sparkSession, grids, "cell INT, first INT, height INT, width INT"
        )
    )

    def replicate_to_tiles(
        df: DataFrame, num_replicas_sql: str, row_sql: str, column_sql: str
    ) -> DataFrame:
        replicated_df = df.join(grids, "cell").selectExpr(
            "*", f"explode(sequence(0, {num_replicas_sql} - 1)) AS step"
        )
        return replicated_df.selectExpr(
            *df.columns, f"int(first + {row_sql} * width + {column_sql}) AS block"
        )

    left = replicate_to_tiles(
        points, "width", "pmod(xxhash64(point_id), height)", "step"
    )
    right = replicate_to_tiles(
        candidates, "height", "step", "pmod(xxhash64(record_id), width)"
    )
    return map_block_pairs(
        left,
        right,
        max(num_tiles, 1),
        partial(_search_tile, count=count),
        _NEIGHBOUR_LIST_SCHEMA,
    )


def _search_tile(asking: pa.Table, offered: pa.Table, count: int) -> ColumnBatches:
    offered = offered.sort_by("record_id")
    # Shift the origin to one of the records to avoid losing precision when values are far from zero.
    origin = list_column_to_matrix(offered[:1], "features")
    points = list_column_to_matrix(asking, "features") - origin
    candidates = list_column_to_matrix(offered, "features") - origin
    ids, classes = (
        offered[name].combine_chunks() for name in ("record_id", "is_positive")
    )
    for row_slice in iter_row_slices(len(points), len(_NEIGHBOUR_FIELDS) * count):
        nearest, distances = _find_k_nearest(points[row_slice], candidates, count)
        within_limit = ~(distances > column(asking[row_slice], "limit")[:, None])
        nearest = nearest[within_limit]
        distances = distances[within_limit]
        sizes = within_limit.sum(axis=1)
        fields = (
            np.rint(distances * 10.0**RANKING_DECIMALS),
            ids.take(nearest),
            classes.take(nearest),
            distances,
        )
        offsets = np.r_[0, np.cumsum(sizes[sizes > 0])].astype(np.int32)
        neighbour_lists = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, list(_NEIGHBOUR_FIELDS))
        )
        yield [asking["point_id"][row_slice].filter(sizes > 0), neighbour_lists]


def _find_k_nearest(
    points: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's `count` nearest candidates, nearest first."""
    results = []
    for row_slice in iter_row_slices(len(points), len(candidates)):
        distances = squared_distances(points[row_slice], candidates)
        nearest = top_k_indices(-distances, count).copy()
        results.append((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return tuple(map(np.vstack, zip(*results)))
