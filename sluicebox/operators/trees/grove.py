"""Distributed training of multiple forests in one job, and co-location of rows with their subtrees."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column
from sluicebox.functions.hashing import assign_block
from sluicebox.operators.blocks import (
    TileGrid,
    ColumnBatches,
    block_count,
    map_batches,
    map_block_pairs,
    spread,
    stream_blocks,
)
from sluicebox.operators.classify.points import with_point_id
from sluicebox.operators.joins import sum_by
from sluicebox.operators.trees.coded_rows import PACKED_ROWS_SCHEMA, BinnedRows
from sluicebox.operators.trees.crown import (
    ForestTop,
    ForestSpec,
    grow_forest_tops,
    group_rows_by_bundle,
)
from sluicebox.operators.trees.cuts import compute_range_boundaries
from sluicebox.operators.trees.growth import TreeBuilder
from sluicebox.operators.trees.nodes import LEAF, PACKED_NODE_SCHEMA, Nodes
from sluicebox.operators.trees.point_packs import (
    PARTIAL_TOTALS_SCHEMA,
    sum_partial_totals,
    pack_points,
    compute_partial_totals,
    replicate_to_partitions,
    route_to_partitions,
)
from sluicebox.session import core_count
from sluicebox.sources.tables import create_small_table
from sluicebox.storage import materialize

# A node with at most this many distinct rows has its whole subtree trained in a single task.
ROWS_PER_BRANCH = 500_000
# Approximate total row count of a bundle, the group of subtrees that one task trains.
ROWS_PER_BUNDLE = 3_000_000
# Both limits apply to binned rows up to this width and are scaled down for wider rows.
_NARROW_ROW = 32
# A feature above this cardinality needs memory for its bin values as well as its codes, so it counts as this wider width.
_MANY_VALUES = 1_000
_MANY_VALUED_WIDTH = 16
# Keep this many bundles per core when enlarging them, to balance the load across cores.
_BUNDLES_PER_CORE = 8
# Number of unpacked points and packed nodes that a task holds during inference.
POINTS_PER_TASK = 200_000
NODES_PER_TASK = 2_000_000
# Total number of output values for the packed points that one task processes.
TOTALS_PER_TASK = 8_000_000
# Approximate number of nodes that a task unpacks, attaches and computes votes for per batch.
NODES_AT_ONCE = 250_000

_BRANCHES = f"bundle INT, forest INT, stems ARRAY<INT>, {PACKED_NODE_SCHEMA}"

# Takes a forest top with some subtrees attached, and their trees' roots. Returns a function from points to output rows.
Visitor = Callable[[Nodes, np.ndarray], Callable[[np.ndarray], np.ndarray]]
# Pairs of forest-top leaves and the subtrees that replace them, in the format `Nodes.graft` expects.
SubtreeIterator = Iterator[tuple[np.ndarray, Nodes]]


@dataclass(frozen=True)
class DistributedForests:
    """Forests stored as their top levels (`crowns`) and a DataFrame of subtrees (`branches`).

    The `stems` column lists the forest-top leaves that the subtrees replace.
    `bundles` maps each forest-top node to the bundle containing its subtree, or to -1 for internal nodes.
    """

    crowns: Sequence[Nodes]
    bundles: Sequence[np.ndarray]
    branches: DataFrame

    def visit(
        self,
        points: DataFrame,
        visitor: Visitor,
        output_width: int,
        kind: str,
        replicate: bool = False,
    ) -> DataFrame:
        """Apply `visitor` to each forest partition with the points that reach it, or all points if `replicate` is set.

        Returns each `point_id` with its `totals`: `output_width` values of SQL type `kind`, summed over all partitions.
        """
        spark = points.sparkSession
        tops = self.crowns
        num_points = points.count()
        packs = pack_points(points)
        num_shards = block_count(num_points * output_width, TOTALS_PER_TASK)
        num_trees = sum(len(top.roots()) for top in tops)
        partition_by_bundle = self._parts(
            at_least=math.ceil(core_count(spark) / num_shards)
        )
        num_partitions = int(partition_by_bundle.max()) + 1
        # Routing only beats replication when individual trees span multiple partitions.
        if replicate or num_partitions <= num_trees:
            routed_df = replicate_to_partitions(packs, num_partitions)
            fan_out = num_partitions
        else:
            leaf_partitions = [
                np.where(bundle_ids < 0, -1, partition_by_bundle[bundle_ids])
                for bundle_ids in self.bundles
            ]
            routed_df = route_to_partitions(packs, tops, leaf_partitions)
            fan_out = num_trees
            if num_shards > 1:
                max_partition_size = (
                    sum_by(routed_df.select("part", "size"), ["part"])
                    .agg(F.max("size"))
                    .first()[0]
                )
                num_shards = block_count(
                    max_partition_size * output_width, TOTALS_PER_TASK
                )
        points_per_batch = POINTS_PER_TASK
        nodes_per_batch = NODES_AT_ONCE

        def visit_partition(
            routed_packs: pa.Table, subtree_table: pa.Table
        ) -> ColumnBatches:
            def score(forest: int, points: np.ndarray) -> np.ndarray:
                subtrees = _iter_subtrees_by_tree(subtree_table, forest, tops[forest])
                return visit_in_batches(
                    tops[forest], subtrees, visitor, nodes_per_batch, points
                )

            for forest in np.unique(column(subtree_table, "forest")):
                yield from compute_partial_totals(
                    routed_packs, partial(score, forest), points_per_batch
                )

        grid = TileGrid.for_cluster(spark, num_shards, num_partitions)
        partial_totals = map_block_pairs(
            grid.at(routed_df, assign_block(["pack"], grid.rows), F.col("part")),
            grid.along_column(
                self.branches,
                F.lit(partition_by_bundle.astype(np.int32))[F.col("bundle")],
            ),
            grid.tiles,
            visit_partition,
            PARTIAL_TOTALS_SCHEMA,
        )
        num_blocks = block_count(
            num_points * output_width * fan_out,
            TOTALS_PER_TASK,
            block_count(num_points, POINTS_PER_TASK),
        )
        return sum_partial_totals(packs, partial_totals, num_blocks, kind)

    def _parts(self, at_least: int) -> np.ndarray:
        """Return each bundle's partition. Partitions are contiguous bundle ranges with similar node counts."""
        bundle_sizes = (
            self.branches.groupBy("bundle")
            .agg(F.sum("node_count").alias("nodes"))
            .toArrow()
        )
        node_counts = np.bincount(
            column(bundle_sizes, "bundle"),
            column(bundle_sizes, "nodes"),
            _count_bundles(self.bundles),
        )
        nodes_per_partition = max(
            node_counts.sum()
            / block_count(node_counts.sum(), NODES_PER_TASK, at_least),
            1,
        )
        return np.unique(
            (np.cumsum(node_counts) - node_counts / 2) // nodes_per_partition,
            return_inverse=True,
        )[1]


def unpack_subtrees(subtree_table: pa.Table) -> list[tuple[np.ndarray, Nodes]]:
    """Deserialize rows of the subtree table into the format `Nodes.graft` expects."""
    return [
        (leaf_ids.values.to_numpy(), Nodes.unpack(subtree_table, row))
        for row, leaf_ids in enumerate(subtree_table["stems"])
    ]


def _iter_subtrees_by_tree(
    subtree_table: pa.Table, forest: int, crown: Nodes
) -> SubtreeIterator:
    """Lazily unpack one forest's subtrees, ordered by tree."""
    first_leaf_ids = [leaf_ids[0].as_py() for leaf_ids in subtree_table["stems"]]
    rows = np.flatnonzero(column(subtree_table, "forest") == forest)
    for row in sorted(
        rows, key=lambda row: (crown.tree[first_leaf_ids[row]], first_leaf_ids[row])
    ):
        yield from unpack_subtrees(subtree_table.slice(row, 1))


def ensure_packed_subtrees(stored_df: DataFrame) -> DataFrame:
    """Return a stored subtree table in the packed `DistributedForests` format. Earlier versions stored nodes as arrays."""

    def pack_batch(batch: pa.RecordBatch) -> ColumnBatches:
        for row in range(batch.num_rows):
            keys = batch[row : row + 1].select(["bundle", "forest", "stems"])
            yield [
                *keys.columns,
                *([value] for value in Nodes.from_row(batch, row).pack()),
            ]

    return (
        stored_df
        if "node_count" in stored_df.columns
        else map_batches(stored_df, pack_batch, _BRANCHES)
    )


def visit_in_batches(
    crown: Nodes,
    pieces: Iterable[tuple[np.ndarray, Nodes]],
    visitor: Visitor,
    nodes_per_batch: int,
    points: np.ndarray,
) -> np.ndarray:
    """Sum the visitor's output per point over the subtrees. Attaching subtrees copies nodes, so it is done in batches."""
    totals = 0
    for batch in _batch_subtrees(pieces, max(nodes_per_batch, len(crown.left))):
        roots = np.unique(
            crown.tree[np.concatenate([leaf_ids for leaf_ids, _ in batch])]
        )
        totals += visitor(crown.graft(batch), roots)(points)
    return totals


def _batch_subtrees(
    pieces: Iterable[tuple[np.ndarray, Nodes]], nodes_per_batch: int
) -> Iterator[list]:
    """Group consecutive subtrees into batches of at most `nodes_per_batch` nodes. An oversized item gets its own batch."""
    batch, node_count = [], 0
    for leaf_ids, nodes in pieces:
        if batch and node_count + len(nodes.left) > nodes_per_batch:
            yield batch
            batch, node_count = [], 0
        batch.append((leaf_ids, nodes))
        node_count += len(nodes.left)
    yield batch


def aggregate_training_rows(records: DataFrame) -> DataFrame:
    """Deduplicate on `features`, `is_positive` and the optional `fold`, with each group's row count in `copies`."""
    records = (
        records if "fold" in records.columns else records.withColumn("fold", F.lit(0))
    )
    groups = with_point_id(records).groupBy("point_id", "is_positive", "fold")
    return materialize(
        groups.agg(F.first("features").alias("features"), F.count("*").alias("copies"))
    )


def train_forests(
    training_df: DataFrame, specs: Sequence[ForestSpec]
) -> DistributedForests:
    """Train the forests on the output of `aggregate_training_rows`: top levels first, then all subtrees in one job."""
    spark = training_df.sparkSession
    trainer = _SubtreeTrainer(training_df, specs)
    bundles = _assign_bundles(
        trainer.crowns, min(trainer.load // core_count(spark), trainer.bundle_rows)
    )

    def pack_subtrees(
        bundle: int, forest: int, subtrees: SubtreeIterator, _: BinnedRows
    ) -> ColumnBatches:
        return (
            [[value] for value in (bundle, forest, leaf_ids, *nodes.pack())]
            for leaf_ids, nodes in subtrees
        )

    leaf_rows = (
        (*keys, *nodes.pack())
        for *keys, nodes in _iter_terminal_leaves(trainer.crowns, bundles)
    )
    leaves_df = create_small_table(spark, leaf_rows, _BRANCHES)
    return DistributedForests(
        trainer.tops,
        bundles,
        materialize(
            trainer.grow(bundles, pack_subtrees, _BRANCHES).unionByName(leaves_df)
        ),
    )


def evaluate_forests(
    training_df: DataFrame,
    specs: Sequence[ForestSpec],
    evaluate: Callable[[int, Nodes, SubtreeIterator, BinnedRows], ColumnBatches],
    schema: str,
) -> DataFrame:
    """Train the forests and evaluate them on the output of `aggregate_training_rows`, without storing or shuffling subtrees.

    `evaluate` receives a forest's index, its top levels, some subtrees and at least the rows that reach them,
    including held-out rows. Each subtree is evaluated exactly once against each of these rows.
    """
    num_cores = core_count(training_df.sparkSession)
    trainer = _SubtreeTrainer(training_df, specs)
    rows_per_bundle = min(trainer.load // num_cores, trainer.bundle_rows)
    tops = trainer.tops
    # If no bundle can exceed the row limit, put more subtrees in each so that rows are shuffled fewer times.
    if trainer.size <= trainer.bundle_rows:
        rows_per_bundle = max(
            rows_per_bundle, trainer.load // (_BUNDLES_PER_CORE * num_cores)
        )
    bundles = _assign_bundles(trainer.crowns, rows_per_bundle)
    results_df = trainer.grow(
        bundles, lambda _, forest, *args: evaluate(forest, tops[forest], *args), schema
    )
    terminal_leaves = list(
        _iter_terminal_leaves(
            trainer.crowns, [np.minimum(bundle_ids, 0) for bundle_ids in bundles]
        )
    )

    def evaluate_leaves(batch: pa.RecordBatch) -> ColumnBatches:
        rows = BinnedRows.of(batch)
        for _, forest, leaf_ids, nodes in terminal_leaves:
            yield from evaluate(forest, tops[forest], iter([(leaf_ids, nodes)]), rows)

    return (
        results_df.unionByName(map_batches(trainer.training, evaluate_leaves, schema))
        if terminal_leaves
        else results_df
    )


class _SubtreeTrainer:
    """Holds the trained forest tops and their training rows. `load` is the total row count of all pending subtrees."""

    def __init__(self, training_df: DataFrame, specs: Sequence[ForestSpec]):
        self.size, dimension = training_df.agg(
            F.count("*"), F.expr("coalesce(max(size(features)), 1)")
        ).first()
        hashed_df = training_df.withColumn(
            "row_hash", F.xxhash64("point_id", "is_positive", "fold")
        ).drop("point_id")
        self.training = spread(hashed_df, "row_hash")
        scale = _NARROW_ROW / max(
            _estimate_row_width(self.training, self.size, dimension), _NARROW_ROW
        )
        self.branch_rows = math.ceil(scale * ROWS_PER_BRANCH)
        self.bundle_rows = math.ceil(scale * ROWS_PER_BUNDLE)
        self.crowns = [ForestTop(spec, self.size) for spec in specs]
        grow_forest_tops(
            self.crowns,
            self.training,
            compute_range_boundaries(self.training, self.size, dimension),
            self.branch_rows,
        )
        self.tops = [top.growth.nodes() for top in self.crowns]
        self.load = sum(int(top.waiting.sum()) for top in self.crowns)

    def grow(
        self,
        bundles: Sequence[np.ndarray],
        callback: Callable[[int, int, SubtreeIterator, BinnedRows], ColumnBatches],
        schema: str,
    ) -> DataFrame:
        """Call `callback` for each forest in each bundle, passing its lazily trained subtrees and the bundle's rows."""
        forest_tops = self.crowns
        top_nodes = self.tops
        rows_per_batch = math.ceil(self.branch_rows / 2)
        pending_bundles = [
            np.where(top.waiting > 0, bundle_ids, -1)
            for top, bundle_ids in zip(forest_tops, bundles)
        ]

        def pack_rows(batch: pa.RecordBatch) -> ColumnBatches:
            """Pack each bundle's rows into a single record for the shuffle, since a row fans out to many bundles."""
            binned = BinnedRows.of(batch)
            for bundle, row_indices in group_rows_by_bundle(
                batch, top_nodes, pending_bundles
            ):
                # Re-bin small subsets to avoid shuffling the whole batch's bin values with them.
                subset = (
                    binned.take(row_indices)
                    if len(row_indices) >= binned.bins.sizes.sum()
                    else BinnedRows.of(batch.take(row_indices))
                )
                yield [[bundle], *subset.pack()]

        def train_bundle(packed: pa.Table) -> ColumnBatches:
            bundle = packed["block"][0].as_py()
            rows = BinnedRows.unpack(packed)
            for forest, (top, bundle_ids) in enumerate(
                zip(forest_tops, pending_bundles)
            ):
                if bundle in bundle_ids:
                    yield from callback(
                        bundle,
                        forest,
                        top.branches(
                            rows, np.flatnonzero(bundle_ids == bundle), rows_per_batch
                        ),
                        rows,
                    )

        packs = map_batches(
            self.training, pack_rows, f"block INT, {PACKED_ROWS_SCHEMA}"
        )
        return stream_blocks(packs, _count_bundles(bundles), train_bundle, schema)


def _estimate_row_width(training_df: DataFrame, size: int, dimension: int) -> int:
    """Estimate a binned row's memory cost in units of low-cardinality features. Skips the scan for small tables."""
    if size * dimension * _MANY_VALUED_WIDTH <= ROWS_PER_BRANCH * _NARROW_ROW:
        return dimension
    by_feature = training_df.selectExpr(
        "posexplode(features) AS (feature, value)"
    ).groupBy("feature")
    high_cardinality_df = by_feature.agg(
        F.approx_count_distinct("value").alias("bins")
    ).filter(F.col("bins") > _MANY_VALUES)
    return dimension + (_MANY_VALUED_WIDTH - 1) * high_cardinality_df.count()


def _assign_bundles(
    forest_tops: Sequence[ForestTop], rows_per_bundle: int
) -> list[np.ndarray]:
    """Assign the forest-top leaves to bundles with about `rows_per_bundle` rows left to split.

    A bundle's subtrees lie on the same side of root splits on the same feature. Their rows overlap, so
    a row is shuffled once for many trees, and rows on the other side are never sent to that task.
    """
    top_nodes = [top.growth.nodes() for top in forest_tops]
    sides = np.concatenate(list(map(_encode_root_sides, top_nodes)))
    pending_rows = np.concatenate([top.waiting for top in forest_tops])
    leaves = np.flatnonzero(
        np.concatenate([nodes.feature for nodes in top_nodes]) == LEAF
    )
    tree_keys = np.concatenate(
        [nodes.tree + np.int64(forest << 32) for forest, nodes in enumerate(top_nodes)]
    )
    leaves = leaves[np.lexsort((tree_keys[leaves], sides[leaves]))]
    buckets = (np.cumsum(pending_rows[leaves]) - pending_rows[leaves]) // max(
        rows_per_bundle, 1
    )
    bundles = np.full(len(sides), -1)
    bundles[leaves] = np.unique(buckets + sides[leaves], return_inverse=True)[1]
    return np.split(bundles, np.cumsum([len(nodes.left) for nodes in top_nodes])[:-1])


def _encode_root_sides(crown: Nodes) -> np.ndarray:
    """Encode each node as twice its root's split feature, plus one if the node is in the root's right subtree."""
    sides = 2 * crown.feature.astype(np.int64)
    for depth, (parents, children) in enumerate(crown.levels(crown.roots())):
        sides[children] = sides[parents] + (children - crown.left[parents]) * (
            depth == 0
        )
    return sides


def _count_bundles(bundles: Sequence[np.ndarray]) -> int:
    return 1 + max(int(bundle_ids.max()) for bundle_ids in bundles)


def _iter_terminal_leaves(
    forest_tops: Sequence[ForestTop], bundles: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield single-node subtrees for the forest-top leaves that need no further splitting."""
    for forest, (top, bundle_ids) in enumerate(zip(forest_tops, bundles)):
        is_terminal = (bundle_ids >= 0) & (top.waiting == 0)
        for bundle in np.unique(bundle_ids[is_terminal]):
            leaf_ids = np.flatnonzero(is_terminal & (bundle_ids == bundle))
            yield bundle, forest, leaf_ids, TreeBuilder(
                top.planting.settings, top.growth.state[leaf_ids]
            ).nodes()
