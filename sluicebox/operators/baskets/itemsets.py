"""Frequent itemset mining with the count distribution algorithm (Agrawal and Shafer, 1996).

Baskets stay in their partitions, encoded as one bitmap per frequent item. Each pass sends a bounded list
of candidate itemsets to every task, tasks count them locally, and Spark sums the partial counts. Baskets
are never shuffled by item, so very common items cause no skew. An itemset size with too many candidates
for one pass is split across several. Only frequent itemsets are collected to the driver, and their
number depends on the support threshold and basket length, not on the number of baskets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    MAX_CHUNK_CELLS,
    ArrowData,
    column,
    joined_ranges,
    list_lengths,
    list_parent_indices,
    lookup_list_elements,
    iter_row_slices,
    find_run_starts,
)
from sluicebox.functions.hashing import hash_uniform
from sluicebox.functions.numeric import to_exact_fraction
from sluicebox.operators.blocks import (
    BlockedTable,
    ColumnBatches,
    map_with_model_blocks,
    map_batches,
)
from sluicebox.storage import cached, materialize, ensure_rereadable

CANDIDATES_PER_PASS = 1_000_000
# Candidates of different sizes share a pass as long as their total count is within this limit.
SHARED_PASS_LIMIT = 20_000
_BITMAP_BITS = 1 << 24
# Per-task block sizes for matching existing itemsets or rules against baskets.
SETS_PER_BLOCK = 100_000
BASKETS_PER_BLOCK = 200_000

# At this sampling fraction, an error bound of 10 * sqrt(s / N) on a support s is over six standard errors.
SAMPLE_SHARE = 0.3
# Below the minimum, sampling is not worthwhile. The maximum is enough to estimate any support within 0.0005.
SAMPLE_SIZE_RANGE = (10_000, 40_000_000)

EncodedItemset = tuple[int, ...]


@dataclass(frozen=True)
class Itemsets:
    """Itemset counts. `table` holds each itemset's sorted `items` and its `basket_count` out of `basket_total`."""

    table: DataFrame
    basket_total: int

    def with_support(self) -> DataFrame:
        return self.table.withColumn(
            "support", F.expr(f"try_divide(basket_count, {self.basket_total})")
        )


def min_support_count(min_support: float, basket_total: int) -> int:
    """Return the minimum basket count for an itemset to be frequent."""
    return max(1, math.ceil(to_exact_fraction(min_support) * basket_total))


def frequent_itemsets(
    baskets: DataFrame, min_support: float, max_size: int | None = None
) -> Itemsets:
    """Mine all itemsets that occur in at least a `min_support` fraction of the baskets."""
    with ensure_rereadable(baskets.select("items")) as item_lists:
        basket_total = item_lists.count()
        return Itemsets(
            _mine_itemsets(
                item_lists, min_support_count(min_support, basket_total), max_size
            ),
            basket_total,
        )


def sample_for_estimates(lines: DataFrame, key: str, seed: int) -> DataFrame:
    """Sample the lines of enough baskets to estimate any support s within max(0.0005, 10 * sqrt(s / N)).

    Sampling is by basket key, so baskets are never split, and it happens before any lines are shuffled.
    """
    num_baskets = lines.agg(F.approx_count_distinct(key)).first()[0]
    min_sample_size, max_sample_size = SAMPLE_SIZE_RANGE
    sample_size = min(max(SAMPLE_SHARE * num_baskets, min_sample_size), max_sample_size)
    return (
        lines
        if sample_size >= num_baskets
        else lines.filter(hash_uniform([key], seed) < sample_size / num_baskets)
    )


def recount(itemsets: Itemsets, baskets: DataFrame, key: str) -> Itemsets:
    """Count occurrences of previously mined itemsets in another set of baskets, identified by `key`."""

    def count_block(basket_block: ArrowData, itemset_block: pa.Table) -> ColumnBatches:
        vocabulary = pc.unique(pc.list_flatten(itemset_block["items"]))
        encoded = encode_itemsets(itemset_block, "items", vocabulary)
        counts = np.zeros(itemset_block.num_rows, np.int64)
        for row_slice in iter_row_slices(basket_block.num_rows, len(vocabulary)):
            item_matrix = build_item_matrix(basket_block[row_slice], vocabulary)
            counts += [
                np.count_nonzero(item_matrix[codes].all(axis=0)) for codes in encoded
            ]
        yield [itemset_block["items"], counts]

    with ensure_rereadable(baskets.select(key, "items")) as target_baskets:
        blocked_tables = BlockedTable(
            target_baskets, key, BASKETS_PER_BLOCK
        ), BlockedTable(itemsets.table, "items", SETS_PER_BLOCK)
        partial_counts, _ = map_with_model_blocks(
            *blocked_tables, count_block, "items ARRAY<STRING>, basket_count BIGINT"
        )
        total_counts = partial_counts.groupBy("items").agg(
            F.sum("basket_count").alias("basket_count")
        )
        return Itemsets(materialize(total_counts), target_baskets.count())


def count_pairs(baskets: DataFrame, names: Iterable[str], weight: str) -> DataFrame:
    """Return partial sums of the basket `weight` for each item pair `first` < `second` from `names`.

    Each task pre-aggregates the pairs of a batch in bounded chunks before emitting them.
    """
    vocabulary = pa.array(sorted(names), pa.string())

    def aggregate_pairs(batch: pa.RecordBatch) -> ColumnBatches:
        codes = lookup_list_elements(batch, "items", vocabulary)
        basket_indices, codes = np.divmod(
            np.sort((list_parent_indices(batch, "items") << 32 | codes)[codes >= 0]),
            1 << 32,
        )
        pairs_per_item = (
            np.searchsorted(basket_indices, basket_indices, "right")
            - np.arange(len(basket_indices))
            - 1
        )
        weights = column(batch, weight)
        for chunk in np.split(
            np.arange(len(codes)),
            find_run_starts(np.cumsum(pairs_per_item) // MAX_CHUNK_CELLS)[1:],
        ):
            pair_keys = (
                np.repeat(codes[chunk] << 32, pairs_per_item[chunk])
                | codes[joined_ranges(chunk + 1, pairs_per_item[chunk])]
            )
            pairs, inverse = np.unique(pair_keys, return_inverse=True)
            sums = np.bincount(
                inverse,
                np.repeat(weights[basket_indices[chunk]], pairs_per_item[chunk]),
            )
            yield [
                vocabulary.take(pairs >> 32),
                vocabulary.take(pairs & 0xFFFFFFFF),
                sums,
            ]

    return map_batches(
        baskets.select("items", weight),
        aggregate_pairs,
        "first STRING, second STRING, basket_count BIGINT",
    )


def build_item_matrix(baskets: ArrowData, vocabulary: pa.Array) -> np.ndarray:
    """Build a boolean (items x baskets) matrix of which baskets contain each vocabulary item."""
    # Out-of-vocabulary items map to an extra last row, which is dropped.
    item_matrix = np.zeros((len(vocabulary) + 1, baskets.num_rows), bool)
    item_matrix[
        lookup_list_elements(baskets, "items", vocabulary),
        list_parent_indices(baskets, "items"),
    ] = True
    return item_matrix[:-1]


def encode_itemsets(
    table: pa.Table, name: str, vocabulary: pa.Array
) -> list[np.ndarray]:
    """Encode each itemset in column `name` as row indices into the matrix from `build_item_matrix`."""
    return np.split(
        lookup_list_elements(table, name, vocabulary),
        np.cumsum(list_lengths(table, name))[:-1],
    )


def _mine_itemsets(
    item_lists: DataFrame, min_count: int, max_size: int | None
) -> DataFrame:
    item_counts = (
        item_lists.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    frequent_items = sorted(item_counts.filter(f"count >= {min_count}").collect())
    names = [name for name, _ in frequent_items]
    itemset_counts = {(code,): count for code, (_, count) in enumerate(frequent_items)}
    with cached(_build_item_bitmaps(item_lists, names)) as bitmaps:
        size = 1
        while size != max_size and (
            level := [codes for codes in itemset_counts if len(codes) == size]
        ):
            size += 1
            for candidates in _iter_candidate_passes(level, max_size):
                counts = (
                    _count(bitmaps, candidates, len(names))
                    .filter(f"baskets >= {min_count}")
                    .collect()
                )
                itemset_counts.update(
                    (candidates[index], count) for index, count in sorted(counts)
                )
                size = len(candidates[-1])
    items = pa.array(
        [[names[code] for code in codes] for codes in itemset_counts],
        pa.list_(pa.string()),
    )
    table = pa.table(
        {"items": items, "basket_count": pa.array(itemset_counts.values(), pa.int64())}
    )
    return item_lists.sparkSession.createDataFrame(table)


def _iter_candidate_passes(
    level: list[EncodedItemset], max_size: int | None
) -> Iterator[list[EncodedItemset]]:
    """Yield each pass's candidates, one item larger than the itemsets in `level`. Small passes also include larger sizes."""
    pending = _generate_candidates(level)
    candidates = largest_candidates = list(islice(pending, CANDIDATES_PER_PASS))
    while (
        largest_candidates
        and len(largest_candidates[0]) != max_size
        and len(candidates) < min(SHARED_PASS_LIMIT, CANDIDATES_PER_PASS)
    ):
        largest_candidates = list(
            islice(_generate_candidates(largest_candidates), SHARED_PASS_LIMIT)
        )
        if len(candidates) + len(largest_candidates) > SHARED_PASS_LIMIT:
            break
        candidates = candidates + largest_candidates
    while candidates:
        yield candidates
        candidates = list(islice(pending, CANDIDATES_PER_PASS))


def _generate_candidates(level: list[EncodedItemset]) -> Iterator[EncodedItemset]:
    """Yield, in order, the (k + 1)-itemsets whose k-subsets are all in the sorted `level` (Apriori join and prune)."""
    level_set = set(level)
    for prefix, group in groupby(level, key=lambda codes: codes[:-1]):
        for suffix in combinations([codes[-1] for codes in group], 2):
            codes = prefix + suffix
            if all(codes[:i] + codes[i + 1 :] in level_set for i in range(len(prefix))):
                yield codes


def _build_item_bitmaps(item_lists: DataFrame, names: list[str]) -> DataFrame:
    """Return one row per batch of baskets, holding a bitmap per item with one bit per basket, padded to 64-bit words."""
    vocabulary = pa.array(names, pa.string())
    chunk_size = max(64, _BITMAP_BITS // max(len(names), 1))

    def pack_bitmaps(batch: pa.RecordBatch) -> ColumnBatches:
        for start in range(0, batch.num_rows, chunk_size):
            bits = np.packbits(
                build_item_matrix(batch[start : start + chunk_size], vocabulary), axis=1
            )
            yield [[np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).tobytes()]]

    return map_batches(item_lists, pack_bitmaps, "bitmap BINARY")


def _count(
    bitmaps: DataFrame, candidates: list[EncodedItemset], item_count: int
) -> DataFrame:
    """Count the `baskets` that contain each `candidate`, identified by its index in `candidates`."""
    candidates_by_size = [
        np.array(list(group), np.int32) for _, group in groupby(candidates, key=len)
    ]

    def iter_support_counts(packed: pa.BinaryScalar) -> Iterator[np.ndarray]:
        bitmap = np.frombuffer(packed.as_py(), np.uint64).reshape(item_count, -1)
        for codes in candidates_by_size:
            for row_slice in iter_row_slices(
                len(codes), bitmap.shape[1] * codes.shape[1]
            ):
                yield np.bitwise_count(
                    np.bitwise_and.reduce(bitmap[codes[row_slice].T])
                ).sum(1, dtype=np.int64)

    def count_partition(batches):
        counts = sum(
            np.concatenate(list(iter_support_counts(packed)))
            for batch in batches
            for packed in batch["bitmap"]
        )
        nonzero_indices = np.flatnonzero(counts)
        if len(nonzero_indices):
            yield pa.record_batch(
                {"candidate": nonzero_indices, "baskets": counts[nonzero_indices]}
            )

    partial_counts = bitmaps.mapInArrow(
        count_partition, "candidate BIGINT, baskets BIGINT"
    )
    return partial_counts.groupBy("candidate").agg(F.sum("baskets").alias("baskets"))
