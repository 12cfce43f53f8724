"""Inverted index over subsets and one-deletion neighbourhoods, with cost-based probe selection.

Each signature has two posting lists: the indexed sets that contain it as a subset, and those that contain
it as a deletion. Signatures are counted per block of texts and aggregated across blocks, and the totals
are sent back to each block. Each text then allocates its probes to the cheapest lists, which avoids empty
segments and boilerplate. A signature costs one record per block, regardless of its frequency.

Similar texts share hundreds of posting lists. To avoid generating the same pair for each of them, lists
with the same smallest member (`pivot`) and the same bucket of list length and subset size (`scale`) are
merged into one *candidate group*.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, find_run_starts
from sluicebox.functions.hashing import assign_block
from sluicebox.llm.jaccard.parcels import (
    assign_signature_blocks,
    unpack_message_field,
    pack_messages,
)
from sluicebox.llm.jaccard.segments import Segments, SimilarityConfig
from sluicebox.llm.jaccard.shingles import hash_shingles
from sluicebox.operators.blocks import (
    ColumnBatches,
    block_count,
    map_block_pairs,
    map_blocks,
)
from sluicebox.session import core_count

# Target number of shingles per block of texts.
BLOCK_SHINGLES = 300_000

# Cost per posting list member, indexed by the size of the shared subset. Texts that share several shingles
# are mostly near-duplicates, which a single comparison connects. Texts that share none are unrelated.
_COST_BY_SUBSET_SIZE = np.array([1 << 20, 1 << 8, 1 << 3, 1])
_NO_PIVOT = np.iinfo(np.int64).max


class _PostingListStats(NamedTuple):
    """Per-signature statistics: both posting list lengths, their pivot, and whether it is a subset of any set."""

    signatures: np.ndarray
    subsets: np.ndarray
    deletions: np.ndarray
    pivots: np.ndarray
    is_subset: np.ndarray

    @classmethod
    def received(cls, parcels: pa.Table) -> _PostingListStats:
        dtypes = (np.uint64, np.float32, np.float32, np.int64, bool)
        return cls(
            *(
                unpack_message_field(parcels, name, dtype)
                for name, dtype in zip(cls._fields, dtypes)
            )
        )

    def merged(self) -> tuple[_PostingListStats, np.ndarray]:
        """Aggregate by signature, returning the result and each input record's index in it."""
        order = np.argsort(self.signatures)
        starts = find_run_starts(self.signatures[order])
        inverse = np.empty(len(order), np.int32)
        inverse[order] = np.repeat(
            np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order))
        )
        reducers = (np.minimum, np.add, np.add, np.minimum, np.logical_or)
        return (
            _PostingListStats(
                *(
                    ufunc.reduceat(field[order], starts)
                    for ufunc, field in zip(reducers, self)
                )
            ),
            inverse,
        )


_MESSAGE_SCHEMA = ", ".join(
    ["block INT", *(f"{name} BINARY" for name in _PostingListStats._fields)]
)


def find_candidate_groups(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per candidate group and member text.

    The `probes` and `indexed` flags indicate whether the text probes, or is indexed in, one of the group's
    posting lists. Any two similar candidates share a group in which one probes and the other is indexed.
    """
    total_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = block_count(
        total_shingles, BLOCK_SHINGLES, core_count(candidates.sparkSession)
    )
    texts = candidates.select(
        "doc_id", "text", assign_block(["doc_id"], blocks).alias("block")
    )
    partial_counts = map_blocks(
        texts,
        blocks,
        partial(_count_signatures, similarity, blocks),
        f"{_MESSAGE_SCHEMA}, sender INT",
    )
    totals = map_blocks(
        partial_counts, blocks, _aggregate_signature_counts, _MESSAGE_SCHEMA
    )
    schema = "pivot BIGINT, scale INT, doc_id BIGINT, n_shingles BIGINT, probes BOOLEAN, indexed BOOLEAN"
    return map_block_pairs(
        texts, totals, blocks, partial(_choose_probes, similarity), schema
    )


def _count_signatures(
    similarity: SimilarityConfig, blocks: int, texts: pa.Table
) -> ColumnBatches:
    segments = similarity.segments(hash_shingles(texts["text"], similarity.words))
    signatures, placements, is_subset = _build_signature_entries(segments)
    indexed = segments.indexed[placements]
    pivots = np.where(
        segments.indexed, column(texts, "doc_id")[segments.sets], _NO_PIVOT
    )[placements]
    counts = ((indexed & mask).astype(np.float32) for mask in (is_subset, ~is_subset))
    stats, _ = _PostingListStats(signatures, *counts, pivots, is_subset).merged()
    messages = pack_messages(assign_signature_blocks(stats.signatures, blocks), *stats)
    yield [*messages, pa.repeat(texts["block"][0], len(messages[0]))]


def _build_signature_entries(
    segments: Segments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures, placements and `is_subset` mask of all subsets followed by all deletions."""
    slot_placements = segments.slot_placements
    placements = np.concatenate(
        [slot_placements, slot_placements[segments.element_slots]]
    )
    is_subset = np.arange(len(placements)) < len(slot_placements)
    return (
        np.concatenate([segments.signatures, segments.deletions]),
        placements,
        is_subset,
    )


def _aggregate_signature_counts(parcels: pa.Table) -> ColumnBatches:
    """Send each sender the totals for its signatures that a probe can match. Two deletions never need to match."""
    totals, inverse = _PostingListStats.received(parcels).merged()
    senders = np.repeat(
        column(parcels, "sender"), pc.binary_length(parcels["is_subset"]).to_numpy()
    )
    is_matchable = (totals.is_subset & (totals.subsets + totals.deletions > 0))[inverse]
    yield pack_messages(
        senders[is_matchable], *(field[inverse[is_matchable]] for field in totals)
    )


def _choose_probes(
    similarity: SimilarityConfig, texts: pa.Table, parcels: pa.Table
) -> ColumnBatches:
    sets = hash_shingles(texts["text"], similarity.words)
    stats = _PostingListStats.received(parcels)
    segments = similarity.segments(sets)
    signatures, placements, is_subset = _build_signature_entries(segments)
    stats_indices = (
        pc.index_in(signatures, pa.array(stats.signatures)).fill_null(-1).to_numpy()
    )
    subset_counts, deletion_counts, pivots = (
        np.append(field, 0).astype(np.int64)[stats_indices] for field in stats[1:4]
    )
    indexed = segments.indexed[placements] & (stats_indices >= 0)
    other_subset_counts = subset_counts - (indexed & is_subset)
    probes, sizes = _allocate_probes(segments, other_subset_counts, deletion_counts)
    memberships = []
    for lengths, is_probing, is_indexed in (
        (subset_counts, (probes >= 1) & (other_subset_counts > 0), indexed & is_subset),
        (deletion_counts, (probes == 2) & (deletion_counts > 0), indexed & ~is_subset),
    ):
        entries = np.flatnonzero(is_probing | is_indexed)
        scales = np.frexp(lengths[entries])[1] // 3 * 3 + np.minimum(sizes[entries], 2)
        fields = [
            pivots[entries],
            scales,
            segments.sets[placements[entries]],
            is_probing[entries],
            is_indexed[entries],
        ]
        memberships.append(
            pa.table(fields, names=["pivot", "scale", "set", "probes", "indexed"])
        )
    grouped = pa.concat_tables(memberships).group_by(
        ["pivot", "scale", "set"], use_threads=False
    )
    pivots, scales, rows, *roles = grouped.aggregate(
        [("probes", "any"), ("indexed", "any")]
    ).columns
    yield [
        pivots,
        scales,
        texts["doc_id"].take(rows),
        sets.sizes[rows.to_numpy()],
        *roles,
    ]


def _allocate_probes(
    segments: Segments, subset_counts: np.ndarray, deletion_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of posting lists that each entry reads, and the size of its subset.

    The inputs are the lengths of both posting lists for every entry from `_build_signature_entries`.
    A slot's first probe reads its signature's subset list. The second also reads its deletion list and
    the subset lists of its own deletions.
    """
    n_slots = len(segments.signatures)
    sizes = np.bincount(segments.element_slots, minlength=n_slots)
    subset_cost, deletion_cost = (
        _COST_BY_SUBSET_SIZE.take(size, mode="clip") for size in (sizes, sizes - 1)
    )
    deletion_hits = np.bincount(
        segments.element_slots, subset_counts[n_slots:], n_slots
    ).astype(np.int64)
    probes = segments.allocate(
        subset_cost * subset_counts[:n_slots],
        subset_cost * deletion_counts[:n_slots] + deletion_cost * deletion_hits,
    )
    return tuple(
        np.concatenate([by_slot, by_slot[segments.element_slots] - 1])
        for by_slot in (probes, sizes)
    )
