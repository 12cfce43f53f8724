"""Prefilter that discards texts whose probes would find no matches.

Most texts have more than H segments whose subsets are not shared with any other set. Placing one probe in
each of these is a zero-cost allocation, so such a text has no match. This check needs only the subsets; the
one-deletion neighbourhoods, which are four times larger, are built only for the remaining *candidates*.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, joined_ranges, find_run_starts
from sluicebox.functions.hashing import mix_hash64
from sluicebox.llm.jaccard.parcels import (
    assign_signature_blocks,
    unpack_message_field,
    pack_messages,
)
from sluicebox.llm.jaccard.segments import SimilarityConfig
from sluicebox.llm.jaccard.shingles import hash_shingles
from sluicebox.llm.tasks import map_slices
from sluicebox.llm.words import to_binary_array, flatten_to_bytes, segment_sum
from sluicebox.operators.blocks import ColumnBatches, block_count, map_blocks
from sluicebox.session import core_count

# Target number of signatures compared per task.
SIGNATURES_PER_BLOCK = 1 << 20

_SKETCH_SCHEMA = "doc_id BIGINT, fingerprint BINARY, n_shingles BIGINT, indexed BOOLEAN, owner BIGINT, spare INT, subsets BINARY"


def build_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and band, with the signatures of its non-empty `subsets`.

    Identical sets have the same 128-bit `fingerprint` and, within a band, the same `owner`. A set that
    shares at most `spare` of these subsets with other sets is guaranteed to have no match.
    """
    return map_slices(
        documents, partial(_sketch_batch, similarity), _SKETCH_SCHEMA, 1 << 20
    )


def find_candidate_fingerprints(sketches: DataFrame) -> DataFrame:
    """Return the `fingerprint` of every set in the materialized sketches that may have a match."""
    total_shingles = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = block_count(
        total_shingles // 3, SIGNATURES_PER_BLOCK, core_count(sketches.sparkSession)
    )
    subsets = sketches.select("owner", "subsets")
    schema = "block INT, signatures BINARY, owners BINARY"
    messages = map_slices(
        subsets,
        partial(_route_subset_signatures, blocks),
        schema,
        8 * SIGNATURES_PER_BLOCK,
    )
    matched_owners = map_blocks(
        messages,
        blocks,
        partial(_emit_shared_signature_owners, blocks),
        "block INT, owners BINARY",
    )
    match_counts = map_blocks(
        matched_owners, blocks, _count_owner_matches, "owner BIGINT, shared BIGINT"
    )
    placements = (
        sketches.filter("n_shingles > 0")
        .select("owner", "fingerprint", "spare")
        .distinct()
    )
    return (
        placements.join(match_counts, "owner", "left")
        .filter("coalesce(shared, 0) > spare")
        .select("fingerprint")
    )


def _sketch_batch(similarity: SimilarityConfig, rows: pa.RecordBatch) -> ColumnBatches:
    sets = hash_shingles(rows["text"], similarity.words)
    segments = similarity.segments(sets)
    fingerprints = np.column_stack(
        [
            segment_sum(values, sets.sizes)
            for values in (sets.elements, mix_hash64(sets.elements, 1))
        ]
    )
    is_nonempty = np.zeros(len(segments.signatures), bool)
    is_nonempty[segments.element_slots] = True
    counts = segment_sum(is_nonempty.astype(np.int32), segments.slots)
    yield [
        rows["doc_id"].take(segments.sets),
        to_binary_array(fingerprints[segments.sets], 2 * np.arange(len(counts) + 1)),
        sets.sizes[segments.sets],
        segments.indexed,
        mix_hash64(fingerprints[segments.sets, 0], segments.bands).view(np.int64),
        counts - segments.reach - 1,
        to_binary_array(segments.signatures[is_nonempty], np.r_[0, np.cumsum(counts)]),
    ]


def _route_subset_signatures(blocks: int, rows: pa.RecordBatch) -> ColumnBatches:
    """Route each signature to its block, truncated to 32 bits. A hash collision only adds a false positive."""
    rows = rows.take(np.unique(column(rows, "owner"), return_index=True)[1])
    data, offsets = flatten_to_bytes(rows["subsets"])
    signatures = data.view(np.uint64).copy()
    owners = np.repeat(column(rows, "owner"), np.diff(offsets) // 8)
    # Two owners prove that a hot signature is shared. Salt the rest so they match each other in another block.
    order = np.argsort(signatures)
    starts = find_run_starts(signatures[order])
    owner_counts = np.diff(starts, append=len(order))
    salted_indices = order[
        joined_ranges(starts[owner_counts > 3] + 2, owner_counts[owner_counts > 3] - 2)
    ]
    signatures[salted_indices] = mix_hash64(
        signatures[salted_indices], column(rows, "owner")[0]
    )
    yield pack_messages(
        assign_signature_blocks(signatures, blocks),
        signatures.astype(np.uint32),
        owners,
    )


def _emit_shared_signature_owners(blocks: int, parcels: pa.Table) -> ColumnBatches:
    signatures = unpack_message_field(parcels, "signatures", np.uint32)
    order = np.argsort(signatures)
    starts = find_run_starts(signatures[order])
    owners = unpack_message_field(parcels, "owners", np.int64)[order]
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    matched_owners = owners[np.repeat(is_shared, np.diff(starts, append=len(owners)))]
    matched_owners.sort()
    yield pack_messages(
        assign_signature_blocks(matched_owners.view(np.uint64), blocks), matched_owners
    )


def _count_owner_matches(parcels: pa.Table) -> ColumnBatches:
    yield list(
        np.unique(unpack_message_field(parcels, "owners", np.int64), return_counts=True)
    )
