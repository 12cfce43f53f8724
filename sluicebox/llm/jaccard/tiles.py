"""Partition candidate groups into tiles of bounded size and verify exact Jaccard similarity within each tile."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, gather, joined_ranges, find_run_starts
from sluicebox.llm.jaccard.segments import SimilarityConfig
from sluicebox.llm.jaccard.shingles import dictionary_encode_shingles
from sluicebox.llm.tasks import map_groups
from sluicebox.llm.words import segment_sum
from sluicebox.operators.blocks import ColumnBatches
from sluicebox.storage import materialize

# Texts are hash-partitioned into parts of about this many shingles. A tile holds two parts.
PART_SHINGLES = 200_000
# Per-text overhead in shingles, so that a part of very short texts does not produce too many pairs.
_SHINGLES_PER_TEXT = 50
# Up to this many rows, verifying a whole grid costs no more than trying to shrink it first.
_SMALL_GROUP_ROWS = 4

_CANDIDATE_GROUP_KEY = ["pivot", "scale"]
_EDGE_SCHEMA = "doc_id BIGINT, other_id BIGINT, n_common BIGINT, n_union BIGINT, component BIGINT, other_component BIGINT"


def likely_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Build a small set of tiles that finds most edges, grouping texts by the smallest pivot they probe.

    In a large group, each text is assigned to two random parts. This connects near-duplicates in linear time.
    """
    by_text = candidate_groups.filter("probes").groupBy("doc_id", "n_shingles")
    min_pivots = materialize(by_text.agg(F.min("pivot").alias("pivot")))
    part_counts = materialize(min_pivots.groupBy("pivot").agg(_parts()))
    member_docs = (
        min_pivots.filter("doc_id != pivot")
        .join(part_counts, "pivot")
        .selectExpr("pivot", "parts", "doc_id")
    )
    tile_exprs = ", ".join(
        f"xxhash64(pivot, pmod(xxhash64(doc_id, {salt}), parts))" for salt in range(2)
    )
    output_cols = "doc_id", "doc_id AS component", "true AS probes", "true AS indexed"
    pivot_docs = part_counts.selectExpr("pivot", "parts", "pivot AS doc_id")
    return member_docs.union(pivot_docs).selectExpr(
        f"explode(array_distinct(array({tile_exprs}))) AS tile", *output_cols
    )


class PendingPairs:
    """The (probing, indexed) text pairs within each candidate group that are not yet in the same `component`.

    A group's *core* is its largest component by shingle count. Only pairs involving a non-core text are
    pending, so a fully connected group costs nothing. All groups with the same core share a grid, with
    the non-core texts on its rows and their candidate matches on its columns.
    """

    def __init__(self, candidate_groups: DataFrame):
        self._seats = materialize(_build_pending_assignments(candidate_groups))
        texts = self._seats.select("core", "is_row", "doc_id", "n_shingles").distinct()
        self._grids = materialize(texts.groupBy("core", "is_row").agg(_parts()))

    def are_many(self) -> bool:
        return not self._grids.filter(
            f"is_row AND parts > {_SMALL_GROUP_ROWS}"
        ).isEmpty()

    def likely_tiles(self) -> DataFrame:
        """Build a few tiles mixing each core with its non-core texts, enough to merge a group's large components."""
        return likely_tiles(
            self._seats.selectExpr(
                "core AS pivot", "doc_id", "n_shingles", "true AS probes"
            )
        )

    def covering_tiles(self) -> DataFrame:
        """Build tiles covering every pending pair. A text appears in a tile once, and only if it has a pair there."""
        assignments = self._seats.join(self._grids, ["core", "is_row"])
        assignments = assignments.withColumn(
            "part", F.expr("pmod(xxhash64(doc_id), parts)")
        )
        other_parts = assignments.selectExpr(
            *_CANDIDATE_GROUP_KEY,
            "NOT is_row AS is_row",
            "NOT probes AS probes",
            "part AS other_part",
        )
        tile_members = assignments.join(
            materialize(other_parts.distinct()),
            [*_CANDIDATE_GROUP_KEY, "is_row", "probes"],
        )
        tile = F.expr(
            "IF(is_row, xxhash64(core, part, other_part), xxhash64(core, other_part, part)) AS tile"
        )
        roles = F.expr("any(probes) AS probes"), F.expr("any(NOT probes) AS indexed")
        return tile_members.groupBy(tile, "doc_id", "component").agg(*roles)


def _build_pending_assignments(candidate_groups: DataFrame) -> DataFrame:
    """Return one row per text, candidate group, grid axis and role that has a pending pair."""
    sizes = [
        F.expr(f"sum(IF({role}, n_shingles, 0)) AS {role}")
        for role in ("probes", "indexed")
    ]
    by_component = candidate_groups.groupBy(*_CANDIDATE_GROUP_KEY, "component").agg(
        *sizes
    )
    core = F.expr("max(struct(probes + indexed, component, probes, indexed)) AS core")
    totals = by_component.groupBy(_CANDIDATE_GROUP_KEY).agg(
        core, *(F.sum(role).alias(role) for role in ("probes", "indexed"))
    )
    cores = totals.selectExpr(
        *_CANDIDATE_GROUP_KEY,
        "core.component AS core",
        "probes > core.probes AND indexed > 0 AS strays_probe",
        "core.probes > 0 AND indexed > core.indexed AS core_probes",
    )
    assignments_expr = """inline(array_compact(array(
        IF(strays_probe AND probes AND component != core, (true, true), NULL),
        IF(strays_probe AND indexed, (false, false), NULL),
        IF(core_probes AND indexed AND component != core, (true, false), NULL),
        IF(core_probes AND probes AND component = core, (false, true), NULL)
    ))) AS (is_row, probes)"""
    members = candidate_groups.join(
        materialize(cores.filter("strays_probe OR core_probes")), _CANDIDATE_GROUP_KEY
    )
    return members.selectExpr(
        *_CANDIDATE_GROUP_KEY,
        "core",
        "doc_id",
        "component",
        "n_shingles",
        assignments_expr,
    )


def _parts() -> Column:
    return F.expr(
        f"ceil(sum(n_shingles + {_SHINGLES_PER_TEXT}) / {PART_SHINGLES}) AS parts"
    )


def verify_candidates(
    tiles: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return the similarity edges between probing and indexed texts of different components within each tile.

    With `spanning`, texts already connected within a tile are not compared again, giving a spanning forest.
    """
    rows = tiles.join(candidates.select("doc_id", "text"), "doc_id")
    return map_groups(
        rows,
        "tile",
        partial(_verify_tiles, similarity, spanning),
        _EDGE_SCHEMA,
        1 << 20,
    )


def _verify_tiles(
    similarity: SimilarityConfig, spanning: bool, rows: pa.RecordBatch
) -> ColumnBatches:
    if edges := list(_iter_verified_edges(similarity, spanning, rows)):
        src, dst, n_common, n_union = map(np.concatenate, zip(*edges))
        doc_ids = column(rows, "doc_id")
        components = column(rows, "component")
        yield [
            doc_ids[src],
            doc_ids[dst],
            n_common,
            n_union,
            components[src],
            components[dst],
        ]


def _iter_verified_edges(
    similarity: SimilarityConfig, spanning: bool, rows: pa.RecordBatch
) -> Iterator[tuple]:
    """For each probing text, yield its row index, its matches' row indices, and their intersection and union sizes."""
    encoded = rows["text"].dictionary_encode()
    sets = dictionary_encode_shingles(encoded.dictionary, similarity.words)
    text_indices = encoded.indices.to_numpy()
    starts = sets.starts[text_indices]
    sizes = sets.sizes[text_indices]
    # A shingle unique to one text in the batch is in no intersection, which prunes most pairs before comparison.
    overlap_bounds = segment_sum(
        np.minimum(np.bincount(sets.elements) - 1, 1)[sets.elements], sets.sizes
    )[text_indices]
    components = column(rows, "component").copy()
    probes = column(rows, "probes")
    indexed = column(rows, "indexed")
    in_probe_set = np.zeros(len(sets.elements), bool)
    has_probed = np.zeros(len(rows), bool)
    tile_starts = find_run_starts(column(rows, "tile"))
    for tile in map(slice, tile_starts, np.append(tile_starts[1:], len(rows))):
        for row in tile.start + np.flatnonzero(probes[tile]):
            size, has_probed[row] = sizes[row], True
            is_pending = (
                indexed[tile]
                & (components[tile] != components[row])
                & ~(has_probed[tile] & indexed[row])
            )
            candidates = tile.start + np.flatnonzero(is_pending)
            max_overlap = np.minimum(overlap_bounds[candidates], overlap_bounds[row])
            candidates = candidates[
                similarity.holds(max_overlap, size + sizes[candidates] - max_overlap)
            ]
            if not len(candidates):
                continue
            probe_shingles = sets.elements[starts[row] : starts[row] + size]
            lengths = sizes[candidates]
            in_probe_set[probe_shingles] = True
            hits = gather(
                in_probe_set,
                gather(sets.elements, joined_ranges(starts[candidates], lengths)),
            )
            in_probe_set[probe_shingles] = False
            n_common = np.add.reduceat(
                hits, np.cumsum(lengths) - lengths, dtype=np.int64
            )
            is_match = similarity.holds(n_common, size + lengths - n_common)
            yield np.full(is_match.sum(), row), candidates[is_match], n_common[
                is_match
            ], (size + lengths - n_common)[is_match]
            if spanning and is_match.any():
                components[tile][
                    np.isin(components[tile], components[candidates[is_match]])
                ] = components[row]
