"""Find repeated byte windows in a corpus, using one suffix array per bucket of anchors.

1. Each text is summarized as runs of windows that share an anchor. Only these small rows are shuffled.
2. A window whose anchor is unique cannot be a duplicate. The remaining runs are extracted from their
   texts and grouped by anchor.
3. Each task sorts the suffixes of several buckets and derives the repeats from the longest previous factors.

A skewed anchor (one with too many runs) is salted across several buckets. Matches within a bucket are
valid, but its first occurrences may still duplicate those in another bucket. They are reprocessed as
*fragments*, with longer anchors, until no anchor is skewed. Hashes are used only for partitioning:
every match is verified on the bytes.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, joined_ranges, list_parent_indices
from sluicebox.llm.repeats.anchors import AnchorRuns, iter_anchor_runs
from sluicebox.llm.repeats.factors import longest_previous_factors
from sluicebox.llm.tasks import map_groups, map_slices, prompt_shuffle_cleanup
from sluicebox.llm.words import flatten_to_bytes
from sluicebox.operators.blocks import ColumnBatches
from sluicebox.storage import ScratchFolder, materialize, scratch_scope

# Approximate maximum number of bytes per bucket for a single anchor.
BUCKET_BYTES = 1 << 20
# Small buckets are batched into one suffix array of about this size.
_SORT_BUCKET_BYTES = 256 << 10
# Each pass divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 16

_FRAGMENT_KEY = ["doc", "tag"]
_RUN_SCHEMA = "doc BIGINT, tag BIGINT, key BIGINT, start INT, windows INT, anchors INT"
_EXCERPT_SCHEMA = (
    "bucket BIGINT, crowded BOOLEAN, doc BIGINT, variant BIGINT, start INT, text BINARY"
)
_PASS_RESULT_SCHEMA = "doc BIGINT, variant BIGINT, start INT, end INT, text BINARY"


def find_repeated_spans(
    texts_df: DataFrame, window: int, keep_first: bool
) -> DataFrame:
    """Return the byte ranges `[start, end)` covered by windows that also occur elsewhere. Ranges may overlap.

    `texts_df` has a binary `text` column, keyed and ordered by the integer columns `doc` and `variant`.
    """
    fragments_df = texts_df.withColumn("offset", F.lit(0))
    span_dfs = []
    with prompt_shuffle_cleanup(texts_df.sparkSession):
        for pass_number in count():
            scratch_folder, observation = (
                ScratchFolder(texts_df.sparkSession, "repeats"),
                Observation(),
            )
            with scratch_scope():
                result_df = _run_detection_pass(
                    fragments_df, window, keep_first, pass_number
                )
                result_df = scratch_folder.store(
                    result_df.observe(observation, F.count("text").alias("fragments"))
                )
            span_dfs.append(result_df.filter("text IS NULL").drop("text"))
            if not observation.get["fragments"]:
                break
            fragments_df = result_df.filter("text IS NOT NULL").selectExpr(
                "doc", "variant", "text", "start AS offset"
            )
    return reduce(DataFrame.union, span_dfs)


def _run_detection_pass(
    fragments_df: DataFrame, window: int, keep_first: bool, number: int
) -> DataFrame:
    """Return confirmed repeats (null `text`) and the ranges that need another pass (non-null `text`)."""
    tag = F.xxhash64("variant", "offset", F.octet_length("text"))
    fragments_df = fragments_df.filter(F.octet_length("text") >= window).withColumn(
        "tag", tag
    )
    runs_df = materialize(
        map_slices(
            fragments_df.select(*_FRAGMENT_KEY, "text"),
            partial(_emit_anchor_runs, window, number),
            _RUN_SCHEMA,
        )
    )
    candidates_df = fragments_df.dropDuplicates(_FRAGMENT_KEY).join(
        _select_candidate_runs(runs_df, window), _FRAGMENT_KEY
    )
    excerpts_df = map_slices(
        candidates_df, partial(_extract_run_excerpts, window), _EXCERPT_SCHEMA
    )
    return map_groups(
        excerpts_df,
        "bucket",
        partial(_find_repeats_in_buckets, window, keep_first),
        _PASS_RESULT_SCHEMA,
        _SORT_BUCKET_BYTES,
    )


def _select_candidate_runs(runs_df: DataFrame, window: int) -> DataFrame:
    """Collect each fragment's runs whose anchor occurs more than once, and assign each run to a bucket."""
    num_buckets = F.ceil(
        F.sum(F.col("windows") + window) / max(BUCKET_BYTES, _NARROWING_FACTOR * window)
    )
    key_stats_df = runs_df.groupBy("key").agg(
        F.sum("anchors").alias("anchors"), num_buckets.alias("buckets")
    )
    # Materialize before the join so that the runs of a skewed anchor can be split across tasks.
    repeated_df = runs_df.join(
        materialize(key_stats_df.filter("anchors > 1").drop("anchors")), "key"
    )
    bucket_expr = "xxhash64(key, pmod(xxhash64(doc, tag, start), buckets))"
    run_struct = F.expr(
        f"struct({bucket_expr} AS bucket, buckets > 1 AS crowded, start, windows)"
    )
    return (
        repeated_df.repartition(*_FRAGMENT_KEY)
        .groupBy(_FRAGMENT_KEY)
        .agg(F.collect_set(run_struct).alias("runs"))
    )


def _emit_anchor_runs(window: int, number: int, rows: pa.RecordBatch) -> ColumnBatches:
    num_candidates = max(window * 2 // 3 // _NARROWING_FACTOR**number, 1)
    run_chunks = iter_anchor_runs(
        *flatten_to_bytes(rows["text"]), window, num_candidates, seed=number
    )
    runs = AnchorRuns(*map(np.concatenate, zip(*run_chunks)))
    yield [rows["doc"].take(runs.texts), rows["tag"].take(runs.texts), *runs[1:]]


def _extract_run_excerpts(window: int, rows: pa.RecordBatch) -> ColumnBatches:
    parent_indices, (buckets, is_skewed, starts, window_counts) = (
        list_parent_indices(rows, "runs"),
        rows["runs"].flatten().flatten(),
    )
    data, offsets = flatten_to_bytes(rows["text"])
    excerpts = _slice_byte_ranges(
        data,
        offsets[parent_indices] + starts.to_numpy(),
        window_counts.to_numpy() + window - 1,
    )
    doc_key_columns = rows.select(["doc", "variant"]).take(parent_indices).columns
    yield [
        buckets,
        is_skewed,
        *doc_key_columns,
        column(rows, "offset")[parent_indices] + starts.to_numpy(),
        excerpts,
    ]


def _find_repeats_in_buckets(
    window: int, keep_first: bool, rows: pa.RecordBatch
) -> ColumnBatches:
    # Dictionary-encode so that identical excerpts are stored, and their suffixes ranked, only once.
    encoded = rows["text"].dictionary_encode()
    (data, offsets), dictionary_indices = (
        flatten_to_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    window_counts = np.diff(offsets)[dictionary_indices] - window + 1
    doc_keys = np.rec.fromarrays([column(rows, "doc"), column(rows, "variant")])
    first_positions = np.unique(doc_keys, return_inverse=True)[1] << 32 | column(
        rows, "start"
    )
    suffixes = joined_ranges(offsets[dictionary_indices], window_counts)
    positions = joined_ranges(first_positions, window_counts)
    match_lengths, sources = longest_previous_factors(data, suffixes, positions, window)
    is_repeated = match_lengths == window
    is_unresolved = ~is_repeated & np.repeat(column(rows, "crowded"), window_counts)
    if not keep_first:
        is_repeated[sources[is_repeated]] = True
    for mask in (is_repeated, is_unresolved):
        excerpt_indices, run_starts, run_lengths = _find_flagged_runs(
            mask, window_counts
        )
        starts = positions[run_starts] & 0xFFFFFFFF
        sizes = run_lengths + window - 1
        texts = (
            _slice_byte_ranges(data, suffixes[run_starts], sizes)
            if mask is is_unresolved
            else pa.nulls(len(excerpt_indices))
        )
        yield [
            rows["doc"].take(excerpt_indices),
            rows["variant"].take(excerpt_indices),
            starts,
            starts + sizes,
            texts,
        ]


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    buffer = data.tobytes()
    return pa.array(
        [
            buffer[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ],
        pa.binary(),
    )


def _find_flagged_runs(
    mask: np.ndarray, segment_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start index and length of each run of true values. Runs never span segments."""
    segment_ends = np.cumsum(segment_lengths)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(np.insert(mask, segment_ends, False), prepend=False))
        .reshape(-1, 2)
        .T
    )
    segment_indices = np.searchsorted(
        segment_ends + np.arange(len(segment_ends)), run_starts
    )
    return segment_indices, run_starts - segment_indices, run_ends - run_starts
