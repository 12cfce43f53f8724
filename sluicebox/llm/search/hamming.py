"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Each code is split into m segments, with one hash table per segment. Step t probes the keys at distance
t // m from the query in segment t % m. Any code not seen by then differs in more than t bits, so a query
is complete as soon as its k-th nearest neighbour is within distance t.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import (
    MAX_CHUNK_CELLS,
    joined_ranges,
    iter_row_slices,
    find_run_starts,
)
from sluicebox.llm.search.shards import TopKNeighbours, search_shards
from sluicebox.llm.tasks import map_column
from sluicebox.llm.words import to_binary_array, flatten_to_bytes


def sign_code(vector_col: str) -> Column:
    """Encode a vector as one bit per component (1 if positive), padded to whole bytes. Null gives an empty code."""

    def pack_sign_bits(vectors: pa.ListArray) -> pa.Array:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        offsets = np.r_[0, np.cumsum((lengths + 7) // 8)]
        bits = np.zeros(8 * offsets[-1], bool)
        bits[joined_ranges(8 * offsets[:-1], lengths)] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return to_binary_array(np.packbits(bits), offsets).cast(pa.binary())

    return map_column(F.col(vector_col), lambda: pack_sign_bits, "BINARY")


def find_nearest_codes(
    corpus_df: DataFrame, queries: DataFrame, count: int = 10
) -> DataFrame:
    """Return the `count` nearest rows per query by Hamming distance: `query_id`, 1-based `rank`, `vec_id` and `distance`.

    Both inputs need a `vec_id` and a binary `code`; other columns are ignored. Ties are broken by the
    smaller id. A query never matches its own id and only matches codes of the same length; if there are
    fewer than `count`, all are returned. Rows with a null id or a null or empty code are dropped, and
    identical rows are deduplicated. Different codes with the same id are separate candidates in the
    corpus, but share one result list as queries.
    """
    select_exprs = (
        "bigint(vec_id) AS vec_id",
        "code AS value",
        "octet_length(code) AS width",
    )
    neighbours_df = search_shards(
        corpus_df.selectExpr(*select_exprs),
        queries.selectExpr(*select_exprs),
        count,
        _search,
    )
    return neighbours_df.withColumn("distance", F.col("distance").cast("int"))


def _search(shard: pa.Table, queries: pa.Table, nearest: TopKNeighbours) -> None:
    codes, query_codes = (
        flatten_to_bytes(table["value"])[0].reshape(len(table), -1)
        for table in (shard, queries)
    )
    words, query_words = (
        np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view(np.uint64)
        for matrix in (codes, query_codes)
    )
    # Segments of about log2(n) bits give roughly one code per key.
    num_bits = 8 * codes.shape[1]
    segments = np.array_split(
        np.arange(num_bits), -(-num_bits // max(len(codes).bit_length(), 4))
    )
    hash_tables = [_SegmentIndex(codes, query_codes, segment) for segment in segments]
    active_queries = np.arange(len(query_codes))
    for step in range(num_bits + 1):
        for query_indices, row_indices in hash_tables[
            step % len(hash_tables)
        ].at_distance(active_queries, step // len(hash_tables)):
            nearest.offer(
                query_indices,
                row_indices,
                np.bitwise_count(words[row_indices] ^ query_words[query_indices]).sum(
                    axis=1
                ),
            )
        active_queries = active_queries[nearest.limits[active_queries] > step]
        if not len(active_queries):
            break


def _segment_keys(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (codes[:, bit // 8] >> bit % 8 & 1) << shift for shift, bit in enumerate(bits)
    )


class _SegmentIndex:
    """Direct-address table from one segment's keys to the rows of a shard."""

    def __init__(self, codes: np.ndarray, query_codes: np.ndarray, bits: np.ndarray):
        keys = _segment_keys(codes, bits)
        self._asked = _segment_keys(query_codes, bits)
        self._rows = np.argsort(keys)
        self._sizes = np.bincount(keys, minlength=1 << len(bits))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._set_bits = np.bitwise_count(np.arange(1 << len(bits)))

    def at_distance(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) index pairs whose keys differ in exactly `radius` bits."""
        flip_masks = np.flatnonzero(self._set_bits == radius)
        for query_slice in iter_row_slices(len(queries), len(flip_masks)):
            keys = (self._asked[queries[query_slice], None] ^ flip_masks).ravel()
            hits = np.flatnonzero(self._sizes[keys])
            chunk_starts = find_run_starts(
                np.cumsum(self._sizes[keys[hits]]) // MAX_CHUNK_CELLS
            )
            for probes in np.split(hits, chunk_starts[1:]):
                bucket_sizes = self._sizes[keys[probes]]
                query_indices = np.repeat(
                    queries[query_slice][probes // len(flip_masks)], bucket_sizes
                )
                yield query_indices, self._rows[
                    joined_ranges(self._starts[keys[probes]], bucket_sizes)
                ]
