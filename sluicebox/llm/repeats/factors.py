"""Compute longest previous factors from a suffix array (Crochemore and Ilie, 2008).

The longest previous factor of a position is the longest substring starting there that also starts at an
earlier position. In the suffix array, that earlier position is the nearest smaller value to the left or to
the right.
"""

from __future__ import annotations

import numpy as np

from sluicebox.functions.arrays import gather
from sluicebox.functions.hashing import mix_hash64
from sluicebox.llm.repeats.anchors import doubling_steps


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor length (capped at `depth`) and matching suffix index for each suffix of `data` at `starts`.

    `positions` holds each suffix's position in the corpus. Every suffix must be at least `depth` bytes long.
    """
    ranks = _prefix_ranks(data, depth)
    # Break ties between suffixes with the same `depth`-byte prefix by hash, to keep the nearest-smaller searches short.
    order = np.argsort(
        gather(ranks[depth], starts).astype(np.uint64) << 32
        | mix_hash64(positions, 0) >> 32
    )
    suffix_array = starts[order]
    sorted_positions = positions[order]
    lcp = _common_prefix_lengths(ranks, suffix_array[:-1], suffix_array[1:])
    left, left_lengths = _find_previous_smaller(sorted_positions, lcp)
    right, right_lengths = (
        result[::-1]
        for result in _find_previous_smaller(sorted_positions[::-1], lcp[::-1])
    )
    lengths = np.empty_like(left_lengths)
    match_indices = np.empty_like(order)
    lengths[order] = np.maximum(left_lengths, right_lengths)
    match_indices[order] = gather(
        order, np.where(left_lengths >= right_lengths, left, len(order) - 1 - right)
    )
    return lengths, match_indices


def _prefix_ranks(data: np.ndarray, depth: int) -> dict[int, np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... and `depth` bytes using prefix doubling, keyed by prefix width."""
    ranks = {1: data.astype(np.uint32)}
    width = 1
    bits = 8
    for step in doubling_steps(1, depth):
        rank_pairs = ranks[width].astype(np.uint64) << bits
        rank_pairs[:-step] |= ranks[width][step:]
        width += step
        ranks[width] = (
            rank_pairs.astype(np.uint32)
            if bits <= 10
            else _dense_ranks(rank_pairs, 2 * bits)
        )
        bits = int(ranks[width].max()).bit_length()
    return ranks


def _dense_ranks(keys: np.ndarray, key_bits: int) -> np.ndarray:
    index_bits = len(keys).bit_length()
    if key_bits + index_bits <= 64:
        # Pack each key and its index into one integer, because a plain sort is several times faster than argsort.
        packed = keys << index_bits | np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        order = (packed & ((1 << index_bits) - 1)).view(np.int64)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.uint32)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint32)
    return ranks


def _common_prefix_lengths(
    ranks: dict[int, np.ndarray], first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    *widths, depth = ranks
    lengths = np.full(len(first), depth, np.int32)
    mismatches = np.flatnonzero(
        gather(ranks[depth], first) != gather(ranks[depth], second)
    )
    first = first[mismatches]
    second = second[mismatches]
    lcp = np.zeros(len(mismatches), np.int64)
    for width in reversed(widths):
        lcp += width * (
            gather(ranks[width], first + lcp) == gather(ranks[width], second + lcp)
        )
    lengths[mismatches] = lcp
    return lengths


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, return the nearest suffix to its left with a smaller position and their common prefix length.

    Uses pointer jumping, which stops once a smaller position is found or the common prefix is empty.
    """
    nearest = np.arange(-1, len(positions) - 1)
    lengths = np.insert(lcp, 0, 0)
    active = np.flatnonzero((lcp > 0) & (positions[:-1] >= positions[1:])) + 1
    while len(active):
        current = nearest[active]
        next_nearest = nearest[current]
        next_lengths = np.minimum(lengths[active], lengths[current])
        nearest[active], lengths[active] = next_nearest, next_lengths
        active = active[
            (next_lengths > 0) & (positions[next_nearest] >= positions[active])
        ]
    return nearest, lengths
