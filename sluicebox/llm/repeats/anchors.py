"""Compute grouping keys that co-locate identical windows of text.

A window's *anchor* (its minimizer) is the fixed-length substring with the lowest hash. It depends
only on the window's bytes, so identical windows have the same anchor, and adjacent windows usually
share one. A single row can therefore represent a whole run of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sluicebox.functions.arrays import find_run_starts

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_STEP = 1 << 15
# Periodic text has the same anchor throughout, so runs are split after roughly this many windows.
_MAX_RUN_LENGTH = 1 << 10
# Odd 64-bit multiplier derived from the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in one text with the same anchor. `anchors` counts its occurrences per run."""

    texts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def iter_anchor_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    n_candidates: int,
    seed: int,
) -> Iterator[AnchorRuns]:
    """Yield runs that cover every window exactly once. Each anchor is selected from `n_candidates` substrings."""
    boundaries = np.union1d(offsets, offsets - window_size + 1)
    for chunk_start in range(0, len(data) - window_size + 1, _STEP):
        hashes = _sliding_hashes(
            data[chunk_start : chunk_start + _STEP + window_size - 1],
            window_size - n_candidates + 1,
            seed,
        )
        anchor_positions = _sliding_argmin(hashes, n_candidates)
        starts = np.union1d(
            find_run_starts(anchor_positions),
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(anchor_positions))
            ]
            - chunk_start,
        )
        window_counts = np.diff(starts, append=len(anchor_positions))
        text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + window_size <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_indices = text_indices[in_bounds]
        keys = hashes[anchor_positions[starts]].view(np.int64)
        run_indices = np.union1d(
            find_run_starts(keys),
            find_run_starts(text_indices + starts // _MAX_RUN_LENGTH),
        )
        text_indices = text_indices[run_indices]
        anchor_counts = np.diff(run_indices, append=len(keys))
        window_counts = np.add.reduceat(window_counts, run_indices)
        yield AnchorRuns(
            text_indices,
            keys[run_indices],
            chunk_start + starts[run_indices] - offsets[text_indices],
            window_counts,
            anchor_counts,
        )


def doubling_steps(start: int, end: int) -> Iterator[int]:
    """Yield the increments that grow a width from `start` to `end`, at most doubling it at each step."""
    while start < end:
        yield min(start, end - start)
        start *= 2


def _sliding_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    hashes = data.astype(np.uint64) + np.uint64(seed + 1)
    for step in doubling_steps(1, width):
        combined = hashes[:-step] * _GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
    return hashes * _GOLDEN_RATIO_64


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the lowest hash in each sliding window.

    The low bits of each hash are replaced with its index, so a plain minimum finds the leftmost lowest hash.
    """
    index_mask = np.uint64((1 << (_STEP + width).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in doubling_steps(1, width):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & index_mask).view(np.int64)
