"""Convert texts to sets of word shingles.

Texts are tokenized on ASCII whitespace, and only A to Z are lower-cased. A text with fewer words than the
shingle width yields a single shingle, and a text with no words yields the empty set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from sluicebox.functions.arrays import joined_ranges
from sluicebox.functions.hashing import mix_hash64
from sluicebox.llm.words import (
    TokenizedWords,
    to_binary_array,
    flatten_to_bytes,
    split_on_whitespace,
)


class ShingleSets(NamedTuple):
    """A batch of sets, stored as a flat array of each set's distinct elements and an array of set sizes."""

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def without_repeats(cls, elements: np.ndarray, counts: np.ndarray) -> ShingleSets:
        set_indices = np.repeat(np.arange(len(counts)), counts)
        keys = elements + (set_indices.view(np.uint64) << 32)
        order = np.argsort(keys)
        duplicates = order[1:][np.diff(keys[order]) == 0]
        return cls(
            np.delete(elements, duplicates),
            counts - np.bincount(set_indices[duplicates], minlength=len(counts)),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    words = _words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.listed()), np.uint64, len(words.distinct)
    )
    (hashes, *remaining_columns), counts = _build_shingle_columns(
        word_hashes[words.places], words.counts, width
    )
    for values in remaining_columns:
        hashes = mix_hash64(hashes, 0) + values
    return ShingleSets.without_repeats(mix_hash64(hashes, 0), counts)


def dictionary_encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's shingles as collision-free dictionary codes, which are only valid within this batch."""
    words = _words(texts)
    columns, counts = _build_shingle_columns(words.places + 1, words.counts, width)
    encoded = to_binary_array(
        np.column_stack(columns), np.arange(counts.sum() + 1) * width
    ).dictionary_encode()
    codes, sizes = ShingleSets.without_repeats(
        encoded.indices.to_numpy().astype(np.uint64), counts
    )
    return ShingleSets(codes.view(np.int64), sizes)


def _words(texts: pa.Array) -> TokenizedWords:
    data, offsets = flatten_to_bytes(texts)
    return split_on_whitespace(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)


def _build_shingle_columns(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array per word position in a shingle, and the shingle count per text. Short texts are zero-padded."""
    lengths = np.where(counts > 0, np.maximum(counts, width), 0)
    starts = np.cumsum(lengths) - lengths
    shingle_counts = np.maximum(lengths - width + 1, 0)
    padded = np.zeros(lengths.sum(), words.dtype)
    padded[joined_ranges(starts, counts)] = words
    shingle_starts = joined_ranges(starts, shingle_counts)
    return [padded[offset:][shingle_starts] for offset in range(width)], shingle_counts
