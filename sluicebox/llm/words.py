"""Word tokenization for batches of text, dictionary-encoded so that each distinct word is processed once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Excludes the brackets and pipes used in special tokens.
_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./:;=?@'))
_ASCII_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
# Odd 32-bit multiplier derived from the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)

# Maximum number of words whose token ids are cached per task.
REMEMBERED_WORDS = 600_000


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array; the inverse of `flatten_to_bytes`. Offsets count elements of `data`, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: the distinct words, each occurrence's dictionary index, and the word count per text."""

    distinct: pa.LargeBinaryArray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def starting_at(
        cls, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> TokenizedWords:
        encoded = to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def listed(self) -> list[bytes]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def split_on_whitespace(data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
    """Split texts into words on ASCII whitespace."""
    return _extract_words(data, offsets, ~_ASCII_SPACE.take(data))


def split_on_whitespace_and_punctuation(
    data: np.ndarray, offsets: np.ndarray
) -> TokenizedWords:
    """Split like `split_on_whitespace`, and also before punctuation that follows an ASCII or Latin-1 letter."""
    punct_indices = 2 + np.flatnonzero(_PUNCTUATION.take(data[2:]))
    prev_byte = data[punct_indices - 1]
    lead_byte = data[punct_indices - 2]
    after_letter = _ASCII_LETTER[prev_byte] | (
        (lead_byte == 0xC3) & ~np.isin(prev_byte, list("×÷".encode()))
    )
    return _extract_words(
        data, offsets, ~_ASCII_SPACE.take(data), punct_indices[after_letter]
    )


def extract_letter_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
    """Extract runs of Unicode letters and combining marks, in any script."""
    word_mask = _ASCII_LETTER.take(data)
    non_ascii_indices = np.flatnonzero(data >= 128)
    code_points, inverse = np.unique(
        _decode_code_points(data[non_ascii_indices].tobytes()), return_inverse=True
    )
    is_letter = np.array(
        [unicodedata.category(chr(code))[0] in "LM" for code in code_points], bool
    )
    byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    word_mask[non_ascii_indices] = np.repeat(is_letter[inverse], byte_widths[inverse])
    return _extract_words(data, offsets, word_mask)


def _extract_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    split_indices: np.ndarray | int = 0,
) -> TokenizedWords:
    after_boundary = np.concatenate(([True], ~word_mask))
    after_boundary[offsets] = after_boundary[split_indices] = True
    is_word_start = word_mask & after_boundary[:-1]
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return TokenizedWords.starting_at(
        data[word_mask], np.flatnonzero(is_word_start[word_mask]), counts
    )


def _decode_code_points(encoded: bytes) -> np.ndarray:
    return np.frombuffer(encoded.decode().encode("utf-32-le"), np.uint32)


def hash_character_ngrams(
    words: TokenizedWords, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of each distinct word, space-padded on both sides, and the count per word."""
    code_points = _decode_code_points(
        b" %b " % b"  ".join(words.listed()) if len(words.distinct) else b""
    )
    starts, ends = np.flatnonzero(code_points == ord(" ")).reshape(-1, 2).T
    lengths = ends + 1 - starts
    remaining_chars = np.repeat(ends + 1, lengths) - np.arange(len(code_points))
    padded = np.pad(code_points, (0, max(orders)))
    rolling_hash = np.zeros(len(code_points), np.uint32)
    ngrams = np.empty((len(code_points), len(orders)), np.int32)
    for order in range(1, max(orders) + 1):
        rolling_hash = (
            (rolling_hash ^ (rolling_hash >> 15))
            + padded[order - 1 : order - 1 + len(code_points)]
            + 1
        ) * _GOLDEN_RATIO_32
        if order in orders:
            ngrams[:, orders.index(order)] = rolling_hash >> (32 - bits)
    return ngrams[remaining_chars[:, None] >= orders], np.maximum(
        lengths[:, None] + 1 - orders, 0
    ).sum(axis=1)


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    non_empty = lengths > 0
    sums[..., non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], axis=-1
    )
    return sums


class WordTokenCache:
    """Maps words to token ids, calling `encode` only for cache misses.

    `encode` returns each word's ids as packed 32-bit integers. Frequent words tend to appear early, so a
    full cache stops adding entries instead of evicting them.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids_per_text(self, words: TokenizedWords) -> pa.ListArray:
        distinct_words = words.listed()
        encoded = list(map(self._known.get, distinct_words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        new_words = [distinct_words[index] for index in miss_indices]
        new_ids = self._encode(new_words)
        for index, ids in zip(miss_indices, new_ids):
            encoded[index] = ids
        if len(self._known) + len(new_words) <= REMEMBERED_WORDS:
            self._known.update(zip(new_words, new_ids))
        data, offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(words.places)
        )
        text_offsets = offsets[np.r_[0, np.cumsum(words.counts)]] // 4
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), data.view(np.int32)
        )
