"""Exact BPE encoding by backtracking, without applying merges to the full text.

A sequence of pieces is the encoding of a text if and only if every adjacent pair is *compatible*:
re-encoding the pair's characters yields the same two pieces (Berglund and van der Merwe, 2023). The encoder
greedily takes the longest piece compatible with the previous one, and backtracks when there is none.
"""

from __future__ import annotations

import math
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm.pieces.model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
    parse_byte_piece,
)
from sluicebox.llm.words import WordTokenCache, TokenizedWords, flatten_to_bytes

_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingEncoder:
    """Encodes batches of texts. Created once per task; caches word encodings and pair compatibility checks."""

    def __init__(self, model: SentencePieceModel):
        self._ids = model.ids_of_kind(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._byte_ids = {
            parse_byte_piece(piece): piece_id
            for piece, piece_id in model.ids_of_kind(BYTE).items()
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._prefix = " " if model.leading_space else ""
        self._shorter = {
            piece: self._longest_proper_prefix(piece) for piece in self._ids
        }
        self._joinable = _find_mergeable_byte_pairs(list(self._ids))
        # Aho-Corasick reports matches by end position, so match in reverse to get them by start position.
        self._reversed_pieces = ahocorasick.Automaton()
        for piece in self._ids:
            self._reversed_pieces.add_word(piece[::-1], piece)
        self._reversed_pieces.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)
        self._memory = WordTokenCache(
            lambda words: [self._word_ids(word.decode()) for word in words]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._prefix),
        )
        ids = self._memory.ids_per_text(self._words(*flatten_to_bytes(texts)))
        return ids if self._byte_ids else _collapse_token_runs(self._unknown_id, ids)

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
        """Split the texts between bytes that are never adjacent in a piece, since no merge can cross there."""
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[offsets] = True
        starts = np.flatnonzero(is_word_start[:-1])
        return TokenizedWords.starting_at(
            data, starts, np.diff(np.searchsorted(starts, offsets))
        )

    def _word_ids(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.split(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids.get(byte, self._unknown_id)
                    for byte in piece.encode()
                )
        return ids.tobytes()

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. Each out-of-vocabulary character becomes a separate piece."""
        length = len(word)
        is_compatible = self._compatible
        longest_prefix = self._shorter
        # The longest match at each position is reported first, so reversing lets it overwrite the shorter ones.
        longest_match = dict(reversed(list(self._reversed_pieces.iter(word[::-1]))))
        # A prefix has only one encoding, so a position that failed once would fail again.
        failed_bitset = bytearray(length // 8 + 1)
        stack, start = [""], 0
        piece = longest_match.get(length - 1) or word[0]
        while True:
            end = start + len(piece)
            if not piece:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == length:
                    return stack[1:]
                start = end
                piece = longest_match.get(length - 1 - end) or word[end]
                continue
            piece = longest_prefix.get(piece, "")

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._ids:
            prefix = prefix[:-1]
        return prefix

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether re-encoding `left + right` yields the same pieces. `left` may be empty.

        Merges are applied in descending score order, with ties going to the leftmost pair.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _find_mergeable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask over all 65,536 byte pairs, marking those that can be adjacent within a piece or character."""
    data, offsets = flatten_to_bytes(pa.array(pieces, pa.string()))
    second_byte_indices = np.delete(np.arange(len(data)), offsets[:-1])
    is_mergeable = np.zeros((256, 256), bool)
    is_mergeable[data[second_byte_indices - 1], data[second_byte_indices]] = True
    is_mergeable[:, 0x80:0xC0] = True
    return is_mergeable.ravel()


def _collapse_token_runs(token_id: int, id_lists: pa.ListArray) -> pa.ListArray:
    """Collapse each run of `token_id` to one id, as models without byte fallback do for unknown characters."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    follows_token = np.concatenate(([False], ids == token_id))
    follows_token[offsets] = False
    keep_indices = np.flatnonzero(~(follows_token[:-1] & (ids == token_id)))
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(keep_indices, offsets), pa.int32()), ids[keep_indices]
    )
