"""Encode text as token ids using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sluicebox.llm.tasks import ArrayFunction
from sluicebox.llm.words import (
    WordTokenCache,
    to_binary_array,
    flatten_to_bytes,
    split_on_whitespace_and_punctuation,
)

# Batch words because the tokenizer's per-call overhead is several times the cost of encoding one word.
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, shipped with each task, and its vocabulary size.

    Set `by_word` if the tokenizer drops ASCII whitespace and uses no context across whitespace or from
    a letter to the punctuation that follows it. Each distinct word is then encoded once per task, which
    produces the same ids several times faster.
    """

    definition: str
    size: int
    by_word: bool

    @classmethod
    def load(cls, path: str, by_word: bool = False) -> Vocabulary:
        definition = Path(path).read_text("utf-8")
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1,
            by_word,
        )

    def encoder(self) -> ArrayFunction:
        """Return a function mapping texts to id lists, without special tokens, padding or truncation. Null is treated as empty."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if not self.by_word:
            return partial(_encode_texts, tokenizer)
        cache = WordTokenCache(_WordEncoder(tokenizer, self.size))
        return lambda texts: cache.ids_per_text(
            split_on_whitespace_and_punctuation(*flatten_to_bytes(texts))
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_ids(tokenizer, text or "") for text in texts.to_pylist()],
        pa.list_(pa.int32()),
    )


class _WordEncoder:
    """Encodes each word to token ids as bytes. Alphabetic words are batched if the tokenizer has an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer, size: int):
        self._tokenizer = tokenizer
        self._ends_word = np.zeros(size, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            end_of_word_ids = [
                token_id
                for token, token_id in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            self._ends_word[end_of_word_ids] = True

    def __call__(self, words: list[bytes]) -> list[bytes]:
        is_batchable = (
            pc.utf8_is_alpha(pa.array(words, pa.string())).to_numpy(
                zero_copy_only=False
            )
            & self._ends_word.any()
        )
        batchable_indices = np.flatnonzero(is_batchable)
        word_array = np.array(words, object)
        encoded = np.empty(len(words), object)
        batches = [
            batchable_indices[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batchable_indices), _WORDS_PER_CALL)
        ]
        for indices in (*batches, *np.flatnonzero(~is_batchable)[:, None]):
            encoded[indices] = self._together(word_array[indices])
        return encoded.tolist()

    def _together(self, words: np.ndarray) -> np.ndarray:
        token_ids = np.frombuffer(
            array("i", _ids(self._tokenizer, b" ".join(words).decode())), np.int32
        )
        word_ends = 1 + np.flatnonzero(self._ends_word[token_ids])
        if len(words) == 1:
            return np.array([token_ids.tobytes()], object)
        if len(word_ends) == len(words):
            return to_binary_array(token_ids, np.insert(word_ends, 0, 0)).to_numpy(
                zero_copy_only=False
            )
        # The tokenizer split one input word into several, so bisect the batch and retry.
        return np.concatenate(
            [self._together(half) for half in np.array_split(words, 2)]
        )
