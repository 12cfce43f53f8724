"""Column functions that encode text to SentencePiece ids and decode ids to text.

Both operate row by row without a shuffle, so duplicate rows produce duplicate results, empty input
produces empty output, and other columns are ignored. Texts are never truncated.
"""

from __future__ import annotations

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.llm.pieces.backtracking import BacktrackingEncoder
from sluicebox.llm.pieces.model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    SentencePieceModel,
    parse_byte_piece,
)
from sluicebox.llm.tasks import ArrayFunction, map_column
from sluicebox.llm.words import flatten_to_bytes

# Matches the lone surrogates that Python's surrogateescape handler produces for invalid UTF-8 bytes.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(model: SentencePieceModel, text: Column | str) -> Column:
    """Encode text to token ids, matching the sentencepiece library without BOS/EOS ids or sampling.

    Null or empty text yields an empty array. Invalid UTF-8 bytes are treated as the replacement character.
    """
    return map_column(
        F.make_valid_utf8(text), lambda: BacktrackingEncoder(model), "ARRAY<INT>"
    )


def decode_pieces(model: SentencePieceModel, ids: Column | str) -> Column:
    """Decode an array of token ids to text, matching the sentencepiece library.

    A null or empty array yields an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and each byte piece that is not part of a valid character decodes as the replacement character.
    """
    return map_column(ids, lambda: PieceDecoder(model), "STRING")


def encode_and_decode(model: SentencePieceModel, text: Column | str) -> Column:
    """Return a struct of the encoded `ids` and the decoded `text`, using one round trip to the Python worker."""

    def create_codec() -> ArrayFunction:
        encode = BacktrackingEncoder(model)
        decode = PieceDecoder(model)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encode(texts), decode(ids)], ["ids", "text"]
        )

    return map_column(
        F.make_valid_utf8(text), create_codec, "ids ARRAY<INT>, text STRING"
    )


class PieceDecoder:
    """Decodes batches of token id lists."""

    def __init__(self, model: SentencePieceModel):
        self._kinds = np.array(model.kinds, np.int8)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._surfaces = [
            _get_surface_bytes(model, piece, kind)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surface_array = pa.array(self._surfaces, pa.large_binary())
        has_leading_space = np.array([piece.startswith(" ") for piece in model.pieces])
        self._loses_space = (
            has_leading_space & (self._kinds == NORMAL) & model.leading_space
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        bounds = np.r_[0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
        data, offsets = flatten_to_bytes(self._surface_array.take(ids))
        texts = [
            self._text(ids[start:end], data[offsets[start] : offsets[end]])
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    def _text(self, ids: np.ndarray, data: np.ndarray) -> str:
        is_control = self._kinds.take(ids) == CONTROL
        if is_control.all():
            return ""
        segments = [data.tobytes()]
        if is_control.any():
            # Bytes separated by a control piece must not be decoded as one character.
            segments = [
                b"".join(run)
                for _, run in groupby(
                    (self._surfaces[token_id] for token_id in ids.tolist()), bool
                )
            ]
        text = "".join(map(_characters, segments))
        return text[1:] if self._loses_space[ids[is_control.argmin()]] else text


def _get_surface_bytes(model: SentencePieceModel, piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([parse_byte_piece(piece)])
    return {CONTROL: "", UNKNOWN: model.unknown_text}.get(kind, piece).encode()


def _characters(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", encoded.decode(errors="surrogateescape"))
