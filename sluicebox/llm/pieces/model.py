"""Parse the vocabulary and options from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Piece types, the BPE model type and field numbers from the public sentencepiece_model.proto schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_BPE_MODEL_TYPE = 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4

SPACE_MARK = "▁"


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary indexed by piece id. The space marker is stored as a plain space, and higher scores merge first."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    leading_space: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a BPE model that does not normalize its input. Raises `ValueError` for unsupported models."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE:
            raise ValueError(f"{path} is not a merge-type (BPE) model")
        if (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                f"{path} rewrites characters or spaces before encoding, which is not supported"
            )
        if USER_DEFINED in kinds or UNUSED in kinds:
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported"
            )
        return cls(
            pieces=[
                entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            unknown_text=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_text.encode()
            ).decode(),
        )

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }


def parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    stream = BytesIO(message)
    fixed_lengths = {1: 8, 5: 4}
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        yield field_number, (
            stream.read(fixed_lengths.get(wire_type) or _read_varint(stream))
            if wire_type
            else _read_varint(stream)
        )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
