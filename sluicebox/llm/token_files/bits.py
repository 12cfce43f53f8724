"""Fixed-width bit packing, least significant bit first.

Eight ids of `bit_width` bits fill exactly `bit_width` bytes. The n-th id of every such group therefore has
the same byte offset and shift, so eight strided array operations can pack or unpack any number of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IDS_PER_GROUP = 8


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below `vocabulary_size`."""
    if not 1 <= vocabulary_size <= 2**31:
        raise ValueError(f"a vocabulary has 1 to 2**31 ids, not {vocabulary_size}")
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count: int, bit_width: int) -> int:
    return (count * bit_width + 7) // 8


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack the ids contiguously, zero-padded to a byte boundary."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bit_width):
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit into {bit_width} bits"
        )
    id_groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % IDS_PER_GROUP)).reshape(
        -1, IDS_PER_GROUP
    )
    byte_groups = np.zeros((len(id_groups), bit_width + 8), np.uint8)
    for lane, (word_view, shift) in enumerate(_iter_lanes(byte_groups, bit_width)):
        word_view |= id_groups[:, lane] << shift
    return byte_groups[:, :bit_width].tobytes()[: packed_size(len(ids), bit_width)]


def unpack(packed: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids as unsigned 32-bit integers."""
    data = np.frombuffer(packed, np.uint8, packed_size(count, bit_width))
    byte_groups = np.pad(
        np.pad(data, (0, -len(data) % bit_width)).reshape(-1, bit_width),
        ((0, 0), (0, 8)),
    )
    ids = np.empty((len(byte_groups), IDS_PER_GROUP), "<u4")
    for lane, (word_view, shift) in enumerate(_iter_lanes(byte_groups, bit_width)):
        ids[:, lane] = (word_view >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()[:count]


def _iter_lanes(
    byte_groups: np.ndarray, bit_width: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield, for each position in a group, a view of the 64-bit word containing its id and the id's bit shift."""
    for lane in range(IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield byte_groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift
