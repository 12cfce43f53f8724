"""File format for a single shard of packed token ids.

    blocks      packed token ids; each block is byte-aligned and contains whole documents
    documents   per document: its id and token offset
    offsets     per block, plus an end sentinel: its byte, token and document offsets
    footer      magic bytes, bit width, block count and document count

All numbers are little-endian 64-bit integers. The offsets allow any token range to be fetched with one read per block.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from sluicebox.llm.token_files.bits import IDS_PER_GROUP, pack, packed_size, unpack

_MAGIC = b"SLUICE01"
_FOOTER_FORMAT = "<8sqqq"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i8")])
_OFFSET_DTYPE = np.dtype([("byte", "<i8"), ("token", "<i8"), ("document", "<i8")])

# (document ids, token count per document, concatenated token ids)
TokenBlock = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_shard(
    sink: pa.NativeFile, blocks: Iterable[TokenBlock], bit_width: int
) -> tuple[np.ndarray, int]:
    """Stream one or more blocks to `sink`. Returns the document ids and the total token count."""
    offsets, index_chunks = [(0, 0, 0)], []
    for doc_ids, lengths, token_ids in blocks:
        byte_offset, token_offset, doc_offset = offsets[-1]
        index_chunks.append(
            np.rec.fromarrays(
                [doc_ids, token_offset + np.cumsum(lengths) - lengths], _DOCUMENT_DTYPE
            )
        )
        offsets.append(
            (
                byte_offset + sink.write(pack(token_ids, bit_width)),
                token_offset + len(token_ids),
                doc_offset + len(doc_ids),
            )
        )
    index = np.concatenate(index_chunks)
    sink.write(index.tobytes() + np.array(offsets, _OFFSET_DTYPE).tobytes())
    sink.write(
        struct.pack(_FOOTER_FORMAT, _MAGIC, bit_width, len(offsets) - 1, len(index))
    )
    return index["doc_id"], offsets[-1][1]


class ShardReader:
    """Reads an open shard file. Only its index is held in memory."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() - _FOOTER_BYTES
        if footer_start < 0 or source.read_at(len(_MAGIC), footer_start) != _MAGIC:
            raise ValueError("this is not a complete file of packed token ids")
        _, self.bits, num_blocks, num_documents = struct.unpack(
            _FOOTER_FORMAT, source.read_at(_FOOTER_BYTES, footer_start)
        )
        offsets_size = (num_blocks + 1) * _OFFSET_DTYPE.itemsize
        self._offsets = np.frombuffer(
            source.read_at(offsets_size, footer_start - offsets_size), _OFFSET_DTYPE
        )
        index_start, self.n_tokens, _ = self._offsets[-1].tolist()
        index = np.frombuffer(
            source.read_at(num_documents * _DOCUMENT_DTYPE.itemsize, index_start),
            _DOCUMENT_DTYPE,
        )
        self.doc_ids, self.bounds = index["doc_id"], np.append(
            index["start"], self.n_tokens
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, clipped to the shard bounds."""
        start = max(start, 0)
        end = min(end, self.n_tokens)
        block_starts = self._offsets["token"]
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block_index = np.searchsorted(block_starts, start, "right") - 1
            group_index, num_skipped = divmod(
                start - block_starts[block_index], IDS_PER_GROUP
            )
            count = min(end, block_starts[block_index + 1]) - start + num_skipped
            byte_offset = self._offsets["byte"][block_index] + group_index * self.bits
            chunks.append(
                unpack(
                    self._source.read_at(packed_size(count, self.bits), byte_offset),
                    self.bits,
                    count,
                )[num_skipped:]
            )
            start = block_starts[block_index + 1]
        return np.concatenate(chunks)

    def blocks(self) -> Iterator[TokenBlock]:
        doc_offsets = self._offsets["document"]
        for doc_start, doc_end in zip(doc_offsets, doc_offsets[1:]):
            bounds = self.bounds[doc_start : doc_end + 1]
            yield self.doc_ids[doc_start:doc_end], np.diff(bounds), self.tokens(
                bounds[0], bounds[-1]
            )
