"""Batch many small records into a few rows to reduce shuffle overhead.

A text has about as many signatures as words. A *message* is a single row holding all of a task's records
for one destination block, with each field stored as the raw bytes of an array.
"""

from __future__ import annotations

import numpy as np

from sluicebox.functions.arrays import ArrowData, find_run_starts
from sluicebox.llm.words import to_binary_array, flatten_to_bytes


def assign_signature_blocks(signatures: np.ndarray, num_blocks: int) -> np.ndarray:
    """Partition signatures into blocks by their high bits."""
    return ((signatures >> 32) * num_blocks >> 32).astype(np.int32)


def pack_messages(block_ids: np.ndarray, *fields: np.ndarray) -> list:
    """Return the message columns: the destination block, then each field. Record order is preserved per block."""
    order = (
        np.sort(block_ids.astype(np.int64) << 32 | np.arange(len(block_ids)))
        & 0xFFFFFFFF
    )
    starts = find_run_starts(block_ids[order])
    return [
        block_ids[order[starts]],
        *(
            to_binary_array(field[order], np.append(starts, len(order)))
            for field in fields
        ),
    ]


def unpack_message_field(messages: ArrowData, name: str, dtype: type) -> np.ndarray:
    """Return one field of all records in `messages` as a flat array."""
    return flatten_to_bytes(messages[name])[0].view(dtype)
