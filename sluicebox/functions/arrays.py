"""Moving between Arrow columns and numpy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.functions.numeric import RANKING_DECIMALS

ArrowData = pa.Table | pa.RecordBatch

# Cells in one working matrix. Tasks go through their rows in slices of this size.
MAX_CHUNK_CELLS = 1 << 20


def raise_mmap_threshold() -> None:
    """Free one large, untouched block. glibc then reuses working matrices instead of mapping each anew."""
    np.empty(31 << 20, np.uint8)


def column(rows: ArrowData, name: str) -> np.ndarray:
    """One column as an array; nulls among numbers become NaN."""
    return rows[name].to_numpy(zero_copy_only=False)


def flatten_list_column(rows: ArrowData, name: str) -> np.ndarray:
    """The elements of a list column, one list after the other."""
    return pc.list_flatten(rows[name]).to_numpy(zero_copy_only=False)


def list_lengths(rows: ArrowData, name: str) -> np.ndarray:
    return pc.list_value_length(rows[name]).to_numpy(zero_copy_only=False)


def list_parent_indices(rows: ArrowData, name: str) -> np.ndarray:
    """The row of each element of `flattened`."""
    return np.repeat(np.arange(rows.num_rows), list_lengths(rows, name))


def list_column_to_matrix(rows: ArrowData, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = flatten_list_column(rows, name)
    return values.reshape(rows.num_rows, len(values) // max(rows.num_rows, 1))


def lookup_list_elements(rows: ArrowData, name: str, known: pa.Array) -> np.ndarray:
    """The place in `known` of each element of `flattened`, or -1."""
    return pc.index_in(pc.list_flatten(rows[name]), known).fill_null(-1).to_numpy()


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """A list column from the rows of a matrix, or from a flat array cut into `lengths`."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values.ravel()
    )


def serialize_table(rows: pa.Table) -> bytes:
    """Many rows as one compressed value, for rows that travel often or wait in a task."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def unpack_table(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_matrix(values: np.ndarray) -> bytes:
    """A matrix as one compressed value, column by column because that compresses best."""
    return serialize_table(pa.table({"columns": to_list_array(values.T)}))


def unpack_matrix(value: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(list_column_to_matrix(unpack_table(value), "columns").T)


def iter_row_slices(rows: int, width: int) -> Iterator[slice]:
    """Cut `rows` rows of `width` cells each into slices of the working size."""
    step = max(1, MAX_CHUNK_CELLS // max(width, 1))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """`values.flat[places]` for inner loops. Leaving out the bounds error makes it twice as fast."""
    return values.take(places, mode="wrap")


def find_run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate(([len(ordered) > 0], ordered[1:] != ordered[:-1]))
    )


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions in the ranges `start .. start + length - 1`, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Per row, the columns of the `count` highest scores, best first.

    Scores must be finite. They compare at the ranking precision, and ties go to the left column.
    """
    width = scores.shape[1]
    steps = np.rint(scores * -(10.0**RANKING_DECIMALS))
    bits = width.bit_length()
    if max(steps.max(initial=0), -steps.min(initial=0)) >= 2.0 ** (62 - bits):
        return np.argsort(steps, axis=1, kind="stable")[:, :count]
    # One integer holds both the score and the column, so a plain partial sort settles the ties too.
    keys = steps.astype(np.int64)
    keys <<= bits
    keys |= np.arange(width)
    if width > 2 * count:
        keys.partition(count, axis=1)
        keys = keys[:, :count]
    return np.sort(keys, axis=1)[:, :count] & ((1 << bits) - 1)


def unique_boolean_columns(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of a boolean matrix, and each column's place among them.

    A column's flags and its number are packed into one integer, so that a plain sort groups them.
    """
    columns = np.arange(flags.shape[1])
    bits = flags.shape[1].bit_length()
    bit_values = np.uint8(1) << np.arange(8, dtype=np.uint8)[:, None]
    eights = (
        flags[first : first + 8].view(np.uint8) for first in range(0, len(flags), 8)
    )
    packed = [
        np.add.reduce(eight * bit_values[: len(eight)], dtype=np.uint8)
        for eight in eights
    ]
    places = np.zeros(len(columns), np.int64)
    bytes_per_sort = (63 - 2 * bits) // 8
    for first in range(0, len(packed), bytes_per_sort):
        keys = places
        for byte in packed[first : first + bytes_per_sort]:
            keys = (keys << 8) | byte
        keys = np.sort((keys << bits) | columns)
        codes = keys >> bits
        ordered = keys & ((1 << bits) - 1)
        is_new = np.concatenate(([True], codes[1:] != codes[:-1]))
        places[ordered] = np.cumsum(is_new) - 1
    return flags.take(ordered[is_new], axis=1, mode="wrap"), places


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances from each point to each centre, as one matrix product."""
    distances = points @ centres.T
    distances *= -2
    distances += np.einsum("ij,ij->i", centres, centres)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    return np.maximum(distances, 0, out=distances)


def lookup_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the sorted array, and whether it is there at all."""
    places = np.searchsorted(ordered, wanted)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == wanted[found]
    return places, found
