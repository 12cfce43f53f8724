"""Compact integer encoding of training rows, used both for shuffling and for in-memory storage within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.functions.arrays import (
    ArrowData,
    column,
    flatten_list_column,
    joined_ranges,
    list_column_to_matrix,
)
from sluicebox.operators.trees.histograms import Bins, get_code_dtype

PACKED_ROWS_SCHEMA = (
    "row_count INT, bin_counts ARRAY<INT>, bin_values ARRAY<DOUBLE>, content BINARY"
)
_METADATA_DTYPES = {"row_hash": np.int64, "copies": np.int64, "fold": np.int32}
_CODEC = "zstd"


class BinnedRows(NamedTuple):
    """Training rows whose features and label are losslessly encoded as `codes` using `bins`."""

    bins: Bins
    codes: np.ndarray
    row_hash: np.ndarray
    copies: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, batch: ArrowData) -> BinnedRows:
        features = list_column_to_matrix(batch, "features")
        bins = Bins(features.T)
        return cls(
            bins,
            bins.encode(features, column(batch, "is_positive")),
            *(column(batch, name) for name in _METADATA_DTYPES),
        )

    def take(self, indices: np.ndarray) -> BinnedRows:
        return BinnedRows(self.bins, *(values[indices] for values in self[1:]))

    def pack(self) -> list[list]:
        """Serialize and compress all rows into a single record matching `PACKED_ROWS_SCHEMA`."""
        content = np.array(
            (self.codes.T, *self[2:]), _packed_dtype(len(self.codes), self.bins.sizes)
        )
        compressed = pa.compress(content.tobytes(), _CODEC, asbytes=True)
        return [
            [len(self.codes)],
            [self.bins.sizes],
            [np.concatenate(self.bins.values)],
            [compressed],
        ]

    @classmethod
    def unpack(cls, packed: pa.Table) -> BinnedRows:
        """Deserialize and concatenate packed records, re-encoding their rows with a merged set of bins."""
        row_counts = column(packed, "row_count")
        bin_counts = list_column_to_matrix(packed, "bin_counts")
        bin_values = flatten_list_column(packed, "bin_values")
        offsets = np.cumsum(bin_counts).reshape(bin_counts.shape) - bin_counts
        indices_by_feature = list(map(joined_ranges, offsets.T, bin_counts.T))
        bins = Bins(bin_values[indices] for indices in indices_by_feature)
        code_map = np.empty(len(bin_values), get_code_dtype(bins.sizes))
        for merged_values, indices in zip(bins.values, indices_by_feature):
            code_map[indices] = 2 * np.searchsorted(merged_values, bin_values[indices])

        codes = np.empty((row_counts.sum(), bin_counts.shape[1]), code_map.dtype)
        metadata = {
            name: np.empty(len(codes), dtype)
            for name, dtype in _METADATA_DTYPES.items()
        }
        for i, end in enumerate(np.cumsum(row_counts)):
            record_dtype = _packed_dtype(row_counts[i], bin_counts[i])
            row_slice = slice(end - row_counts[i], end)
            [record] = np.frombuffer(
                pa.decompress(
                    packed["content"][i].as_buffer(), record_dtype.itemsize, _CODEC
                ),
                record_dtype,
            )
            codes[row_slice] = (
                code_map[offsets[i, :, None] + (record["codes"] >> 1)]
                | (record["codes"] & 1)
            ).T
            for name, values in metadata.items():
                values[row_slice] = record[name]
        return cls(bins, codes, **metadata)


def _packed_dtype(count: int, bin_counts: np.ndarray) -> np.dtype:
    """Return the dtype of a packed record's content. The layout is columnar because that compresses best."""
    metadata_fields = (
        (name, dtype, (count,)) for name, dtype in _METADATA_DTYPES.items()
    )
    return np.dtype(
        [
            ("codes", get_code_dtype(bin_counts), (len(bin_counts), count)),
            *metadata_fields,
        ]
    )
