"""Random access to a directory of packed token files, for training processes that do not run Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from sluicebox.functions.arrays import column
from sluicebox.llm.token_files.shards import ShardReader


class TokenFileReader:
    """Exposes a corpus as one sequence of token ids. A lookup reads only the shard index and the requested bytes."""

    def __init__(self, dataset_dir: str):
        self._system, self._path = FileSystem.from_uri(
            dataset_dir
            if urlparse(dataset_dir).scheme
            else Path(dataset_dir).absolute()
        )
        self._manifest = pq.read_table(
            f"{self._path}/manifest", filesystem=self._system
        ).sort_by("shard")
        self._starts = column(self._manifest, "start")
        self._ends = self._starts + column(self._manifest, "n_tokens")

    def __len__(self) -> int:
        return int(self._ends.max(initial=0))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, clipped to the corpus bounds."""
        chunks = [np.empty(0, "<u4")]
        for shard_index in np.flatnonzero((self._starts < end) & (self._ends > start)):
            with self._shard(shard_index) as shard:
                chunks.append(
                    shard.tokens(
                        start - self._starts[shard_index],
                        end - self._starts[shard_index],
                    )
                )
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`, or raise `KeyError` if there is none."""
        shard_index = np.searchsorted(column(self._manifest, "last_doc_id"), doc_id)
        if shard_index < len(self._manifest):
            with self._shard(shard_index) as shard:
                doc_index = np.searchsorted(shard.doc_ids, doc_id)
                if shard.doc_ids[doc_index] == doc_id:
                    return shard.tokens(
                        shard.bounds[doc_index], shard.bounds[doc_index + 1]
                    )
        raise KeyError(doc_id)

    @contextmanager
    def _shard(self, shard_index: int) -> Iterator[ShardReader]:
        with self._system.open_input_file(
            f"{self._path}/{self._manifest['file'][shard_index].as_py()}"
        ) as source:
            yield ShardReader(source)
