"""Read and write a corpus as a directory of packed token files, sorted by ascending `doc_id`.

Each task writes one shard under a unique file name, and Spark commits a `manifest` table listing the
shards. Files left by failed attempts or earlier runs are not in the manifest, so readers never see them.
The directory can be on any file system accessible to both Spark and pyarrow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, raise_mmap_threshold, to_list_array
from sluicebox.llm.tasks import SLICE_BYTES, iter_slices_by_bytes
from sluicebox.llm.token_files.bits import required_bit_width
from sluicebox.llm.token_files.shards import TokenBlock, ShardReader, write_shard
from sluicebox.llm.token_files.vocabulary import Vocabulary
from sluicebox.llm.words import to_binary_array
from sluicebox.operators.blocks import (
    PARTITION_LIMIT,
    ColumnBatches,
    block_count,
    map_batches,
)
from sluicebox.session import core_count
from sluicebox.sources.tables import (
    read_stored_table,
    read_manifest_details,
    write_table,
)
from sluicebox.storage import StoragePath

# Target amount of input text per shard.
SHARD_TEXT_BYTES = 96 << 20

_MANIFEST_SCHEMA = "shard BIGINT, file STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_documents BIGINT, n_tokens BIGINT"


def write_token_files(
    documents_df: DataFrame, vocabulary: Vocabulary, eos_id: int, dataset_dir: str
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id` and write the ids at the vocabulary's minimum bit width.

    Returns the manifest: one row per shard with its file name, its `doc_id` range and the offset `start`
    of its first token. A null or empty text is encoded as just `eos_id`. Rows with a duplicate `doc_id`
    are all written, ordered by text. Rows with a null `doc_id` cannot be ordered and are dropped. An
    empty input produces no shards, and other columns are ignored.
    """
    spark = documents_df.sparkSession
    bit_width = required_bit_width(max(vocabulary.size, eos_id + 1))
    uri = StoragePath(spark, dataset_dir).uri()
    texts_df = documents_df.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_cores = core_count(spark)
    num_shards = min(
        num_cores * block_count(total_bytes, num_cores * SHARD_TEXT_BYTES),
        block_count(total_bytes, SLICE_BYTES),
    )
    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample the bounds.
    sorted_df = texts_df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_encoded_blocks(batches, vocabulary, eos_id)
        if first_block := next(blocks, None):
            shard_id = TaskContext.get().partitionId()
            filename = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.bin"
            filesystem, path = FileSystem.from_uri(uri)
            filesystem.create_dir(path)
            with filesystem.open_output_stream(f"{path}/{filename}") as sink:
                doc_ids, num_tokens = write_shard(
                    sink, chain([first_block], blocks), bit_width
                )
            manifest_row = {
                "shard": shard_id,
                "file": filename,
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            yield pa.RecordBatch.from_pylist(
                [{**manifest_row, "n_documents": len(doc_ids), "n_tokens": num_tokens}]
            )

    shards_df = sorted_df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    # An unpartitioned window is safe here: there is only one row per shard.
    manifest_df = shards_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    )
    return write_table(
        manifest_df,
        f"{dataset_dir}/manifest",
        details={"bits": bit_width, "end_id": eos_id, "shards": num_shards},
    )


def _iter_encoded_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, eos_id: int
) -> Iterator[TokenBlock]:
    raise_mmap_threshold()
    encode = vocabulary.encoder()
    for batch in batches:
        for rows in iter_slices_by_bytes(batch, SLICE_BYTES):
            token_lists = encode(rows["text"])
            lengths = token_lists.value_lengths().to_numpy()
            yield column(rows, "doc_id"), lengths + 1, np.insert(
                token_lists.flatten().to_numpy(), np.cumsum(lengths), eos_id
            )


def read_token_files(
    spark: SparkSession, dataset_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` is an array or, if `as_bytes` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    uri = StoragePath(spark, dataset_dir).uri()
    num_shards = read_manifest_details(spark, f"{dataset_dir}/manifest")["shards"]

    def read_shards(manifest_batch: pa.RecordBatch) -> ColumnBatches:
        filesystem, path = FileSystem.from_uri(uri)
        for filename, start in zip(
            manifest_batch["file"].to_pylist(), manifest_batch["start"].to_pylist()
        ):
            with filesystem.open_input_file(f"{path}/{filename}") as source:
                for doc_ids, lengths, token_ids in ShardReader(source).blocks():
                    offsets = np.r_[0, np.cumsum(lengths)]
                    token_lists = (
                        to_binary_array(token_ids, offsets)
                        if as_bytes
                        else to_list_array(token_ids.view(np.int32), lengths)
                    )
                    yield [doc_ids, start + offsets[:-1], lengths, token_lists]
                    start += len(token_ids)

    manifest_df = read_stored_table(spark, f"{dataset_dir}/manifest")
    partitioned_df = manifest_df.repartitionById(
        min(num_shards, PARTITION_LIMIT), F.col("shard").cast("int")
    )
    ids_type = "BINARY" if as_bytes else "ARRAY<INT>"
    return map_batches(
        partitioned_df,
        read_shards,
        f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}",
    )
