"""Readers for the corpus input tables, with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.operators.blocks import spread
from sluicebox.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents")),
        "doc_id",
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal `doc_id`, modulo `num_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
