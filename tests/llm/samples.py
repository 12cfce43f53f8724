"""Sample data and helpers shared by the corpus tests."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Synthetic test inputs: empty, whitespace-only, irregularly spaced, non-ASCII and deliberately corrupted texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "12 345 !!! ...",
    "  two   Words" + " " * 45 + "and ▁marks▁▁ ",
    "line\r\nbreaks;\r\n\tand\x00nul\x1c\x85\xa0no-break",
    "été été ́ ΟΔΟΣ İstanbul ǅ ß",
    "漢字とかな𠮷野家 🙂👩‍👩‍👧 �",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's we'LL ~ a~b",
    "a" * 3_000,
    "ab " * 1_500,
]

# Column names that the operators use internally, for testing name collisions.
_CONFLICTING_COLUMN_NAMES = (
    "key block bucket tile size count start end spans score rank copies target weight chance unit document row "
    "doc variant tag offset n_shingles component_id fingerprint band pivot query_id digest licence scope toxic "
    "shard label lang_pred distance found"
).split() + ["odd.name with `marks`"]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
