"""Fixtures for small corpora that include edge-case rows."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS

TABLES = ("documents", "embeddings", "labels")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def corpus(small_dir) -> list[dict]:
    """Return the small dataset's documents followed by edge-case texts, including null languages and sources."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    long_text = " ".join(row["text"][::-1] for row in rows)
    for index, text in enumerate([*EDGE_CASE_TEXTS, long_text, rows[0]["text"]]):
        source = [None, "src1", "Ünnamed"][index % 3]
        rows.append(
            {
                "doc_id": 2**40 - 3 * index,
                "text": text,
                "lang": None,
                "source": source,
                "n_chars": None,
            }
        )
    return [
        *rows,
        {"doc_id": -7, "text": "", "lang": "en", "source": "wordless", "n_chars": 0},
    ]


@pytest.fixture(scope="session")
def corpus_dir(corpus, small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.Table.from_pylist(corpus), data_dir / "documents.parquet")
    for name in ("embeddings", "labels"):
        shutil.copy(f"{small_dir}/{name}.parquet", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_corpus")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def texts(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows."""
    return lambda rows: table("doc_id BIGINT, text STRING", rows)


@pytest.fixture(scope="session")
def apply(texts):
    """Return a helper that applies a column function to texts and collects the results in input order."""

    def apply_to_texts(column_fn, inputs) -> list:
        return [
            result
            for _, result in sorted(
                texts(enumerate(inputs)).select("doc_id", column_fn("text")).collect()
            )
        ]

    return apply_to_texts
