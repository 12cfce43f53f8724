"""End-to-end tests of the pipeline on a corpus with injected test cases, and of every query on empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sluicebox.llm import queries
from sluicebox.llm.tables import read_documents, tokenizer_path
from sluicebox.session import run_concurrently
from sluicebox.sources.tables import read_stored_table
from tests.llm.samples import with_conflicting_columns

QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", None) == queries.__name__
]


@pytest.fixture(scope="module")
def planted(corpus) -> dict[int, str]:
    """Return synthetic documents: duplicates and a shared passage built from reordered corpus words, plus a text in an unknown language."""
    words = [
        word for row in corpus if row["lang"] == "en" for word in row["text"].split()
    ][::-7]
    original, passage, prefix, suffix = (
        " ".join(words[start : start + 200]) for start in range(0, 800, 200)
    )
    texts = [
        original,
        original,
        f"{original} again",
        f"{prefix}<{passage}",
        f"{passage}>{suffix}",
        "совсем другой язык",
    ]
    return dict(enumerate(texts, 5_000))


@pytest.fixture(scope="module")
def stages(spark, corpus, planted, tmp_path_factory) -> dict[str, list]:
    data_dir = tmp_path_factory.mktemp("pipeline")
    synthetic_rows = [
        {"doc_id": doc_id, "text": text, "source": "src1"}
        for doc_id, text in planted.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(corpus + synthetic_rows), data_dir / "documents.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: read_stored_table(spark, f"{data_dir}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    }


def test_language_filter_drops_only_texts_without_known_language(stages, corpus):
    lang_by_doc = {row.doc_id: row.lang for row in stages["language_id"]}
    assert 5_005 not in lang_by_doc and lang_by_doc[5_000] == "en"
    assert not any(row["doc_id"] in lang_by_doc for row in corpus if not row["text"])
    assert all(
        row["doc_id"] in lang_by_doc for row in corpus if row["lang"] and row["text"]
    )


def test_deduplication_keeps_first_occurrence_of_documents_and_passages(
    stages, planted
):
    assert {row.doc_id for row in stages["near_duplicates"]} & set(planted) == {
        5_000,
        5_003,
        5_004,
    }
    texts = {row.doc_id: row.text for row in stages["repeated_passages"]}
    assert (texts[5_000], texts[5_003]) == (planted[5_000], planted[5_003])
    assert planted[5_004] == planted[5_003].partition("<")[2] + texts[5_004]
    assert all(row.n_chars == len(row.text) for row in stages["repeated_passages"])


def test_source_mix_is_applied_before_tokenization(stages):
    copy_counts = Counter(row.doc_id for row in stages["source_mix"])
    assert {copy_counts[row.doc_id] for row in stages["repeated_passages"]} == {
        0,
        1,
        2,
        3,
    }
    reference_tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text))
        for row in stages["source_mix"]
    )
    assert sorted((row.doc_id, row.ids) for row in stages["token_ids"]) == expected


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages],
)
def test_extra_columns_pass_through(spark, small_dir, stage):
    documents_df = with_conflicting_columns(read_documents(spark, small_dir))
    result_df = stage(spark, documents_df, small_dir)
    assert result_df.columns == documents_df.columns and result_df.select(
        "spans", "found"
    ).first() == ("extra", "extra")


def test_empty_tables_return_empty_results(spark, empty_corpus_dir):
    calls = [
        lambda query=query: query(spark, empty_corpus_dir).collect()
        for query in (corpus_pipeline.run, *QUERIES)
    ]
    assert run_concurrently(spark, calls) == [[]] * 11
