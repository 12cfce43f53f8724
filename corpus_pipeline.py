"""Preprocess raw documents into token ids for a training data mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage reads the full output of the previous stage and is written to Parquet before the next one starts.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.naming import deduplicate_names
from sluicebox.llm.jaccard.join import drop_near_duplicates
from sluicebox.llm.languages import LanguageModel
from sluicebox.llm.pieces.codec import encode_and_decode
from sluicebox.llm.pieces.model import SentencePieceModel
from sluicebox.llm.queries import PIECE_MODEL, TRAINING_MIX
from sluicebox.llm.repeats.removal import remove_spans_from_text, add_repeated_spans
from sluicebox.llm.tables import read_documents, tokenizer_path
from sluicebox.llm.tasks import prompt_shuffle_cleanup
from sluicebox.session import build_session
from sluicebox.sources.tables import write_table
from sluicebox.storage import resolve_output_folder, scratch_scope

# Keep a document if most of its words belong to one of the trained languages.
MIN_LANGUAGE_SCORE = 0.5
# About fifty short words. Repeated headers and notices fall below this threshold and are kept.
PASSAGE_BYTES = 250


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, since each batch has several off-heap copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are always dropped; if no language could be learned, all other
    documents are kept. A null `lang` is filled with the detected language.
    """
    _limit_arrow_batch_size(spark)
    model = LanguageModel.train(docs)
    prediction_col = deduplicate_names([*docs.columns, "found"])[-1]
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    accepted_df = docs.withColumn(prediction_col, model.identify("text")).filter(
        F.col(prediction_col).score >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn(
        "lang", F.coalesce("lang", F.col(prediction_col).lang)
    ).drop(prediction_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages, drop documents this empties, and recompute `n_chars`."""
    spans_col = deduplicate_names([*docs.columns, "spans"])[-1]
    spans_df = add_repeated_spans(docs, PASSAGE_BYTES, keep_first=True, name=spans_col)
    has_no_repeats = F.size(spans_col) == 0
    cleaned_df = spans_df.withColumn(
        "text",
        F.when(has_no_repeats, F.col("text")).otherwise(
            remove_spans_from_text("text", spans_col)
        ),
    )
    filtered_df = cleaned_df.filter(has_no_repeats | (F.col("text") != "")).drop(
        spans_col
    )
    return filtered_df.withColumn("n_chars", F.expr("bigint(length(text))"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return TRAINING_MIX.apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning `ids`, `n_tokens` and whether the round trip is lossless."""
    _limit_arrow_batch_size(spark)
    encoded = encode_and_decode(
        SentencePieceModel.load(tokenizer_path(PIECE_MODEL)), "text"
    ).alias("coded")
    output_exprs = (
        "coded.ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.text = coalesce(text, '') AS is_lossless",
    )
    return docs.select("doc_id", "lang", "source", "text", encoded).selectExpr(
        "doc_id", "lang", "source", *output_exprs
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing one table per stage, named after it, to `output_dir`."""
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(), prompt_shuffle_cleanup(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
