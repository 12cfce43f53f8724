"""Queries that run each corpus operator on the full tables of a data directory, with production settings.

Outputs as large as the input texts are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.llm.jaccard.join import JaccardJoin
from sluicebox.llm.languages import LanguageModel
from sluicebox.llm.licences.scan import scan_licences
from sluicebox.llm.mixing.sample import TrainingMix
from sluicebox.llm.mixing.targets import round_robin_weights
from sluicebox.llm.pieces.codec import encode_and_decode
from sluicebox.llm.pieces.model import SentencePieceModel
from sluicebox.llm.repeats.removal import remove_spans_from_bytes, add_repeated_spans
from sluicebox.llm.search.hamming import find_nearest_codes, sign_code
from sluicebox.llm.search.projected import ProjectedSearch
from sluicebox.llm.tables import in_fold, read_documents, read_labels, tokenizer_path
from sluicebox.llm.token_files.dataset import read_token_files, write_token_files
from sluicebox.llm.token_files.vocabulary import Vocabulary
from sluicebox.llm.toxicity import ToxicityModel
from sluicebox.sources.tables import read_table
from sluicebox.storage import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
REPEAT_BYTES = 400
NEIGHBOURS = 10
TRAINING_MIX = TrainingMix(round_robin_weights([5, 2, 1]), share=1.0, max_repeats=3)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the SentencePiece model and decode it again."""
    model = SentencePieceModel.load(tokenizer_path(PIECE_MODEL))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", encode_and_decode(model, "text").alias("coded")
    )
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def licence_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return scan_licences(read_documents(spark, data_dir))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each duplicated 400-byte substring, including the first, and summarize the result."""
    with_spans = add_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text"),
        REPEAT_BYTES,
        keep_first=False,
    )
    return with_spans.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (removed, span) -> removed + span.end - span.start) AS n_removed"
        ),
        F.expr("bigint(size(spans)) AS n_spans"),
        F.sha2(remove_spans_from_bytes("text", "spans"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, holding out the labels of one fifth of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.train(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th embedding by Hamming distance between sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    code = sign_code("embedding").alias("code")
    return find_nearest_codes(
        embeddings.select("vec_id", code),
        embeddings.filter("vec_id % 20 = 0").select("vec_id", code),
        NEIGHBOURS,
    )


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of every 100th embedding by Euclidean distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = ProjectedSearch().nearest(
        embeddings, embeddings.filter("vec_id % 100 = 0"), NEIGHBOURS
    )
    return neighbours.withColumnRenamed("distance", "score")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's primary language, holding out one third of the documents from training."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = LanguageModel.train(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.shares) AS n_languages",
    )


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = TRAINING_MIX.plan(read_documents(spark, data_dir))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all texts as bit-packed token files, then read them back and summarize each document."""
    folder = resolve_output_folder(spark, output_dir)
    vocabulary = Vocabulary.load(tokenizer_path(WORD_VOCABULARY), by_word=True)
    write_token_files(
        read_documents(spark, data_dir), vocabulary, END_OF_DOCUMENT, folder
    )
    stored = read_token_files(spark, folder, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()
