"""Tests for the toxicity model: held-out accuracy, unseen misspellings and training sample limits."""

import random

import numpy as np
import pyarrow.parquet as pq

from sluicebox.llm.queries import toxicity_scores
from sluicebox.llm.toxicity import (
    ToxicityModel,
    TrainingSettings,
    collect_training_sample,
)
from tests.llm.samples import EDGE_CASE_TEXTS, assign_fold, with_conflicting_columns


def test_predicts_held_out_labels(spark, large_dir):
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()
    }
    assert (
        len(predictions) == pq.read_metadata(f"{large_dir}/documents.parquet").num_rows
    )
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions.values())
    labels = [
        row
        for row in pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
        if predictions[row["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [
                predictions[row["doc_id"]].predicted
                for row in labels
                if row["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_model_generalizes_to_unseen_misspellings(table, texts, apply):
    # Synthetic test data: random filler words, with an insult in every third text.
    rng = random.Random(0)
    filler_words = [
        "".join(rng.choices("abcdefghijklmnoprstu", k=6)) for _ in range(60)
    ]
    clean_texts = [" ".join(rng.choices(filler_words, k=8)) for _ in range(601)]
    rows = [
        (doc_id, clean_texts[doc_id] + " Worthless!" * (doc_id % 3 == 0))
        for doc_id in range(600)
    ]
    labels_df = table(
        "doc_id BIGINT, toxic INT",
        [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)],
    )
    model = ToxicityModel.train(
        texts(rows), labels_df, TrainingSettings(bucket_bits=14, steps=60)
    )
    test_texts = [
        f"{clean_texts[600]} {word}"
        for word in ("worthlesss", "w0rthless", "wonderful")
    ]
    scores = apply(model.score, test_texts + EDGE_CASE_TEXTS)
    assert min(scores[:2]) > 0.5 > scores[2]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[3] == scores[4] == scores[5]
    )


def test_training_sample_respects_limits_and_handles_edge_case_labels(table, texts):
    rows = [
        *((doc_id, "0123456789") for doc_id in range(50)),
        (0, "0123456789"),
        (50, None),
        (51, "x"),
        (None, "y"),
    ]
    label_rows = [
        *((doc_id, 0) for doc_id in range(51)),
        (0, 1),
        (51, None),
        (51, 7),
        (None, 1),
        (99, 1),
    ]
    documents_df = with_conflicting_columns(texts(rows))
    labels_df = table("doc_id BIGINT, toxic INT", label_rows)
    full_sample = collect_training_sample(
        documents_df, labels_df, TrainingSettings()
    ).sort_by("doc_id")
    assert (
        full_sample["doc_id"].to_pylist() == list(range(51))
        and full_sample["toxic"].to_pylist() == [1] + [0] * 50
    )
    assert (
        len(
            collect_training_sample(
                documents_df, labels_df, TrainingSettings(max_documents=7)
            )
        )
        == 7
    )
    assert (
        len(
            "".join(
                collect_training_sample(
                    documents_df, labels_df, TrainingSettings(max_bytes=45)
                )["text"].to_pylist()
            )
        )
        == 40
    )
