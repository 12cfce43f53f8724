"""Tests for language identification: held-out accuracy, mixed-language texts and unknown languages."""

import numpy as np
import pytest

from sluicebox.llm.languages import LanguageModel
from sluicebox.llm.queries import language_mixtures
from sluicebox.llm.tables import read_documents
from tests.comparing import collect_sorted_rows
from tests.llm.samples import assign_fold, with_conflicting_columns


@pytest.fixture(scope="module")
def identify(spark, medium_dir, apply):
    model = LanguageModel.train(read_documents(spark, medium_dir))
    return lambda *inputs: apply(model.identify, inputs)


@pytest.fixture(scope="module")
def words_in(corpus):
    """Return a helper that takes the first `count` words of the first long document in `lang`."""
    return lambda lang, count: next(
        " ".join(row["text"].split()[:count])
        for row in corpus
        if row["lang"] == lang and row["n_chars"] > 2_500
    )


def test_identifies_held_out_documents(spark, corpus, corpus_dir):
    predictions = {
        row.doc_id: row for row in language_mixtures(spark, corpus_dir).collect()
    }
    for row in corpus:
        prediction = predictions[row["doc_id"]]
        assert (
            prediction.held_out == (assign_fold(row["doc_id"], 3) == 1)
            and 0 <= prediction.score <= 1
        )
        assert (prediction.lang_pred == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
    held_out = [
        row
        for row in corpus
        if predictions[row["doc_id"]].held_out and row["lang"] and row["text"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        >= 0.97
    )


def test_reports_shares_only_for_languages_present(identify, words_in):
    monolingual, mixed = identify(
        words_in("de", 150),
        " ".join([words_in("fr", 150), words_in("en", 90), words_in("de", 60)]),
    )
    assert (monolingual.lang, monolingual.score, monolingual.shares) == (
        "de",
        1,
        {"de": 1},
    )
    assert mixed.lang == "fr" and mixed.score == pytest.approx(0.5, abs=0.06)
    assert mixed.shares == pytest.approx({"fr": 0.5, "en": 0.3, "de": 0.2}, abs=0.06)


def test_long_text_is_not_truncated_and_unknown_script_scores_low(identify, words_in):
    mostly_spanish = f"{words_in('en', 100)} " * 500 + f"{words_in('es', 100)} " * 900
    long_result, cyrillic_result = identify(mostly_spanish, "совсем другой язык " * 9)
    assert long_result.lang == "es"
    assert cyrillic_result.lang != "und" and cyrillic_result.score < 0.05


def test_breaks_ties_alphabetically_and_ignores_invalid_training_rows(table):
    rows = [
        ("same words", "b"),
        ("same words", "a"),
        ("same words", "a"),
        ("1 2", "c"),
        (None, "d"),
        ("words", None),
    ]
    documents = with_conflicting_columns(table("text STRING, lang STRING", rows))
    model = LanguageModel.train(documents)
    empty_model = LanguageModel.train(documents.filter("lang IS NULL"))
    assert model.languages == ["a", "b"]
    predictions = documents.filter("lang IS NULL").select(
        model.identify("text").lang, empty_model.identify("text").lang
    )
    assert collect_sorted_rows(predictions) == [("a", "und")]
