from collections import Counter, defaultdict
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from sluicebox.operators.text.tagging import PosTagger, to_tagged_sequences
from sluicebox.operators.text.terms import (
    PLAIN_ANALYZER,
    AnalyzerConfig,
    build_term_lists,
    tokenize_documents,
)
from sluicebox.operators.text.weighting import Vectorizer
from sluicebox.plans.articles.queries import (
    article_lemmas_by_pos,
    article_tfidf_by_pos,
    pos_tagger_job,
)
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import read_stored_table, read_table
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def lexicon(table):
    entries = [
        ("we've", "contraction", None, "we have"),
        ("cats", "lemma", "n", "cat"),
        ("were", "lemma", "v", "be"),
        ("leaves", "lemma", "n", "leaf"),
        ("leaves", "lemma", "v", "leave"),
        ("meeting", "lemma", "v", "meet"),
        ("be", "stop", None, None),
        ("regards", "signature", None, None),
    ]
    return table(SCHEMAS["word_lists"], entries)


@pytest.fixture(scope="module")
def texts(table):
    return lambda *texts: table("doc_id INT, text STRING", enumerate(texts))


@pytest.fixture(scope="module")
def annotated(table):
    """Return a factory that builds tagged sequences from "token/tag" sentences and adds edge-case rows."""

    def build(*sentences: str):
        rows = [
            (sentence_id, [tuple(word.split("/")) for word in text.split()])
            for sentence_id, text in enumerate(sentences * 10)
        ]
        rows += [
            (-1, None),
            (-2, [None, (None, "v"), ("leaves", None), ("um", "interjection")]),
        ]
        return to_tagged_sequences(table(SCHEMAS["tagged_sentences"], rows))

    return build


@pytest.mark.parametrize(
    "rules, terms",
    [
        (AnalyzerConfig(), "we have cat"),
        (AnalyzerConfig(contractions=False), "we ve cat"),
        (AnalyzerConfig(base_forms=False), "we have cats were"),
        (AnalyzerConfig(stop_words=False), "we have cat be"),
        (AnalyzerConfig(signature_words=False), "we have cat regards"),
        (AnalyzerConfig(tokens=r"\S+"), "we have 2 cats,"),
        (AnalyzerConfig(tokens=lambda text: F.split(text, ",? ")), "we have 2 cat"),
    ],
)
def test_each_analyzer_step_is_configurable(texts, lexicon, rules, terms):
    assert (
        build_term_lists(texts("We've 2 CATS, were regards"), lexicon, rules)
        .first()
        .terms
        == terms.split()
    )


def test_context_disambiguates_lemmas(texts, lexicon, annotated):
    train_sentences = (
        "the/det leaves/n",
        "cats/n",
        "she/pron leaves/v the/det meeting/n",
        "we/pron were/aux meeting/v",
    )
    tagger = PosTagger.fit(annotated(*train_sentences), lexicon)
    assert build_term_lists(
        texts("We've 2 CATS"), lexicon, AnalyzerConfig(tagger=tagger)
    ).first().terms == ["we", "have", "cat"]
    documents = texts(
        "the leaves",
        "she leaves",
        "leaves",
        "were meeting",
        "the meeting",
        "unlisted",
        "",
        None,
    )
    last_tokens = {
        doc_id: row[2:]
        for doc_id, *row in collect_sorted_rows(
            tagger.tag(tokenize_documents(documents, lexicon), lexicon)
        )
    }
    expected = [
        ["n", "leaf"],
        ["v", "leave"],
        ["n", "leaf"],
        ["v", "meet"],
        ["n", "meeting"],
        ["n", "unlisted"],
    ]
    assert last_tokens == dict(enumerate(expected))


def test_tagger_uses_context_and_suffixes_after_save_and_load(
    spark, annotated, texts, lexicon, tmp_path
):
    train_sentences = (
        "zo/pron leaves/v",
        "ka/det leaves/n",
        "zo/pron runs/v madly/r",
        "zo/pron eats/v ka/det cats/n",
    )
    PosTagger.fit(annotated(*train_sentences), lexicon).save(str(tmp_path))
    documents = tokenize_documents(texts("zo leaves oddly", "ka leaves", None), lexicon)
    tagged = PosTagger.load(spark, str(tmp_path)).tag(documents, lexicon)
    assert ["/".join(row[-2:]) for row in collect_sorted_rows(tagged)] == [
        "n/zo",
        "v/leave",
        "r/oddly",
        "n/ka",
        "n/leaf",
    ]


def test_tagger_halves_errors_of_most_frequent_tag_baseline(
    spark, medium_dir, tmp_path
):
    held_out = pos_tagger_job(spark, medium_dir, str(tmp_path)).collect()
    train_tag_counts = defaultdict(Counter)
    expected_held_out = []
    for sentence_id, tokens in read_table(
        spark, medium_dir, "tagged_sentences"
    ).collect():
        valid_tokens = [
            (token, tag if tag in ("v", "a", "r", None) else "n")
            for token, tag in filter(None, tokens or [])
        ]
        valid_tokens = [entry for entry in valid_tokens if entry[0] is not None]
        if int(md5(f"{sentence_id}:1".encode()).hexdigest()[:8], 16) % 5 == 0:
            expected_held_out += [
                (sentence_id, position, *entry)
                for position, entry in enumerate(valid_tokens)
            ]
        else:
            for token, tag in valid_tokens:
                train_tag_counts[token].update(tag or ())
    assert sorted(row[:4] for row in held_out) == sorted(expected_held_out)
    labeled_rows = [row for row in held_out if row.true_pos]
    baseline_errors = sum(
        row.true_pos
        != max(
            sorted(train_tag_counts[row.token]),
            key=train_tag_counts[row.token].get,
            default="n",
        )
        for row in labeled_rows
    )
    tagger_errors = sum(row.true_pos != row.pos for row in labeled_rows)
    assert tagger_errors <= baseline_errors / 2
    assert read_stored_table(
        spark, f"{tmp_path}/accuracy"
    ).first().accuracy == pytest.approx(1 - tagger_errors / len(labeled_rows))


def test_tagged_terms_match_lexicon_lemmas_for_their_pos(spark, odd_dir):
    entries = read_table(spark, odd_dir, "word_lists").collect()
    stop_words = {
        entry.word for entry in entries if entry.kind in ("stop", "signature")
    }
    lemmas = defaultdict(list)
    for entry in entries:
        if entry.kind == "lemma" and entry.replacement:
            lemmas[entry.word, entry.pos or "n"].append(entry.replacement)
    tagged = article_lemmas_by_pos(spark, odd_dir).collect()
    assert all(
        row.lemma == min(lemmas[row.token, row.pos], default=row.token)
        for row in tagged
    )

    doc_terms = {
        (row.doc_id, row.lemma) for row in tagged if row.lemma not in stop_words
    }
    doc_freqs = Counter(term for _, term in doc_terms)
    num_docs = read_table(spark, odd_dir, "articles").count()
    expected = {
        (doc_id, term)
        for doc_id, term in doc_terms
        if 3 * num_docs <= 100 * doc_freqs[term] <= 70 * num_docs
    }
    assert {
        row[:2] for row in article_tfidf_by_pos(spark, odd_dir).collect()
    } == expected


@pytest.mark.parametrize(
    "bounds, expected",
    [((0.03, 0.7), (3, 70)), ((0.07, 0.29), (7, 29)), ((1, 1.0), (1, 100))],
)
def test_document_frequency_bounds_are_exact_for_fractions_and_counts(bounds, expected):
    assert Vectorizer(min_df=bounds[0], max_df=bounds[1]).bounds(100) == expected


@pytest.mark.parametrize(
    "weighting, weights", [("count", [3, 4]), ("binary", [1, 1]), ("tfidf", [0.6, 0.8])]
)
def test_bag_of_words_keeps_documents_without_terms(texts, weighting, weights):
    vectorizer = Vectorizer(
        weighting=weighting, min_df=1, max_df=1, words=PLAIN_ANALYZER
    )
    bags = collect_sorted_rows(
        vectorizer.fit(texts("bb aa bb aa bb aa bb both", "both", None)).bags()
    )
    assert bags == [(0, ["aa", "bb"], pytest.approx(weights)), (1, [], []), (2, [], [])]


def test_estimated_document_frequencies_are_within_ten_percent(spark):
    text_expr = "concat_ws(' ', 'all', concat('half', id % 2), concat('few', id % 25), concat('rare', id % 50))"
    documents = spark.range(150_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    estimates = dict(
        Vectorizer(words=PLAIN_ANALYZER).estimate_vocabulary(documents).collect()
    )
    exact = {f"half{i}": 75_000 for i in range(2)} | {
        f"few{i}": 6_000 for i in range(25)
    }
    assert estimates == pytest.approx(exact, rel=0.1)
