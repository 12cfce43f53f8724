"""Tests for the backtracking encoder and the decoder against the sentencepiece library."""

from dataclasses import replace
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluicebox.llm.pieces.backtracking import BacktrackingEncoder
from sluicebox.llm.pieces.codec import PieceDecoder, decode_pieces, encode_pieces
from sluicebox.llm.pieces.model import NORMAL, UNKNOWN, SentencePieceModel
from sluicebox.llm.queries import PIECE_MODEL, piece_round_trip
from sluicebox.llm.tables import tokenizer_path
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

PIECE_MODEL_PATH = tokenizer_path(PIECE_MODEL)
MODEL = SentencePieceModel.load(PIECE_MODEL_PATH)
LIBRARY = SentencePieceProcessor(model_file=PIECE_MODEL_PATH)
ENCODER = BacktrackingEncoder(MODEL)
DECODER = PieceDecoder(MODEL)

concatenated_pieces = st.lists(
    st.sampled_from(MODEL.pieces) | st.text(max_size=2), max_size=30
).map("".join)
token_id_lists = st.lists(
    st.integers(0, 262) | st.integers(0, len(MODEL.pieces) - 1) | st.just(28705),
    max_size=12,
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        concatenated_pieces | st.text() | st.text(" ▁=-*a\r", max_size=80),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece(texts):
    assert ENCODER(pa.array(texts, pa.string())).to_pylist() == [
        LIBRARY.encode(text) for text in texts
    ]


def test_encoding_of_all_pieces_and_repeated_spaces_matches_sentencepiece():
    texts = [
        *MODEL.pieces,
        *(
            "x" + " " * count + suffix
            for count in range(70)
            for suffix in ("", "the", "7")
        ),
    ]
    assert ENCODER(pa.array(texts)).to_pylist() == LIBRARY.encode(texts, num_threads=1)


@settings(max_examples=400, deadline=None)
@given(st.lists(token_id_lists, min_size=1, max_size=3))
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    assert DECODER(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        LIBRARY.decode(ids) for ids in id_lists
    ]


def test_encoder_backtracks_when_longest_match_has_no_valid_continuation():
    model = SentencePieceModel(
        ["<unk>", "bc", "ab", "a", "b", "c"],
        [0, -1, -2, -3, -4, -5],
        [UNKNOWN] + [NORMAL] * 5,
    )
    encoder = BacktrackingEncoder(replace(model, leading_space=False))
    assert encoder.split("abc") == ["a", "bc"]
    assert encoder(pa.array(["ab??é", "?c"])).to_pylist() == [[2, 0], [0, 5]]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("sluicebox.llm.words.REMEMBERED_WORDS", 3)
    encoder = BacktrackingEncoder(MODEL)
    for text in ("one two", "two three four five", "five one"):
        assert encoder(pa.array([text])).to_pylist() == [LIBRARY.encode(text)]


def test_rejects_unsupported_model_types(tmp_path):
    # Synthetic test data: the model file with its type patched from BPE to unigram.
    patched_bytes = (
        Path(PIECE_MODEL_PATH)
        .read_bytes()
        .replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
    )
    (tmp_path / "other").write_bytes(patched_bytes)
    with pytest.raises(ValueError, match="merge-type"):
        SentencePieceModel.load(str(tmp_path / "other"))


def test_round_trip_digests_match_sentencepiece(spark, corpus, corpus_dir):
    expected = []
    for row in corpus:
        ids = LIBRARY.encode(row["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), LIBRARY.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(piece_round_trip(spark, corpus_dir)) == sorted(expected)


def test_edge_case_rows_round_trip_without_shuffle(texts):
    documents_df = with_conflicting_columns(
        texts([(None, "a b"), (1, "same"), (1, "same"), (2, None)])
    )
    decoded_df = documents_df.select(
        "doc_id", decode_pieces(MODEL, encode_pieces(MODEL, "text"))
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, "a b"),
        (1, "same"),
        (1, "same"),
        (2, ""),
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_handles_invalid_utf8_and_invalid_token_ids(spark, table):
    encoded_df = spark.range(1).select(encode_pieces(MODEL, F.expr("string(X'61FF')")))
    assert encoded_df.first()[0] == LIBRARY.encode("a�")
    ids_df = table("ids ARRAY<INT>", [(None,), ([],), ([None, -1, 10**6],)])
    assert collect_sorted_rows(ids_df.select(decode_pieces(MODEL, "ids"))) == [
        ("",),
        ("",),
        (" ⁇ " * 3,),
    ]
