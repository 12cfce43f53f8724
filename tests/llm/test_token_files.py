"""Tests for bit packing and for full and random-access reads of token files."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm.queries import WORD_VOCABULARY, packed_token_files
from sluicebox.llm.tables import tokenizer_path
from sluicebox.llm.token_files.access import TokenFileReader
from sluicebox.llm.token_files.bits import required_bit_width, pack, unpack
from sluicebox.llm.token_files.dataset import read_token_files, write_token_files
from sluicebox.llm.token_files.vocabulary import Vocabulary
from tests.comparing import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: list, eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


@pytest.mark.parametrize("bits", range(1, 32))
def test_packing_matches_little_endian_integer_encoding(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count)
        packed_int = sum(
            int(token) << (index * bits) for index, token in enumerate(ids)
        )
        assert pack(ids, bits) == packed_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), bits, count).tolist() == ids.tolist()


def test_required_bit_width_is_minimal():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


@pytest.fixture(scope="module")
def encoders():
    return [
        Vocabulary.load(tokenizer_path(WORD_VOCABULARY), by_word).encoder()
        for by_word in (True, False)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aZé×İΣ7 \t\xa0\u0301.,!'s<|>"), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word_ids, full_text_ids = (
        encode(pa.array(texts, pa.string())) for encode in encoders
    )
    assert per_word_ids.to_pylist() == full_text_ids.to_pylist()


def test_token_files_contain_reference_ids_in_document_order(
    spark, corpus, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluicebox.llm.token_files.dataset.SHARD_TEXT_BYTES", 150_000)
    monkeypatch.setattr("sluicebox.llm.token_files.dataset.SLICE_BYTES", 10_000)
    rows = sorted(corpus, key=lambda row: row["doc_id"])
    encoded = encode_with_reference_tokenizer(
        WORD_VOCABULARY, [row["text"] for row in rows], 2
    )
    offsets = np.cumsum([0, *map(len, encoded)])
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for row, start, ids in zip(rows, offsets, encoded)
    ]
    assert (
        collect_sorted_rows(packed_token_files(spark, corpus_dir, str(tmp_path)))
        == expected
    )
    shard_sizes = [path.stat().st_size for path in tmp_path.glob("*.bin")]
    assert (
        len(shard_sizes) > 3 and 2 * offsets[-1] < sum(shard_sizes) < 2.02 * offsets[-1]
    )

    reader = TokenFileReader(str(tmp_path))
    all_ids = np.concatenate(encoded)
    assert len(reader) == len(all_ids)
    for start, length in np.random.default_rng(0).integers(
        0, [len(all_ids), 50_000], (20, 2)
    ):
        assert np.array_equal(
            reader.tokens(start, start + length), all_ids[start : start + length]
        )
    assert all(
        reader.document(row["doc_id"]).tolist() == ids
        for row, ids in zip(rows, encoded)
    )
    with pytest.raises(KeyError):
        reader.document(10**6)


def test_edge_case_rows_round_trip_at_non_byte_aligned_width(spark, texts, tmp_path):
    output_dir = str(tmp_path / "my tokens")
    vocabulary = Vocabulary.load(tokenizer_path("byte_bpe_50k.json"))
    write_token_files(texts([(9, "an earlier run")]), vocabulary, 70_000, output_dir)
    documents_df = texts(
        [(5, "b  b"), (None, "no id"), (5, "a\n"), (5, "b  b"), (-1, None)]
    )
    write_token_files(
        with_conflicting_columns(documents_df), vocabulary, 70_000, output_dir
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [-1, 5, 5, 5]
    assert [row.ids for row in actual] == encode_with_reference_tokenizer(
        "byte_bpe_50k.json", [None, "a\n", "b  b", "b  b"], 70_000
    )


def test_rejects_truncated_file(texts, tmp_path):
    write_token_files(
        texts([(1, "some words")]),
        Vocabulary.load(tokenizer_path(WORD_VOCABULARY)),
        2,
        str(tmp_path),
    )
    (shard,) = tmp_path.glob("*.bin")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete file"):
        TokenFileReader(str(tmp_path)).document(1)
