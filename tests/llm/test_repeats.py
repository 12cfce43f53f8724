"""Tests for repeated passage detection against a brute-force reference that hashes every window."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm.queries import repeated_bytes_removed
from sluicebox.llm.repeats.anchors import iter_anchor_runs
from sluicebox.llm.repeats.factors import longest_previous_factors
from sluicebox.llm.repeats.removal import remove_spans_from_text, add_repeated_spans
from sluicebox.llm.words import flatten_to_bytes
from tests.comparing import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def brute_force_removal_masks(
    texts: dict[int, bytes], window_size: int, keep_first: bool
) -> dict[int, np.ndarray]:
    windows = [
        (doc_id, start)
        for doc_id in sorted(texts)
        for start in range(len(texts[doc_id]) - window_size + 1)
    ]
    keys = [
        hash(texts[doc_id][start : start + window_size]) for doc_id, start in windows
    ]
    masks = {doc_id: np.zeros(len(text), bool) for doc_id, text in texts.items()}
    key_counts = Counter(keys)
    seen = set()
    for (doc_id, start), key in zip(windows, keys):
        if key in seen or (key_counts[key] > 1 and not keep_first):
            masks[doc_id][start : start + window_size] = True
        seen.add(key)
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist(),
        )
    )


@settings(max_examples=150, deadline=None)
@given(st.text("abé", min_size=25, max_size=60), st.integers(1, 21), st.randoms())
def test_longest_previous_factors_match_brute_force(text, depth, rng):
    data = text.encode()
    starts = range(len(data) - depth + 1)
    positions = rng.sample(starts, len(starts))
    windows = [data[start : start + depth] for start in starts]
    arrays = (np.frombuffer(data, np.uint8), np.array(starts), np.array(positions))
    for index, (length, source) in enumerate(
        zip(*longest_previous_factors(*arrays, depth))
    ):
        predecessors = [
            other for other in starts if positions[other] < positions[index]
        ]
        assert length == max(
            (
                len(os.path.commonprefix([windows[index], windows[other]]))
                for other in predecessors
            ),
            default=0,
        )
        assert length == 0 or (
            source in predecessors
            and windows[source][:length] == windows[index][:length]
        )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("ab", max_size=50), min_size=1, max_size=6), st.integers(1, 9))
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_a_key(
    texts, num_candidates
):
    key_by_window, covered_windows = {}, []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("sluicebox.llm.repeats.anchors._STEP", 16)
        for runs in iter_anchor_runs(
            *flatten_to_bytes(pa.array(texts)), 9, num_candidates, seed=0
        ):
            for text_index, key, run_start, num_windows, _ in zip(*runs):
                for start in range(run_start, run_start + num_windows):
                    assert (
                        key_by_window.setdefault(
                            texts[text_index][start : start + 9], key
                        )
                        == key
                    )
                    covered_windows.append((text_index, start))
    assert covered_windows == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 8)
    ]


def test_removing_all_occurrences_matches_brute_force(spark, corpus, corpus_dir):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in corpus}
    expected = []
    for doc_id, mask in sorted(
        brute_force_removal_masks(texts, 400, keep_first=False).items()
    ):
        remaining_bytes = np.frombuffer(texts[doc_id], np.uint8)[~mask]
        expected.append(
            (
                doc_id,
                len(mask),
                mask.sum(),
                len(mask_to_spans(mask)),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(repeated_bytes_removed(spark, corpus_dir)) == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_skewed_anchors_are_split_without_missing_repeats(
    texts, monkeypatch, keep_first
):
    monkeypatch.setattr("sluicebox.llm.repeats.windows.BUCKET_BYTES", 1)
    rng = random.Random(0)
    passage = "".join(rng.choices("abé", k=70))
    padding = ["".join(rng.choices("abé", k=rng.randrange(30))) for _ in range(301)]
    rows = [
        (doc_id, padding[doc_id] + passage[rng.randrange(20) :] + padding[doc_id + 1])
        for doc_id in range(300)
    ]
    rows += [
        (-1, "xy" * 900),
        (-2, "yx" * 40),
        *((doc_id, "the same words " * 5) for doc_id in range(300, 340)),
    ]
    expected = brute_force_removal_masks(
        {doc_id: text.encode() for doc_id, text in rows}, 60, keep_first
    )
    actual = add_repeated_spans(texts(rows), 60, keep_first).collect()
    assert {row.doc_id: row.spans for row in actual} == {
        doc_id: mask_to_spans(mask) for doc_id, mask in expected.items()
    }


def test_keeps_first_occurrence_and_respects_utf8_boundaries(texts):
    rows = [
        (1, "é0123456789"),
        (1, "é0123456789"),
        (2, "x©0123456789!"),
        (None, "0123456789"),
        (3, None),
    ]
    documents_df = with_conflicting_columns(texts(rows))
    spans_df = add_repeated_spans(documents_df, min_bytes=10)
    assert sorted(spans_df.columns) == sorted(documents_df.columns)
    deduplicated_df = spans_df.select("doc_id", remove_spans_from_text("text", "spans"))
    assert collect_sorted_rows(deduplicated_df) == [
        (None, ""),
        (1, "é0123456789"),
        (1, "é0123456789"),
        (2, "x!"),
        (3, ""),
    ]
