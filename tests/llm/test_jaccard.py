"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.functions.hashing import mix_hash64
from sluicebox.llm.jaccard.components import find_connected_components
from sluicebox.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from sluicebox.llm.jaccard.segments import SimilarityConfig
from sluicebox.llm.jaccard.shingles import ShingleSets
from sluicebox.llm.jaccard.tiles import PendingPairs
from sluicebox.llm.queries import jaccard_components
from tests.comparing import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def build_shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple]:
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in combinations(sorted(shingle_sets), 2)
    )
    pairs = (
        (
            left,
            right,
            overlap,
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
        )
        for left, right, overlap in overlaps
    )
    return [
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    ]


def components_of(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def make_near_duplicates(
    rng: random.Random, length: int, num_copies: int, max_edits: int
) -> list[str]:
    original = [f"w{rng.randrange(400)}" for _ in range(length)]
    texts = []
    for _ in range(num_copies):
        words = list(original)
        for _ in range(rng.randrange(max_edits + 1)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = [
                f"w{rng.randrange(400)}"
            ] * rng.randrange(2)
        texts.append(" ".join(words))
    return texts


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 120),
    st.floats(0, 1),
    st.sampled_from([50, 80, 90, 100]),
    st.integers(0, 2**32),
)
def test_worst_case_probe_allocation_finds_pair_at_threshold(
    overlap, split, threshold_percent, seed
):
    diff_size = overlap * (100 - threshold_percent) // threshold_percent
    larger_size = overlap + diff_size - int(diff_size * split / 2)
    smaller_size = overlap + int(diff_size * split / 2)
    universe = mix_hash64(np.arange(overlap + diff_size), seed)
    shingle_sets = ShingleSets(
        np.concatenate([universe[:larger_size], universe[-smaller_size:]]),
        np.array([larger_size, smaller_size]),
    )
    segments = SimilarityConfig(threshold_percent).segments(shingle_sets)
    placements = segments.slot_placements
    deletions = segments.deletions
    indexed_signatures = segments.signatures[placements == 1]
    exact_hits = np.isin(segments.signatures, indexed_signatures)
    deletion_hits = np.isin(
        segments.signatures, deletions[placements[segments.element_slots] == 1]
    )
    deletion_hits[segments.element_slots[np.isin(deletions, indexed_signatures)]] = True
    probes = segments.allocate(exact_hits.astype(int), deletion_hits.astype(int)) * (
        segments.sets[placements] == 0
    )
    assert (exact_hits & (probes > 0)).any() or (deletion_hits & (probes == 2)).any()


def test_components_match_brute_force(spark, corpus, corpus_dir):
    shingle_sets = {row["doc_id"]: build_shingle_set(row["text"], 5) for row in corpus}
    components = components_of(
        shingle_sets, brute_force_similar_pairs(shingle_sets, 80)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    assert (
        collect_sorted_rows(jaccard_components(spark, corpus_dir).drop("class_id"))
        == expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(percent=60, words=1)]
)
def test_finds_all_edges_when_groups_exceed_tile_size(texts, monkeypatch, similarity):
    monkeypatch.setattr("sluicebox.llm.jaccard.tiles.PART_SHINGLES", 1_000)
    monkeypatch.setattr("sluicebox.llm.jaccard.probing.BLOCK_SHINGLES", 6_000)
    rng = random.Random(similarity.percent)
    generated_texts = make_near_duplicates(rng, 100, 200, 35 // similarity.words)
    generated_texts += [
        text
        for length in range(1, 70)
        for text in make_near_duplicates(rng, length, 6, 3)
    ]
    generated_texts += [
        " ".join(f"n{word}" for word in range(start, start + 40))
        for start in range(0, 150, 3)
    ]
    rows = list(
        zip(rng.sample(range(-500, 10**6), len(generated_texts)), generated_texts)
    )
    shingle_sets = {
        doc_id: build_shingle_set(text, similarity.words) for doc_id, text in rows
    }
    edges = brute_force_similar_pairs(shingle_sets, similarity.percent)
    join = JaccardJoin.of(texts(rows), similarity)
    assert {
        row.doc_id: row.component_id for row in join.components().collect()
    } == components_of(shingle_sets, edges)
    representative_ids = set(
        {
            shingle_sets[doc_id]: doc_id
            for doc_id in sorted(shingle_sets, reverse=True)
        }.values()
    )
    assert collect_sorted_rows(join.links()) == [
        edge for edge in edges if representative_ids.issuperset(edge[:2])
    ]


def test_already_connected_candidate_group_produces_no_tiles(spark):
    columns = (
        "0L AS pivot",
        "0 AS scale",
        "id AS doc_id",
        "500L AS n_shingles",
        "true AS probes",
        "true AS indexed",
    )
    assert (
        PendingPairs(spark.range(50_000).selectExpr(*columns, "0L AS component"))
        .covering_tiles()
        .isEmpty()
    )


def test_connected_components_map_long_paths_and_hubs_to_min_node(table):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((node, node + 1) for node in range(300, 360))]
    edges += [(999, node) for node in range(400, 450)]
    expected = components_of({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        table("one BIGINT, other BIGINT", [*edges, (7, 7), (None, 3)])
    )
    assert dict(actual.collect()) == {
        node: parent for node, parent in expected.items() if node != parent
    }


def test_drop_near_duplicates_keeps_one_row_per_component(texts):
    long_text = " ".join(f"w{word}" for word in range(60))
    rows = [
        (4, long_text),
        (4, long_text),
        (9, f"{long_text} more"),
        (None, long_text),
        (1, None),
        (2, " "),
        (5, "A b"),
        (6, "a\tB"),
    ]
    documents = with_conflicting_columns(texts(rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (1, None),
        (2, " "),
        (4, long_text),
        (5, "A b"),
    ]
