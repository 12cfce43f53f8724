"""Tests for Hamming and projected nearest-neighbour search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from sluicebox.llm.queries import hamming_neighbours, projected_neighbours
from sluicebox.llm.search.hamming import find_nearest_codes, sign_code
from sluicebox.llm.search.kd_tree import KdTree
from sluicebox.llm.search.projected import ProjectedSearch, chi_square_quantile
from sluicebox.llm.sql import HAMMING_NEIGHBOURS
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.samples import with_conflicting_columns


def find_exact_neighbours(
    distances: np.ndarray, query_id: int, count: int = 10
) -> list[int]:
    return [
        index
        for index in np.argsort(distances, kind="stable").tolist()
        if index != query_id
    ][:count]


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that each query has ten neighbours, sorted and with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and sorted(
            zip(scores, neighbour_ids)
        ) == list(zip(scores, neighbour_ids))
        assert scores == pytest.approx(distances[list(neighbour_ids)], rel=1e-12)
        hits += len(
            set(neighbour_ids) & set(find_exact_neighbours(distances, query_id))
        )
    return hits / (10 * len(query_ids))


def test_hamming_neighbours_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        hamming_neighbours(spark, medium_dir).toArrow(),
        run_sql(HAMMING_NEIGHBOURS, medium_dir),
    )


def test_hamming_search_is_exact_for_skewed_codes_of_mixed_lengths(table, monkeypatch):
    monkeypatch.setattr("sluicebox.llm.search.shards.QUERY_CELLS", 500)
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for id_offset, num_bytes in ((0, 1), (1_000, 5), (2_000, 17)):
        codes = rng.integers(0, 256, (600, num_bytes), np.uint8)
        codes[rng.random(600) < 1 / 3] = codes[0]
        rows += [
            (id_offset + index, code.tobytes()) for index, code in enumerate(codes)
        ]
        for query_index in range(0, 600, 20):
            distances = np.bitwise_count(codes ^ codes[query_index]).sum(axis=1)
            ranked_neighbours = enumerate(
                find_exact_neighbours(distances, query_index), 1
            )
            expected += [
                (id_offset + query_index, rank, id_offset + index, distances[index])
                for rank, index in ranked_neighbours
            ]
    codes_df = table("vec_id BIGINT, code BINARY", rows)
    assert (
        collect_sorted_rows(
            find_nearest_codes(codes_df, codes_df.filter("vec_id % 20 = 0"))
        )
        == expected
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (1, [4.0, -4.0]),
        (None, [1.0, 0.0]),
        (3, [1.0] * 9),
    ]
    vectors_df = with_conflicting_columns(
        table(
            "vec_id BIGINT, embedding ARRAY<FLOAT>",
            rows + list(enumerate(edge_case_vectors, 10)),
        )
    )
    result_df = ProjectedSearch().nearest(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 5.0), (0, 2, 2, 5.0)]
    codes_df = vectors_df.withColumn("code", sign_code("embedding"))
    result_df = find_nearest_codes(codes_df, codes_df.filter("vec_id = 0")).select(
        "distance", "vec_id"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1),
        (0, 13),
        (1, 2),
        (1, 12),
        (2, 14),
        (2, 15),
    ]


def test_kd_tree_ring_query_returns_exactly_the_points_between_radii():
    points, queries = np.split(
        np.random.default_rng(1).standard_normal((3_020, 4)), [3_000]
    )
    leaves = KdTree(points).ring(queries, np.full(20, 0.5), np.full(20, 1.5))
    squared_distances = ((queries[:, None] - points) ** 2).sum(axis=2)
    expected = list(
        zip(*np.nonzero((squared_distances > 0.5) & (squared_distances <= 1.5)))
    )
    assert sorted(pair for leaf in leaves for pair in zip(*leaf)) == expected


@pytest.mark.parametrize(
    "probability, degrees, tabled",
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles_match_tabulated_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_recall_on_embeddings_table(spark, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert (
        compute_recall(
            collect_sorted_rows(projected_neighbours(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_recall_on_random_vectors_with_heavily_duplicated_vector(table):
    vectors = np.random.default_rng(2).standard_normal((6_000, 48))
    vectors[4_000:] = vectors[4_000]
    vectors_df = table(
        "vec_id BIGINT, embedding ARRAY<DOUBLE>", enumerate(vectors.tolist())
    )
    results = collect_sorted_rows(
        ProjectedSearch().nearest(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    )
    assert compute_recall(results, vectors, range(0, 4_000, 50)) >= 0.95
    assert compute_recall(results, vectors, range(4_000, 6_000, 50)) == 1
