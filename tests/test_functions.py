from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.functions.arrays import (
    unique_boolean_columns,
    joined_ranges,
    top_k_indices,
)
from sluicebox.functions.hashing import mix_hash64, bits_to_poisson
from sluicebox.functions.naming import deduplicate_names, to_snake_case
from sluicebox.functions.numeric import to_exact_fraction


def test_snake_case_collapses_consecutive_spaces_and_commas():
    assert to_snake_case("Married,  same Home/Café") == "married_same_home/café"


@given(st.lists(st.sampled_from(["a", "A", "a_2", "a_3", "b"])))
def test_deduplicate_names_is_case_insensitive_and_keeps_first_occurrence(names):
    result = deduplicate_names(names)
    assert len({name.lower() for name in result}) == len(names)
    lowercase_names = [name.lower() for name in names]
    assert all(
        result[lowercase_names.index(name)] == names[lowercase_names.index(name)]
        for name in lowercase_names
    )


def test_to_exact_fraction_avoids_float_error_and_validates_range():
    assert to_exact_fraction(0.07) * 100 == 7
    assert to_exact_fraction(Fraction(1, 3)) == Fraction(1, 3)
    with pytest.raises(ValueError):
        to_exact_fraction(1.5)


@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=30),
    st.integers(1, 8),
    st.sampled_from([0.1, 1e12]),
)
def test_top_k_indices_matches_stable_sort(values, k, scale):
    expected = sorted(range(len(values)), key=lambda i: -values[i])[:k]
    assert top_k_indices(np.array([values]) * scale, k)[0].tolist() == expected


def test_top_k_indices_ignores_floating_point_error():
    assert top_k_indices(np.array([[0.3, 0.1 + 0.2, 0.2]]), 2).tolist() == [[0, 1]]


@pytest.mark.parametrize("height", [1, 8, 9, 100])
def test_unique_boolean_columns_reconstruct_matrix(height):
    rng = np.random.default_rng(height)
    matrix = np.ascontiguousarray(
        rng.choice(rng.random((height, 40)) < 0.1, 500, axis=1)
    )
    unique_columns, inverse_indices = unique_boolean_columns(matrix)
    assert (unique_columns[:, inverse_indices] == matrix).all()
    assert unique_columns.shape == np.unique(matrix, axis=1).shape


def test_joined_ranges_skips_empty_ranges():
    assert joined_ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("mean", [1, 7, 50, 51, 10**9])
def test_poisson_samples_have_expected_mean_and_variance(mean):
    samples = bits_to_poisson(mix_hash64(np.arange(200_000), 1), np.array([mean]))
    assert samples.mean() == pytest.approx(mean, rel=0.01)
    assert samples.var() == pytest.approx(mean, rel=0.03)
