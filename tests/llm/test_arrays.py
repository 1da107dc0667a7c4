"""Tests that the optimised factorize variants match straightforward implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm.arrays import factorize, factorize_bounded, factorize_sorted

SMALL_INT_LISTS = st.lists(st.integers(0, 20))
NEAR_OVERFLOW_LISTS = st.lists(
    st.builds(
        lambda bits, offset: 2**bits - offset, st.integers(58, 62), st.integers(0, 1)
    )
)
INT64_LISTS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2))


@settings(deadline=None, database=None)
@given(SMALL_INT_LISTS | NEAR_OVERFLOW_LISTS | INT64_LISTS)
def test_factorize_sorted_returns_dense_ranks(values):
    codes, uniques = factorize_sorted(np.array(values, np.int64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


@settings(deadline=None, database=None)
@given(SMALL_INT_LISTS)
def test_factorize_bounded_assigns_codes_in_order_of_first_occurrence(values):
    ids = np.array(values, np.int32)
    (codes, first_indices), (expected_codes, uniques) = factorize_bounded(
        ids, 21
    ), factorize(ids)
    assert np.array_equal(codes, expected_codes) and first_indices.tolist() == [
        values.index(value) for value in uniques
    ]
