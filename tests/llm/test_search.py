"""Tests that branch-and-bound vector search returns the same results as brute force."""

import math

import numpy as np
import pytest

from claimrisk.llm import queries, queries_sql
from claimrisk.llm.search import (
    VerticalVectors,
    quantize,
    find_pairs_above_threshold,
    top_inner_products,
)
from claimrisk.sources.literals import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows


def create_quantized_vectors(spark, rows):
    return quantize(
        with_conflicting_columns(
            create_literal_df(spark, rows, "vec_id long, embedding array<double>"),
            "vector",
            "score",
        )
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        candidates = (
            (vec_id, vector) for vec_id, vector in candidate_rows if vec_id != query_id
        )
        scores = [
            (
                -sum(
                    math.floor(256 * a) * math.floor(256 * b) for a, b in zip(query, v)
                ),
                i,
            )
            for i, v in candidates
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("block_values", [2**20, 2_000])
@pytest.mark.parametrize("scale", [0.005, 1, 3e5])
def test_top_k_is_exact_for_any_block_size_and_scale(spark, block_values, scale):
    matrix = (
        np.random.default_rng(3).normal(size=(600, 50))
        * np.linspace(2, 0.1, 50)
        * scale
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        create_quantized_vectors(spark, rows[::10]),
        create_quantized_vectors(spark, rows),
        5,
        block_values,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::10], rows, 5))


def test_prunes_exactly_the_pairs_below_threshold():
    matrix = np.rint(
        np.random.default_rng(1).normal(size=(300, 64)) * np.linspace(90, 1, 64)
    )
    vectors = VerticalVectors.of(np.arange(300), matrix)
    scores = matrix[:9] @ matrix.T
    thresholds = np.sort(scores)[:, -4]
    query_indices, candidate_indices, pair_scores = find_pairs_above_threshold(
        vectors[:9], vectors, thresholds
    )
    assert np.array_equal(
        [query_indices, candidate_indices], np.nonzero(scores >= thresholds[:, None])
    )
    assert np.array_equal(pair_scores, scores[query_indices, candidate_indices])


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.5]),
        (3, [1.0, 0.0, 9.0]),
        (3, [1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    vectors_df = create_quantized_vectors(spark, valid_rows + invalid_rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_rows[:-1], valid_rows, 5),
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_df = create_quantized_vectors(spark, [(0, [1.0])])
    empty_df = create_quantized_vectors(spark, [])
    assert all(
        top_inner_products(*inputs, 5).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_data),
        queries_sql.NEAREST_VECTORS_SQL,
        medium_data,
    )
