"""Tests for the Voronoi k-NN join against a brute-force reference."""

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctlens.llm import neighbours, queries
from acctlens.llm.neighbours import quantise, top_inner_products
from acctlens.plans.scratch import create_small_df
from tests.helpers import assert_rows_equal, run_sql_definition
from tests.llm.corpus import with_conflicting_columns


def _create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<bigint>")
    )


def _brute_force_knn(query_rows, corpus_rows, k, exclude_self=True):
    for query_id, query_vector in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus_rows
            if not (exclude_self and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(map(mul, query_vector, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_routing_limits_replication_for_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(12, size=3000)] + rng.normal(scale=3, size=(3000, 8))
    rows = list(enumerate(points.astype(int).tolist()))
    original_route = neighbours._route
    routed_dfs = []

    def capture_routing(*args):
        routed_dfs[:] = original_route(*args)
        return routed_dfs

    monkeypatch.setattr(neighbours, "_route", capture_routing)
    input_dfs = _create_vectors_df(spark, rows[::25]), _create_vectors_df(spark, rows)
    result_df = top_inner_products(*input_dfs, 4, group_size=10, block_size=200)
    assert_rows_equal(result_df, _brute_force_knn(rows[::25], rows, 4))
    assert routed_dfs[1].count() < 12 * 3000 / 4


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_ties_varying_norms_and_skew(spark, skip_own):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, (600, 3)) * rng.integers(0, 9, (600, 1))
    points[::3] = (7, -7, 7)
    rows = list(enumerate(points.tolist(), -100))
    input_dfs = _create_vectors_df(spark, rows[::7]), _create_vectors_df(spark, rows)
    result_df = top_inner_products(
        *input_dfs, 5, skip_own, group_size=8, block_size=100
    )
    assert_rows_equal(result_df, _brute_force_knn(rows[::7], rows, 5, skip_own))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2**29 + 1, 3]), (2, [2**30 + 1]), (3, []), (4, [0, 0, -5])]
    edge_case_rows = [
        (None, [1, 1]),
        (5, None),
        (6, [1, None]),
        (4, [0, 0, -5]),
        (4, [9]),
    ]
    df = _create_vectors_df(spark, valid_rows + edge_case_rows)
    assert_rows_equal(
        top_inner_products(df, df, 10), _brute_force_knn(valid_rows, valid_rows, 10)
    )


def test_overflowing_score_is_clamped_to_int64_max(spark):
    df = _create_vectors_df(spark, [(1, [2**62]), (2, [4]), (3, [-1])])
    result_df = top_inner_products(df.where("vec_id = 1"), df, 2)
    assert_rows_equal(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**62))])


def test_empty_input_or_single_row_self_join_returns_no_rows(spark):
    empty_df = _create_vectors_df(spark, [])
    single_row_df = _create_vectors_df(spark, [(1, [1])])
    for input_dfs in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result_df = top_inner_products(*input_dfs, 3)
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None], None, []]
    df = create_small_df(spark, zip(vectors), "embedding array<float>")
    quantised = [
        vector for [vector] in df.select(quantise(F.col("embedding"))).collect()
    ]
    assert quantised == [[128, -1], None, None, None, None, []]


def test_sample_matches_sql_definition(spark, large_sample_dir):
    result_df = queries.nearest_embeddings(spark, large_sample_dir)
    expected_dtypes, expected_rows = run_sql_definition(
        "nearest_embeddings", large_sample_dir
    )
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected_rows)
