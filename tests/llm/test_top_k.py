"""Tests for M-tree top-k search, checked against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tallywise.llm import queries
from tallywise.llm.mtree import MTree, inner_products
from tallywise.llm.top_k import quantise, top_inner_products
from tallywise.plans.bounded import local_table
from tests.support import load

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, is_query, k=10):
    vectors = {
        vec_id: [math.floor(1024 * float(x)) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id in filter(is_query, vectors):
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


def test_report_matches_brute_force_on_sample_vectors(spark, small):
    rows = load(small, "embeddings")[["vec_id", "embedding"]].itertuples(index=False)
    actual = queries.nearest_embeddings(spark, small)
    assert actual.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 100 == 0
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 4)) / 2
    matrix[::3] = matrix[1]
    rows = [
        *enumerate(matrix.tolist(), -50),
        (1000, [0.0] * 4),
        (1010, []),
        (1020, [9.0]),
        (1030, [1e5] * 6),
    ]
    invalid_rows = [
        (2000, None),
        (2010, [1.0, None]),
        (2020, [math.nan]),
        (2030, [-math.inf]),
        (None, [5.0]),
    ]
    df = local_table(spark, rows + rows[:20] + invalid_rows, SCHEMA)
    vectors = quantise(df.selectExpr("*", "1 AS vector", "2 AS score"))
    actual = top_inner_products(
        vectors.filter("vec_id % 10 = 0"), vectors, block_vectors=400, block_queries=40
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 10 == 0
    )


def test_handles_fewer_than_k_candidates(spark):
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])]):
        actual = queries.nearest_embeddings(spark, local_table(spark, rows, SCHEMA))
        assert list(map(tuple, actual.collect())) == brute_force_top_k(
            rows, lambda vec_id: vec_id == 0
        )


@pytest.mark.parametrize(("pages", "step"), [({"page_size": 16}, 100), ({}, 1)])
def test_pruning_skips_most_computations_on_clustered_vectors(pages, step):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 16)).repeat(100, axis=0) + rng.integers(
        -20, 20, (4000, 16)
    )
    tree = MTree(vectors, **pages)
    query_indices = np.arange(0, 4000, step)
    scores = vectors[query_indices] @ vectors.T
    scores[np.arange(len(query_indices)), query_indices] = -(10**12)
    expected = np.argsort(-scores, kind="stable")[:, :5]
    np.testing.assert_array_equal(
        tree.search(vectors[query_indices], 5, query_indices).rows, expected
    )
    assert tree.computations < 0.3 * scores.size


def test_scores_stay_exact_beyond_double_precision():
    large_vectors = np.array([[2**30 + 1], [2**62]])
    assert inner_products(large_vectors[:1], large_vectors[:1]).tolist() == [
        [(2**30 + 1) ** 2]
    ]
    with pytest.raises(OverflowError):
        inner_products(large_vectors[:1], large_vectors)
