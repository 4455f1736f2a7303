"""Test the cosine index against brute-force nearest neighbour search."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tallywise.llm import queries
from tallywise.llm.approximate_neighbours import CosineIndex
from tallywise.llm.vantage_tree import chord_distances
from tallywise.llm.vector_shards import Shard
from tallywise.plans.bounded import local_table
from tests.support import load

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    df = local_table(spark, rows, "vec_id long, embedding array<double>")
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in ("vector", "region", "score", "rank")),
    )


def brute_force_neighbours(ids, vectors, query_ids, k=5):
    ids, vectors = np.array(ids), np.array(vectors, float)
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = []
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms[query_idx] * norms)
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        neighbours += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def collect_sorted_rows(df):
    return sorted(tuple(row)[:4] for row in df.collect())


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count, dim=32):
    rng = np.random.default_rng(0)
    return rng.normal(size=(60, dim))[rng.integers(60, size=count)] + 0.15 * rng.normal(
        size=(count, dim)
    )


@pytest.fixture(scope="module")
def crowded(spark):
    """An index, queries and expected neighbours for skewed data: many regions, with a third of the rows identical."""
    vectors = make_clustered_vectors(1500, 8)
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist(), -100))
    expected = brute_force_neighbours(range(-100, 1400), vectors, range(-100, 1400, 10))
    return (
        CosineIndex.build(df, shard_values=800),
        df.filter("vec_id % 10 = 0"),
        expected,
    )


def test_default_search_is_exact_and_bounded_shards_cover_all_rows(crowded):
    index, queries_df, expected = crowded
    assert collect_sorted_rows(index.search(queries_df)) == expected
    shards = [row.ids for row in index.shards.select("ids").collect()]
    assert (
        sorted(sum(shards, [])) == list(range(-100, 1400))
        and max(map(len, shards)) < 150
    )


def test_saved_index_round_trips_and_rejects_overwrite(spark, crowded, tmp_path):
    index, queries_df, expected = crowded
    index.save(f"{tmp_path}/index")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(f"{tmp_path}/index")
    assert (
        collect_sorted_rows(
            CosineIndex.load(spark, f"{tmp_path}/index").search(queries_df)
        )
        == expected
    )


def test_relaxed_search_respects_distance_bound_and_reports_recall(crowded):
    index, queries_df, expected = crowded
    actual = collect_sorted_rows(index.search(queries_df, relaxation=6))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) < 1
    assert all(
        chord_distances(row[3]) <= 6 * chord_distances(exact[3]) + 1e-6
        for row, exact in zip(actual, expected)
    )
    assert index.recalls(queries_df, relaxations=[6.0]) == {
        1.0: 1.0,
        6.0: pytest.approx(recall(actual, expected)),
    }


def test_pruning_skips_most_comparisons_and_relaxation_skips_more():
    vectors = make_clustered_vectors(8192)
    shard = Shard.build(np.arange(8192), vectors)
    query_ids = np.arange(0, 8192, 8)
    exact, relaxed = (
        shard.search(
            query_ids,
            vectors[query_ids],
            np.full(1024, -np.inf),
            np.full(1024, factor),
            5,
        )
        for factor in (1, 3)
    )
    assert list(exact.ids) == [
        row[2] for row in brute_force_neighbours(range(8192), vectors, query_ids)
    ]
    assert 2 * relaxed.compared < exact.compared < 0.15 * 8192 * 1024
    assert np.mean(relaxed.ids == exact.ids) > 0.95


def test_handles_invalid_duplicate_and_empty_input(spark):
    valid = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [-1.0, 1.0]), (3, [3.0, 4.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [NAN, 1.0], [INFINITY, 1.0]]
    variants = [
        (0, [1.0]),
        (1, [2.0**-1000, 0.0]),
        (2, [-(2.0**1000), 2.0**1000]),
        valid[3],
        valid[3],
        (3, [9.0, 1.0]),
    ]
    df = embeddings(spark, [*variants, *enumerate(invalid, 10), (None, [1.0, 1.0])])
    index = CosineIndex.build(df)
    assert collect_sorted_rows(index.search(df)) == brute_force_neighbours(
        *zip(*valid), range(4)
    )
    assert index.search(df.limit(0)).isEmpty()
    empty_index = CosineIndex.build(df.limit(0))
    assert empty_index.search(df, relaxation=empty_index.tune(df)).collect() == []
    with pytest.raises(ValueError):
        index.search(df, relaxation=0.5)


def test_tuned_search_meets_target_recall_on_sample_data(spark, large):
    pdf = load(large, "embeddings")
    expected = brute_force_neighbours(
        pdf.vec_id, np.stack(pdf.embedding), pdf.vec_id[pdf.vec_id % 50 == 0]
    )
    actual = collect_sorted_rows(queries.approximate_neighbours(spark, large))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
