"""Test quantiles, running totals, sampling and fold assignment against in-memory reference results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywise.jobs.reviews import product_time_weighted_rating
from tallywise.jobs.reviews.sql import PRODUCT_TIME_WEIGHTED_RATING
from tallywise.operators import ranking
from tallywise.operators.quantiles import (
    column_quantiles,
    order_statistics,
    quantile_edges,
)
from tallywise.operators.ranking import (
    group_quantiles,
    top_rows_per_group,
    with_row_numbers,
    with_running_totals,
)
from tallywise.operators.sampling import (
    consecutive_folds,
    sample_with_replacement,
    sample_rows,
    with_holdout,
)
from tests.support import assert_same_rows, assign_folds, run_sql, to_pandas, to_spark

QUANTILES = [0, 0.01, 0.2, 1 / 3, 0.5, 0.95, 1]


@pytest.fixture
def rng():
    return np.random.default_rng(0)


@pytest.fixture(params=["whole groups", "slices"])
def either_plan(request, monkeypatch):
    if request.param == "slices":
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)


def test_quantiles_of_edge_case_distributions(spark, rng):
    size = 20_001
    columns = {
        "narrow": 1e12 + rng.normal(size=size),
        "nested": 5 + rng.random(size) * 10.0 ** -rng.integers(1, 13, size),
        "wide": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-30, 30, size),
        "hot": np.where(rng.random(size) < 0.4, 7.0, rng.normal(7, 0.001, size)),
        "gaps": np.where(rng.random(size) < 0.9, np.nan, rng.normal(size=size)),
    }
    df = to_spark(spark, **columns, empty=np.full(size, np.nan))
    result = column_quantiles(df, df.columns, QUANTILES)
    assert list(result) == list(columns)
    for name, column in columns.items():
        assert result[name] == pytest.approx(
            np.nanquantile(column, QUANTILES), rel=1e-12, abs=0
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=40))
def test_order_statistics_of_arbitrary_doubles(spark, numbers):
    result = order_statistics(
        to_spark(spark, series=[0] * len(numbers), value=numbers),
        1,
        lambda _, count: range(count),
    )
    assert [result[0].at[rank] for rank in range(len(numbers))] == sorted(numbers)


def test_order_statistics_preserve_int64_precision(spark):
    numbers = [-(2**63), *range(2**62, 2**62 + 50), 2**63 - 1]
    result = order_statistics(
        to_spark(spark, series=[0] * 52, value=numbers),
        1,
        lambda _, count: range(count),
    )
    assert [result[0].at[rank] for rank in range(52)] == numbers


def test_quantile_bins_are_not_ntiles(spark):
    edges = quantile_edges(to_spark(spark, x=range(1, 8)), ["x"], 5)["x"]
    assert [1 + sum(x > edge for edge in edges) for x in range(1, 8)] == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]


def test_running_totals_with_ties_and_skewed_groups(spark, rng, either_plan):
    pdf = pd.DataFrame(
        {
            "g": rng.choice(4, 900, p=[0.7, 0.2, 0.099, 0.001]),
            "x": rng.integers(0, 200, 900),
        }
    )
    pdf["w"] = rng.integers(1, 5, 900)
    same_group = pdf.g.values[:, None] == pdf.g.values
    expected = pdf.assign(
        w_before=(same_group & (pdf.x.values < pdf.x.values[:, None])) @ pdf.w,
        w_through=(same_group & (pdf.x.values <= pdf.x.values[:, None])) @ pdf.w,
        w_total=same_group @ pdf.w,
    )
    assert_same_rows(
        with_running_totals(to_spark(spark, **pdf), ["x"], ["w"], ["g"]).select(
            *expected
        ),
        expected,
    )


def test_skewed_group_is_split_into_range_buckets(spark):
    bucketed_df = ranking._with_slices(
        spark.range(20_000).selectExpr("1e9 + id / 1e4 AS x", "0 AS g"), ["x"], ["g"]
    )
    assert bucketed_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 5_000


def test_row_numbers_ordered_by_two_columns(spark, rng):
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 3, 500), "b": [f"k{n}" for n in range(500)]}
    )
    expected = pdf.sort_values(["a", "b"]).assign(place=range(1, 501))
    assert_same_rows(
        with_row_numbers(to_spark(spark, **pdf), ["a", "b"], "place"), expected
    )


def test_group_quantiles(spark, rng, either_plan):
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["a", "b", "c", None], 400),
            "x": rng.choice([*range(40), np.nan], 400),
        }
    )
    expected = (
        pdf.groupby("g")
        .x.quantile([0.1, 0.5])
        .unstack()
        .set_axis(["low", "middle"], axis=1)
        .reset_index()
    )
    assert_same_rows(
        group_quantiles(
            to_spark(spark, **pdf), "x", ["g"], {"low": 0.1, "middle": 0.5}
        ),
        expected,
    )


def test_time_weighted_rating_handles_null_ages_with_range_buckets(
    spark, rough, monkeypatch
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 0)
    assert_same_rows(
        product_time_weighted_rating(spark, rough),
        run_sql(rough, PRODUCT_TIME_WEIGHTED_RATING),
    )


def test_salted_top_n_is_exact_for_large_n(spark):
    top_df = top_rows_per_group(
        spark.range(9000).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 1500
    )
    assert sorted(to_pandas(top_df).id) == list(range(3000))


def test_holdout_has_exact_size_regardless_of_row_order(spark):
    def get_holdout_ids(df, seed):
        return set(to_pandas(with_holdout(df, "id", 0.2, seed).filter("held_out")).id)

    holdout_ids = get_holdout_ids(spark.range(1001), 3)
    assert len(holdout_ids) == 201
    assert (
        holdout_ids
        == get_holdout_ids(spark.range(1001).repartition(5), 3)
        != get_holdout_ids(spark.range(1001), 4)
    )


def test_stratified_folds_follow_key_order(spark, rng):
    pdf = pd.DataFrame(
        {"id": np.sort(rng.choice(10**15, 103)), "label": rng.integers(0, 2, 103)}
    )
    df = to_spark(spark, **pdf)
    result = df.withColumn("fold", consecutive_folds(df, "id", [5], "label").number(5))
    assert_same_rows(
        result,
        pdf.assign(
            fold=pdf.groupby("label").id.transform(
                lambda ids: assign_folds(len(ids), 5)
            )
        ),
    )


def test_sampling_is_uniform_and_deterministic(spark):
    first, second = (
        to_pandas(sample_rows(spark.range(5000).repartition(n), "id", 300, 45))
        for n in (2, 7)
    )
    assert_same_rows(first, second)
    assert (
        sorted(first.draw_no) == list(range(1, 301))
        and first.id.is_unique
        and 2200 < first.id.mean() < 2800
    )


def test_sampling_with_replacement_is_uniform_over_sparse_keys(spark):
    draws = to_pandas(
        sample_with_replacement(
            to_spark(spark, id=[1, 2, 3, 10**12]), "id", 4, 1000, seed=1
        )
    )
    assert len(draws) == 4000 and not draws.duplicated(["sample_no", "draw_no"]).any()
    assert draws.id.value_counts().between(900, 1100).sum() == 4


def test_large_sample_with_replacement_is_independent_of_partitioning(spark):
    source_df = spark.range(0, 150_000, 3)
    agg_exprs = (
        "count(*)",
        "count(DISTINCT id)",
        "bit_xor(xxhash64(sample_no, draw_no, id))",
        "round(avg(id), -3)",
    )
    first, second = (
        sample_with_replacement(df, "id", 100, 100_000, seed=2)
        .selectExpr(*agg_exprs)
        .first()
        for df in (source_df, source_df.repartition(7))
    )
    assert first == second and (first[0], first[1], first[3]) == (
        10_000_000,
        50_000,
        75_000,
    )
