"""Test value counts, encoders, imputers, scalers and outlier bounds on small tables with known results."""

import numpy as np
import pandas as pd
import pytest

from tallywise.errors import DataCheckError
from tallywise.operators import encoding
from tallywise.operators.census import collect_value_counts
from tallywise.operators.checks import require_unique
from tallywise.operators.correlation import correlate_columns
from tallywise.operators.encoding import (
    FeatureLayout,
    LabelEncoder,
    fit_rare_encoder,
    label_encode,
)
from tallywise.operators.moments import column_moments
from tallywise.operators.outliers import fit_fences
from tallywise.operators.profile import histograms
from tallywise.operators.scaling import (
    fit_minmax_scaler,
    fit_robust_scaler,
    fit_standard_scaler,
)
from tests.support import assert_same_rows, to_pandas, to_spark


def test_value_counts_are_exact_up_to_cardinality_limit(spark):
    df = to_spark(spark, text=["b", "a", "b", "a", None], number=[1, 2, 3, 4, 5])
    result = collect_value_counts(df, df.columns, 2)
    assert (result["text"].counts, result["text"].missing, result["text"].mode) == (
        {"a": 2, "b": 2},
        1,
        "a",
    )
    assert result["number"].distinct == 3
    assert collect_value_counts(df, ["number"], 2)["number"].rows == 5


def test_rare_encoder_groups_only_categories_below_frequency_threshold(spark):
    df = to_spark(spark, zone=["a"] * 194 + ["edge"] * 2 + ["b", "c", None, None])
    encoder = fit_rare_encoder(df, ["zone"], 0.01)
    assert dict(encoder.transform(df).groupBy("zone").count().collect()) == {
        "a": 194,
        "edge": 2,
        "Rare": 2,
        None: 2,
    }
    assert encoder.transform(to_spark(spark, zone=["unseen"])).first().zone == "Rare"


@pytest.mark.parametrize("listed_levels", [500, 1])
def test_label_encoding_orders_by_code_point_with_nulls_last(
    spark, monkeypatch, listed_levels
):
    monkeypatch.setattr(encoding, "MAX_LISTED_LEVELS", listed_levels)
    df = to_spark(spark, id=range(5), kind=["b", "B", None, "é", "b"])
    assert dict(label_encode(df, ["kind"]).collect()) == {0: 1, 1: 0, 2: 3, 3: 2, 4: 1}


def test_label_encoder_round_trip(spark):
    df = to_spark(spark, kind=["y", "x", None])
    encoder = LabelEncoder({"kind": ["x", "y"]})
    assert encoder.inverse(encoder.transform(df)).collect() == df.collect()


def test_one_hot_wide_and_vector_outputs_match(spark):
    df = to_spark(
        spark, sex=["male", "Male", "FEMALE", None], size=[1.0, 3.5, 2.0, None]
    )
    layout = FeatureLayout.one_hot(
        [], collect_value_counts(df, df.columns, 5), flag_null=True
    )
    wide_pdf = to_pandas(layout.wide(df, []))
    assert list(wide_pdf) == [
        "sex_Male",
        "sex_male__2",
        "sex_null",
        "size_2",
        "size_3.5",
        "size_null",
    ]
    assert wide_pdf.values.tolist() == [
        [0, 1, 0, 0, 0, 0],
        [1, 0, 0, 0, 1, 0],
        [0, 0, 0, 1, 0, 0],
        [0, 0, 1, 0, 0, 1],
    ]
    assert [
        row[0] for row in df.select(layout.vector()).collect()
    ] == wide_pdf.values.tolist()


@pytest.mark.parametrize(
    "fit", [fit_standard_scaler, fit_robust_scaler, fit_minmax_scaler]
)
def test_scalers_are_invertible_and_map_constant_columns_to_zero(spark, fit):
    df = to_spark(spark, x=[1.5, 2.0, 30.0, None], flat=[0.1] * 4)
    scaler = fit(df, df.columns)
    assert set(to_pandas(scaler.transform(df)).flat) == {0}
    assert_same_rows(scaler.inverse(scaler.transform(df)), to_pandas(df))


def test_minmax_scaling_to_custom_range(spark):
    df = to_spark(spark, x=[2, 4, 10])
    assert list(to_pandas(fit_minmax_scaler(df, ["x"], -1, 1).transform(df)).x) == [
        -1,
        -0.5,
        1,
    ]


def test_outlier_handling_preserves_nulls(spark):
    df = to_spark(spark, x=[-50, 1, 2, 3, 4, 5, 90, None])
    bounds = fit_fences(df, ["x"])
    assert bounds.limits == {"x": (-3, 9)}
    assert [split_df.count() for split_df in bounds.split(df)] == [6, 2]
    assert [row.x for row in bounds.cap(df, upper_only=True).collect()] == [
        -50,
        1,
        2,
        3,
        4,
        5,
        9,
        None,
    ]
    bounds.require_inside(bounds.cap(df))
    with pytest.raises(DataCheckError, match="Outliers remain"):
        bounds.require_inside(df)


def test_duplicate_key_fails_uniqueness_check(spark):
    with pytest.raises(DataCheckError, match="not unique"):
        require_unique(to_spark(spark, key=[1, 2, 2]), "key")


def test_histogram_widens_range_for_constant_column(spark):
    bins = to_pandas(
        histograms(to_spark(spark, x=[3, 3], empty=[np.nan] * 2), ["x", "empty"], 2)
    ).sort_values("bin_no")
    assert bins.values.tolist() == [["x", 1, 2.5, 3, 0], ["x", 2, 3, 3.5, 2]]


def test_correlations_handle_large_offsets_and_zero_pairwise_variance(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"far": 1e9 + rng.normal(size=400), "sparse": rng.normal(size=400)}
    )
    pdf["near"] = pdf.far - 1e9 + rng.normal(size=400)
    pdf.loc[rng.random(400) < 0.8, "sparse"] = np.nan
    pdf["flat_there"] = np.where(pdf["sparse"].notna(), 0.1, rng.normal(5, 1, 400))
    result = correlate_columns(to_spark(spark, **pdf).repartition(5), list(pdf))
    np.testing.assert_allclose(result.r, (pdf - pdf.median()).corr(), atol=1e-7)
    assert np.isnan(result.r[1, 3]) and result.pairs[0, 1] == pdf["sparse"].count()


@pytest.mark.parametrize("width", [3, 8])
def test_moments_by_sql_and_by_matrix_products(spark, width):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(1e6, 1, (200, width))
    ).add_prefix("c")
    pdf.iloc[::7, 1] = np.nan
    moments = column_moments(to_spark(spark, **pdf).repartition(3), list(pdf))
    np.testing.assert_allclose(moments.covariance, pdf.dropna().cov(ddof=0), atol=1e-8)
    np.testing.assert_allclose(moments.mean, pdf.dropna().mean())
