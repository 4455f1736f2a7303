"""Test the lifetime value models against reference formulas and simulated customers."""

from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pytest

from tallywise.errors import ConvergenceError
from tallywise.jobs import retail
from tallywise.jobs.retail.sql import LIFETIME_SUMMARY, RFM_SEGMENTS
from tallywise.lifetime.purchases import PurchaseModel, fit_purchase_model
from tallywise.lifetime.spend import fit_spend_model
from tests.support import (
    assert_same_rows,
    read_exported_csv,
    load,
    run_sql,
    to_pandas,
    to_spark,
)

TRUE_MODEL = PurchaseModel(
    customers=30_000, r=1.5, alpha=8.0, a=1.0, b=4.0, objective=0.0
)


def log_beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def expected_purchases(fit, weeks, x, recency, age):
    """Compute expected purchases using equation 10 of Fader, Hardie and Lee, summing the series term by term."""
    z = weeks / (fit.alpha + age + weeks)
    c = fit.a + fit.b + x - 1
    series = 0.0
    term = 1.0
    for n in range(600):
        series = series + term
        term = term * (fit.r + x + n) * (fit.b + x + n) / (c + n) / (n + 1) * z
    churn_odds = (
        fit.a
        / (fit.b + x - 1)
        * ((fit.alpha + age) / (fit.alpha + recency)) ** (fit.r + x)
    )
    return c / (fit.a - 1) * (1 - (1 - z) ** (fit.r + x) * series) / (1 + churn_odds)


def assert_local_minimum(objective, parameters, reported_objective):
    assert objective(*parameters) == pytest.approx(reported_objective, abs=1e-9)
    for direction in np.vstack([np.eye(len(parameters)), -np.eye(len(parameters))]):
        assert objective(*(parameters * (1 + 1e-4 * direction))) > objective(
            *parameters
        )


@pytest.fixture(scope="module")
def summary(rough):
    return run_sql(rough, LIFETIME_SUMMARY)


@pytest.fixture(scope="module")
def purchase_fit(spark, rough):
    return retail.purchase_model_fit(spark, rough).first()


@pytest.fixture(scope="module")
def spend_fit(spark, rough):
    return retail.spend_model_fit(spark, rough).first()


@pytest.fixture(scope="module")
def values(summary, purchase_fit, spend_fit):
    def forecast(weeks):
        return expected_purchases(
            purchase_fit,
            weeks,
            summary.frequency,
            summary.recency_weeks,
            summary.age_weeks,
        )

    _, p, q, v, _ = spend_fit
    order_value = (
        p * (v + summary.frequency * summary.monetary) / (p * summary.frequency + q - 1)
    )
    clv = sum(
        order_value
        * (forecast(4.345 * month) - forecast(4.345 * (month - 1)))
        / 1.01**month
        for month in (1, 2, 3)
    )
    return summary.assign(
        purchases_1_week=forecast(1),
        purchases_1_month=forecast(4),
        purchases_3_months=forecast(12),
        expected_order_value=order_value,
        clv=clv,
        segment=pd.qcut(clv, 4, labels=list("DCBA")).astype(str),
    )


@pytest.fixture(scope="module")
def simulated():
    """Simulate customers from TRUE_MODEL, including their purchase counts over the next 12 weeks."""
    rng = np.random.default_rng(0)
    size = TRUE_MODEL.customers
    ages = rng.uniform(20, 80, size)
    purchases_before_churn = rng.geometric(rng.beta(TRUE_MODEL.a, TRUE_MODEL.b, size))
    times = rng.exponential(size=(size, 200)).cumsum(axis=1) / rng.gamma(
        TRUE_MODEL.r, 1 / TRUE_MODEL.alpha, (size, 1)
    )
    times[np.arange(200) >= purchases_before_churn[:, None]] = np.inf
    is_observed = times <= ages[:, None]
    order_counts = np.maximum(is_observed.sum(axis=1), 1)
    return pd.DataFrame(
        {
            "frequency": is_observed.sum(axis=1),
            "recency_weeks": np.where(is_observed, times, 0).max(axis=1),
            "age_weeks": ages,
            "monetary": rng.gamma(6 * order_counts)
            / rng.gamma(4, 1 / 15, size)
            / order_counts,
            "coming": (~is_observed & (times <= ages[:, None] + 12)).sum(axis=1),
        }
    )


def test_purchase_fit_minimises_penalised_objective(summary, purchase_fit):
    time_scale = summary.age_weeks.max()

    def objective(r, alpha, a, b):
        log_likelihoods = [
            lgamma(r + x)
            + r * log(alpha)
            - lgamma(r)
            - log_beta(a, b)
            + log(
                exp(log_beta(a, b + x)) / (alpha + age / time_scale) ** (r + x)
                + exp(log_beta(a + 1, b + x - 1)) / (alpha + t / time_scale) ** (r + x)
            )
            for _, x, t, age, _ in summary.values
        ]
        return 0.001 * (r * r + alpha * alpha + a * a + b * b) - np.mean(
            log_likelihoods
        )

    assert purchase_fit.customers == len(summary)
    assert_local_minimum(
        objective,
        np.array(purchase_fit[1:5]) / [1, time_scale, 1, 1],
        purchase_fit.objective,
    )


def test_spend_fit_minimises_penalised_objective(summary, spend_fit):
    def objective(p, q, v):
        log_likelihoods = [
            q * log(v)
            + (p * x - 1) * log(m)
            + p * x * log(x)
            - (p * x + q) * log(x * m + v)
            - log_beta(p * x, q)
            for x, m in zip(summary.frequency, summary.monetary)
        ]
        return 0.01 * (p * p + q * q + v * v) - np.mean(log_likelihoods)

    assert_local_minimum(objective, np.array(spend_fit[1:4]), spend_fit.objective)


def test_lifetime_values_and_segments(spark, rough, values, tmp_path):
    assert_same_rows(
        retail.lifetime_value_segments(spark, rough, output=str(tmp_path)), values, 1e-7
    )
    assert_same_rows(read_exported_csv(tmp_path, "lifetime_value"), values, 1e-7)
    totals = (
        read_exported_csv(tmp_path, "lifetime_value_by_segment")
        .query("column_name == 'clv'")
        .set_index("segment")
        .total
    )
    assert totals.to_dict() == pytest.approx(
        values.groupby("segment").clv.sum().to_dict()
    )


def test_top_customers_by_forecast_purchases(spark, rough, values):
    result = to_pandas(retail.purchase_forecast_leaders(spark, rough)).sort_values(
        "place"
    )
    for weeks, column in {
        1: "purchases_1_week",
        4: "purchases_1_month",
        12: "purchases_3_months",
    }.items():
        top_customers = result[result.horizon_weeks == weeks]
        assert list(top_customers.customer_id) == list(
            values.nlargest(10, column).customer_id
        )
        np.testing.assert_allclose(top_customers.company_total, values[column].sum())


def test_value_by_rfm_segment(spark, rough, values):
    customers = run_sql(rough, RFM_SEGMENTS)[["customer_id", "segment"]].merge(
        values.drop(columns="segment"), how="left"
    )
    expected = customers.groupby("segment", as_index=False).agg(
        customers=("clv", "size"),
        modelled=("clv", "count"),
        total_clv=("clv", "sum"),
        mean_clv=("clv", "mean"),
        expected_purchases=("purchases_3_months", "sum"),
    )
    assert_same_rows(retail.value_by_rfm_segment(spark, rough), expected, 1e-7)


def test_calibration_accounts_for_every_customer(spark, rough, summary):
    result = to_pandas(retail.purchase_count_calibration(spark, rough))
    assert list(result.observed) == list(np.bincount(summary.frequency.clip(upper=7)))
    assert result.expected.sum() == pytest.approx(len(summary))


def test_fits_recover_true_parameters(spark, simulated):
    customers = to_spark(spark, **simulated)
    purchases = fit_purchase_model(customers, penalty=0)
    spend = fit_spend_model(customers, penalty=0)
    assert (purchases.r, purchases.alpha, purchases.a, purchases.b) == pytest.approx(
        (1.5, 8, 1, 4), rel=0.1
    )
    assert (spend.p, spend.q, spend.v) == pytest.approx((6, 4, 15), rel=0.1)


def test_true_model_predicts_simulated_purchases(spark, simulated):
    customers = to_spark(spark, **simulated)
    forecast = to_pandas(
        customers.select(TRUE_MODEL.expected_purchases([12])[0].alias("purchases"))
    )
    assert forecast.purchases.sum() == pytest.approx(simulated.coming.sum(), rel=0.03)
    calibration = to_pandas(TRUE_MODEL.calibration(customers))
    np.testing.assert_allclose(calibration.expected, calibration.observed, rtol=0.06)


def test_forecasts_stay_finite_for_extreme_frequencies(spark):
    customers = to_spark(
        spark,
        frequency=[10**9, 10**6],
        recency_weeks=[100.0, 1.0],
        age_weeks=[100.0, 100.0],
    )
    active, churned = (
        row[0]
        for row in customers.select(TRUE_MODEL.expected_purchases([0, 1, 12])).collect()
    )
    assert active == pytest.approx(
        [0, 1e9 * log(109 / 108), 1e9 * log(120 / 108)]
    ) and churned == [0, 0, 0]


def test_purchase_fit_raises_on_non_convergence(spark, summary):
    with pytest.raises(ConvergenceError, match="did not converge"):
        fit_purchase_model(to_spark(spark, **summary), max_steps=1)


def test_backtest_compares_forecasts_with_holdout_actuals(spark, rough):
    invoice_lines = load(rough, "invoice_lines")
    cutoff = pd.Timestamp("2011-09-18")
    result = (
        to_pandas(retail.lifetime_value_backtest(spark, rough))
        .set_index("customer_id")
        .sort_index()
    )
    train_df = spark.read.parquet(f"{rough}/invoice_lines.parquet").filter(
        f"invoice_date < '{cutoff}'"
    )
    forecast = to_pandas(
        retail.lifetime_value_segments(spark, train_df, as_of="2011-09-18")
    ).sort_values("customer_id")
    np.testing.assert_allclose(
        result.predicted_purchases, forecast.purchases_3_months, rtol=1e-5
    )
    np.testing.assert_allclose(
        result.predicted_spend,
        forecast.eval("purchases_3_months * expected_order_value"),
        1e-5,
    )

    sales = invoice_lines.dropna().query(
        "quantity > 0 and price > 0 and not invoice.str.contains('C')"
    )
    train = sales[sales.invoice_date < cutoff][["quantity", "price"]]
    caps = 2.5 * train.quantile(0.99) - 1.5 * train.quantile(0.01)
    holdout = sales[
        sales.invoice_date.between(cutoff, cutoff + pd.Timedelta(weeks=12), "left")
    ]
    spend = (
        holdout[train.columns]
        .astype(float)
        .clip(upper=caps, axis=1)
        .prod(axis=1)
        .groupby(holdout.customer_id)
        .sum()
    )
    for name, actual in {
        "purchases": holdout.groupby("customer_id").invoice.nunique(),
        "spend": spend,
    }.items():
        actual = actual.reindex(result.index, fill_value=0)
        np.testing.assert_allclose(result[f"actual_{name}"], actual)
        np.testing.assert_allclose(
            result[f"{name}_mae"], (result[f"predicted_{name}"] - actual).abs().mean()
        )
