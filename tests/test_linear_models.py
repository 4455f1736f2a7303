"""Test linear regression, logistic regression and PCA against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from tallywise.errors import ConvergenceError
from tallywise.jobs import advertising, patients, players
from tallywise.jobs.patients.exploration import MEASUREMENTS
from tallywise.jobs.patients.risk import RiskModel
from tallywise.jobs.players.salaries import LEAGUE_COLUMNS, STAT_COLUMNS
from tallywise.models import logistic
from tests.support import (
    assert_same_rows,
    read_exported_csv,
    assign_folds,
    load,
    pairwise_auc,
    to_pandas,
    to_spark,
)

CHANNELS = ["tv", "radio", "newspaper"]


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(x, y):
    return np.linalg.lstsq(add_intercept(x), y)[0]


def cross_validate_rmse(x, y, num_folds):
    x, y, folds, rows = (
        np.asarray(x),
        np.asarray(y),
        assign_folds(len(y), num_folds),
        [],
    )
    for fold in range(1, num_folds + 1):
        test_mask = folds == fold
        errors = (
            add_intercept(x[test_mask])
            @ fit_least_squares(x[~test_mask], y[~test_mask])
            - y[test_mask]
        )
        rows.append((fold, test_mask.sum(), np.sqrt(np.mean(errors**2))))
    return pd.DataFrame(rows, columns=["fold_no", "test_rows", "rmse"]).assign(
        mean_rmse=lambda pdf: pdf.rmse.mean()
    )


def pca_scores(pdf):
    standardised = ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()
    components = np.linalg.svd(standardised, full_matrices=False)[2]
    return (
        standardised
        @ np.array([pc * np.sign(pc[np.abs(pc).argmax()]) for pc in components]).T
    )


def logistic_regression_probabilities(pdf, train_mask):
    x = pdf[MEASUREMENTS].astype(float)
    low, high = x.insulin.quantile([0.05, 0.95])
    x["insulin"] = x.insulin.clip(low - 1.5 * (high - low), high + 1.5 * (high - low))
    x = add_intercept(
        (x - x.median()) / (x.quantile(0.75) - x.quantile(0.25)).replace(0, 1)
    )
    weights = np.zeros(9)
    penalty = np.diag([0.0] + [1.0] * 8)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (train_mask * (p - pdf.outcome)) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * np.asarray(train_mask * p * (1 - p)) @ x + penalty, gradient
        )
    return p


def precision_recall_f1(actual, predicted):
    tp = (actual & predicted).sum()
    return (
        tp / max(predicted.sum(), 1),
        tp / actual.sum(),
        2 * tp / (predicted.sum() + actual.sum()),
    )


@pytest.fixture
def campaigns(rough):
    return load(rough, "ad_campaigns").dropna().sort_values("campaign_id")


@pytest.fixture
def screened(rough):
    return load(rough, "patients").dropna().sort_values("patient_id")


def test_multiple_regression_fits_on_training_split_only(
    spark, rough, campaigns, tmp_path
):
    result = to_pandas(
        advertising.ad_multiple_regression(spark, rough, output=str(tmp_path))
    ).sort_values("campaign_id")
    train_mask = ~result.held_out.to_numpy()
    weights = fit_least_squares(
        campaigns[CHANNELS][train_mask], campaigns.units_sold[train_mask]
    )
    assert result.held_out.sum() == -(-len(campaigns) // 5)
    np.testing.assert_allclose(
        result.predicted, add_intercept(campaigns[CHANNELS]) @ weights
    )
    for _, split in result.groupby("held_out"):
        mse = ((split.predicted - split.units_sold) ** 2).mean()
        assert (split.side_rmse.iloc[0], split.side_r2.iloc[0]) == pytest.approx(
            (mse**0.5, 1 - mse / split.units_sold.var(ddof=0))
        )
    assert read_exported_csv(
        tmp_path, "ad_forecasts"
    ).predicted.item() == pytest.approx(weights @ [1, 30, 10, 40])
    assert sorted(read_exported_csv(tmp_path, "ad_weights").weight) == pytest.approx(
        sorted(weights)
    )


def test_cross_validation(spark, rough, campaigns):
    expected = {
        num_folds: cross_validate_rmse(
            campaigns[CHANNELS], campaigns.units_sold, num_folds
        )
        for num_folds in (5, 10)
    }
    assert_same_rows(
        advertising.ad_cross_validation(spark, rough),
        pd.concat(expected, names=["fold_count"]).reset_index(0),
    )


def test_penalised_fits_satisfy_optimality_conditions(spark, rough, campaigns):
    result = to_pandas(advertising.ad_penalised_regression(spark, rough)).set_index(
        "model_name"
    )
    n = len(campaigns)
    for name, (l1, l2) in {
        "linear": (0, 0),
        "ridge": (0, 1 / n),
        "lasso": (1, 0),
        "elastic_net": (0.5, 0.5),
    }.items():
        intercept, *weights, rmse = result.loc[name]
        errors = campaigns.units_sold - intercept - campaigns[CHANNELS] @ weights
        assert (errors.mean(), np.sqrt((errors**2).mean())) == pytest.approx(
            (0, rmse), abs=1e-9
        )
        for weight, neg_gradient in zip(weights, campaigns[CHANNELS].T @ errors / n):
            assert (
                abs(neg_gradient) <= l1
                if weight == 0
                else neg_gradient
                == pytest.approx(l2 * weight + l1 * np.sign(weight), abs=1e-7)
            )


@pytest.mark.parametrize("rate", [0.001, 0.01])
def test_gradient_descent_matches_numpy_reference(spark, rough, rate):
    x, y = load(rough, "ad_campaigns")[["radio", "units_sold"]].dropna().to_numpy().T
    intercept = 0.001
    slope = 0.001
    history = []
    while (
        len(history) <= 3000
        and np.mean((errors := intercept + slope * x - y) ** 2) <= 1e100
    ):
        history.append((len(history), intercept, slope, np.mean(errors**2)))
        intercept = intercept - rate * errors.mean()
        slope = slope - rate * np.mean(errors * x)
    result = advertising.ad_gradient_descent(
        spark, rough, learning_rate=rate, steps=3000
    )
    assert (len(history) == 3001) == (rate == 0.001)
    assert_same_rows(result, pd.DataFrame(history, columns=result.columns))


def test_pca_explained_variance_ratios(spark, rough):
    variances = pca_scores(load(rough, "players")[STAT_COLUMNS].dropna()).var(axis=0)
    result = to_pandas(players.player_pca_variance(spark, rough))
    np.testing.assert_allclose(result.variance_share, variances / 16)
    np.testing.assert_allclose(result.cumulative_share, np.cumsum(variances) / 16)


def test_pca_projection(spark, rough, screened):
    pc1, pc2, *_ = pca_scores(screened[MEASUREMENTS]).T
    expected = screened[["patient_id", "outcome"]].assign(pc1=pc1, pc2=pc2)
    assert_same_rows(patients.patient_pca_projection(spark, rough), expected)


def test_principal_component_regression(spark, rough):
    pdf = load(rough, "players").sort_values("player_id")
    pdf[list(LEAGUE_COLUMNS)] = (
        pdf[list(LEAGUE_COLUMNS)].rank(method="dense", na_option="bottom") - 1
    )
    pdf = pdf.dropna(subset=STAT_COLUMNS)
    x = np.column_stack(
        [pca_scores(pdf[STAT_COLUMNS])[:, :3], pdf[list(LEAGUE_COLUMNS)]]
    )
    assert_same_rows(
        players.player_pca_regression(spark, rough),
        cross_validate_rmse(x[pdf.salary.notna()], pdf.salary.dropna(), 5),
    )


def test_logistic_scores_and_model_persistence(spark, rough, screened, tmp_path):
    p = logistic_regression_probabilities(screened, True)
    expected = screened[["patient_id", "outcome"]].assign(
        probability=p, predicted=(p > 0.5).astype(int)
    )
    assert_same_rows(
        patients.diabetes_logistic_scores(spark, rough, output=str(tmp_path)),
        expected,
        1e-6,
    )
    rescored = RiskModel.load(spark, f"{tmp_path}/risk_model").score(
        to_spark(spark, **screened.drop(columns="outcome"))
    )
    assert_same_rows(rescored, expected.drop(columns="outcome"), 1e-6)
    assert set(read_exported_csv(tmp_path, "risk_weights").term) == {
        "intercept",
        *MEASUREMENTS,
    }


def test_model_report(spark, rough, screened, tmp_path):
    p = logistic_regression_probabilities(screened, True)
    labels = screened.outcome.to_numpy() == 1
    scores = np.array(
        [precision_recall_f1(~labels, p <= 0.5), precision_recall_f1(labels, p > 0.5)]
    )
    support = [(~labels).sum(), labels.sum()]
    rows = [("0", support[0], *scores[0]), ("1", support[1], *scores[1])]
    rows += [
        ("macro", len(p), *scores.mean(axis=0)),
        ("weighted", len(p), *(support @ scores / len(p))),
    ]
    result = patients.diabetes_model_report(spark, rough, output=str(tmp_path))
    overall_metrics = ((labels == (p > 0.5)).mean(), pairwise_auc(labels, p))
    assert_same_rows(
        result,
        pd.DataFrame(
            [(*row, *overall_metrics) for row in rows], columns=result.columns
        ),
    )
    counts = pd.DataFrame(
        {"outcome": screened.outcome, "predicted": 1 * (p > 0.5)}
    ).value_counts()
    assert_same_rows(
        patients.diabetes_confusion_matrix(spark, rough),
        counts.reset_index(name="patient_count"),
    )
    assert sorted(read_exported_csv(tmp_path, "confusion_matrix").rows) == sorted(
        counts
    )


def test_logistic_holdout(spark, rough, screened, tmp_path):
    result = to_pandas(
        patients.diabetes_holdout_scores(spark, rough, output=str(tmp_path))
    ).sort_values("patient_id")
    np.testing.assert_allclose(
        result.probability,
        logistic_regression_probabilities(screened, ~result.held_out.to_numpy()),
        atol=1e-6,
    )
    holdout = result[result.held_out]
    assert result.holdout_accuracy.iloc[0] == pytest.approx(
        ((holdout.probability > 0.5) == holdout.outcome).mean()
    )
    assert result.holdout_auc.iloc[0] == pytest.approx(
        pairwise_auc(holdout.outcome, holdout.probability)
    )
    assert (
        len(read_exported_csv(tmp_path, "holdout_roc_curve"))
        == holdout.probability.nunique()
    )
    assert (
        read_exported_csv(tmp_path, "holdout_class_report").support.max()
        == len(holdout)
        == -(-len(result) // 5)
    )


def test_logistic_cross_validation(spark, rough, screened, tmp_path):
    folds = screened.groupby("outcome").outcome.transform(
        lambda group: assign_folds(len(group), 5)
    )
    rows = []
    for fold in range(1, 6):
        p = logistic_regression_probabilities(screened, folds != fold)[folds == fold]
        labels = screened.outcome[folds == fold] == 1
        rows.append(
            (
                fold,
                len(p),
                (labels == (p > 0.5)).mean(),
                *precision_recall_f1(labels, p > 0.5),
                pairwise_auc(labels, p),
            )
        )
    result = to_pandas(
        patients.diabetes_logistic_cv(spark, rough, output=str(tmp_path))
    )
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))
    assert read_exported_csv(
        tmp_path, "cross_validation_means"
    ).roc_auc.item() == pytest.approx(result.roc_auc.mean())


def test_logistic_fit_raises_when_max_iterations_reached(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        logistic.fit_logistic(
            to_spark(spark, x=[0.0, 1.0, 2.0, 3.0, 9.0], y=[0, 1, 0, 1, 1]), ["x"], "y"
        )
