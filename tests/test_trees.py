"""Test tree models against a recursive reference implementation and check their holdout accuracy."""

import numpy as np
import pytest

from tallywise.jobs import houses, passengers
from tests.support import read_exported_csv, assign_folds, load, to_pandas, to_spark


def collect_predictions(model, df):
    return (
        to_pandas(model.predict(df.select("id", "features")))
        .sort_values("id")
        .prediction.to_numpy()
    )


def normalised_rmsle(actual, predicted):
    return (
        np.sqrt(np.mean((np.log1p(actual) - np.log1p(predicted)) ** 2))
        / np.log1p(actual).std()
    )


@pytest.fixture(scope="module")
def signal():
    """Regression data with low-cardinality features, so binning is lossless; a third of the rows share one vector."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, [20, 20, 8, 2, 1], (1500, 5)).astype(float)
    x[::3] = x[0]
    return x, 100 + x[:, 0] + 8 * (x[:, 1] > 9) * x[:, 3] + rng.normal(size=1500)


@pytest.fixture(scope="module")
def rows(spark, signal):
    return to_spark(
        spark,
        id=range(1500),
        features=list(signal[0]),
        y=signal[1],
        fold=assign_folds(1500, 3),
    ).coalesce(2)


def cross_validate_r2(x, y, num_folds, predict):
    """Return the mean R-squared of `predict(x_train, y_train, x_test)` over contiguous folds."""
    fold_ids = assign_folds(len(y), num_folds)
    test_masks = [fold_ids == fold for fold in range(1, num_folds + 1)]
    errors = [
        ((predict(x[~m], y[~m], x[m]) - y[m]) ** 2).mean(axis=-1) / y[m].var()
        for m in test_masks
    ]
    return 1 - np.mean(errors, axis=0)


def test_survival_forest_beats_majority_class_baseline(spark, medium, tmp_path):
    predictions = to_pandas(
        passengers.survival_forest(spark, medium, output=str(tmp_path))
    )
    holdout = predictions[predictions.held_out]
    accuracy = (holdout.predicted == holdout.survived).mean()
    assert len(holdout) == -(
        -3 * len(predictions) // 10
    ) and predictions.holdout_accuracy[0] == pytest.approx(accuracy)
    assert accuracy > holdout.survived.value_counts(normalize=True).max() + 0.05
    assert set(read_exported_csv(tmp_path, "survival_accuracy").features) == {
        "engineered",
        "raw",
    }
