"""Test nearest neighbour searches against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest

from tallywise.jobs import patients
from tallywise.jobs.patients.exploration import MEASUREMENTS
from tallywise.jobs.patients.neighbours import APPROXIMATE_SEARCH_RADIUS
from tests.support import (
    assert_same_rows,
    read_exported_csv,
    assign_folds,
    load,
    pairwise_auc,
    squared_distances,
    to_pandas,
    to_spark,
)

PARTITIONED_SEARCH_OPTIONS = {"broadcast_rows": 0, "cell_rows": 24}


def collect_neighbour_ids(neighbours_df):
    return dict(neighbours_df.selectExpr("id", "neighbours.id").collect())


def nearest(distances, k):
    top_k_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return {
        i: [j for j in indices if np.isfinite(distances[i, j])]
        for i, indices in enumerate(top_k_indices)
    }


def make_points_df(spark, x, **columns):
    return to_spark(
        spark, id=range(len(x)), point=list(x), value=np.zeros(len(x)), **columns
    )


@pytest.fixture
def coarse():
    """Generate points with many ties, including one outlier. A third of the points are identical."""
    x = np.random.default_rng(0).normal(size=(600, 3)).round(1)
    x[::3] = x[0]
    x[1] = 1e6
    return x


def test_approximate_search_has_high_recall_and_is_exact_at_full_radius(spark, medium):
    pdf = load(medium, "patients").dropna().set_index("patient_id")[MEASUREMENTS]
    x = ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()
    kth_distance = pd.Series(np.sqrt(np.sort(squared_distances(x, x))[:, 5]), pdf.index)
    recalls = []
    for radius in (APPROXIMATE_SEARCH_RADIUS, 1.0):
        result = to_pandas(
            patients.nearest_patients_approx(spark, medium, reach=radius)
        )
        recalls.append(
            (result.distance <= result.patient_id.map(kth_distance) + 1e-9).mean()
        )
    assert 0.9 <= recalls[0] < recalls[1] == 1


def test_approximate_search_returns_exact_distances(spark, rough):
    pdf = load(rough, "patients").dropna().set_index("patient_id")[MEASUREMENTS]
    x = (pdf - pdf.mean()) / pdf.std(ddof=0)
    result = to_pandas(patients.nearest_patients_approx(spark, rough)).sort_values(
        ["patient_id", "place"]
    )
    assert (
        list(result.place) == [1, 2, 3, 4, 5] * len(x)
        and (result.patient_id != result.neighbour_id).all()
    )
    differences = (
        x.loc[result.patient_id].to_numpy() - x.loc[result.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(differences, axis=1), atol=1e-9
    )


def test_new_patients_are_classified_with_training_set_scaling(spark, small, tmp_path):
    train_scores = to_pandas(
        patients.diabetes_knn_scores(spark, small, output=str(tmp_path))
    )
    sample = load(small, "patients").dropna().head(4).drop(columns="outcome")
    result = patients.diabetes_knn_scores(
        spark, small, new_patients=to_spark(spark, **sample)
    )
    assert_same_rows(
        result,
        train_scores[train_scores.patient_id.isin(sample.patient_id)].drop(
            columns="outcome"
        ),
    )
    assert read_exported_csv(tmp_path, "knn_quality").accuracy.item() == pytest.approx(
        (train_scores.outcome == train_scores.predicted).mean()
    )


def test_grid_search_scores_each_k_on_stratified_folds(spark, small):
    pdf = load(small, "patients").dropna().sort_values("patient_id")
    x = pdf[list(MEASUREMENTS)].to_numpy(float)
    labels = pdf.outcome.to_numpy()
    folds = (
        pdf.groupby("outcome")
        .outcome.transform(lambda group: assign_folds(len(group), 5))
        .to_numpy()
    )
    distances = squared_distances(x / x.std(axis=0), x / x.std(axis=0)).round(9)
    votes = labels[
        np.argsort(
            np.where(folds[:, None] == folds, np.inf, distances), axis=1, kind="stable"
        )
    ]

    def score_fold(k, fold):
        actual = labels[folds == fold]
        probabilities = votes[folds == fold, : min(k, sum(folds != fold))].mean(axis=1)
        predicted = probabilities > 0.5
        f1 = 2 * sum(predicted * actual) / (sum(predicted) + sum(actual))
        return k, np.mean(predicted == actual), f1, pairwise_auc(actual, probabilities)

    metrics = [score_fold(k, fold) for k in range(2, 50) for fold in range(1, 6)]
    expected = (
        pd.DataFrame(metrics, columns=["k", "accuracy", "f1_score", "roc_auc"])
        .groupby("k")
        .mean()
        .reset_index()
    )
    expected["is_best"] = expected.index == expected.accuracy.round(9).idxmax()
    assert_same_rows(patients.diabetes_knn_search(spark, small), expected)


def test_grid_search_exports_scores_for_best_k(spark, small, tmp_path):
    best_k = (
        patients.diabetes_knn_search(spark, small, max_k=9, output=str(tmp_path))
        .filter("is_best")
        .first()
        .k
    )
    assert_same_rows(
        patients.diabetes_knn_scores(spark, small, k=best_k),
        read_exported_csv(tmp_path, "best_knn_scores"),
    )
