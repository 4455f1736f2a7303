"""Diabetes screening jobs: exploratory analysis and risk models."""

from tallywise.jobs.patients.exploration import (
    features_by_outcome,
    measurement_histograms,
    measurement_roc_curves,
    patient_pca_projection,
)
from tallywise.jobs.patients.neighbours import (
    diabetes_knn_scores,
    diabetes_knn_search,
    nearest_patients_approx,
)
from tallywise.jobs.patients.risk import (
    diabetes_confusion_matrix,
    diabetes_holdout_scores,
    diabetes_logistic_cv,
    diabetes_logistic_scores,
    diabetes_model_report,
)

__all__ = [
    "diabetes_confusion_matrix",
    "diabetes_holdout_scores",
    "diabetes_knn_scores",
    "diabetes_knn_search",
    "diabetes_logistic_cv",
    "diabetes_logistic_scores",
    "diabetes_model_report",
    "features_by_outcome",
    "measurement_histograms",
    "measurement_roc_curves",
    "nearest_patients_approx",
    "patient_pca_projection",
]
