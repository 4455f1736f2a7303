"""Exploratory analysis of patient measurements: their distributions and how well each predicts the outcome."""

from pyspark.sql import DataFrame, SparkSession

from tallywise.models.evaluation import roc_curves_with_auc
from tallywise.models.pca import fit_pca
from tallywise.operators.profile import histograms, means_by_class
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PATIENTS

MEASUREMENTS = PATIENTS.without("patient_id", "outcome").columns


def read_complete_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Read the patients table and drop rows with nulls. Zeros are not treated as missing."""
    return read_table(spark, source, PATIENTS).dropna()


def features_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return the class balance and the mean of each measurement by outcome."""
    means = means_by_class(read_table(spark, source, PATIENTS), MEASUREMENTS, "outcome")
    return means.selectExpr(
        "outcome", "column_name", "rows AS patient_count", "share_pct", "mean"
    )


def measurement_histograms(
    spark: SparkSession, source: Source, *, bins: int = 20
) -> DataFrame:
    """Compute histogram bin counts for each measurement."""
    return histograms(read_table(spark, source, PATIENTS), MEASUREMENTS, bins)


def measurement_roc_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC curve and AUC for each measurement used as a univariate risk score."""
    scores = read_table(spark, source, PATIENTS).unpivot(
        "outcome", MEASUREMENTS, "column_name", "value"
    )
    return roc_curves_with_auc(scores, "outcome", "value", ["column_name"])


def patient_pca_projection(
    spark: SparkSession, source: Source, *, components: int = 2
) -> DataFrame:
    """Project patients onto the leading principal components, keeping the outcome for use in a scatter plot."""
    patients = read_complete_patients(spark, source)
    score_cols = fit_pca(patients, MEASUREMENTS).scores(components)
    return patients.withColumns(score_cols).select("patient_id", "outcome", *score_cols)
