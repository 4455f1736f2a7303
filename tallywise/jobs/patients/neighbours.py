"""k-nearest neighbours (k-NN) classification and search for patients."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywise.jobs.patients.exploration import MEASUREMENTS, read_complete_patients
from tallywise.models.evaluation import binary_metrics
from tallywise.neighbours.distances import Metric
from tallywise.neighbours.estimates import cross_validate_votes, neighbour_mean
from tallywise.neighbours.search import Search
from tallywise.operators.sampling import consecutive_folds
from tallywise.operators.scaling import Scaler, fit_standard_scaler
from tallywise.plans.bounded import local_table
from tallywise.plans.staging import run_concurrently
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PATIENTS
from tallywise.sources.writers import export_csv

EXACT_SEARCH = Search(len(MEASUREMENTS))
APPROXIMATE_SEARCH_RADIUS = 0.5
APPROXIMATE_CELL_ROWS = 512


@dataclass(frozen=True)
class NeighbourClassifier:
    """Majority-vote k-NN classifier on standardised measurements, with `known` as the training set."""

    known: DataFrame
    scaler: Scaler
    k: int

    def classify(self, patients: DataFrame) -> DataFrame:
        """Replace the measurements with `probability` and `predicted`. Rows with a null measurement are dropped."""
        train_points = _to_scaled_points(self.known, self.scaler).withColumnRenamed(
            "outcome", "value"
        )
        neighbours_df = EXACT_SEARCH.join(
            _to_scaled_points(patients.dropna(subset=MEASUREMENTS), self.scaler),
            train_points,
            self.k,
        )
        return (
            neighbours_df.withColumn("probability", neighbour_mean())
            .withColumn("predicted", expr("bigint(probability > 0.5)"))
            .withColumnRenamed("id", "patient_id")
            .drop("point", "neighbours")
        )


def diabetes_knn_scores(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    new_patients: Source | None = None,
    output: str | None = None
) -> DataFrame:
    """Classify each patient without nulls by majority vote of the `k` nearest patients, including the patient itself.

    If `new_patients` is set, classify those instead. If `output` is set, also export the accuracy, F1 and
    ROC AUC on the training set as `knn_quality.csv`.
    """
    patients = read_complete_patients(spark, source)
    classifier = NeighbourClassifier(
        patients, fit_standard_scaler(patients, MEASUREMENTS), k
    )
    if output:
        export_csv(
            output,
            knn_quality=binary_metrics(
                classifier.classify(patients), "outcome", "probability"
            ),
        )
    if new_patients is not None:
        return classifier.classify(
            read_table(spark, new_patients, PATIENTS.without("outcome"))
        )
    return classifier.classify(patients)


def diabetes_knn_search(
    spark: SparkSession,
    source: Source,
    *,
    min_k: int = 2,
    max_k: int = 49,
    folds: int = 5,
    output: str | None = None
) -> DataFrame:
    """Tune the number of neighbours with stratified cross-validation, selecting by accuracy.

    If `output` is set, also classify all patients with the best k and export `best_knn_scores.csv`.
    """
    patients = read_complete_patients(spark, source)
    scaler, fold_splits = run_concurrently(
        spark,
        lambda: fit_standard_scaler(patients, MEASUREMENTS),
        lambda: consecutive_folds(patients, "patient_id", [folds], "outcome"),
    )
    schema = "k int, accuracy double, f1_score double, roc_auc double, is_best boolean"
    if fold_splits.smallest_stratum < folds:
        return local_table(spark, [], schema)
    points = _to_scaled_points(
        patients.withColumn("fold", fold_splits.number(folds)), scaler
    ).withColumnRenamed("outcome", "value")
    cv_results = sorted(
        cross_validate_votes(EXACT_SEARCH, points, range(min_k, max_k + 1)).collect()
    )
    best = max(cv_results, key=lambda row: round(row.accuracy, 9))
    if output:
        export_csv(
            output,
            best_knn_scores=NeighbourClassifier(patients, scaler, best.k).classify(
                patients
            ),
        )
    return local_table(spark, [(*row, row is best) for row in cv_results], schema)


def nearest_patients_approx(
    spark: SparkSession,
    source: Source,
    *,
    k: int = 5,
    reach: float = APPROXIMATE_SEARCH_RADIUS
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each patient without nulls, excluding the patient itself.

    Trades some recall for speed on large tables. A `reach` of 1 is exact; the default gives recall well above 90%.
    """
    patients = read_complete_patients(spark, source)
    points = _to_scaled_points(
        patients.drop("outcome"), fit_standard_scaler(patients, MEASUREMENTS)
    )
    return (
        Search(
            len(MEASUREMENTS),
            Metric(decimals=14),
            reach,
            cell_rows=APPROXIMATE_CELL_ROWS,
        )
        .among_themselves(points, k)
        .selectExpr("id", "posexplode(neighbours) AS (at, other)")
        .selectExpr(
            "id AS patient_id",
            "at + 1 AS place",
            "other.id AS neighbour_id",
            "sqrt(other.squared) AS distance",
        )
    )


def _to_scaled_points(patients: DataFrame, scaler: Scaler) -> DataFrame:
    return (
        patients.withColumn("point", scaler.point())
        .drop(*MEASUREMENTS)
        .withColumnRenamed("patient_id", "id")
    )
