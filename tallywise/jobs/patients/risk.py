"""Training and validation of a logistic regression model for diabetes risk."""

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, element_at, expr

from tallywise.jobs.patients.exploration import MEASUREMENTS, read_complete_patients
from tallywise.models.evaluation import (
    binary_metrics,
    classification_report,
    confusion_matrix,
    roc_curve,
)
from tallywise.models.linear import LinearModel
from tallywise.models.logistic import fit_logistic, probability
from tallywise.operators.outliers import Fences
from tallywise.operators.quantiles import column_quantiles
from tallywise.operators.sampling import consecutive_folds, with_holdout
from tallywise.operators.scaling import Scaler
from tallywise.plans.bounded import with_totals
from tallywise.plans.staging import run_concurrently
from tallywise.sources.parameters import load_parameters, save_parameters
from tallywise.sources.readers import Source
from tallywise.sources.writers import export_csv

CAPPED_COLUMN = "insulin"
CV_METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")


@dataclass(frozen=True)
class Preprocessor:
    """Caps insulin outliers and applies robust scaling to all measurements."""

    fences: Fences
    scaler: Scaler

    def transform(self, patients: DataFrame) -> DataFrame:
        """Return `patients` with their measurements capped and scaled."""
        return self.scaler.transform(self.fences.cap(patients))


@dataclass(frozen=True)
class RiskModel:
    """The fitted preprocessor and logistic regression model used to score new patients."""

    preparation: Preprocessor
    log_odds: LinearModel

    def score(self, patients: DataFrame) -> DataFrame:
        """Replace the measurements with `probability` and `predicted`, both null if any measurement is missing."""
        return _with_prediction(
            self.preparation.transform(patients), self.log_odds.prediction(MEASUREMENTS)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`."""
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        """Load a model written by `save`."""
        params = load_parameters(spark, path)
        fences = Fences(**params["preparation"]["fences"])
        scaler = Scaler(**params["preparation"]["scaler"])
        return cls(Preprocessor(fences, scaler), LinearModel(**params["log_odds"]))


def fit_preprocessor(patients: DataFrame) -> Preprocessor:
    """Fit the outlier cap and the scaler from one set of quantiles, since capping does not change the quartiles."""
    quantiles = column_quantiles(patients, MEASUREMENTS, [0.05, 0.25, 0.5, 0.75, 0.95])
    scaler_params = {
        column: (median, q3 - q1)
        for column, (_, q1, median, q3, _) in quantiles.items()
    }
    return Preprocessor(
        Fences.from_quantiles(quantiles).only([CAPPED_COLUMN]),
        Scaler.of(MEASUREMENTS, scaler_params),
    )


def fit_risk_model(patients: DataFrame) -> RiskModel:
    """Fit the preprocessor and the logistic regression on patients with no missing values."""
    preprocessor = fit_preprocessor(patients)
    return RiskModel(preprocessor, _fit(preprocessor.transform(patients)))


def diabetes_logistic_scores(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Predict the probability of diabetes for each patient with no missing values.

    Returns no rows unless both outcome classes are present.
    With `output`, also exports `risk_weights.csv` and saves the full model as `risk_model`.
    """
    patients = read_complete_patients(spark, source)
    model, num_classes = run_concurrently(
        spark,
        lambda: fit_risk_model(patients),
        patients.select("outcome").distinct().count,
    )
    if num_classes < 2:
        return model.score(patients.limit(0))
    if output:
        export_csv(output, risk_weights=model.log_odds.terms(spark, MEASUREMENTS))
        model.save(spark, f"{output}/risk_model")
    return model.score(patients)


def diabetes_model_report(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1, plus overall accuracy and ROC AUC, on the training data.

    With `output`, also exports `confusion_matrix.csv`.
    """
    scores = diabetes_logistic_scores(spark, source)
    if output:
        export_csv(
            output, confusion_matrix=confusion_matrix(scores, "outcome", "predicted")
        )
    overall_metrics = binary_metrics(scores, "outcome", "probability").select(
        "accuracy", "roc_auc"
    )
    return with_totals(
        classification_report(scores, "outcome", "predicted"), overall_metrics
    )


def diabetes_confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Count patients by actual and predicted outcome of the logistic regression model."""
    matrix = confusion_matrix(
        diabetes_logistic_scores(spark, source), "outcome", "predicted"
    )
    return matrix.toDF("outcome", "predicted", "patient_count")


def diabetes_holdout_scores(
    spark: SparkSession,
    source: Source,
    *,
    holdout: float = 0.2,
    seed: int = 17,
    output: str | None = None,
) -> DataFrame:
    """Score patients with a model fitted on the training split, and add its holdout accuracy and ROC AUC.

    With `output`, also exports `holdout_class_report.csv` and `holdout_roc_curve.csv`.
    """
    patients = read_complete_patients(spark, source)
    preprocessor, split_df = run_concurrently(
        spark,
        lambda: fit_preprocessor(patients),
        lambda: with_holdout(patients, "patient_id", holdout, seed),
    )
    scores = RiskModel(
        preprocessor, _fit(preprocessor.transform(split_df).filter("NOT held_out"))
    ).score(split_df)
    holdout_scores = scores.filter("held_out")
    if output:
        export_csv(
            output,
            holdout_class_report=classification_report(
                holdout_scores, "outcome", "predicted"
            ),
            holdout_roc_curve=roc_curve(holdout_scores, "outcome", "probability"),
        )
    metrics = binary_metrics(holdout_scores, "outcome", "probability")
    holdout_metrics = metrics.selectExpr(
        "accuracy AS holdout_accuracy", "roc_auc AS holdout_auc"
    )
    return with_totals(scores.drop("predicted"), holdout_metrics)


def diabetes_logistic_cv(
    spark: SparkSession, source: Source, *, folds: int = 5, output: str | None = None
) -> DataFrame:
    """Run stratified cross-validation and return the five `CV_METRICS` for each fold.

    Returns no rows if an outcome class has fewer patients than there are folds.
    With `output`, also exports the means across folds as `cross_validation_means.csv`.
    """
    patients = read_complete_patients(spark, source)
    preprocessor, fold_bounds = run_concurrently(
        spark,
        lambda: fit_preprocessor(patients),
        lambda: consecutive_folds(patients, "patient_id", [folds], "outcome"),
    )
    prepared = preprocessor.transform(patients).withColumn(
        "fold_no", fold_bounds.number(folds)
    )
    if fold_bounds.smallest_stratum < folds:
        prepared = prepared.limit(0)
    models = run_concurrently(
        spark,
        *(
            partial(_fit, prepared.filter(f"fold_no != {n}"))
            for n in range(1, folds + 1)
        ),
    )
    out_of_fold_log_odds = element_at(
        array(*(model.prediction(MEASUREMENTS) for model in models)), col("fold_no")
    )
    fold_metrics = binary_metrics(
        _with_prediction(prepared, out_of_fold_log_odds),
        "outcome",
        "probability",
        ["fold_no"],
    )
    if output:
        export_csv(
            output,
            cross_validation_means=fold_metrics.selectExpr(
                *(f"avg({m}) AS {m}" for m in CV_METRICS)
            ),
        )
    return fold_metrics.withColumnRenamed("rows", "test_rows")


def _fit(prepared: DataFrame) -> LinearModel:
    return fit_logistic(prepared, MEASUREMENTS, "outcome")


def _with_prediction(prepared: DataFrame, log_odds: Column) -> DataFrame:
    scored = prepared.withColumn("probability", probability(log_odds)).drop(
        *MEASUREMENTS
    )
    return scored.withColumn("predicted", expr("bigint(probability > 0.5)"))
