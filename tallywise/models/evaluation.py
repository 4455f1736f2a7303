"""Exact evaluation metrics for classifiers and regressors, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from tallywise.functions.sqltext import literal, quote
from tallywise.operators.ranking import with_running_totals
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise

_ROC_AUC_SQL = "try_divide(sum(positives * (negatives_before + negatives / 2)), double(sum(positives)) * sum(negatives))"


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return true and false positive rates for 0/1 labels, using each distinct score as an inclusive `threshold`."""
    return _roc_rates(_cumulative_class_counts(df, label, score, by), by)


def roc_curves_with_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Return the `roc_curve` of each group, with the group's `roc_auc` on every point."""
    cumulative_counts = materialise(_cumulative_class_counts(df, label, score, by))
    auc_by_group = cumulative_counts.groupBy(*by).agg(
        expr(_ROC_AUC_SQL).alias("roc_auc")
    )
    return lookup_join(_roc_rates(cumulative_counts, by), auc_by_group, by)


def binary_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """Compute `rows`, accuracy, precision, recall, F1 and ROC AUC, predicting 1 for scores above `cutoff`.

    The AUC is computed without binning and counts tied scores as half. It is null unless both classes are present.
    """
    is_predicted_positive = f"score > {literal(cutoff)}"
    true_positives = f"sum(if({is_predicted_positive}, positives, 0))"
    predicted_positives = f"sum(if({is_predicted_positive}, positives + negatives, 0))"
    metrics = {
        "rows": "coalesce(sum(positives + negatives), 0)",
        "accuracy": f"sum(if({is_predicted_positive}, positives, negatives)) / sum(positives + negatives)",
        "precision_score": _safe_divide_sql(true_positives, predicted_positives),
        "recall_score": _safe_divide_sql(true_positives, "sum(positives)"),
        "f1_score": _safe_divide_sql(
            f"2 * {true_positives}", f"{predicted_positives} + sum(positives)"
        ),
        "roc_auc": _ROC_AUC_SQL,
    }
    return (
        _cumulative_class_counts(df, label, score, by)
        .groupBy(*by)
        .agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
    )


def confusion_matrix(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Count the `rows` for each observed pair of `actual` and `predicted` class."""
    return df.groupBy(
        col(label).alias("actual"), col(predicted).alias("predicted")
    ).agg(count("*").alias("rows"))


def classification_report(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus their `macro` and `weighted` averages."""
    class_metrics = (
        confusion_matrix(df, label, predicted)
        .selectExpr(
            """stack(2, string(actual), rows, 0L, if(actual = predicted, rows, 0L), string(predicted), 0L, rows, 0L)
            AS (name, support, calls, hits)"""
        )
        .groupBy("name")
        .agg(
            expr("sum(support) AS support"),
            expr(_safe_divide_sql("sum(hits)", "sum(calls)")).alias("precision_score"),
            expr(_safe_divide_sql("sum(hits)", "sum(support)")).alias("recall_score"),
            expr(_safe_divide_sql("2 * sum(hits)", "sum(calls + support)")).alias(
                "f1_score"
            ),
        )
    )
    averages = (
        expr(f"sum({metric} * weight) / sum(weight) AS {metric}")
        for metric in ("precision_score", "recall_score", "f1_score")
    )
    return (
        class_metrics.selectExpr(
            "*",
            "stack(3, name, 1L, 'macro', 1L, 'weighted', support) AS (class_name, weight)",
        )
        .groupBy("class_name")
        .agg(expr("sum(support) AS support"), *averages)
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `rows`, `mse`, `rmse`, `mae` and `r2`. `r2` is null if the actual values have zero variance."""
    error = f"({quote(predicted)} - {quote(actual)})"
    mse = f"avg({error} * {error})"
    return df.groupBy(*by).agg(
        expr(f"count({error}) AS rows"),
        expr(f"{mse} AS mse"),
        expr(f"sqrt({mse}) AS rmse"),
        expr(f"avg(abs({error})) AS mae"),
        expr(f"1 - try_divide({mse}, var_pop({quote(actual)})) AS r2"),
    )


def _cumulative_class_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    counts = (
        df.dropna(subset=[label, score])
        .groupBy(*by, col(score).cast("double").alias("score"))
        .agg(
            expr(f"count_if({quote(label)} = 1) AS positives"),
            expr(f"count_if({quote(label)} = 0) AS negatives"),
        )
    )
    return with_running_totals(
        materialise(counts), ["score"], ["positives", "negatives"], by
    )


def _roc_rates(cumulative_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return cumulative_counts.selectExpr(
        *by,
        "score AS threshold",
        "try_divide(positives_total - positives_before, positives_total) AS true_positive_rate",
        "try_divide(negatives_total - negatives_before, negatives_total) AS false_positive_rate",
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
