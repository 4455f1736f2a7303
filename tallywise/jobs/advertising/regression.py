"""Linear regressions of units sold on advertising spend per channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallywise.functions.sqltext import literal, quote
from tallywise.models.evaluation import regression_metrics
from tallywise.models.linear import (
    PENALTIES,
    LinearModel,
    cross_validate_linear,
    descent_history,
    fit_linear,
)
from tallywise.operators.moments import column_moments
from tallywise.operators.sampling import with_holdout
from tallywise.plans.bounded import local_table
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import AD_CAMPAIGNS
from tallywise.sources.writers import export_csv

CHANNELS = ("tv", "radio", "newspaper")
LABEL = "units_sold"


def ad_simple_regression(
    spark: SparkSession,
    source: Source,
    *,
    channel: str = "tv",
    budgets: Sequence[float] = (150, 500),
) -> DataFrame:
    """Fit least squares on one channel and return the coefficients, metrics and predictions for `budgets`.

    The result is empty if the spend is constant.
    """
    campaigns = read_table(spark, source, AD_CAMPAIGNS).dropna(subset=[channel, LABEL])
    moments = column_moments(campaigns, [channel, LABEL])
    has_variance = moments is not None and moments.scatter[0, 0] > 0
    model = fit_linear(moments) if has_variance else LinearModel(0.0, [0.0])
    metrics = regression_metrics(
        campaigns.withColumn("predicted", model.prediction([channel])),
        LABEL,
        "predicted",
    )
    return metrics.limit(int(has_variance)).selectExpr(
        "rows AS campaigns",
        f"{literal(model.intercept)} AS intercept",
        f"{literal(model.weights[0])} AS slope",
        "mse",
        "rmse",
        "mae",
        "r2",
        *(
            f"{literal(model.predict([budget]))} AS {quote(f'predicted_{budget}')}"
            for budget in budgets
        ),
    )


def ad_multiple_regression(
    spark: SparkSession,
    source: Source,
    *,
    holdout: float = 0.2,
    seed: int = 1,
    budgets: Sequence[Sequence[float]] = ((30, 10, 40),),
    output: str | None = None,
) -> DataFrame:
    """Predict units sold from all three channels, with metrics for the training and holdout splits.

    If `output` is set, also export `ad_weights.csv`, and `ad_forecasts.csv` for the (tv, radio, newspaper) `budgets`.
    """
    campaigns = with_holdout(
        read_table(spark, source, AD_CAMPAIGNS).dropna(), "campaign_id", holdout, seed
    )
    moments = column_moments(campaigns.filter("NOT held_out"), [*CHANNELS, LABEL])
    model = fit_linear(moments) if moments else LinearModel(0.0, [0.0] * len(CHANNELS))
    if output:
        forecasts = [(*map(float, budget), model.predict(budget)) for budget in budgets]
        export_csv(
            output,
            ad_weights=model.terms(spark, CHANNELS),
            ad_forecasts=local_table(
                spark,
                forecasts,
                "tv double, radio double, newspaper double, predicted double",
            ),
        )
    predictions = campaigns.select(
        "campaign_id", LABEL, "held_out", model.prediction(CHANNELS).alias("predicted")
    )
    split_metrics = regression_metrics(predictions, LABEL, "predicted", ["held_out"])
    joined = predictions.join(broadcast(split_metrics), "held_out")
    return joined.selectExpr(*predictions.columns, "rmse AS side_rmse", "r2 AS side_r2")


def ad_cross_validation(
    spark: SparkSession, source: Source, *, fold_counts: Sequence[int] = (5, 10)
) -> DataFrame:
    """Cross-validate the three-channel model and return the per-fold error for each value in `fold_counts`."""
    campaigns = read_table(spark, source, AD_CAMPAIGNS).dropna()
    return cross_validate_linear(campaigns, "campaign_id", CHANNELS, LABEL, fold_counts)


def ad_penalised_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the coefficients and RMSE of least squares, ridge, lasso and elastic net."""
    moments = column_moments(
        read_table(spark, source, AD_CAMPAIGNS), [*CHANNELS, LABEL]
    )
    models = (
        {name: fit_linear(moments, penalty) for name, penalty in PENALTIES.items()}
        if moments
        else {}
    )
    rows = [
        (name, model.intercept, *model.weights, model.mse(moments) ** 0.5)
        for name, model in models.items()
    ]
    weights_ddl = ", ".join(f"w_{channel} double" for channel in CHANNELS)
    return local_table(
        spark, rows, f"model_name string, intercept double, {weights_ddl}, rmse double"
    )


def ad_gradient_descent(
    spark: SparkSession,
    source: Source,
    *,
    channel: str = "radio",
    intercept: float = 0.001,
    slope: float = 0.001,
    learning_rate: float = 0.001,
    steps: int = 100_000,
) -> DataFrame:
    """Fit a single-channel model by batch gradient descent and return the training history. Scans the data once."""
    moments = column_moments(read_table(spark, source, AD_CAMPAIGNS), [channel, LABEL])
    if moments is None:
        return local_table(
            spark, [], "step_no int, intercept double, slope double, mse double"
        )
    return descent_history(spark, moments, intercept, slope, learning_rate, steps)
