"""Select observations and aggregate them into the inputs of the statistical tests: moments and value counts."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tallywise.functions.sqltext import literal, quote
from tallywise.plans.staging import materialise


def select_observations(
    df: DataFrame, value_col: str, arm_col: str, experiment_col: str | None = None
) -> DataFrame:
    """Select the `experiment`, `arm` and `value` columns and drop rows with missing values.

    If `experiment_col` is omitted, all rows belong to a single experiment named `all`.
    """
    return df.selectExpr(
        f"{quote(experiment_col) if experiment_col else literal('all')} AS experiment",
        f"{quote(arm_col)} AS arm",
        f"double({quote(value_col)}) AS value",
    ).dropna()


def arm_moments(observations: DataFrame) -> DataFrame:
    """Return the size `n`, `mean` and sample `variance` of each arm. The variance is exactly 0 for constant values."""
    return observations.groupBy("experiment", "arm").agg(*moment_aggregates())


def two_arm_moments(observations: DataFrame, arm_a: object, arm_b: object) -> DataFrame:
    """Return the moments of two arms per experiment, suffixed `_a` and `_b`. Supports streaming DataFrames."""
    arm_aggs = (
        moment_aggregates(f"if(arm = {literal(arm)}, value, NULL)", suffix)
        for arm, suffix in ((arm_a, "_a"), (arm_b, "_b"))
    )
    return (
        observations.filter(col("arm").isin(arm_a, arm_b))
        .groupBy("experiment")
        .agg(*chain(*arm_aggs))
    )


def moment_aggregates(value_expr: str = "value", suffix: str = "") -> list[Column]:
    """Build the `n`, `mean` and `variance` aggregates for a SQL expression."""
    return [
        expr(f"count({value_expr}) AS n{suffix}"),
        expr(f"avg({value_expr}) AS mean{suffix}"),
        expr(
            f"if(min({value_expr}) = max({value_expr}), 0D, var_samp({value_expr})) AS variance{suffix}"
        ),
    ]


def count_values_by_arm(observations: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct value per arm, so that rank tests need not sort the raw rows."""
    return materialise(observations.groupBy("experiment", "arm", "value").count())
