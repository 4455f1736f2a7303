"""Tests and confidence intervals that need only each arm's sample size, mean and variance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.distributions import f_sf, t_two_sided_p_value
from tallywise.functions.sqltext import array_sql, literal, quote
from tallywise.functions.studentised_range import (
    studentised_range_critical_value,
    studentised_range_sf,
    t_critical_value,
)
from tallywise.plans.skew import tiled_join
from tallywise.plans.staging import materialise

MIN_ADJUSTED_P = 1e-4


def column_mean_intervals(
    df: DataFrame, columns: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute a Student's t confidence interval for each column's mean. Bounds are null with fewer than two values."""
    column_stats = array_sql(
        f"struct({literal(column)} AS column_name, count({value}) AS n, avg({value}) AS mean, std({value}) AS std)"
        for column in columns
        for value in [f"double({quote(column)})"]
    )
    return (
        df.selectExpr(f"{column_stats} AS facts")
        .selectExpr("inline(facts)")
        .withColumn(
            "margin",
            t_critical_value(1 - confidence, expr("n - 1"))
            * expr("try_divide(std, sqrt(n))"),
        )
        .selectExpr(
            "column_name",
            "n",
            "mean",
            "mean - margin AS lower_bound",
            "mean + margin AS upper_bound",
        )
    )


def pivot_arms(arm_stats: DataFrame, arm_a: object, arm_b: object) -> DataFrame:
    """Pivot to one row per experiment, with the columns of `arm_a` and `arm_b` suffixed `_a` and `_b`."""
    aggregates = [
        expr(f"max(if(arm = {literal(arm)}, {column}, NULL)) AS {column}_{suffix}")
        for column in arm_stats.drop("experiment", "arm").columns
        for suffix, arm in (("a", arm_a), ("b", arm_b))
    ]
    return arm_stats.groupBy("experiment").agg(*aggregates).fillna(0, ["n_a", "n_b"])


def with_t_tests(pivoted_df: DataFrame) -> DataFrame:
    """Add Student's (pooled) and Welch's t-tests of `mean_a - mean_b` to the output of `pivot_arms`."""
    is_defined = "n_a >= 2 AND n_b >= 2 AND variance_a + variance_b > 0"
    pooled_variance = (
        "((n_a - 1) * variance_a + (n_b - 1) * variance_b) / (n_a + n_b - 2)"
    )
    se2_a = "(variance_a / n_a)"
    se2_b = "(variance_b / n_b)"
    satterthwaite = f"pow({se2_a} + {se2_b}, 2) / (pow({se2_a}, 2) / (n_a - 1) + pow({se2_b}, 2) / (n_b - 1))"
    return pivoted_df.selectExpr(
        "*",
        f"if({is_defined}, (mean_a - mean_b) / sqrt({pooled_variance} * (1 / n_a + 1 / n_b)), NULL) AS student_t",
        f"if({is_defined}, (mean_a - mean_b) / sqrt({se2_a} + {se2_b}), NULL) AS welch_t",
        f"if({is_defined}, {satterthwaite}, NULL) AS welch_df",
    ).selectExpr(
        "*",
        f"{t_two_sided_p_value('student_t', 'n_a + n_b - 2')} AS student_p",
        f"{t_two_sided_p_value('welch_t', 'welch_df')} AS welch_p",
    )


def one_way_anova(arm_stats: DataFrame) -> DataFrame:
    """Return the F-test of equal means per experiment, with arm count `arms`, size `n` and `pooled_variance`."""
    grand_mean = "sum(n * mean) OVER (PARTITION BY experiment) / sum(n) OVER (PARTITION BY experiment)"
    return (
        arm_stats.withColumn("grand_mean", expr(grand_mean))
        .groupBy("experiment")
        .agg(
            expr("int(count(*)) AS arms"),
            expr("sum(n) AS n"),
            expr("try_divide(sum((n - 1) * variance), sum(n - 1)) AS pooled_variance"),
            expr(
                "try_divide(sum(n * pow(mean - grand_mean, 2)), count(*) - 1) AS between_variance"
            ),
        )
        .selectExpr(
            "experiment",
            "arms",
            "n",
            "pooled_variance",
            "try_divide(between_variance, pooled_variance) AS f",
        )
        .withColumn("p_value", expr(f_sf("f", "arms - 1", "n - arms")))
    )


def levene_test(value_counts: DataFrame) -> DataFrame:
    """Run Levene's test of equal variances: ANOVA on the absolute deviations from each arm's median.

    `value_counts` must include the arm's `median` on every row.
    """
    deviation = "abs(value - median)"
    is_constant = f"round(min({deviation}), 9) = round(max({deviation}), 9)"
    sum_of_squares = f"sum(count * pow({deviation}, 2)) - pow(sum(count * {deviation}), 2) / sum(count)"
    deviation_stats = value_counts.groupBy("experiment", "arm").agg(
        expr("sum(count) AS n"),
        expr(f"sum(count * {deviation}) / sum(count) AS mean"),
        expr(
            f"if({is_constant}, 0D, greatest({sum_of_squares}, 0) / (sum(count) - 1)) AS variance"
        ),
    )
    return one_way_anova(deviation_stats).selectExpr(
        "experiment", "f AS levene_f", "p_value AS levene_p"
    )


def tukey_hsd(arm_stats: DataFrame, level: float = 0.05) -> DataFrame:
    """Run pairwise Tukey-Kramer comparisons of the arms at a family-wise error rate of `level` per experiment."""
    experiment_stats = (
        one_way_anova(arm_stats)
        .filter("pooled_variance > 0 AND arms > 1")
        .selectExpr("experiment", "arms", "n - arms AS df", "pooled_variance")
        .withColumn("critical", studentised_range_critical_value(level, "arms", "df"))
    )
    joined_df = materialise(arm_stats.join(experiment_stats, "experiment"))
    left_df = joined_df.withColumnsRenamed(
        {"arm": "arm_a", "n": "n_a", "mean": "mean_a"}
    )
    right_df = joined_df.selectExpr(
        "experiment", "arm AS arm_b", "n AS n_b", "mean AS mean_b"
    )
    std_error = "sqrt(pooled_variance / 2 * (1 / n_a + 1 / n_b))"
    return (
        tiled_join(left_df, right_df, ["experiment"])
        .filter("arm_a < arm_b")
        .selectExpr(
            "*",
            "round(mean_b - mean_a, 9) AS mean_diff",
            f"critical * {std_error} AS margin",
        )
        .withColumn(
            "p_value",
            studentised_range_sf(expr(f"abs(mean_diff) / {std_error}"), "arms", "df"),
        )
        .selectExpr(
            "experiment",
            "arm_a",
            "arm_b",
            "mean_diff",
            "margin",
            f"greatest(p_value, {literal(MIN_ADJUSTED_P)}) AS p_adjusted",
            "abs(mean_diff) > margin AS reject",
        )
    )
