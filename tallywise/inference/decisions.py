"""End-to-end comparisons that check assumptions, select a suitable test and report significance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywise.functions.sqltext import literal
from tallywise.inference.means import (
    levene_test,
    one_way_anova,
    pivot_arms,
    with_t_tests,
)
from tallywise.inference.normality import shapiro_wilk
from tallywise.inference.ranks import kruskal_wallis, mann_whitney
from tallywise.inference.samples import count_values_by_arm
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import run_concurrently, materialise


def compare_two_arms(
    observations: DataFrame, arm_a: object, arm_b: object, level: float = 0.05
) -> DataFrame:
    """Compare `arm_a` with `arm_b` per experiment, returning the selected test and its assumption checks.

    Uses Mann-Whitney if either arm is non-normal, otherwise Welch's t-test for unequal variances and
    Student's for equal ones. If an arm is constant or too small to check, `test_name` is `none`.
    """
    value_counts = count_values_by_arm(
        observations.filter(col("arm").isin(arm_a, arm_b))
    )
    arm_stats, rank_results = run_concurrently(
        observations.sparkSession,
        lambda: materialise(shapiro_wilk(value_counts)),
        lambda: materialise(
            mann_whitney(value_counts, arm_a, arm_b).selectExpr(
                "experiment", "u", "p_value AS rank_p"
            )
        ),
    )
    alpha = literal(level)
    return (
        with_t_tests(pivot_arms(arm_stats, arm_a, arm_b))
        .join(rank_results, "experiment")
        .join(levene_test(_join_medians(value_counts, arm_stats)), "experiment")
        .selectExpr(
            "*",
            f"""CASE WHEN normal_p_a IS NULL OR normal_p_b IS NULL THEN 'none'
                WHEN least(normal_p_a, normal_p_b) < {alpha} THEN 'mann_whitney'
                WHEN levene_p < {alpha} THEN 'welch' ELSE 'student' END AS test_name""",
        )
        .selectExpr(
            "*",
            "map('mann_whitney', u, 'welch', welch_t, 'student', student_t)[test_name] AS statistic",
            "map('mann_whitney', rank_p, 'welch', welch_p, 'student', student_p)[test_name] AS p_value",
        )
        .selectExpr("*", f"p_value < {alpha} AS reject")
    )


def compare_many_arms(observations: DataFrame, level: float = 0.05) -> DataFrame:
    """Test whether the arms differ in each experiment with at least two valid arms.

    Uses ANOVA if all arms are normal with equal variances, and Kruskal-Wallis otherwise.
    Arms with fewer than three values or zero variance are excluded.
    """
    value_counts = count_values_by_arm(observations)
    arm_stats = materialise(shapiro_wilk(value_counts).filter("w IS NOT NULL"))
    valid_counts = _join_medians(value_counts, arm_stats)
    alpha = literal(level)
    return (
        one_way_anova(arm_stats)
        .filter("arms > 1")
        .selectExpr("experiment", "arms", "n", "f AS anova_f", "p_value AS anova_p")
        .join(
            arm_stats.groupBy("experiment").agg(
                expr(f"min(normal_p) >= {alpha} AS all_normal")
            ),
            "experiment",
        )
        .join(levene_test(valid_counts), "experiment")
        .join(kruskal_wallis(valid_counts), "experiment")
        .selectExpr(
            "*",
            f"if(NOT all_normal OR levene_p < {alpha}, 'kruskal', 'anova') AS test_name",
        )
        .selectExpr(
            "*", f"if(test_name = 'anova', anova_p, kruskal_p) < {alpha} AS reject"
        )
    )


def _join_medians(value_counts: DataFrame, arm_stats: DataFrame) -> DataFrame:
    return lookup_join(
        value_counts,
        arm_stats.select("experiment", "arm", "median"),
        ["experiment", "arm"],
    )
