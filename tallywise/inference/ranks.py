"""Rank-based tests. Tied values get their average rank, and variances are corrected for ties."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, when

from tallywise.functions.distributions import chi_squared_sf, normal_sf
from tallywise.functions.sqltext import literal
from tallywise.inference.rank_distribution import exact_p_values
from tallywise.operators.ranking import with_running_totals


def mann_whitney(
    value_counts: DataFrame,
    arm_a: object,
    arm_b: object,
    exact_up_to: int | None = None,
) -> DataFrame:
    """Run a Mann-Whitney U test of `arm_a` against `arm_b` for each experiment.

    The p-value uses the normal approximation with continuity correction. If `exact_up_to` is set, it is exact
    when either arm has at most that many values and there are no ties. An extra `p_method` column then holds
    `exact`, `normal`, or `none` if no p-value could be computed.
    """
    arm_rank_sums = rank_sums(value_counts.filter(col("arm").isin(arm_a, arm_b)))
    is_arm_a = f"arm = {literal(arm_a)}"
    variance = (
        "try_divide(double(n_a) * n_b * scatter, double(n_a + n_b) * (n_a + n_b - 1))"
    )
    results = (
        arm_rank_sums.groupBy("experiment")
        .agg(
            expr(f"sum(if({is_arm_a}, n, 0)) AS n_a"),
            expr(f"sum(if({is_arm_a}, 0, n)) AS n_b"),
            expr(f"sum(if({is_arm_a}, excess, 0)) AS excess"),
            expr("sum(scatter) AS scatter"),
            expr("bool_or(has_ties) AS has_ties"),
        )
        .selectExpr(
            "experiment",
            "n_a",
            "n_b",
            "double(n_a) * n_b / 2 + excess AS u",
            f"try_divide(abs(excess) - 0.5, sqrt({variance})) AS z",
            "has_ties",
        )
        .withColumn("p_value", expr(f"if(z <= 0, 1D, 2 * {normal_sf('z')})"))
    )
    if exact_up_to is None:
        return results.drop("has_ties")
    is_exact = ~col("has_ties") & least("n_a", "n_b").between(1, exact_up_to)
    exact_p = exact_p_values(when(is_exact, col("u")), col("n_a"), col("n_b"))
    method = (
        when(is_exact, "exact")
        .when(col("p_value").isNotNull(), "normal")
        .otherwise("none")
    )
    return (
        results.withColumn("p_method", method)
        .withColumn("p_value", coalesce(exact_p, "p_value"))
        .drop("has_ties")
    )


def kruskal_wallis(value_counts: DataFrame) -> DataFrame:
    """Return the Kruskal-Wallis statistic `kruskal_h` and its chi-squared p-value `kruskal_p` for each experiment."""
    return (
        rank_sums(value_counts)
        .groupBy("experiment")
        .agg(
            expr("count(*) AS arms"),
            expr(
                "try_divide((sum(n) - 1) * sum(excess * excess / n), sum(scatter)) AS h"
            ),
        )
        .selectExpr("experiment", "arms", "if(arms > 1, h, NULL) AS kruskal_h")
        .selectExpr(
            "experiment",
            "kruskal_h",
            f"{chi_squared_sf('kruskal_h', 'arms - 1')} AS kruskal_p",
        )
    )


def rank_sums(value_counts: DataFrame) -> DataFrame:
    """Return the sum (`excess`) and sum of squares (`scatter`) of the mean-centred ranks for each arm.

    Centring keeps the tests numerically stable for billions of rows, where the textbook formulas suffer
    from catastrophic cancellation. The sum of squares already includes the tie correction.
    """
    centred_rank = "((count_before + count_through - count_total) / 2)"
    return (
        with_running_totals(value_counts, ["value"], ["count"], ["experiment"])
        .groupBy("experiment", "arm")
        .agg(
            expr("sum(count) AS n"),
            expr(f"sum(count * {centred_rank}) AS excess"),
            expr(f"sum(count * pow({centred_rank}, 2)) AS scatter"),
            expr("max(count_through - count_before) > 1 AS has_ties"),
        )
    )
