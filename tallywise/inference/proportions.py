"""The pooled two-proportion z-test."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallywise.functions.distributions import normal_two_sided_p_value
from tallywise.functions.sqltext import array_sql, literal, quote


def count_successes(
    df: DataFrame, outcome: str, comparisons: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count trials and successes of a 0/1 `outcome` for each named pair of SQL conditions, in a single scan."""

    def arm_counts_sql(condition: str, suffix: str) -> str:
        trials = f"count({quote(outcome)}) FILTER (WHERE {condition})"
        return f"{trials} AS n_{suffix}, count_if(({condition}) AND {quote(outcome)} = 1) AS successes_{suffix}"

    counts = array_sql(
        f"struct({literal(name)} AS comparison, {arm_counts_sql(a, 'a')}, {arm_counts_sql(b, 'b')})"
        for name, (a, b) in comparisons.items()
    )
    return df.selectExpr(f"{counts} AS counts").selectExpr("inline(counts)")


def with_proportion_test(counts: DataFrame) -> DataFrame:
    """Add rates, `z` and `p_value` to rows with `successes_a`, `n_a`, `successes_b` and `n_b`."""
    pooled_rate = "try_divide(successes_a + successes_b, n_a + n_b)"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (try_divide(1, n_a) + try_divide(1, n_b)))"
    return (
        counts.selectExpr(
            "*",
            "try_divide(successes_a, n_a) AS rate_a",
            "try_divide(successes_b, n_b) AS rate_b",
        )
        .selectExpr("*", f"try_divide(rate_a - rate_b, {std_error}) AS z")
        .selectExpr("*", f"{normal_two_sided_p_value('z')} AS p_value")
    )
