"""The Shapiro-Wilk test using Royston's approximation (Applied Statistics, Remark AS R94, 1995)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.distributions import normal_quantile, normal_sf, polynomial
from tallywise.inference.samples import moment_aggregates
from tallywise.operators.ranking import with_running_totals
from tallywise.plans.staging import compute_partition_count

# The approximation was fitted on samples up to this size; p-values for larger samples are less accurate.
LARGEST_FITTED_SAMPLE = 5000

# Royston's published polynomials, constant term first. The two weight corrections are in
# 1 / sqrt(n), the small-sample terms (n from 4 to 11) in n, and the large-sample terms in ln n.
OUTERMOST_WEIGHT = (0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
SECOND_WEIGHT = (0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
SMALL_LIMIT = (-2.273, 0.459)
SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
SMALL_LOG_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
LARGE_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)

# Runs of tied values are exploded in chunks of this many rows, so that a long run does not skew one task.
RUN_PIECE = 65_536


def shapiro_wilk(value_counts: DataFrame) -> DataFrame:
    """Compute each arm's moments, exact `median`, Shapiro-Wilk statistic `w` and p-value `normal_p`.

    `w` and `normal_p` are null for arms with fewer than three values or zero variance.
    """
    arm_stats = (
        _rank_observations(value_counts)
        .withColumn("score", expr(normal_quantile("(place - 0.375D) / (size + 0.25D)")))
        .groupBy("experiment", "arm")
        .agg(
            *moment_aggregates(),
            expr("avg(value) FILTER (WHERE abs(2 * place - size - 1) <= 1) AS median"),
            expr("sum(score * score) AS norm"),
            expr("count(*) * covar_pop(score, value) AS product"),
            expr("max(score) AS score_1"),
            expr("max(score) FILTER (WHERE place < size) AS score_2"),
            expr("max(value) - min(value) AS range_1"),
            expr(
                "max(value) FILTER (WHERE place < size) - min(value) FILTER (WHERE place > 1) AS range_2"
            ),
        )
    )
    return (
        _with_w_statistic(arm_stats)
        .select("experiment", "arm", "n", "mean", "variance", "median", "w")
        .withColumn("normal_p", expr(_p_value_sql()))
    )


def _rank_observations(value_counts: DataFrame) -> DataFrame:
    """Explode value counts to one row per observation, with its 1-based rank `place` and its arm's `size`."""
    chunks = with_running_totals(
        value_counts, ["value"], ["count"], ["experiment", "arm"]
    ).withColumn(
        "start",
        expr(f"explode(sequence(count_before + 1, count_through, {RUN_PIECE}))"),
    )
    return chunks.repartition(
        compute_partition_count(value_counts.sparkSession), "experiment", "arm", "start"
    ).selectExpr(
        "experiment",
        "arm",
        "value",
        "count_total AS size",
        f"explode(sequence(start, least(start + {RUN_PIECE - 1}, count_through))) AS place",
    )


def _with_w_statistic(arm_stats: DataFrame) -> DataFrame:
    """Add `w`. Royston's polynomials give the outermost pair of weights and, for n >= 6, the second pair."""
    weights_df = arm_stats.selectExpr(
        "*",
        f"if(n = 3, sqrt(0.5), try_divide(score_1, sqrt(norm)) + {polynomial('1 / sqrt(n)', OUTERMOST_WEIGHT)}) AS a_1",
        f"if(n > 5, score_2 / sqrt(norm) + {polynomial('1 / sqrt(n)', SECOND_WEIGHT)}, 0) AS a_2",
        "if(n > 5, score_2, 0) AS m_2",
    )
    inner_product = "product - score_1 * range_1 - m_2 * range_2"
    inner_norm = "(norm - 2 * pow(score_1, 2) - 2 * pow(m_2, 2)) / (1 - 2 * pow(a_1, 2) - 2 * pow(a_2, 2))"
    weighted_sum = f"a_1 * range_1 + a_2 * range_2 + if(n = 3, 0, ({inner_product}) / sqrt({inner_norm}))"
    w = f"least(pow({weighted_sum}, 2) / ((n - 1) * variance), 1)"
    return weights_df.withColumn("w", expr(f"if(n >= 3 AND variance > 0, {w}, NULL)"))


def _p_value_sql() -> str:
    limit = polynomial("n", SMALL_LIMIT)
    small_z = _z_score_sql(
        f"-ln({limit} - ln(1 - w))", "n", SMALL_MEAN, SMALL_LOG_DEVIATION
    )
    large_z = _z_score_sql("ln(1 - w)", "ln(n)", LARGE_MEAN, LARGE_LOG_DEVIATION)
    return f"""CASE
        WHEN w IS NULL THEN NULL
        WHEN w = 1 THEN 1D
        WHEN n = 3 THEN greatest(6 / pi() * asin(sqrt(w)) - 2, 0)
        WHEN n <= 11 AND ln(1 - w) >= {limit} THEN 0D
        ELSE {normal_sf(f"if(n <= 11, {small_z}, {large_z})")}
    END"""


def _z_score_sql(value: str, size: str, mean: tuple, log_std: tuple) -> str:
    return f"({value} - {polynomial(size, mean)}) / exp({polynomial(size, log_std)})"
