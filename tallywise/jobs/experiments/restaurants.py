"""Hypothesis tests on restaurant bills. Each restaurant is treated as a separate experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallywise.inference.decisions import compare_many_arms, compare_two_arms
from tallywise.inference.means import tukey_hsd, with_t_tests
from tallywise.inference.normality import LARGEST_FITTED_SAMPLE, shapiro_wilk
from tallywise.inference.ranks import mann_whitney
from tallywise.inference.samples import (
    arm_moments,
    select_observations,
    count_values_by_arm,
    two_arm_moments,
)
from tallywise.operators.correlation import pearson
from tallywise.operators.profile import describe_groups
from tallywise.plans.bounded import with_totals
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import RESTAURANT_BILLS
from tallywise.sources.writers import export_csv

SMOKERS = "Yes"
NON_SMOKERS = "No"


def smoker_moments(bills: DataFrame) -> DataFrame:
    """Return the moments of smokers' and non-smokers' bills per restaurant. Supports streaming DataFrames."""
    return two_arm_moments(
        select_observations(bills, "total_bill", "smoker", "restaurant_id"),
        SMOKERS,
        NON_SMOKERS,
    )


def smoker_t_tests(moments: DataFrame) -> DataFrame:
    """Run Student's and Welch's t-tests (smokers minus non-smokers) on the output of `smoker_moments`."""
    return with_t_tests(moments).selectExpr(
        "experiment AS restaurant_id",
        "n_a AS n_yes",
        "n_b AS n_no",
        "mean_a AS mean_yes",
        "mean_b AS mean_no",
        "student_t",
        "student_p",
        "welch_t",
        "welch_df",
        "welch_p",
    )


def t_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run Student's and Welch's t-tests of smokers' vs. non-smokers' bills where both groups have at least two."""
    return smoker_t_tests(
        smoker_moments(read_table(spark, source, RESTAURANT_BILLS)).filter(
            "n_a >= 2 AND n_b >= 2"
        )
    )


def ab_test_by_smoker(
    spark: SparkSession,
    source: Source,
    *,
    value: str = "total_bill",
    group: str = "smoker",
    experiment: str = "restaurant_id",
    yes: str = SMOKERS,
    no: str = NON_SMOKERS,
    level: float = 0.05,
    output: str | None = None,
) -> DataFrame:
    """Test whether `value` differs between the `yes` and `no` groups in each experiment.

    If `source` is a DataFrame, it only needs the columns named by `value`, `group` and `experiment`.
    If `output` is set, also export `ab_test_checks.csv` with the group means and the normality and
    equal-variance checks used to select each test.
    """
    bills = (
        source
        if isinstance(source, DataFrame)
        else read_table(spark, source, RESTAURANT_BILLS)
    )
    results = compare_two_arms(
        select_observations(bills, value, group, experiment), yes, no, level
    )
    if output:
        export_csv(
            output, ab_test_checks=results.withColumnRenamed("experiment", experiment)
        )
    return (
        bills.select(col(experiment).alias("experiment"))
        .dropna()
        .distinct()
        .join(results, "experiment", "left")
        .fillna({"n_a": 0, "n_b": 0, "test_name": "none"})
        .selectExpr(
            "experiment",
            "n_a AS n_yes",
            "n_b AS n_no",
            "test_name",
            "statistic",
            "p_value",
            "reject",
        )
        .withColumnRenamed("experiment", experiment)
    )


def small_group_rank_tests(
    spark: SparkSession, source: Source, *, exact_up_to: int = 8, level: float = 0.05
) -> DataFrame:
    """Run a Mann-Whitney test of smokers' vs. non-smokers' bills per restaurant, with exact p-values for small groups.

    The normal approximation is poor when one group is small, regardless of the size of the other. The exact
    permutation distribution is therefore used when either group has at most `exact_up_to` bills and there are no ties.
    """
    bills = read_table(spark, source, RESTAURANT_BILLS)
    results = mann_whitney(
        count_values_by_arm(_read_bill_observations(spark, bills, "smoker")),
        SMOKERS,
        NON_SMOKERS,
        exact_up_to,
    )
    return (
        bills.selectExpr("restaurant_id AS experiment")
        .distinct()
        .join(results, "experiment", "left")
        .fillna({"n_a": 0, "n_b": 0, "u": 0, "p_method": "none"})
        .selectExpr(
            "experiment AS restaurant_id",
            "n_a AS n_yes",
            "n_b AS n_no",
            "u",
            "p_method",
            "p_value",
        )
        .withColumn("reject", F.round("p_value", 12) < level)
    )


def normality_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Run the Shapiro-Wilk test on smokers' and non-smokers' bills in each restaurant."""
    return shapiro_wilk(
        count_values_by_arm(_read_bill_observations(spark, source, "smoker"))
    ).selectExpr(
        "experiment AS restaurant_id",
        "arm AS smoker",
        "n AS bills",
        "w",
        "normal_p AS p_value",
        f"n > {LARGEST_FITTED_SAMPLE} AS large_group",
    )


def group_test_by_day(
    spark: SparkSession,
    source: Source,
    *,
    level: float = 0.05,
    output: str | None = None,
) -> DataFrame:
    """Test whether each restaurant's bills differ by weekday, using ANOVA if its assumptions hold, else Kruskal-Wallis.

    If `output` is set, also export each day's mean and median to `bills_by_day.csv`.
    """
    observations = _read_bill_observations(spark, source, "day_name")
    if output:
        bills = observations.toDF("restaurant_id", "day_name", "total_bill")
        export_csv(
            output,
            bills_by_day=describe_groups(
                bills, bills.columns[:2], ["total_bill"], median=True
            ),
        )
    return compare_many_arms(observations, level).selectExpr(
        "experiment AS restaurant_id",
        "arms AS day_count",
        "n AS bills",
        "all_normal",
        "levene_f",
        "levene_p",
        "anova_f",
        "anova_p",
        "kruskal_h",
        "kruskal_p",
        "test_name",
        "reject",
    )


def tukey_day_pairs(
    spark: SparkSession, source: Source, *, level: float = 0.05
) -> DataFrame:
    """Compare mean bills between weekdays with Tukey's HSD, at a family-wise error rate of `level` per restaurant."""
    pairs = tukey_hsd(
        arm_moments(_read_bill_observations(spark, source, "day_name")), level
    )
    return pairs.withColumnsRenamed(
        {"experiment": "restaurant_id", "arm_a": "day_a", "arm_b": "day_b"}
    )


def tip_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation between the tip and the bill net of tip, per restaurant and overall."""
    bills = read_table(spark, source, RESTAURANT_BILLS).withColumn(
        "net", expr("round(total_bill - tip, 2)")
    )
    by_restaurant = bills.groupBy("restaurant_id").agg(
        expr("count(net) AS bills"), pearson("tip", "net").alias("correlation")
    )
    return with_totals(
        by_restaurant, bills.agg(pearson("tip", "net").alias("overall_correlation"))
    )


def _read_bill_observations(
    spark: SparkSession, source: Source, group_col: str
) -> DataFrame:
    return select_observations(
        read_table(spark, source, RESTAURANT_BILLS),
        "total_bill",
        group_col,
        "restaurant_id",
    )
