"""Hypothesis tests on course reviews. Each course is treated as a separate experiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallywise.inference.means import pivot_arms
from tallywise.inference.normality import shapiro_wilk
from tallywise.inference.ranks import mann_whitney
from tallywise.inference.samples import select_observations, count_values_by_arm
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import COURSE_REVIEWS


def course_rating_test(
    spark: SparkSession,
    source: Source,
    *,
    value: str = "rating",
    group_by: str = "progress",
    high_above: float = 75,
    low_below: float = 25,
    level: float = 0.05,
) -> DataFrame:
    """Test whether ratings differ between high-progress and low-progress students in each course.

    The groups are the rows where `group_by` is strictly above `high_above` or strictly below `low_below`. Ratings
    are discrete and skewed, so Mann-Whitney is always used; each group's normality test is included for reference.
    If `source` is a DataFrame, it only needs the `course_id` column and those named by `value` and `group_by`.
    """
    if low_below > high_above:
        raise ValueError("The groups overlap: low_below must not exceed high_above.")
    reviews = (
        source
        if isinstance(source, DataFrame)
        else read_table(spark, source, COURSE_REVIEWS)
    )
    arm = when(col(group_by) > high_above, "high").when(
        col(group_by) < low_below, "low"
    )
    labelled_reviews = reviews.select("course_id", value, arm).toDF(
        "course_id", "value", "arm"
    )
    value_counts = count_values_by_arm(
        select_observations(labelled_reviews, "value", "arm", "course_id")
    )
    results = mann_whitney(value_counts, "high", "low").select(
        "experiment", "u", "p_value"
    )
    stat_exprs = [
        f"{stat}_{suffix} AS {stat}_{arm_name}"
        for stat in ("n", "mean", "w", "normal_p")
        for suffix, arm_name in (("a", "high"), ("b", "low"))
    ]
    return (
        reviews.selectExpr("course_id AS experiment")
        .distinct()
        .join(
            pivot_arms(shapiro_wilk(value_counts), "high", "low"), "experiment", "left"
        )
        .join(results, "experiment", "left")
        .fillna(0, ["n_a", "n_b", "u"])
        .selectExpr("experiment AS course_id", *stat_exprs, "u", "p_value")
        .withColumn("reject", col("p_value") < level)
    )
