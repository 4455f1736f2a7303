"""Hypothesis tests, confidence intervals and plot data over whole tables, where group sizes can be highly skewed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast

from tallywise.inference.decisions import compare_two_arms
from tallywise.inference.means import column_mean_intervals
from tallywise.inference.proportions import count_successes, with_proportion_test
from tallywise.inference.ranks import mann_whitney
from tallywise.inference.samples import select_observations, count_values_by_arm
from tallywise.operators.profile import box_plot_stats
from tallywise.operators.sampling import sample_with_replacement
from tallywise.plans.bounded import local_table, with_totals
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import run_concurrently, materialise
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import PASSENGERS, PATIENTS, RESTAURANT_BILLS

# SQL predicates that define the two groups in each survival rate comparison.
SURVIVAL_COMPARISONS = {
    "sex": ("sex = 'female'", "sex = 'male'"),
    "cabin": ("cabin IS NOT NULL", "cabin IS NULL"),
    "alone": ("sib_sp + parch = 0", "sib_sp + parch > 0"),
}


def age_rank_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run Mann-Whitney tests on age: female vs. male passengers, and diabetic vs. other patients."""
    return _filter_complete_comparisons(
        mann_whitney(count_values_by_arm(_read_ages(spark, source)), "a", "b")
    )


def age_ab_decisions(
    spark: SparkSession, source: str, *, level: float = 0.05
) -> DataFrame:
    """Run an A/B test for both age comparisons, choosing the test from normality and equal-variance checks."""
    stat_cols = (
        f"{stat}_{suffix}" for stat in ("n", "mean", "w", "normal_p") for suffix in "ab"
    )
    results = _filter_complete_comparisons(
        compare_two_arms(_read_ages(spark, source), "a", "b", level)
    ).fillna("none", ["test_name"])
    return results.select(
        "comparison",
        *stat_cols,
        "levene_f",
        "levene_p",
        "test_name",
        "statistic",
        "p_value",
        "reject",
    )


def survival_proportion_tests(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether survival rates differ by sex, by having a cabin and by travelling alone.

    For pre-aggregated counts, as in a conversion test, use `inference.proportions.with_proportion_test`.
    """
    counts = count_successes(
        read_table(spark, source, PASSENGERS), "survived", SURVIVAL_COMPARISONS
    )
    return with_proportion_test(counts).drop("successes_a", "successes_b")


def mean_intervals(
    spark: SparkSession, source: str, *, confidence: float = 0.95
) -> DataFrame:
    """Compute confidence intervals for the mean bill, tip, passenger age and fare."""
    bill_intervals = column_mean_intervals(
        read_table(spark, source, RESTAURANT_BILLS), ["total_bill", "tip"], confidence
    )
    return bill_intervals.union(
        column_mean_intervals(
            read_table(spark, source, PASSENGERS), ["age", "fare"], confidence
        )
    )


def box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for passenger age, fare and restaurant bill."""
    passenger_stats, bill_stats = run_concurrently(
        spark,
        lambda: box_plot_stats(read_table(spark, source, PASSENGERS), ["age", "fare"]),
        lambda: box_plot_stats(
            read_table(spark, source, RESTAURANT_BILLS), ["total_bill"]
        ),
    )
    return passenger_stats.union(bill_stats)


def resampled_means(
    spark: SparkSession,
    source: Source,
    *,
    samples: int = 10,
    size: int = 100,
    seed: int = 10,
) -> DataFrame:
    """Sample passenger ages repeatedly with replacement to show the sampling distribution of the mean."""
    population = (
        read_table(spark, source, PASSENGERS)
        .filter("age IS NOT NULL")
        .select("passenger_id", "age")
    )
    draws = sample_with_replacement(population, "passenger_id", samples, size, seed)
    sample_means = materialise(
        draws.groupBy("sample_no").agg(avg("age").alias("sample_mean"))
    )
    draws_with_means = lookup_join(draws, sample_means, ["sample_no"])
    draws_with_means = with_totals(
        draws_with_means, sample_means.selectExpr("avg(sample_mean) AS mean_of_means")
    )
    return with_totals(
        draws_with_means, population.selectExpr("avg(age) AS population_mean")
    )


def _read_ages(spark: SparkSession, source: str) -> DataFrame:
    passengers = read_table(spark, source, PASSENGERS).selectExpr(
        "'passenger_sex' AS comparison",
        "decode(sex, 'female', 'a', 'male', 'b') AS side",
        "age",
    )
    patients = read_table(spark, source, PATIENTS).selectExpr(
        "'patient_outcome'", "if(outcome = 1, 'a', 'b')", "age"
    )
    return select_observations(passengers.union(patients), "age", "side", "comparison")


def _filter_complete_comparisons(results: DataFrame) -> DataFrame:
    comparisons = local_table(
        results.sparkSession,
        [("passenger_sex",), ("patient_outcome",)],
        "experiment string",
    )
    all_results = comparisons.join(broadcast(results), "experiment", "left").fillna(
        0, ["n_a", "n_b", "u"]
    )
    return all_results.withColumnRenamed("experiment", "comparison")
