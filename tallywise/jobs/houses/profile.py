"""Exploratory data analysis and profiling jobs for the houses table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywise.jobs.houses.inputs import KEY, KEY_AND_LABEL, LABEL, read_houses
from tallywise.operators.columns import numeric_columns, string_columns
from tallywise.operators.correlation import correlate_columns
from tallywise.operators.encoding import fit_rare_encoder, rare_level_report
from tallywise.operators.missing import missing_report, null_correlations, null_patterns
from tallywise.operators.outliers import fit_fences
from tallywise.operators.profile import (
    infer_column_roles,
    describe_categorical,
    describe_numeric,
    head_and_tail_rows,
    find_continuous,
    table_profile,
)
from tallywise.plans.staging import run_concurrently, materialise
from tallywise.sources.readers import Source
from tallywise.sources.writers import export_csv, export_parquet


def profile_house_files(
    spark: SparkSession, source: str, *, test_files: str, output: str | None = None
) -> DataFrame:
    """Union the training and test CSV files by column name and profile every column.

    If `output` is set, also export the first and last three rows as `edge_houses.csv`.
    """
    houses = materialise(read_houses(spark, source, test_files))
    if output:
        export_csv(output, edge_houses=head_and_tail_rows(houses, KEY))
    return table_profile(houses)


def column_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each column as categorical, numeric or high-cardinality, and suggest an encoding."""
    return infer_column_roles(read_houses(spark, source))


def numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute moments, twelve exact quantiles and the coefficient of variation for each continuous column."""
    houses = read_houses(spark, source)
    numeric_cols = numeric_columns(houses, [KEY])
    continuous_cols, summary = run_concurrently(
        spark,
        lambda: find_continuous(houses, numeric_cols),
        lambda: describe_numeric(houses, numeric_cols),
    )
    return summary.filter(col("column_name").isin(continuous_cols))


def category_target_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency and sale price statistics for each level of each categorical column."""
    houses = read_houses(spark, source)
    return describe_categorical(
        houses, houses.drop(*KEY_AND_LABEL).columns, LABEL
    ).selectExpr(
        "column_name",
        "level_name",
        "rows AS house_count",
        "share_pct",
        "target_count AS priced",
        "bigint(bround(target_mean)) AS mean_price",
        "bigint(bround(target_median)) AS median_price",
    )


def rare_encode(
    spark: SparkSession,
    source: Source,
    *,
    share: float = 0.01,
    output: str | None = None
) -> DataFrame:
    """Group string levels with a relative frequency below `share` into `Rare`, and report each resulting level.

    If `output` is set, also write the full encoded table as `rare_encoded_houses`.
    """
    houses = read_houses(spark, source)
    encoder = fit_rare_encoder(houses, string_columns(houses), share)
    if output:
        export_parquet(output, rare_encoded_houses=encoder.transform(houses))
    report = rare_level_report(houses, encoder, LABEL)
    return report.withColumnsRenamed(
        {"rows": "house_count", "target_mean": "mean_price"}
    )


def outlier_report(
    spark: SparkSession, source: Source, *, low: float = 0.1, high: float = 0.9
) -> DataFrame:
    """Report outlier fences and counts for each continuous feature, using its `low` and `high` quantiles."""
    houses = read_houses(spark, source)
    numeric_cols = numeric_columns(houses, KEY_AND_LABEL)
    continuous_cols, fences = run_concurrently(
        spark,
        lambda: find_continuous(houses, numeric_cols),
        lambda: fit_fences(houses, numeric_cols, low, high, decimals=9),
    )
    return fences.only(continuous_cols).report(houses)


def missing_table(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing values in each column that contains nulls."""
    return missing_report(read_houses(spark, source))


def missing_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the houses for each combination of null columns."""
    return null_patterns(read_houses(spark, source)).withColumnRenamed(
        "rows", "house_count"
    )


def missing_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations between the columns' null indicators."""
    return null_correlations(read_houses(spark, source))


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of continuous columns, flagging the ten most correlated with sale price."""
    houses = read_houses(spark, source)
    numeric_cols = numeric_columns(houses, [KEY])
    continuous_cols, all_correlations = run_concurrently(
        spark,
        lambda: find_continuous(houses, numeric_cols),
        lambda: correlate_columns(houses, numeric_cols),
    )
    correlations = all_correlations.only(continuous_cols)
    top_cols = correlations.strongest(LABEL, 10)
    return correlations.table().withColumn(
        "in_top_ten", col("column_a").isin(top_cols) & col("column_b").isin(top_cols)
    )


def correlated_columns(
    spark: SparkSession, source: Source, *, threshold: float = 0.7
) -> DataFrame:
    """Find redundant columns that are highly correlated with an earlier column and could be dropped."""
    houses = read_houses(spark, source)
    return correlate_columns(houses, numeric_columns(houses, KEY_AND_LABEL)).redundant(
        threshold
    )
