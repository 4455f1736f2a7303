"""Column profiling and summary statistics for bar charts, histograms and box plots."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, inline, lit

from tallywise.functions.sqltext import (
    array_sql,
    double_array_sql,
    literal,
    literals,
    quote,
)
from tallywise.operators.census import Levels, find_low_cardinality, value_counts
from tallywise.operators.columns import numeric_columns, string_columns
from tallywise.operators.missing import null_counts
from tallywise.operators.outliers import Fences
from tallywise.operators.quantiles import (
    column_quantiles,
    order_statistics,
    quantile_ranks,
)
from tallywise.operators.ranking import group_quantiles
from tallywise.plans.bounded import local_table
from tallywise.plans.staging import run_concurrently, repartition_across_cores

# Numeric columns with fewer distinct values than this are treated as categorical.
MIN_CONTINUOUS_VALUES = 10
# String columns with more distinct values than this are treated as high-cardinality rather than categorical.
MAX_CATEGORY_LEVELS = 20
MAX_ONE_HOT_LEVELS = 10

PROFILE_QUANTILES = (0, 0.05, 0.5, 0.95, 0.99, 1)
SUMMARY_QUANTILES = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
SKETCH_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def find_categorical(df: DataFrame, columns: Sequence[str]) -> dict[str, Levels]:
    """Return the levels of the string and numeric `columns` whose cardinality is low enough to be categorical."""
    candidates = find_low_cardinality(df, columns, MAX_CATEGORY_LEVELS)
    return {
        c: levels
        for c, levels in candidates.items()
        if levels.is_text or levels.distinct < MIN_CONTINUOUS_VALUES
    }


def find_continuous(df: DataFrame, numeric_cols: Sequence[str]) -> list[str]:
    """Return the numeric columns that have enough distinct values to be treated as continuous."""
    categorical = find_low_cardinality(df, numeric_cols, MIN_CONTINUOUS_VALUES - 1)
    return [column for column in numeric_cols if column not in categorical]


def table_profile(
    df: DataFrame, probs: Sequence[float] = PROFILE_QUANTILES
) -> DataFrame:
    """Report each column's position, data type, row count and null count, plus exact quantiles if it is numeric."""
    quantiles = column_quantiles(df, numeric_columns(df), probs)
    stats_df = local_table(
        df.sparkSession,
        [
            (column, dtype, *quantiles.get(column, [None] * len(probs)))
            for column, dtype in df.dtypes
        ],
        f"column_name string, data_type string, {_quantile_schema(probs)}",
    )
    return (
        null_counts(df)
        .join(broadcast(stats_df), "column_name")
        .select(
            "column_name",
            "column_no",
            "data_type",
            "total_rows",
            "missing",
            *map(_quantile_name, probs),
        )
    )


def head_and_tail_rows(df: DataFrame, sort_key: str, n: int = 3) -> DataFrame:
    """Return the first and last `n` rows by `sort_key`, labelled in the `edge` column."""
    head_df = df.orderBy(sort_key).limit(n).withColumn("edge", lit("first"))
    return head_df.union(
        df.orderBy(desc(sort_key)).limit(n).withColumn("edge", lit("last"))
    )


def approx_profile(
    df: DataFrame,
    numeric_cols: Sequence[str],
    probs: Sequence[float] = SKETCH_QUANTILES,
) -> DataFrame:
    """Profile every column in one scan using sketches.

    Null counts are exact, distinct counts are within about 1%, and quantiles of `numeric_cols` have a
    rank error of at most 0.02%.
    """

    def build_stats_sql(column: str) -> str:
        col = quote(column)
        distinct_sql = f"hll_sketch_estimate(hll_sketch_agg(if({col} IS NULL, NULL, xxhash64({col})), 15))"
        sketch_sql = (
            f"percentile_approx(double({col}), {literals(probs)}, 5000)"
            if column in numeric_cols
            else "NULL"
        )
        return (
            f"struct({literal(column)} AS column_name, count({col}) AS present, count(*) - count({col}) AS missing,"
            f" {distinct_sql} AS distinct_values, CAST({sketch_sql} AS array<double>) AS quantiles)"
        )

    stats_df = df.selectExpr(
        f"{array_sql(map(build_stats_sql, df.columns))} AS facts"
    ).selectExpr("inline(facts)")
    quantile_exprs = (
        f"quantiles[{i}] AS {_quantile_name(prob)}" for i, prob in enumerate(probs)
    )
    return stats_df.selectExpr(
        "column_name", "present", "missing", "distinct_values", *quantile_exprs
    )


def infer_column_roles(
    df: DataFrame,
    min_continuous: int = MIN_CONTINUOUS_VALUES,
    max_levels: int = MAX_CATEGORY_LEVELS,
) -> DataFrame:
    """Report each column's exact distinct count, inferred role and recommended encoder."""
    string_cols = string_columns(df)
    metadata_df = local_table(
        df.sparkSession,
        [
            (index, column, column in string_cols)
            for index, column in enumerate(df.columns)
        ],
        "column_no int, column_name string, is_text boolean",
    )
    value_counts_df = value_counts(df, df.columns).dropna(
        how="all", subset=["text", "whole", "real"]
    )
    cardinality_df = value_counts_df.groupBy("column_no").agg(F.count("*").alias("n"))
    return (
        metadata_df.join(broadcast(cardinality_df), "column_no", "left")
        .fillna({"n": 0})
        .selectExpr(
            "column_name",
            "n AS distinct_values",
            f"""CASE WHEN is_text THEN if(n > {max_levels}, 'high_cardinality', 'categorical')
                ELSE if(n < {min_continuous}, 'numeric_categorical', 'numeric') END AS column_role""",
            f"""CASE WHEN is_text AND n = 2 THEN 'label'
                WHEN n BETWEEN 3 AND {MAX_ONE_HOT_LEVELS} THEN 'one_hot' ELSE 'none' END AS encoder""",
        )
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = SUMMARY_QUANTILES,
    cv_threshold_pct: float = 35,
) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quantiles and coefficient of variation per non-empty column."""
    quantiles_df = local_table(
        df.sparkSession,
        [
            (columns.index(c), c, *values)
            for c, values in column_quantiles(df, columns, probs).items()
        ],
        f"at int, column_name string, {_quantile_schema(probs)}",
    )
    aggregations = {
        "n": "count",
        "mean": "avg",
        "std": "stddev_samp",
        "minimum": "min",
        "maximum": "max",
    }
    return (
        _unpivot(df, columns)
        .groupBy("at")
        .agg(
            *(
                expr(f"{function}(value) AS {name}")
                for name, function in aggregations.items()
            )
        )
        .join(broadcast(quantiles_df), "at")
        .select(
            "column_name",
            "n",
            "mean",
            "std",
            "minimum",
            *map(_quantile_name, probs),
            "maximum",
        )
        .withColumn("variation_pct", expr("try_divide(100 * std, mean)"))
        .withColumn("dispersed", F.col("variation_pct") > cv_threshold_pct)
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Report row count, percentage, and target mean and median for each level of the categorical `columns`."""
    categories = {
        column: levels
        for column, levels in find_categorical(df, columns).items()
        if levels.distinct
    }
    all_levels = [
        (column, value, levels)
        for column, levels in categories.items()
        for value in levels.values
    ]
    # Each level has its own series of target values, identified by its index in `all_levels`.
    offsets_sql = literals(
        accumulate((levels.distinct for levels in categories.values()), initial=0)
    )
    levels_sql = array_sql(
        f"CAST({literals(levels.values)} AS array<string>)"
        for levels in categories.values()
    )
    values_sql = array_sql(f"string({quote(column)})" for column in categories)
    position_sql = (
        f"array_position(CAST({levels_sql} AS array<array<string>>)[at], string(name))"
    )
    series_df = (
        repartition_across_cores(df.dropna(subset=[quote(target)]))
        .selectExpr(
            f"posexplode({values_sql}) AS (at, name)",
            f"double({quote(target)}) AS value",
        )
        .selectExpr(f"{offsets_sql}[at] + {position_sql} - 1 AS series", "value")
    )
    means, order_stats = run_concurrently(
        df.sparkSession,
        lambda: dict(series_df.groupBy("series").avg("value").collect()),
        lambda: order_statistics(
            series_df, len(all_levels), lambda _, count: quantile_ranks(count, [0.5])
        ),
    )
    rows = []
    for i, (column, value, levels) in enumerate(all_levels):
        target_stats = (
            (order_stats[i].count, means[i], order_stats[i].quantile(0.5))
            if i in order_stats
            else None
        )
        share_pct = 100 * levels.counts[value] / levels.rows
        rows.append(
            (
                column,
                str(value),
                levels.counts[value],
                share_pct,
                *(target_stats or (0, None, None)),
            )
        )
    return local_table(
        df.sparkSession,
        rows,
        "column_name string, level_name string, rows long, share_pct double,"
        " target_count long, target_mean double, target_median double",
    )


def means_by_class(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute each column's mean per class, along with the class's row count and percentage of all rows."""
    means = array_sql(
        f"struct({literal(c)} AS column_name, avg(double({quote(c)})) AS mean)"
        for c in columns
    )
    stats_df = (
        df.dropna(subset=[label])
        .groupBy(label)
        .agg(F.count("*").alias("rows"), expr(means).alias("means"))
    )
    share_pct = F.col("rows") * 100 / df.groupBy().count().scalar()
    return stats_df.withColumn("share_pct", share_pct).select(
        label, "rows", "share_pct", inline("means")
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count values in equal-width bins from each column's minimum to its maximum, including empty bins."""
    long_df = _unpivot(df, columns)
    ranges = long_df.groupBy("at").agg(
        expr("min(value) - if(min(value) = max(value), 0.5D, 0) AS low"),
        expr("max(value) + if(min(value) = max(value), 0.5D, 0) AS high"),
    )
    # Add 5e-10 so that a value just below a bin edge due to floating-point error falls in the upper bin.
    bin_no = (
        f"least(1 + int(floor({bins} * (value - low) / (high - low) + 5e-10)), {bins})"
    )
    binned = long_df.join(broadcast(ranges), "at").selectExpr(
        "at", "low", "high", f"{bin_no} AS bin_no", "1 AS hit"
    )
    return (
        binned.union(
            ranges.selectExpr("at", "low", "high", f"explode(sequence(1, {bins}))", "0")
        )
        .groupBy("at", "low", "high", "bin_no")
        .agg(F.sum("hit").alias("value_count"))
        .selectExpr(
            f"{literals(columns)}[at] AS column_name",
            "bin_no",
            f"low + (high - low) * (bin_no - 1) / {bins} AS lower_edge",
            f"low + (high - low) * bin_no / {bins} AS upper_edge",
            "value_count",
        )
    )


def box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the extreme values within the fences) and outlier count per non-empty column."""
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = Fences.from_quantiles(quartiles, decimals=9)
    quartiles_df = local_table(
        df.sparkSession,
        [
            (columns.index(column), column, *values, *fences.limits[column])
            for column, values in quartiles.items()
        ],
        "at int, column_name string, q1 double, median double, q3 double, low double, high double",
    )
    inlier_filter = "FILTER (WHERE value >= low AND value <= high)"
    return (
        _unpivot(df, columns)
        .join(broadcast(quartiles_df), "at")
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            expr("count(*) AS n"),
            expr(f"min(value) {inlier_filter} AS lower_whisker"),
            expr(f"max(value) {inlier_filter} AS upper_whisker"),
            expr("count_if(value < low OR value > high) AS outliers"),
        )
        .select(
            "column_name",
            "n",
            "q1",
            "median",
            "q3",
            "lower_whisker",
            "upper_whisker",
            "outliers",
        )
    )


def describe_groups(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str], median: bool = False
) -> DataFrame:
    """Compute count, mean, min, max, sum and optionally the exact median per group and column."""
    keys = [*group_by, "column_name"]
    long_df = df.selectExpr(
        *group_by, f"posexplode({double_array_sql(columns)}) AS (at, value)"
    )
    long_df = long_df.withColumn("column_name", expr(f"{literals(columns)}[at]"))
    aggregations = {
        "n": "count",
        "mean": "avg",
        "minimum": "min",
        "maximum": "max",
        "total": "sum",
    }
    summary = long_df.groupBy(*keys).agg(
        *(expr(f"{f}(value) AS {name}") for name, f in aggregations.items())
    )
    return (
        summary.join(
            group_quantiles(long_df, "value", keys, {"median": 0.5}), keys, "left"
        )
        if median
        else summary
    )


def _unpivot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"posexplode({double_array_sql(columns)}) AS (at, value)"
    ).filter("value IS NOT NULL")


def _quantile_name(share: float) -> str:
    return f"q{round(100 * share):02d}"


def _quantile_schema(probs: Sequence[float]) -> str:
    return ", ".join(f"{_quantile_name(prob)} double" for prob in probs)
