"""Missing-value reports. Only nulls count as missing; empty strings do not."""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallywise.functions.sqltext import array_sql, literal, literals, quote
from tallywise.operators.ranking import top_rows
from tallywise.plans.blocks import as_matrix, reduce_blocks
from tallywise.plans.bounded import local_table


def null_counts(df: DataFrame) -> DataFrame:
    """Count non-null and null values per column, with table-wide totals of rows, nulls and complete rows."""
    is_complete_sql = " AND ".join(
        f"{quote(column)} IS NOT NULL" for column in df.columns
    )
    totals_df = df.selectExpr(
        f"{array_sql(f'count({quote(column)})' for column in df.columns)} AS counts",
        "count(*) AS total_rows",
        f"count_if({is_complete_sql}) AS complete_rows",
    )
    return totals_df.selectExpr("*", "posexplode(counts) AS (at, present)").selectExpr(
        f"{literals(df.columns)}[at] AS column_name",
        "at + 1 AS column_no",
        "present",
        "total_rows - present AS missing",
        "total_rows",
        "aggregate(counts, 0L, (nulls, n) -> nulls + total_rows - n) AS total_missing",
        "complete_rows",
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Rank the columns that contain nulls by descending null count, with the percentage to two decimals."""
    missing_df = null_counts(df).filter("missing > 0")
    exact_pct_sql = (
        "CAST(100 * missing AS decimal(20)) / CAST(total_rows AS decimal(17))"
    )
    return top_rows(
        missing_df, [desc("missing"), "column_name"], len(df.columns)
    ).selectExpr(
        "column_name",
        "place",
        "missing",
        "present",
        f"double(bround({exact_pct_sql}, 2)) AS missing_pct",
        "total_missing",
        "complete_rows",
    )


def target_by_missing(df: DataFrame, target: str) -> DataFrame:
    """For each column with nulls, compute the row count and target mean of its null and non-null rows."""
    agg_exprs = [
        f"struct({flag} AS is_missing, count_if(gap = {flag}) AS rows, avg(y) FILTER (WHERE gap = {flag}) AS target_mean)"
        for flag in (True, False)
    ]
    return (
        df.selectExpr(
            f"posexplode({_null_flags_sql(df.columns)}) AS (at, gap)",
            f"{quote(target)} AS y",
        )
        .groupBy("at")
        .agg(expr(array_sql(agg_exprs)).alias("sides"))
        .filter("sides[0].rows > 0")
        .selectExpr(f"{literals(df.columns)}[at] AS column_name", "inline(sides)")
        .filter("rows > 0")
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each combination of null columns."""
    flags_sql = ", ".join(
        f"if({quote(column)} IS NULL, '1', '0')" for column in df.columns
    )
    null_columns_sql = f"filter({literals(df.columns)}, (name, at) -> substr(pattern, at + 1, 1) = {literal('1')})"
    return (
        df.groupBy(expr(f"concat({flags_sql})").alias("pattern"))
        .count()
        .selectExpr(f"{null_columns_sql} AS names", "count AS rows")
        .selectExpr(
            "array_join(names, ',') AS missing_columns",
            "size(names) AS missing_count",
            "rows",
        )
    )


def null_correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson's r between the null indicators of each pair of partially null columns."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        flags = np.column_stack([as_matrix(batch["flags"]), np.ones(batch.num_rows)])
        return (flags.T @ flags).astype(np.int64)

    cooccurrences = reduce_blocks(
        df.selectExpr(f"{_null_flags_sql(df.columns)} AS flags"), count_cooccurrences
    )
    pairs = []
    if cooccurrences is not None:
        *nulls, n = cooccurrences.diagonal().tolist()
        for i, j in combinations(
            [index for index, count in enumerate(nulls) if 0 < count < n], 2
        ):
            both_null = int(cooccurrences[i, j])
            denom = math.sqrt(nulls[i] * (n - nulls[i]) * nulls[j] * (n - nulls[j]))
            pairs.append(
                (
                    df.columns[i],
                    df.columns[j],
                    both_null,
                    round((n * both_null - nulls[i] * nulls[j]) / denom, 9),
                )
            )
    schema = "column_a string, column_b string, both_missing long, correlation double"
    return local_table(df.sparkSession, pairs, schema)


def _null_flags_sql(columns: Sequence[str]) -> str:
    return array_sql(f"{quote(column)} IS NULL" for column in columns)
