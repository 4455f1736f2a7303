"""Read CSV files whose schema is not known in advance."""

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallywise.functions.sqltext import array_sql, literal
from tallywise.sources.readers import get_csv_read_options

_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_DECIMAL_PATTERN = literal(r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
# Indexed by the widest type rank in a column: null, integer, decimal, other text.
_INFERRED_TYPES = ("double", "bigint", "double", "string")


class InferredTable(NamedTuple):
    """Typed `rows` with columns c0, c1, ..., the row `count`, and each column's header name and null count."""

    rows: DataFrame
    count: int
    names: list[str]
    missing: list[int]


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str | os.PathLike
) -> InferredTable:
    """Read CSV files, inferring each column's type from all of its values.

    Empty fields and NA become null; all other text is preserved. Spark's built-in schema inference
    is avoided because it would also parse padded numbers, NaN, dates and booleans.
    """
    raw_df = spark.read.options(**get_csv_read_options(spark, multiline=True)).csv(
        os.fspath(path), enforceSchema=False
    )
    columns = [f"c{index}" for index in range(len(raw_df.columns))]
    strings_df = raw_df.toDF(*columns).selectExpr(
        *(f"if({c} IN ('', 'NA'), NULL, {c}) AS {c}" for c in columns)
    )
    type_rank_sql = f"""CASE WHEN field IS NULL THEN 0
        WHEN field RLIKE {_INTEGER_PATTERN} AND try_cast(field AS bigint) IS NOT NULL THEN 1
        WHEN field RLIKE {_DECIMAL_PATTERN} THEN 2 ELSE 3 END AS kind"""
    type_ranks_df = strings_df.selectExpr(
        f"posexplode({array_sql(columns)}) AS (at, field)"
    ).selectExpr("at", type_rank_sql)
    type_counts = [{0: 0} for _ in columns]
    for column_index, type_rank, count in (
        type_ranks_df.groupBy("at", "kind").count().collect()
    ):
        type_counts[column_index][type_rank] = count
    typed_df = strings_df.selectExpr(
        *(
            f"CAST({c} AS {_INFERRED_TYPES[max(counts)]}) AS {c}"
            for c, counts in zip(columns, type_counts)
        )
    )
    return InferredTable(
        typed_df,
        sum(type_counts[0].values()),
        raw_df.columns,
        [counts[0] for counts in type_counts],
    )
