"""Helpers for small tables whose size is bounded by an argument or has been checked."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from tallywise.functions.sqltext import quote


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from literal rows, such as fitted parameters, that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], schema.names), schema
    )


def byte_size(df: DataFrame) -> int:
    """Estimate the in-memory size of a flat table in bytes. This scans `df`, so materialise it first."""
    size_exprs = [f"{8 * len(df.columns) + 16}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(8 * array_size({quote(field.name)}), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row `totals_df` to every row of `df`, using a scalar subquery instead of a join."""
    totals_struct = totals_df.select(struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_struct).select("*", "_totals.*").drop("_totals")
    )
