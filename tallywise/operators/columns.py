"""Helpers for selecting and transforming multiple columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tallywise.functions.sqltext import quote


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns from SQL expressions in a single projection over the input columns."""
    projection = {column: quote(column) for column in df.columns} | dict(expressions)
    return df.selectExpr(
        *(
            f"{expression} AS {quote(column)}"
            for column, expression in projection.items()
        )
    )
