"""Standard, robust and min-max scaling of plain columns.

These are implemented as expressions rather than MLlib stages, whose scalers use the sample standard
deviation and approximate quantiles, map a constant column to 0.5, and cannot propagate nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import (
    array_sql,
    double_array_sql,
    literal,
    literals,
    quote,
)
from tallywise.operators.columns import with_expressions
from tallywise.operators.quantiles import column_quantiles

_STANDARD_SCALING_SQL = (
    "if(min(value) = max(value), min(value), avg(value))",
    "if(min(value) = max(value), 0, stddev_pop(value))",
)


@dataclass(frozen=True)
class Scaler:
    """Per-column `(centre, scale)` parameters of the transform x -> (x - centre) / scale."""

    terms: dict[str, tuple[float, float]]

    @classmethod
    def of(
        cls, columns: Sequence[str], params: Mapping[str, tuple[float, float]]
    ) -> "Scaler":
        """Create a scaler, replacing a zero scale with 1 and leaving columns missing from `params` unscaled."""
        column_params = {column: params.get(column, (0.0, 1.0)) for column in columns}
        return cls(
            {
                column: (centre, scale or 1.0)
                for column, (centre, scale) in column_params.items()
            }
        )

    def only(self, columns: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to `columns`."""
        return Scaler({column: self.terms[column] for column in columns})

    def scaled(self, column: str) -> str:
        """Return the SQL expression for the scaled column."""
        centre, scale = self.terms[column]
        return f"((double({quote(column)}) - {literal(centre)}) / {literal(scale)})"

    def point(self) -> Column:
        """Return all scaled columns as a single array column."""
        return expr(array_sql(map(self.scaled, self.terms)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Return `df` with the fitted columns replaced by their scaled values."""
        return with_expressions(
            df, {column: self.scaled(column) for column in self.terms}
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        """Apply the inverse of `transform`."""
        return with_expressions(
            df,
            {
                c: f"{quote(c)} * {literal(scale)} + {literal(centre)}"
                for c, (centre, scale) in self.terms.items()
            },
        )


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler using the mean and population standard deviation. Constant columns map to exactly 0."""
    return _fit_scaler(df, columns, *_STANDARD_SCALING_SQL)


def standardised_array(df: DataFrame, column: str, length: int) -> Column:
    """Standardise each of the `length` elements of an array column. Constant elements and nulls map to 0."""
    params_by_index = _compute_scaling_params(df, quote(column), *_STANDARD_SCALING_SQL)
    # Round to 13 significant digits to mask floating-point differences caused by summation order.
    rounded_params = [
        [float(f"{param:.13g}") for param in params_by_index.get(i, (0, 0))]
        for i in range(length)
    ]
    centres, scales = map(literals, zip(*rounded_params))
    return expr(
        f"transform({quote(column)}, (x, at) -> coalesce(try_divide(x - {centres}[at], {scales}[at]), 0D))"
    )


def fit_minmax_scaler(
    df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 1.0
) -> Scaler:
    """Fit a scaler that maps each column's minimum to `low` and maximum to `high`. Constant columns map to `low`."""
    scale_sql = f"if(min(value) = max(value), 1, max(value) - min(value)) / {literal(high - low)}"
    return _fit_scaler(
        df, columns, f"min(value) - {literal(low)} * {scale_sql}", scale_sql
    )


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that centres on the exact median and divides by the interquartile range."""
    quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    return Scaler.of(
        columns,
        {column: (median, q3 - q1) for column, (q1, median, q3) in quartiles.items()},
    )


def _fit_scaler(
    df: DataFrame, columns: Sequence[str], centre_sql: str, scale_sql: str
) -> Scaler:
    params_by_index = _compute_scaling_params(
        df, double_array_sql(columns), centre_sql, scale_sql
    )
    return Scaler.of(
        columns, {columns[i]: params for i, params in params_by_index.items()}
    )


def _compute_scaling_params(
    df: DataFrame, array: str, centre_sql: str, scale_sql: str
) -> dict[int, tuple[float, float]]:
    values_df = df.selectExpr(f"posexplode({array}) AS (at, value)").filter(
        "value IS NOT NULL"
    )
    rows = values_df.groupBy("at").agg(expr(centre_sql), expr(scale_sql)).collect()
    return {i: (centre, scale) for i, centre, scale in rows}
