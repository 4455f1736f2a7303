"""Detect, cap and remove outliers using quantile-based (Tukey) fences. Nulls are never outliers."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import double_array_sql, literal, literals, quote
from tallywise.operators.checks import require_empty
from tallywise.operators.columns import with_expressions
from tallywise.operators.quantiles import column_quantiles

FENCE_FACTOR = 1.5


@dataclass(frozen=True)
class Fences:
    """Inclusive lower and upper bounds per column; values outside them are outliers."""

    limits: dict[str, tuple[float, float]]

    @classmethod
    def from_quantiles(
        cls, quantiles: Mapping[str, Sequence[float]], decimals: int | None = None
    ) -> "Fences":
        """Build fences 1.5 times the interquantile range beyond each column's first and last quantile."""
        limits = {}
        for column, (low, *_, high) in quantiles.items():
            bounds = (
                low - FENCE_FACTOR * (high - low),
                high + FENCE_FACTOR * (high - low),
            )
            limits[column] = (
                bounds
                if decimals is None
                else (round(bounds[0], decimals), round(bounds[1], decimals))
            )
        return cls(limits)

    def only(self, columns: Iterable[str]) -> "Fences":
        """Return the fences for a subset of columns."""
        return Fences(
            {column: self.limits[column] for column in columns if column in self.limits}
        )

    def is_outlier(self, *columns: str) -> Column:
        """Return a predicate for whether any of `columns` (default: all fitted) is strictly outside its fences."""
        limits = self.only(columns).limits if columns else self.limits
        conditions = [
            f"{quote(c)} < {literal(low)} OR {quote(c)} > {literal(high)}"
            for c, (low, high) in limits.items()
        ]
        return expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")

    def capped(self, column: str, upper_only: bool = False) -> str:
        """Build SQL that casts `column` to double and clips it to its fences."""
        value_sql = f"double({quote(column)})"
        if column not in self.limits:
            return value_sql
        low, high = self.limits[column]
        lower_clipped_sql = (
            value_sql if upper_only else f"greatest({value_sql}, {literal(low)})"
        )
        return f"if({quote(column)} IS NULL, NULL, least({lower_clipped_sql}, {literal(high)}))"

    def cap(self, df: DataFrame, upper_only: bool = False) -> DataFrame:
        """Clip every fitted column to its fences."""
        return with_expressions(
            df, {column: self.capped(column, upper_only) for column in self.limits}
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows without outliers and rows with at least one."""
        return df.filter(~self.is_outlier()), df.filter(self.is_outlier())

    def report(self, df: DataFrame) -> DataFrame:
        """Report each column's fences and the number of values below and above them."""
        lower_sql, upper_sql = (
            f"CAST({literals(bounds[i] for bounds in self.limits.values())} AS array<double>)[at]"
            for i in (0, 1)
        )
        return (
            df.selectExpr(f"posexplode({double_array_sql(self.limits)}) AS (at, value)")
            .groupBy("at")
            .agg(
                expr(f"count_if(value < {lower_sql}) AS below"),
                expr(f"count_if(value > {upper_sql}) AS above"),
            )
            .selectExpr(
                f"string({literals(self.limits)}[at]) AS column_name",
                f"{lower_sql} AS lower_fence",
                f"{upper_sql} AS upper_fence",
                "below",
                "above",
                "below + above > 0 AS has_outliers",
            )
        )

    def require_inside(self, df: DataFrame) -> None:
        """Raise `DataCheckError` if `df` contains an outlier."""
        if self.limits:
            require_empty(
                df.filter(self.is_outlier()).select(*map(quote, self.limits)),
                "Outliers remain",
            )


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    lower_q: float = 0.25,
    upper_q: float = 0.75,
    decimals: int | None = None,
) -> Fences:
    """Fit fences from the exact `lower_q` and `upper_q` quantiles, skipping columns with no non-null values."""
    return Fences.from_quantiles(
        column_quantiles(df, columns, [lower_q, upper_q]), decimals
    )
