"""Pearson correlations over pairwise-complete (both non-null) observations."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import double_array_sql
from tallywise.plans.blocks import as_matrix, reduce_blocks
from tallywise.plans.bounded import local_table

# Round correlations before ranking or thresholding so that floating-point error does not break ties.
DECIMALS = 9
# Scatter this small relative to the sum of squares is rounding error, so the values are treated as constant.
NOISE_FLOOR = 1e-12


def pearson(x: str, y: str) -> Column:
    """Aggregate Pearson's r of two SQL expressions; null if either is constant, where `corr` would fail."""
    return expr(
        f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    )


@dataclass(frozen=True)
class Correlations:
    """Matrices of pairwise-complete row counts (`pairs`) and correlations (`r`, NaN where undefined)."""

    spark: SparkSession
    columns: list[str]
    pairs: np.ndarray
    r: np.ndarray

    def only(self, columns: Sequence[str]) -> "Correlations":
        """Return the correlations for a subset of columns."""
        indices = [self.columns.index(column) for column in columns]
        submatrix_index = np.ix_(indices, indices)
        return Correlations(
            self.spark,
            list(columns),
            self.pairs[submatrix_index],
            self.r[submatrix_index],
        )

    def strongest(self, target: str, n: int) -> list[str]:
        """Return the top `n` columns by absolute correlation with `target`, itself included; break ties by name."""
        target_corrs = (
            self.r[self.columns.index(target)] if target in self.columns else []
        )
        ranked = sorted(
            (-abs(r), column)
            for column, r in zip(self.columns, target_corrs)
            if not np.isnan(r)
        )
        return [column for _, column in ranked[:n]]

    def table(self) -> DataFrame:
        """Return a DataFrame with one row per ordered pair of columns."""
        rows = [
            (
                self.columns[i],
                self.columns[j],
                int(self.pairs[i, j]),
                None if np.isnan(r) else float(r),
            )
            for (i, j), r in np.ndenumerate(self.r)
        ]
        return local_table(
            self.spark,
            rows,
            "column_a string, column_b string, pairs long, correlation double",
        )

    def redundant(self, threshold: float) -> DataFrame:
        """Return the columns whose absolute correlation with any earlier column exceeds `threshold`."""
        rows = []
        for i, column in enumerate(self.columns):
            abs_corrs = np.nan_to_num(np.abs(self.r[i, :i]))
            if correlated_count := int((abs_corrs > threshold).sum()):
                max_index = int(abs_corrs.argmax())
                rows.append(
                    (
                        column,
                        correlated_count,
                        self.columns[max_index],
                        float(self.r[i, max_index]),
                    )
                )
        schema = "column_name string, partners int, strongest_partner string, correlation double"
        return local_table(self.spark, rows, schema)


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute the correlation matrix of `columns` in one scan, using matrix products on each Arrow batch."""
    zero_moments = (np.zeros((len(columns), len(columns))),) * 4
    vectors_df = df.selectExpr(f"{double_array_sql(columns)} AS row")
    count, _, scatter, co_moment = (
        reduce_blocks(vectors_df, _pairwise_moments, _merge_moments) or zero_moments
    )
    denom = np.sqrt(scatter * scatter.T)
    r = np.divide(
        (co_moment + co_moment.T) / 2,
        denom,
        out=np.full_like(denom, np.nan),
        where=denom > 0,
    )
    return Correlations(df.sparkSession, list(columns), count, np.round(r, DECIMALS))


def _pairwise_moments(batch: pa.RecordBatch) -> tuple:
    """Return count, mean, scatter (sum of squared deviations) and co-moment matrices for a batch.

    Entry [i, j] covers the rows where both columns are non-null; mean and scatter refer to column i.
    """
    values = as_matrix(batch["row"])
    not_null = ~np.isnan(values)
    shift = np.nan_to_num(
        np.sort(values, axis=0)[not_null.sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    shifted = np.where(not_null, values - shift, 0.0)
    weights = not_null.astype(float)
    count = weights.T @ weights
    total = shifted.T @ weights
    sum_squares = (shifted**2).T @ weights
    mean = total / np.maximum(count, 1)
    scatter = sum_squares - total * mean
    scatter[scatter <= NOISE_FLOOR * sum_squares] = 0
    return count, mean + shift[:, None], scatter, shifted.T @ shifted - total * mean.T


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge the results of `_pairwise_moments` for two sets of rows."""
    left_count, left_mean, left_scatter, left_co_moment = left
    right_count, right_mean, right_scatter, right_co_moment = right
    count = left_count + right_count
    right_fraction = right_count / np.maximum(count, 1)
    delta = right_mean - left_mean
    delta[
        np.abs(delta) <= NOISE_FLOOR * np.abs(left_mean).max(axis=1, keepdims=True)
    ] = 0
    weight = left_count * right_fraction
    scatter = left_scatter + right_scatter + delta**2 * weight
    co_moment = left_co_moment + right_co_moment + delta * delta.T * weight
    return count, left_mean + delta * right_fraction, scatter, co_moment
