"""Means and covariances over complete rows: the sufficient statistics for linear models and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallywise.functions.sqltext import array_sql, double_array_sql, quote
from tallywise.plans.blocks import as_matrix, reduce_blocks

# Beyond this many columns, one SQL aggregate per pair is slower than a matrix product.
MAX_SQL_COLUMNS = 5


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix. Adding two instances gives the moments of their combined rows."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.count

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, with 1 for constant columns to avoid division by zero."""
        stddev = np.sqrt(self.covariance.diagonal())
        return np.where(stddev > 0, stddev, 1.0)

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the columns at `indices`, in the given order."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            *_merge_moments(
                (self.count, self.mean, self.scatter),
                (other.count, other.mean, other.scatter),
            )
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute moments over the rows where all `columns` are non-null, or return None if there are none."""
    return grouped_moments(df.withColumn("_group", lit(0)), columns, "_group").get(0)


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[int, Moments]:
    """Compute `column_moments` per group in one pass, for a low-cardinality integer key such as a fold ID."""
    complete_df = df.dropna(subset=list(map(quote, columns)))
    if len(columns) > MAX_SQL_COLUMNS:
        return vector_moments(
            complete_df.selectExpr(
                f"{double_array_sql(columns)} AS _vector", quote(group_col)
            ),
            "_vector",
            group_col,
        )
    upper_indices = np.triu_indices(len(columns))
    means_sql = array_sql(f"avg({quote(column)})" for column in columns)
    cov_sql = array_sql(
        f"covar_pop({quote(columns[i])}, {quote(columns[j])})"
        for i, j in zip(*upper_indices)
    )
    moments_by_group = {}
    for key, count, mean, cov in (
        complete_df.groupBy(group_col)
        .agg(F.count("*"), expr(means_sql), expr(cov_sql))
        .collect()
    ):
        scatter = np.zeros((len(columns), len(columns)))
        scatter[upper_indices] = scatter.T[upper_indices] = np.array(cov) * count
        moments_by_group[key] = Moments(count, np.array(mean), scatter)
    return dict(sorted(moments_by_group.items()))


def vector_moments(
    df: DataFrame, vector_col: str, group_col: str
) -> dict[int, Moments]:
    """Compute `grouped_moments` for an array column that contains no nulls."""

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        values = as_matrix(batch[vector_col])
        group_keys = batch[group_col].to_numpy()
        return {
            int(key): _block_moments(values[group_keys == key])
            for key in np.unique(group_keys)
        }

    def merge(left: dict, right: dict) -> dict:
        return left | {
            key: _merge_moments(left[key], stats) if key in left else stats
            for key, stats in right.items()
        }

    moments_by_group = (
        reduce_blocks(df.select(vector_col, group_col), summarise_batch, merge) or {}
    )
    return {key: Moments(*moments_by_group[key]) for key in sorted(moments_by_group)}


def _block_moments(values: np.ndarray) -> tuple:
    # Subtract the first row so that the scatter of a constant column is exactly zero.
    shifted = values - values[0]
    mean = shifted.mean(axis=0)
    return len(values), values[0] + mean, (shifted - mean).T @ (shifted - mean)


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two (count, mean, scatter) tuples using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n_left, mean_left, scatter_left = left
    n_right, mean_right, scatter_right = right
    count = n_left + n_right
    delta = mean_right - mean_left
    scatter = (
        scatter_left
        + scatter_right
        + np.outer(delta, delta) * (n_left * n_right / count)
    )
    return count, mean_left + delta * (n_right / count), scatter
