"""Principal component analysis (PCA) of standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import linear_combination_sql
from tallywise.operators.moments import column_moments
from tallywise.operators.scaling import Scaler


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal axes as unit row vectors in descending order of variance, each with its largest loading positive."""

    scaler: Scaler
    variances: np.ndarray
    directions: np.ndarray

    def shares(self) -> list[tuple[int, float, float]]:
        """Return each component's number, explained variance ratio and cumulative ratio; empty if all variances are 0."""
        if not self.variances.any():
            return []
        cumulative = np.cumsum(self.variances)
        ratios = zip(
            (self.variances / cumulative[-1]).tolist(),
            (cumulative / cumulative[-1]).tolist(),
        )
        return [(number, *pair) for number, pair in enumerate(ratios, start=1)]

    def scores(self, n_components: int) -> dict[str, Column]:
        """Return columns `pc1`, `pc2`, ... that project each row onto the first `n_components` principal axes."""
        scaled = [self.scaler.scaled(column) for column in self.scaler.terms]
        return {
            f"pc{i + 1}": expr(linear_combination_sql(0, self.directions[i], scaled))
            for i in range(n_components)
        }


def fit_pca(df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
    """Fit the scaler and components in one scan, skipping rows with a missing value in any of `columns`."""
    moments = column_moments(df, columns)
    if moments is None:
        return PrincipalComponents(
            Scaler.of(columns, {}), np.zeros(len(columns)), np.eye(len(columns))
        )
    variances, eigenvectors = np.linalg.eigh(
        moments.covariance / np.outer(moments.deviation, moments.deviation)
    )
    components = eigenvectors.T[::-1]
    max_loading_idx = np.abs(components).round(12).argmax(axis=1)
    signs = np.sign(components[np.arange(len(columns)), max_loading_idx])
    scaler = Scaler.of(
        columns,
        dict(zip(columns, zip(moments.mean.tolist(), moments.deviation.tolist()))),
    )
    return PrincipalComponents(
        scaler, np.maximum(variances[::-1], 0), components * signs[:, None]
    )
