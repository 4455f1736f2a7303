"""The studentised range distribution, which has no closed form and no JVM implementation in Spark.

Q is the range of k standard normal values divided by an independent estimate S of their standard deviation.
The survival function of the unscaled range is tabulated once per k and then integrated over S. Both integrands
are smooth and decay quickly, so a uniform grid is accurate to about eight decimal places.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf

_STEPS_PER_UNIT = 256
_MAX_RANGE = 18
_NORMAL_INTEGRATION_LIMIT = 9
_SCALE_GRID_POINTS = 400
_BISECTION_STEPS = 42


def studentised_range_sf(
    q: Column | str, num_groups: Column | str, df: Column | str
) -> Column:
    """Return P(Q > q) for `num_groups` means and `df` degrees of freedom."""

    @pandas_udf("double")
    def studentised_range_sf_udf(
        q: pd.Series, num_groups: pd.Series, df: pd.Series
    ) -> pd.Series:
        return _evaluate_by_group_count(
            lambda tail, values: tail(values), q, num_groups, df
        )

    return studentised_range_sf_udf(q, num_groups, df)


def studentised_range_critical_value(
    alpha: float, num_groups: Column | str, df: Column | str
) -> Column:
    """Return the critical value q such that P(Q > q) = `alpha`."""

    @pandas_udf("double")
    def studentised_range_isf_udf(
        levels: pd.Series, num_groups: pd.Series, df: pd.Series
    ) -> pd.Series:
        return _evaluate_by_group_count(_invert_sf, levels, num_groups, df)

    return studentised_range_isf_udf(lit(alpha), num_groups, df)


def t_critical_value(alpha: float, df: Column | str) -> Column:
    """Return the critical value t such that P(|T| > t) = `alpha`, using Q = |T| * sqrt(2) for two means."""
    return studentised_range_critical_value(alpha, lit(2), df) / math.sqrt(2)


def _evaluate_by_group_count(
    evaluate: Callable, values: pd.Series, num_groups: pd.Series, df: pd.Series
) -> pd.Series:
    """Evaluate each distinct input once. Rows with a null, fewer than two groups or `df` below 1 return null."""
    inputs = pd.DataFrame(
        {"value": values, "groups": num_groups, "df": df}, dtype=float
    )
    result = pd.Series(np.nan, index=inputs.index)
    for group_count, rows in (
        inputs.dropna().query("groups >= 2 and df >= 1").groupby("groups")
    ):
        unique_inputs, inverse = np.unique(
            rows[["value", "df"]].to_numpy(), axis=0, return_inverse=True
        )
        result[rows.index] = evaluate(
            _build_sf(int(group_count), unique_inputs[:, 1]), unique_inputs[:, 0]
        )[inverse]
    return result


def _invert_sf(
    tail: Callable[[np.ndarray], np.ndarray], levels: np.ndarray
) -> np.ndarray:
    low = np.full(len(levels), 1e-4)
    high = np.full(len(levels), 1e7)
    for _ in range(_BISECTION_STEPS):
        middle = np.sqrt(low * high)
        too_low = tail(middle) > levels
        low = np.where(too_low, middle, low)
        high = np.where(too_low, high, middle)
    return np.sqrt(low * high)


def _build_sf(num_groups: int, df: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorised survival function that takes one q per element of `df`."""
    sf_table = _normal_range_sf(num_groups)
    log_scale = np.linspace(
        -22 / df - 5 / np.sqrt(df),
        np.log1p(8 / np.sqrt(df)),
        _SCALE_GRID_POINTS,
        axis=1,
    )
    weights = np.exp(df[:, None] * (log_scale - np.expm1(2 * log_scale) / 2))
    weights /= weights.sum(axis=1, keepdims=True)
    scale = np.exp(log_scale)

    def sf(q: np.ndarray) -> np.ndarray:
        position = np.minimum(q[:, None] * scale * _STEPS_PER_UNIT, len(sf_table) - 2)
        nearest = np.maximum(np.rint(position).astype(int), 1)
        left = sf_table[nearest - 1]
        centre = sf_table[nearest]
        right = sf_table[nearest + 1]
        offset = position - nearest
        interpolated = (
            centre
            + offset * ((right - left) + offset * (right - 2 * centre + left)) / 2
        )
        return np.clip((interpolated * weights).sum(axis=1), 0, 1)

    return sf


def _normal_range_sf(num_groups: int) -> np.ndarray:
    """Tabulate P(range of `num_groups` standard normals > w) for w in steps of 1 / `_STEPS_PER_UNIT`."""
    range_steps = _MAX_RANGE * _STEPS_PER_UNIT
    limit_steps = _NORMAL_INTEGRATION_LIMIT * _STEPS_PER_UNIT
    z = np.arange(-limit_steps - range_steps, limit_steps + 1) / _STEPS_PER_UNIT
    cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    max_indices = np.arange(range_steps, len(z), _STEPS_PER_UNIT // 8)
    density = np.exp(-(z[max_indices] ** 2) / 2)
    prob_within_range = (
        cdf[max_indices] - cdf[max_indices - np.arange(range_steps + 1)[:, None]]
    ) ** (num_groups - 1)
    return 1 - num_groups * prob_within_range @ density / density.sum()
