"""Penalised maximum likelihood estimation over a DataFrame in a small number of passes.

Each pass sums the log-likelihood of all rows on a finite-difference stencil around the current
parameters, which gives the gradient and Hessian for a Newton step. The optimiser is warm-started
on a sample of a few thousand rows, since the first steps only need to get close to the optimum.
"""

import math
from collections.abc import Callable
from contextlib import suppress
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallywise.errors import ConvergenceError
from tallywise.functions.sqltext import double_array_sql
from tallywise.plans.blocks import as_matrix, reduce_blocks
from tallywise.plans.staging import cached

# Takes a matrix with one parameter set per row, then the data columns. Returns the total log-likelihood per set.
LogLikelihood = Callable[..., np.ndarray]

WARM_UP_ROWS = 4096
MAX_STEPS = 100
FINITE_DIFFERENCE_STEP = 2e-3
CONVERGENCE_TOLERANCE = 1e-11
MIN_CURVATURE = 1e-8


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute the element-wise log-gamma. Call it on the few distinct purchase counts, not on every row."""
    return np.vectorize(math.lgamma, otypes=[float])(values)


def maximise_likelihood(
    df: DataFrame,
    log_likelihood: LogLikelihood,
    num_params: int,
    penalty: float,
    max_steps: int = MAX_STEPS,
) -> tuple[list[float], float]:
    """Minimise `penalty` * sum(theta^2) - mean log-likelihood over positive theta; return theta and the minimum.

    The first column of `df` is the row weight. Raises `ConvergenceError` on failure.
    """

    def sum_block(points: np.ndarray, block: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.append(
                log_likelihood(np.exp(points), *block.T), block[:, 0].sum()
            )

    def objective(points: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return penalty * np.exp(2 * points).sum(axis=1) - totals[:-1] / totals[-1]

    with cached(df.selectExpr(f"{double_array_sql(df.columns)} AS row")) as rows_df:

        def full_objective(points: np.ndarray) -> np.ndarray:
            return objective(
                points,
                reduce_blocks(
                    rows_df, lambda batch: sum_block(points, as_matrix(batch["row"]))
                ),
            )

        sample = as_matrix(
            rows_df.orderBy(xxhash64("row")).limit(WARM_UP_ROWS).toArrow()["row"]
        )
        start = np.zeros(num_params)
        with suppress(ConvergenceError):
            start = _minimise_newton(
                lambda points: objective(points, sum_block(points, sample)),
                start,
                max_steps,
            )[0].clip(-5, 5)
        log_params, minimum = _minimise_newton(full_objective, start, max_steps)
    return np.exp(log_params).tolist(), minimum


def _minimise_newton(
    objective: Callable[[np.ndarray], np.ndarray], start: np.ndarray, max_steps: int
) -> tuple[np.ndarray, float]:
    best_point = start
    best_value = np.inf
    step = np.zeros(len(start))
    for _ in range(max_steps):
        value, gradient, hessian = _estimate_derivatives(objective, best_point + step)
        if not (
            np.isfinite(hessian).all() and value <= best_value + CONVERGENCE_TOLERANCE
        ):
            if not step.any():
                raise ConvergenceError(
                    "The likelihood is undefined for this data. Is the as-of date too early?"
                )
            step = step / 4
            continue
        best_point = best_point + step
        best_value = value
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), MIN_CURVATURE)
        )
        if -gradient @ step <= CONVERGENCE_TOLERANCE:
            return best_point + step, float(value + gradient @ step / 2)
        step = step / max(1.0, np.abs(step).max())
    raise ConvergenceError(
        f"The fit did not converge in {max_steps} steps; it stopped at {np.exp(best_point).tolist()}."
    )


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple:
    """Return the value, gradient and Hessian using central differences and a single call to `objective`."""
    ndim = len(point)
    basis = np.eye(len(point))
    pairs = list(combinations(range(ndim), 2))
    offsets = FINITE_DIFFERENCE_STEP * np.vstack(
        [basis, 2 * basis, *(basis[i] + basis[j] for i, j in pairs)]
    )
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:], 2)
    first_diffs = (forward - backward) / FINITE_DIFFERENCE_STEP
    second_diffs = (forward + backward - 2 * values[0]) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(second_diffs[:ndim])
    for (i, j), pair_diff in zip(pairs, second_diffs[2 * ndim :]):
        hessian[i, j] = hessian[j, i] = (
            pair_diff - second_diffs[i] - second_diffs[j]
        ) / 2
    return (
        values[0],
        (8 * first_diffs[:ndim] - first_diffs[ndim : 2 * ndim]) / 12,
        hessian,
    )
