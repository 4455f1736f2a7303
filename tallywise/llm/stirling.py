"""Generalised Stirling numbers: S(c, t) is the total weight of the ways to seat c customers at t tables (Teh 2006).

Small values are computed by recurrence. In general, S(c, t) is a power series coefficient, with discount d:

    S(c, t) = (c - 1)! / (t - 1)! * [z^(c - 1)] ((1 - (1 - z)^d) / d)^(t - 1) * (1 - z)^(d - 1)

Cauchy's integral formula gives that coefficient at a cost that does not depend on c.
"""

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)
# In standard deviations from the integrand's peak. Beyond this, the integrand is smaller than the rounding error.
_INTEGRATION_LIMIT = 11


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Tabulate ln S(c, t) for c and t up to `max_customers`.

    In the recurrence, a new customer either opens a table or joins one with weight size - discount.
    """
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for customers in range(1, max_customers):
        previous_row = table[customers, 1 : customers + 1]
        table[customers + 1, 2 : customers + 2] = previous_row
        log_join_weights = previous_row + np.log(
            customers - discount * np.arange(1, customers + 1)
        )
        table[customers + 1, 1 : customers + 1] = np.logaddexp(
            table[customers + 1, 1 : customers + 1], log_join_weights
        )
    return table


def log_scaled_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ln(S(c, t) / (c - 1)!) for 1 <= t <= c.

    In s = -ln z the contour is a parabola through the saddle point, along which the integrand hardly oscillates.
    """
    customers = customers[:, None].astype(float)
    other_tables = tables[:, None] - 1.0
    saddle = np.ones_like(other_tables)
    for step in 20 / 2.0 ** np.arange(30):
        saddle *= np.exp(
            np.where(
                _tilted_moments(saddle, other_tables, discount)[0] > customers - 0.5,
                step,
                -step,
            )
        )
        np.minimum(saddle, 60, out=saddle)
    upper_limit = np.minimum(
        np.pi,
        _INTEGRATION_LIMIT
        / np.sqrt(_tilted_moments(saddle, other_tables, discount)[1]),
    )
    root = 1 + 0.25j * (_NODES + 1) * upper_limit / saddle
    contour = saddle * root**2
    log_one_minus_z = _log1mexp(-contour)
    log_integrand = (
        (customers - 1) * contour
        + other_tables * _log1mexp(discount * log_one_minus_z)
        + (discount - 1) * log_one_minus_z
    )
    log_peak = log_integrand.real.max(axis=1)
    integral = (
        (np.exp(log_integrand - log_peak[:, None]) * root).real * _WEIGHTS * upper_limit
    ).sum(axis=1) / (2 * np.pi)
    log_factorials = np.fromiter(map(math.lgamma, tables.tolist()), float, len(tables))
    return (
        log_peak + np.log(integral) - (tables - 1) * math.log(discount) - log_factorials
    )


def _tilted_moments(
    rate: np.ndarray, other_tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the series' exponents, weighted by their terms at z = exp(-rate)."""
    odds = 1 / np.expm1(rate)
    mean_size = discount * odds / np.expm1(discount * np.log1p(odds))
    first_table_mean = (1 - discount) * odds
    return (
        other_tables * mean_size + first_table_mean,
        other_tables * mean_size * np.maximum(1 + first_table_mean - mean_size, 0)
        + first_table_mean * (1 + odds),
    )


def _log1mexp(x: np.ndarray) -> np.ndarray:
    """Compute ln(1 - exp(x)) for complex x, without losing precision when exp(x) is near 0 or 1."""
    result, is_small = np.empty_like(x), x.real < -1
    exp_x = np.exp(x[is_small])
    result[is_small] = np.log1p(
        exp_x.real * (exp_x.real - 2) + exp_x.imag**2
    ) / 2 + 1j * np.angle(1 - exp_x)
    complement = -np.expm1(x[~is_small])
    result[~is_small] = np.log(np.abs(complement)) + 1j * np.angle(complement)
    return result
