"""The Gamma-Gamma model of order value (Fader and Hardie 2013).

The input is a customer summary with `frequency` and `monetary` (mean order value).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import literal
from tallywise.lifetime.likelihood import MAX_STEPS, log_gamma, maximise_likelihood


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma model: order values are Gamma with shape p and a rate that is Gamma(q, v) across customers."""

    customers: int
    p: float
    q: float
    v: float
    objective: float

    def expected_order_value(self) -> Column:
        """Return the customer's mean order value shrunk towards the population mean, more so with fewer orders."""
        p = literal(self.p)
        q = literal(self.q)
        v = literal(self.v)
        return expr(
            f"try_divide({p} * ({v} + frequency * monetary), {p} * frequency + {q} - 1)"
        )


def fit_spend_model(
    summary: DataFrame, penalty: float = 0.01, max_steps: int = MAX_STEPS
) -> SpendModel:
    """Fit the Gamma-Gamma model on customers with positive `frequency` and `monetary`.

    If there are none, return a model with `customers` set to 0 and placeholder parameters.
    """
    buyers_df = summary.filter("frequency > 0 AND monetary > 0").selectExpr(
        "1 AS weight", "frequency", "monetary"
    )
    num_customers = buyers_df.count()
    if not num_customers:
        return SpendModel(0, 1.0, 1.0, 1.0, 0.0)
    parameters, objective = maximise_likelihood(
        buyers_df, _log_likelihood, 3, penalty, max_steps
    )
    return SpendModel(num_customers, *parameters, objective)


def _log_likelihood(
    parameters: np.ndarray, weights: np.ndarray, x: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    p, q, v = parameters.T[:, :, None]
    unique_x, inverse = np.unique(x, return_inverse=True)
    frequency_terms = (
        log_gamma(p * unique_x + q)
        - log_gamma(p * unique_x)
        - log_gamma(q)
        + q * np.log(v)
    )
    customer_terms = (
        -p * x * np.log1p(v / (x * mean)) - q * np.log(x * mean + v) - np.log(mean)
    )
    return frequency_terms @ np.bincount(inverse, weights) + customer_terms @ weights
