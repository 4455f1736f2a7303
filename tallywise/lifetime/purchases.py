"""The BG/NBD model of repeat purchases and drop-out (Fader, Hardie and Lee 2005).

The input is a customer summary with `frequency`, `recency_weeks` (first to last purchase) and
`age_weeks` (first purchase to the as-of date).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, least, lit

from tallywise.errors import ConvergenceError
from tallywise.functions.sqltext import array_sql, literal
from tallywise.lifetime.likelihood import MAX_STEPS, log_gamma, maximise_likelihood
from tallywise.plans.blocks import as_lists

HISTORY_COLUMNS = ("frequency", "recency_weeks", "age_weeks")
MAX_SERIES_TERMS = 100_000


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD model: weekly purchase rates are Gamma(r, alpha); drop-out probability per purchase is Beta(a, b)."""

    customers: int
    r: float
    alpha: float
    a: float
    b: float
    objective: float

    def expected_purchases(self, horizons: Sequence[float]) -> Column:
        """Return an array column of each customer's expected purchases within each forecast horizon, in weeks."""

        @arrow_udf("array<double>")
        def expected_purchases(
            frequency: pa.Array, recency: pa.Array, age: pa.Array
        ) -> pa.Array:
            history = (
                column.to_numpy(zero_copy_only=False)[:, None]
                for column in (frequency, recency, age)
            )
            return as_lists(
                self._expectation(np.array(horizons, dtype=float), *history)
            )

        return expected_purchases(*HISTORY_COLUMNS)

    def calibration(self, summary: DataFrame, max_frequency: int = 7) -> DataFrame:
        """Return observed and expected customer counts per purchase count. The last bin is `max_frequency` or more."""
        probability_exprs = [self._chance_of(count) for count in range(max_frequency)]
        bin_exprs = [
            f"struct({count} AS purchases, sum(if(capped = {count}, count, 0)) AS observed,"
            f" sum(count * {f'p{count}' if count < max_frequency else 'greatest(1 - listed, 0)'}) AS expected)"
            for count in range(max_frequency + 1)
        ]
        return (
            summary.groupBy(
                least("frequency", lit(max_frequency)).alias("capped"), "age_weeks"
            )
            .count()
            .selectExpr(
                "*",
                *(
                    f"{expr} AS p{count}"
                    for count, expr in enumerate(probability_exprs)
                ),
            )
            .selectExpr(
                "*",
                f"{' + '.join(f'p{count}' for count in range(max_frequency))} AS listed",
            )
            .selectExpr(f"{array_sql(bin_exprs)} AS cells")
            .selectExpr("inline(cells)")
            .fillna(0)
        )

    def _expectation(
        self, weeks: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        """Evaluate equation 10 of the paper using Euler's transformation, which keeps terms small for frequent buyers.

        The factor 1 / (a - 1) is cancelled analytically, so the formula also holds at a = 1.
        """
        r = self.r
        alpha = self.alpha
        a = self.a
        b = self.b
        z = weeks / (alpha + age + weeks)
        c = a + b + x - 1
        series = term = (a + b - 1 - r) * z
        for n in range(1, MAX_SERIES_TERMS):
            term = term * ((a + b - 1 - r + n) * (a - 1 + n) / ((c + n) * (n + 1))) * z
            series = series + term
            if not (np.abs(term) > 1e-18 * np.abs(series)).any():
                break
        else:
            raise ConvergenceError(
                "The horizon is too long beside the customers' ages to sum their purchases."
            )
        log_one_minus_z = np.log1p(-z)
        power_term = (
            log_one_minus_z if a == 1 else np.expm1((a - 1) * log_one_minus_z) / (a - 1)
        )
        expected_if_active = (
            -c * power_term - np.exp((a - 1) * log_one_minus_z) * series
        )
        log_odds_inactive = _log_drop_out_odds(a, b, x) + (r + x) * np.log(
            (alpha + age) / (alpha + recency)
        )
        return expected_if_active * np.exp(-np.logaddexp(0, log_odds_inactive))

    def _chance_of(self, count: int) -> str:
        """Build the SQL for equation 8: the probability of exactly `count` purchases within `age_weeks`."""
        r = self.r
        a = self.a
        b = self.b
        age_ratio_sql = f"(age_weeks / ({literal(self.alpha)} + age_weeks))"

        def nbd_pmf_sql(n: int) -> str:
            coefficient = math.exp(
                math.lgamma(r + n) - math.lgamma(r) - math.lgamma(n + 1)
            )
            return f"{literal(coefficient)} * pow(1 - {age_ratio_sql}, {literal(r)}) * pow({age_ratio_sql}, {n})"

        survival_prob = math.prod((b + n) / (a + b + n) for n in range(count))
        probability_sql = f"{literal(float(survival_prob))} * {nbd_pmf_sql(count)}"
        if count:
            cdf_sql = " + ".join(nbd_pmf_sql(n) for n in range(count))
            probability_sql += f" + {literal(survival_prob * a / (b + count - 1))} * greatest(1 - ({cdf_sql}), 0)"
        return f"({probability_sql})"


def fit_purchase_model(
    summary: DataFrame, penalty: float = 0.001, max_steps: int = MAX_STEPS
) -> PurchaseModel:
    """Fit the BG/NBD model. Times are normalised by the maximum age while fitting; the penalty applies on that scale.

    Empty input returns a model with `customers` set to 0 and placeholder parameters.
    """
    num_customers, max_age = summary.agg(F.count("*"), F.max("age_weeks")).first()
    if not num_customers:
        return PurchaseModel(0, 1.0, 1.0, 1.0, 1.0, 0.0)
    time_scale = max_age if max_age > 0 else 1.0
    histories_df = summary.groupBy(*HISTORY_COLUMNS).count()
    scaled_df = histories_df.selectExpr(
        "count",
        "frequency",
        *(f"{name} / {literal(time_scale)} AS {name}" for name in HISTORY_COLUMNS[1:]),
    )
    (r, alpha, a, b), objective = maximise_likelihood(
        scaled_df, _log_likelihood, 4, penalty, max_steps
    )
    return PurchaseModel(num_customers, r, alpha * time_scale, a, b, objective)


def _log_likelihood(
    parameters: np.ndarray,
    weights: np.ndarray,
    x: np.ndarray,
    recency: np.ndarray,
    age: np.ndarray,
) -> np.ndarray:
    r, alpha, a, b = parameters.T[:, :, None]
    unique_x, inverse = np.unique(x, return_inverse=True)
    frequency_terms = log_gamma(r + unique_x) - log_gamma(r) + r * np.log(alpha)
    frequency_terms += (
        log_gamma(b + unique_x)
        - log_gamma(b)
        - log_gamma(a + b + unique_x)
        + log_gamma(a + b)
    )
    log_active = -(r + x) * np.log(alpha + age)
    log_inactive = _log_drop_out_odds(a, b, unique_x)[:, inverse] - (r + x) * np.log(
        alpha + recency
    )
    return (
        frequency_terms @ np.bincount(inverse, weights)
        + np.logaddexp(log_active, log_inactive) @ weights
    )


def _log_drop_out_odds(
    a: np.ndarray | float, b: np.ndarray | float, x: np.ndarray
) -> np.ndarray:
    """Return the log odds of drop-out, or -inf where x = 0, as drop-out requires at least one repeat purchase."""
    return np.where(x > 0, np.log(a / (b + np.maximum(x, 1) - 1)), -np.inf)
