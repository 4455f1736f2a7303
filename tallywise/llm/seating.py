"""Blocked Gibbs step for a Pitman-Yor Chinese restaurant process: resample all customers of a dish at once.

Predictions depend on a seating only through its table counts. A restaurant with T tables gets an auxiliary rate
d * Gamma(strength / d + T), which makes its dishes independent. The c customers of a dish then sit at t tables with
a probability proportional to S(c, t) * (rate * parent probability) ** t, where the generalised Stirling number
S(c, t) is the total weight of those seatings (Teh 2006).
"""

import numpy as np

from tallywise.llm.keyed_draws import Draws
from tallywise.llm.stirling import log_scaled_stirling, log_stirling

MAX_TABULATED_CUSTOMERS = 512
_CELLS_PER_BATCH = 1 << 17
_DISHES_PER_BATCH = 1 << 11


def sample_table_counts(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, draws: Draws
) -> np.ndarray:
    """Sample a table count for each dish, where `table_weight` is its restaurant's rate times its parent probability.

    Counts come from the exact conditional distribution. Dishes with up to `MAX_TABULATED_CUSTOMERS` customers use
    inverse transform sampling. Larger ones use rejection sampling, whose cost does not grow with the customer count.
    Each count depends only on its own dish and random draw.
    """
    table_weight = np.maximum(table_weight, np.finfo(np.float32).tiny)
    tables = np.minimum(customers, 1)
    log_table_weight = np.log(table_weight, dtype=np.float32)
    stirling = (
        log_stirling(discount, MAX_TABULATED_CUSTOMERS)
        .T[1:]
        .astype(np.float32, order="C")
    )
    pending = np.flatnonzero(customers > 1)
    for width in np.unique(
        np.geomspace(2, MAX_TABULATED_CUSTOMERS, 17).round().astype(int)
    ):
        in_bucket = customers[pending] <= width
        bucket = pending[in_bucket]
        pending = pending[~in_bucket]
        for dishes in np.array_split(
            bucket, len(bucket) * width // _CELLS_PER_BATCH + 1
        ):
            log_weights = stirling[:width].take(customers[dishes], 1)
            log_weights += np.outer(
                np.arange(width, dtype="f4"), log_table_weight[dishes]
            )
            cumulative = np.exp(
                np.maximum(log_weights - log_weights.max(axis=0), -60)
            ).cumsum(axis=0)
            tables[dishes] = 1 + (
                cumulative < draws[dishes].uniform().astype("f4") * cumulative[-1]
            ).sum(axis=0)
    for start in range(0, len(pending), _DISHES_PER_BATCH):
        dishes = pending[start : start + _DISHES_PER_BATCH]
        tables[dishes] = _rejection_sample_tables(
            customers[dishes],
            table_weight[dishes].astype(float),
            discount,
            draws[dishes],
        )
    return tables


def _rejection_sample_tables(
    customers: np.ndarray, table_weight: np.ndarray, discount: float, draws: Draws
) -> np.ndarray:
    """Sample table counts by rejection from a piecewise geometric envelope.

    The log weight is concave in the table count, so a chord is an upper bound everywhere except between its endpoints.
    Two chords that meet near the mean give an envelope of four geometric pieces, with about twice the target's mass.
    """

    def log_weight(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return log_scaled_stirling(
            customers[dishes], tables, discount
        ) + tables * np.log(table_weight[dishes])

    pending = np.arange(len(customers))
    low, middle, high = knots = _envelope_knots(customers, table_weight, discount)
    knot_log_weights = log_weight(np.tile(pending, 3), knots.ravel()).reshape(3, -1)
    slopes = np.tile(np.diff(knot_log_weights, axis=0) / np.diff(knots, axis=0), (2, 1))
    piece_ends = np.array([low, middle, high - 1, customers])
    sizes = np.diff(piece_ends, axis=0, prepend=0)
    modes = np.where(slopes > 0, piece_ends, piece_ends - sizes + 1)
    decay = np.maximum(np.abs(slopes), 1e-100)
    log_peaks = np.where(sizes > 0, slopes * (modes - middle), -np.inf)
    cumulative_mass = (
        np.exp(log_peaks - log_peaks.max(axis=0))
        * np.expm1(-decay * sizes)
        / np.expm1(-decay)
    ).cumsum(axis=0)

    tables, attempt = np.zeros(len(customers), np.int64), 0
    while len(pending):
        u_piece, u_offset, u_accept = (
            draws[pending].branch(attempt, stream).uniform() for stream in range(3)
        )
        piece = (
            cumulative_mass[:, pending] < u_piece * cumulative_mass[-1, pending]
        ).sum(axis=0), pending
        offsets = (
            -np.log1p(u_offset * np.expm1(-decay[piece] * sizes[piece])) / decay[piece]
        )
        offsets = np.minimum(offsets.astype(np.int64), sizes[piece] - 1)
        tables[pending] = proposal = modes[piece] + np.where(
            slopes[piece] > 0, -offsets, offsets
        )
        log_envelope = knot_log_weights[1, pending] + slopes[piece] * (
            proposal - middle[pending]
        )
        pending, attempt = (
            pending[np.log(u_accept) > log_weight(pending, proposal) - log_envelope],
            attempt + 1,
        )
    return tables


def _envelope_knots(
    customers: np.ndarray, table_weight: np.ndarray, discount: float
) -> np.ndarray:
    """Return three ascending table counts around the mean, one saddle-point standard deviation apart.

    The knots affect only the acceptance rate, not the sampled distribution.
    """
    log_odds = np.zeros(len(customers))
    for step in 40 / 2.0 ** np.arange(1, 45):
        odds = np.exp(log_odds)
        other_customers = table_weight * odds * (1 + odds) ** -discount
        log_odds += np.where(
            other_customers + (1 - discount) * odds < customers - 1, step, -step
        )
    mean = -table_weight / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = other_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    stddev = np.sqrt(
        np.maximum(mean - other_customers**2 / customer_variance, 1)
    ).round()
    middle = np.clip(1 + mean.round(), 2, customers - 1)
    return np.clip([middle - stddev, middle, middle + stddev], 1, customers).astype(
        np.int64
    )
