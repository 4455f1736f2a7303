"""The exact Mann-Whitney U distribution for a small sample against one of any size, assuming no ties.

The number of arrangements of m values among n others with U <= u is the coefficient of q^u in the product over
i = 1..m of (1 - q^(n + i)) / (1 - q^i), divided by 1 - q. Expanding that series would take memory that grows with n.
Repeatedly halving the target exponent (Bostan and Mori 2021) stores only a few hundred integers instead.
"""

import functools
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def count_arrangements_up_to(u: int, n_small: int, n_large: int) -> int:
    """Count the interleavings of `n_small` and `n_large` values that have at most `u` inversions."""
    numerator, strides = Counter({0: 1}), [1, *range(1, n_small + 1)]
    for i in range(1, n_small + 1):
        numerator.subtract(
            {power + n_large + i: coeff for power, coeff in numerator.items()}
        )
    while u:
        # Multiplying by 1 + q^s for each odd stride s leaves only even exponents in the denominator, so they can be halved.
        for stride in strides:
            if stride % 2:
                numerator.update(
                    {power + stride: coeff for power, coeff in numerator.items()}
                )
        same_parity_powers = (
            power for power in numerator if power <= u and (u - power) % 2 == 0
        )
        numerator = Counter(
            {power // 2: numerator[power] for power in same_parity_powers}
        )
        strides, u = [
            stride if stride % 2 else stride // 2 for stride in strides
        ], u // 2
    return numerator[0]


def exact_p_value(u: int, n_a: int, n_b: int) -> float:
    """Return the two-sided p-value: the fraction of interleavings whose U is at least as far from the mean as `u`."""
    tail_count = count_arrangements_up_to(
        min(u, n_a * n_b - u), min(n_a, n_b), max(n_a, n_b)
    )
    return min(1.0, 2 * tail_count / math.comb(n_a + n_b, n_a))


def exact_p_values(u: Column, n_a: Column, n_b: Column) -> Column:
    """Apply `exact_p_value` to each row, returning null where `u` is null."""

    @arrow_udf("double")
    def exact_p_value_udf(
        u_values: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array
    ) -> pa.Array:
        cached_p_value = functools.cache(exact_p_value)
        rows = zip(u_values.to_pylist(), sizes_a.to_pylist(), sizes_b.to_pylist())
        return pa.array(
            [None if row[0] is None else cached_p_value(*row) for row in rows],
            pa.float64(),
        )

    return exact_p_value_udf(u.cast("long"), n_a, n_b)
