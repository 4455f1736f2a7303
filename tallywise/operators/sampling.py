"""Deterministic samples, holdout splits and cross-validation folds.

Row selection depends only on the seed and the row keys, never on the order or partitioning of the
input, so task retries and reruns select the same rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get

from tallywise.functions.binning import bin_number
from tallywise.functions.sqltext import literal, literals, quote
from tallywise.operators.quantiles import SortedValues, order_statistics
from tallywise.operators.ranking import top_rows, with_row_numbers
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise


def random_hash_sql(key: str, seed: int) -> str:
    """Return a SQL expression that hashes each key to a pseudo-random bigint."""
    return f"xxhash64({literal(seed)}, {quote(key)})"


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows uniformly without replacement, numbered by `draw_no`. `key` must be unique."""
    return top_rows(
        df, [expr(random_hash_sql(key, seed)), key], size
    ).withColumnRenamed("place", "draw_no")


def pilot_sample(
    df: DataFrame, key: str, num_rows: int, size: int, seed: int = 0
) -> pa.Table:
    """Collect about `size` of the `num_rows` rows in `df`, sorted by key, to plan how to partition the full table."""
    modulus = 1 << 40
    sample_df = df.filter(
        f"pmod({random_hash_sql(key, seed)}, {modulus}) < {modulus * size // max(num_rows, 1)}"
    )
    return sample_df.toArrow().sort_by(key)


def with_holdout(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Add a `held_out` flag that is true for exactly `fraction` of the rows, rounded up. `key` must be unique."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"The held-out share must lie strictly between 0 and 1, not {fraction}"
        )
    hashes_df = df.selectExpr("0 AS series", f"{random_hash_sql(key, seed)} AS value")
    stats = order_statistics(
        hashes_df, 1, lambda _, count: [math.ceil(count * Fraction(str(fraction))) - 1]
    )
    hash_threshold = max(stats[0].at.values()) if stats else 0
    return df.withColumn(
        "held_out", expr(f"{random_hash_sql(key, seed)} <= {literal(hash_threshold)}")
    )


@dataclass(frozen=True)
class FoldBoundaries:
    """Key boundaries that split a table into consecutive folds. Larger folds come first."""

    key: str
    stratum: str
    strata: list[SortedValues]

    @property
    def smallest_stratum(self) -> int:
        return min(stats.count for stats in self.strata)

    def number(self, num_folds: int) -> Column:
        """Return each row's 1-based fold number. `num_folds` must be one of the requested fold counts."""
        boundaries = [
            [stats.at[rank] for rank in _fold_end_ranks(stats.count, num_folds)]
            for stats in self.strata
        ]
        return get(
            array(*(bin_number(self.key, edges) for edges in boundaries)),
            expr(self.stratum),
        )


def consecutive_folds(
    df: DataFrame,
    key: str,
    fold_counts: Sequence[int],
    label: str | None = None,
    classes: Sequence = (0, 1),
) -> FoldBoundaries:
    """Find the fold boundaries of a unique integer `key`, stratified by `label` if given."""
    if min(fold_counts) < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    stratum_sql = (
        f"int(array_position({literals(classes)}, {quote(label)})) - 1"
        if label
        else "0"
    )
    num_strata = len(classes) if label else 1
    stats = order_statistics(
        df.selectExpr(f"{stratum_sql} AS series", f"bigint({quote(key)}) AS value"),
        num_strata,
        lambda _, count: [
            rank
            for num_folds in fold_counts
            for rank in _fold_end_ranks(count, num_folds)
        ],
    )
    return FoldBoundaries(
        key,
        stratum_sql,
        [stats.get(series, SortedValues(0)) for series in range(num_strata)],
    )


def sample_with_replacement(
    df: DataFrame, key: str, num_samples: int, size: int, seed: int
) -> DataFrame:
    """Draw `num_samples` independent samples of `size` rows with replacement, numbered by `sample_no` and `draw_no`.

    Each draw's index is hashed to a rank on the executors and joined to the row with that rank when sorted by the
    unique `key`, so the number of draws is not limited.
    """
    ranked_df = materialise(with_row_numbers(df, [key], "_rank"))
    num_rows = ranked_df.count()
    draws_df = df.sparkSession.range(num_samples * size if num_rows else 0).selectExpr(
        f"int(id DIV {size} + 1) AS sample_no",
        f"int(id % {size} + 1) AS draw_no",
        f"pmod({random_hash_sql('id', seed)}, {max(num_rows, 1)}) + 1 AS _rank",
    )
    return lookup_join(draws_df, ranked_df, ["_rank"]).drop("_rank")


def _fold_end_ranks(count: int, num_folds: int) -> list[int]:
    fold_size, remainder = divmod(count, num_folds)
    return (
        [fold * fold_size + min(fold, remainder) - 1 for fold in range(1, num_folds)]
        if count
        else []
    )
