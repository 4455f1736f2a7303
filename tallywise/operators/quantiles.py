"""Exact quantiles of whole columns, without sorting or shuffling rows.

Spark's `percentile` holds every distinct value of a column in one buffer. Here, the first pass builds a
histogram with near-logarithmic buckets to locate the bucket containing each target rank. Later passes
subdivide only those buckets. Each pass is a map-side aggregation with bounded output size and narrows
the search range roughly a thousandfold, so most tables need two to four passes.
Heavily repeated values add no cost, since each falls into a single bucket.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallywise.functions.sqltext import double_array_sql
from tallywise.plans.bounded import local_table

# Histogram resolution per series or bracket. With many histograms in a pass, each gets fewer bins.
FIRST_PASS_BINS = 512
LATER_PASS_BINS = 4096
MIN_BINS = 16
FULL_RESOLUTION_HISTOGRAMS = 64


@dataclass
class SortedValues:
    """The value count of a series and its order statistics at selected zero-based ranks."""

    count: int
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float | Fraction) -> float:
        """Return the quantile, linearly interpolated between the two adjacent values."""
        position = _quantile_position(self.count, probability)
        low = self.at[math.floor(position)]
        high = self.at[math.ceil(position)]
        return low if low == high else low + float(position % 1) * (high - low)


@dataclass
class _Bracket:
    """A value range known to contain one or more target ranks."""

    series: int
    bucket: int
    low: float
    high: float
    rows_below: int
    ranks: list[int]


def quantile_ranks(count: int, probabilities: Iterable[float | Fraction]) -> set[int]:
    """Return the ranks that `SortedValues.quantile` needs for the given probabilities."""
    return {
        round_fn(_quantile_position(count, p))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def bin_ranks(count: int, num_bins: int) -> list[int]:
    """Return the ranks at or just below the quantiles that split a series into `num_bins` equal-frequency bins.

    A value in the series is strictly greater than a quantile if and only if it is greater than the value
    at this rank, so binning against these values involves no rounding.
    """
    return [(count - 1) * i // num_bins for i in range(1, num_bins)]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles per column. Columns with no values are omitted."""
    stats = column_order_statistics(
        df, columns, lambda count: quantile_ranks(count, probabilities)
    )
    return {
        column: [values.quantile(p) for p in probabilities]
        for column, values in stats.items()
    }


def quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute the inner edges of equal-frequency bins for each column. Tied values share a bin."""
    stats = column_order_statistics(df, columns, lambda count: bin_ranks(count, bins))
    edges = {
        column: [values.at[rank] for rank in bin_ranks(values.count, bins)]
        for column, values in stats.items()
    }
    return {column: edges.get(column, []) for column in columns}


def column_order_statistics(
    df: DataFrame, columns: Sequence[str], ranks_fn: Callable[[int], Iterable[int]]
) -> dict[str, SortedValues]:
    """Find each column's values at the ranks `ranks_fn(value count)`. Columns with no values are omitted."""
    values_df = df.selectExpr(
        f"posexplode({double_array_sql(columns)}) AS (series, value)"
    )
    stats = order_statistics(values_df, len(columns), lambda _, count: ranks_fn(count))
    return {columns[series]: stats[series] for series in sorted(stats)}


def order_statistics(
    values_df: DataFrame, num_series: int, ranks_fn: Callable[[int, int], Iterable[int]]
) -> dict[int, SortedValues]:
    """Find the values at the ranks `ranks_fn(series, count)` in each of a bounded number of series.

    `values_df` has an integer `series` column and a bigint or double `value` column. Nulls and NaN are skipped.
    For an unbounded number of groups, use `ranking.group_quantiles`.
    """
    # The 32nd root spreads values like a logarithm but is far cheaper, and stays below 4 for any bigint.
    magnitude_sql = "32 * least(sqrt(sqrt(sqrt(sqrt(sqrt(abs(double(value))))))), 4)"
    num_bins = _bins_per_histogram(FIRST_PASS_BINS, num_series)
    bucket_sql = (
        f"ceil({magnitude_sql} * {num_bins}) + int(abs(double(value)) = double('inf'))"
    )
    values_df = values_df.filter(
        "value IS NOT NULL AND NOT isnan(value) AND series IS NOT NULL"
    ).selectExpr(
        "int(series) AS series",
        "value",
        f"bigint(signum(value)) * ({bucket_sql}) AS bucket",
    )
    stats = {}
    brackets = []
    for series, histogram in _iter_histograms(
        values_df.selectExpr("series AS owner", "bucket AS cell", "value")
    ):
        stats[series] = SortedValues(int(histogram["rows"].sum()))
        target_ranks = sorted(set(ranks_fn(series, stats[series].count)))
        brackets += _resolve_ranks(
            histogram, target_ranks, 0, series, None, stats[series]
        )
    while brackets:
        pending = []
        for bracket_id, histogram in _iter_histograms(
            _subdivide_brackets(values_df, brackets)
        ):
            old = brackets[bracket_id]
            pending += _resolve_ranks(
                histogram,
                old.ranks,
                old.rows_below,
                old.series,
                old.bucket,
                stats[old.series],
            )
        brackets = pending
    return stats


def _quantile_position(count: int, probability: float | Fraction) -> Fraction:
    if not 0 <= probability <= 1:
        raise ValueError(f"A quantile must lie between 0 and 1, not {probability}")
    return (count - 1) * Fraction(str(probability))


def _bins_per_histogram(max_bins: int, num_histograms: int) -> int:
    return max(
        MIN_BINS,
        max_bins
        * FULL_RESOLUTION_HISTOGRAMS
        // max(num_histograms, FULL_RESOLUTION_HISTOGRAMS),
    )


def _iter_histograms(
    binned_df: DataFrame,
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Yield one histogram per `owner`, with the row count, minimum and maximum of each non-empty bin, in order."""
    bin_stats_df = binned_df.groupBy("owner", "cell").agg(
        expr("count(*) AS rows"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    table = bin_stats_df.toArrow().sort_by(
        [("owner", "ascending"), ("cell", "ascending")]
    )
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    for owner, start, size in zip(
        *np.unique(arrays["owner"], return_index=True, return_counts=True)
    ):
        yield int(owner), {
            name: array[start : start + size] for name, array in arrays.items()
        }


def _resolve_ranks(
    histogram: dict[str, np.ndarray],
    ranks: list[int],
    rows_below: int,
    series: int,
    bucket: int | None,
    stats: SortedValues,
) -> list[_Bracket]:
    """Store the ranks that the histogram resolves in `stats`, and return narrower brackets for the rest."""
    ends = rows_below + np.cumsum(histogram["rows"])
    starts = ends - histogram["rows"]
    lows = histogram["low"]
    highs = histogram["high"]
    pending_by_bin = defaultdict(list)
    for rank, idx in zip(ranks, np.searchsorted(ends, ranks, side="right")):
        if rank == starts[idx] or lows[idx] == highs[idx]:
            stats.at[rank] = lows[idx].item()
        elif rank == ends[idx] - 1:
            stats.at[rank] = highs[idx].item()
        else:
            pending_by_bin[idx].append(rank)
    buckets = histogram["cell"] if bucket is None else np.full(len(ends), bucket)
    return [
        _Bracket(
            series,
            int(buckets[idx]),
            lows[idx].item(),
            highs[idx].item(),
            int(starts[idx]),
            pending_ranks,
        )
        for idx, pending_ranks in pending_by_bin.items()
    ]


def _subdivide_brackets(values_df: DataFrame, brackets: list[_Bracket]) -> DataFrame:
    num_bins = _bins_per_histogram(LATER_PASS_BINS, len(brackets))
    value_type = dict(values_df.dtypes)["value"]
    bounds_df = local_table(
        values_df.sparkSession,
        [
            (bracket_id, b.series, b.bucket, b.low, b.high)
            for bracket_id, b in enumerate(brackets)
        ],
        f"owner int, series int, bucket long, low {value_type}, high {value_type}",
    )
    return (
        values_df.join(broadcast(bounds_df), ["series", "bucket"])
        .filter("value >= low AND value <= high")
        .selectExpr(
            "owner",
            f"floor((value - low) / (high - low) * {num_bins}) AS cell",
            "value",
        )
    )
