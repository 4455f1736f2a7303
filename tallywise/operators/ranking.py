"""Running totals, ranks and top-k queries that never process a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from tallywise.functions.sqltext import quote
from tallywise.plans.staging import materialise, compute_partition_count

# Up to this k, Spark keeps only k rows per group before the shuffle of a ranking window.
MAP_SIDE_TOP_LIMIT = 1000
WINDOW_ROWS = 50_000
SLICES_PER_TASK = 4
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    weights: Sequence[str],
    by: Sequence[str] = (),
    sliced: bool = False,
) -> DataFrame:
    """Add cumulative sums of each weight `w` in ascending `order`, grouped by the non-null `by` columns.

    `w_before` sums the rows that sort strictly earlier, `w_through` also includes the current row and its
    ties, and `w_total` sums the whole group. Tied rows go to the same task, so pre-aggregate duplicates.
    `df` is read more than once, so it should be materialised.

    If all groups are small, one window per group is used. Otherwise the rows are range-partitioned into
    slices; each is summed in its own window and offset by the totals of the preceding slices.
    Callers that expect large groups can set `sliced` to force slicing and skip the group size check.
    """
    by = list(by)
    large_groups_df = (
        df.groupBy(*by).agg(count("*").alias("_rows")).filter(f"_rows > {WINDOW_ROWS}")
    )
    if by and not sliced and large_groups_df.isEmpty():
        group_window = Window.partitionBy(*by).orderBy(*order).rowsBetween(*_ALL_ROWS)
        zero_offsets = {f"_{weight}_offset": lit(0) for weight in weights}
        totals = {
            f"{weight}_total": F.sum(weight).over(group_window) for weight in weights
        }
        return _with_window_sums(
            df.withColumns(zero_offsets | totals), by, order, weights
        )
    sliced_df = _with_slices(df, order, by)
    offsets = _slice_offsets(sliced_df, by, weights)
    return _with_window_sums(
        sliced_df.join(offsets.hint("merge"), [*by, "_slice"]),
        [*by, "_slice"],
        order,
        weights,
    )


def with_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers sorted by `order`, whose last column must break all ties."""
    ranked_df = with_running_totals(df.withColumn("_one", lit(1)), order, ["_one"], by)
    return ranked_df.select(*map(quote, df.columns), col("_one_through").alias(name))


def group_quantiles(
    df: DataFrame, value: str, by: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for any number of groups, one column per key of `probs`."""
    counts_df = (
        df.dropna(subset=[*by, value])
        .groupBy(*by, col(value).cast("double").alias("_value"))
        .count()
    )
    ranked_df = with_running_totals(materialise(counts_df), ["_value"], ["count"], by)
    return ranked_df.groupBy(*by).agg(
        *(
            ranked_quantile("_value", "count", p).alias(name)
            for name, p in probs.items()
        )
    )


def ranked_quantile(value: str, weight: str, probability: float) -> Column:
    """Return an aggregate expression that computes a quantile from rows with running totals of `weight`."""
    position = f"(({weight}_total - 1) * {probability:.12f})"
    low, high = (
        f"max(if({weight}_before <= {round_fn}({position}), {value}, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{low} + max(double({position} % 1)) * ({high} - {low})")


def top_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows by `order`, with a 1-based `place`. Only those rows move to a single partition."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, with a 1-based `place`."""

    def take_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("place", row_number).filter(f"place <= {k}")

    if k > MAP_SIDE_TOP_LIMIT:
        salted_df = df.withColumn(
            "_salt",
            expr(f"pmod(xxhash64(*), {compute_partition_count(df.sparkSession)})"),
        )
        df = take_top_k(salted_df, *by, "_salt").drop("_salt", "place")
    return take_top_k(df, *by)


def _with_window_sums(
    df: DataFrame, keys: list[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(map(quote, keys))} ORDER BY {', '.join(map(quote, order))}"
    sums = {}
    for weight in weights:
        running_sum = f"_{weight}_offset + sum({weight}) OVER ({window})"
        tied_sum = (
            f"sum({weight}) OVER ({window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        )
        sums |= {
            f"{weight}_before": expr(f"{running_sum} - {tied_sum}"),
            f"{weight}_through": expr(running_sum),
        }
    return df.withColumns(sums).drop(
        "_slice", *(f"_{weight}_offset" for weight in weights)
    )


def _slice_offsets(
    sliced: DataFrame, by: list[str], weights: Sequence[str]
) -> DataFrame:
    """Compute the sum of the preceding slices and the group total for each slice. Each group has few slices."""
    window = Window.partitionBy(*by).orderBy("_slice")
    return (
        sliced.groupBy(*by, "_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .select(
            *by,
            "_slice",
            *(
                (F.sum(weight).over(window) - col(weight)).alias(f"_{weight}_offset")
                for weight in weights
            ),
            *(
                F.sum(weight)
                .over(window.rowsBetween(*_ALL_ROWS))
                .alias(f"{weight}_total")
                for weight in weights
            ),
        )
    )


def _with_slices(df: DataFrame, order: Sequence[str], by: list[str]) -> DataFrame:
    """Add `_slice`, which splits the rows roughly evenly and is non-decreasing when sorted by `by`, then `order`.

    The boundaries are the rows with the smallest hashes. Unlike Spark's range partition boundaries, they
    are deterministic across evaluations of the plan. A small group almost always falls in a single slice.
    """
    num_bits = (SLICES_PER_TASK * compute_partition_count(df.sparkSession)).bit_length()
    keyed_df = df.withColumn("_key", struct(*map(quote, [*by, *order])))
    sampled_keys_df = (
        keyed_df.select("_key").orderBy(xxhash64("_key"), "_key").limit(2**num_bits - 1)
    )
    boundaries = sampled_keys_df.selectExpr("sort_array(collect_list(_key))").scalar()
    sliced_df = keyed_df.withColumns({"_cuts": boundaries, "_slice": lit(0)})
    # Binary search with one projection per step supports whole-stage codegen, which a lambda would not.
    for step in (2**bit for bit in reversed(range(num_bits))):
        is_above_boundary = f"get(_cuts, _slice + {step - 1}) < _key"
        sliced_df = sliced_df.withColumn(
            "_slice", expr(f"_slice + if({is_above_boundary}, {step}, 0)")
        )
    return sliced_df.drop("_key", "_cuts")
