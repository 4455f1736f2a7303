"""Per-column value counts, used to infer column roles, compute modes and fit encoders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import FractionalType, IntegralType, StringType

from tallywise.functions.sqltext import array_sql, literals, quote
from tallywise.operators.ranking import top_rows_per_group

PROBE_ROWS = 400
_SLOT_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


@dataclass(frozen=True)
class Levels:
    """A column's null count and most frequent values, truncated to the cardinality limit plus one."""

    is_text: bool
    rows: int
    missing: int
    counts: dict

    @property
    def distinct(self) -> int:
        """The distinct non-null count; exact up to the cardinality limit, and the limit plus one otherwise."""
        return len(self.counts)

    @property
    def values(self) -> list:
        """The collected values in ascending order, with strings sorted by code point."""
        return sorted(self.counts)

    @property
    def mode(self) -> object:
        """The most frequent value (the smallest on a tie), or None if there are no non-null values."""
        return max(self.values, key=self.counts.get, default=None)

    def filled(self, value: object) -> "Levels":
        """Return the levels after imputing nulls with `value`."""
        if value is None or not self.missing:
            return self
        return replace(
            self,
            missing=0,
            counts=self.counts | {value: self.counts.get(value, 0) + self.missing},
        )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `rows` per `column_no` (the index in `columns`) and value, including null.

    The value is stored in `text`, `whole` or `real`, depending on the column's data type.
    """
    indices_by_slot: dict[str, list[int]] = {}
    for index, column in enumerate(columns):
        dtype = df.schema[column].dataType
        slot = (
            "whole"
            if isinstance(dtype, IntegralType)
            else "real" if isinstance(dtype, FractionalType) else "text"
        )
        indices_by_slot.setdefault(slot, []).append(index)

    def count_slot_values(slot: str, indices: list[int]) -> DataFrame:
        values_sql = array_sql(
            f"CAST({quote(columns[index])} AS {_SLOT_TYPES[slot]})" for index in indices
        )
        counts_df = (
            df.selectExpr(f"posexplode({values_sql}) AS (at, value)")
            .groupBy("at", "value")
            .count()
        )
        slot_exprs = (
            f"CAST({'value' if name == slot else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in _SLOT_TYPES.items()
        )
        return counts_df.selectExpr(
            f"int({literals(indices)}[at]) AS column_no", *slot_exprs, "count AS rows"
        )

    return reduce(
        DataFrame.union,
        (count_slot_values(slot, indices) for slot, indices in indices_by_slot.items()),
    )


def collect_value_counts(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, Levels]:
    """Compute each column's levels in one pass, collecting at most `limit` + 2 counts per column."""
    if not columns:
        return {}
    nulls_first = expr("text IS NULL AND whole IS NULL AND real IS NULL").desc()
    order_by = [nulls_first, desc("rows"), *_SLOT_TYPES]
    counts_by_column: list[dict] = [{} for _ in columns]
    top_values = top_rows_per_group(
        value_counts(df, columns), ["column_no"], order_by, limit + 2
    ).collect()
    for row in sorted(top_values, key=lambda row: row.place):
        value = next((row[slot] for slot in _SLOT_TYPES if row[slot] is not None), None)
        counts_by_column[row.column_no][value] = row.rows
    untruncated_counts = [
        counts for counts in counts_by_column if len(counts) < limit + 2
    ]
    row_count = (
        sum(untruncated_counts[0].values()) if untruncated_counts else df.count()
    )
    column_levels = {}
    for column, counts in zip(columns, counts_by_column):
        null_count = counts.pop(None, 0)
        is_text = isinstance(df.schema[column].dataType, StringType)
        column_levels[column] = Levels(
            is_text, row_count, null_count, dict(list(counts.items())[: limit + 1])
        )
    return column_levels


def find_low_cardinality(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, Levels]:
    """Return the exact levels of the columns that have at most `limit` distinct values.

    Checking the first rows usually rules out continuous columns, which avoids shuffling all their values.
    """
    sample = df.selectExpr(*map(quote, columns)).take(PROBE_ROWS) if columns else []
    candidates = [
        column
        for i, column in enumerate(columns)
        if len({row[i] for row in sample} - {None}) <= limit
    ]
    return {
        column: levels
        for column, levels in collect_value_counts(df, candidates, limit).items()
        if levels.distinct <= limit
    }
