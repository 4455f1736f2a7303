"""Binning of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from tallywise.functions.sqltext import literal, literals, quote


def bin_number(column: str, inner_edges: Sequence[float]) -> Column:
    """Return the 1-based bin number. Bins are right-closed, so a value on an edge falls in the lower bin."""
    return expr(_bin_number_sql(column, inner_edges))


def bin_label(
    column: str, inner_edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bin; the first and last bins are open-ended."""
    return expr(
        f"element_at({literals(labels)}, {_bin_number_sql(column, inner_edges)})"
    )


def bounded_bin_label(
    column: str, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the (low, high] bin containing the value, or null if it is out of range."""
    in_range = expr(
        f"{quote(column)} > {literal(edges[0])} AND {quote(column)} <= {literal(edges[-1])}"
    )
    return when(in_range, bin_label(column, edges[1:-1], labels))


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return the inner edges that split the range from `low` to `high` into equal-width bins."""
    return [low + (high - low) * step / num_bins for step in range(1, num_bins)]


def _bin_number_sql(column: str, inner_edges: Sequence[float]) -> str:
    value = quote(column)
    return " + ".join(
        [
            f"if({value} IS NULL, NULL, 1)",
            *(f"int({value} > {literal(e)})" for e in inner_edges),
        ]
    )
