"""Safely escaped SQL fragments. Wide plans build much faster from SQL strings than from `Column` objects."""

import math
import numbers
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a null, boolean, number or string as a SQL literal that preserves its exact value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, numbers.Integral):
        return f"({int(value)}L)"
    if isinstance(value, numbers.Number):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    # An unescaped dollar sign would trigger variable substitution.
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array_sql(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def literals(values: Iterable[object]) -> str:
    """Return SQL for an array of literal values."""
    return array_sql(map(literal, values))


def double_array_sql(columns: Iterable[str]) -> str:
    """Return SQL that combines the given columns into an array of doubles."""
    return f"CAST({array_sql(f'double({quote(column)})' for column in columns)} AS array<double>)"


def linear_combination_sql(
    intercept: float, weights: Iterable[float], terms: Iterable[str]
) -> str:
    """Return SQL for the intercept plus the weighted sum of the `terms` expressions."""
    return " + ".join(
        [
            literal(float(intercept)),
            *(f"{literal(float(w))} * {t}" for w, t in zip(weights, terms)),
        ]
    )
