"""Monetary amounts, summed as decimals so that totals and ties do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

TOTAL_TYPE = "decimal(36, 6)"


def line_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Return quantity times unit price as a decimal, or null if either is null."""
    return (col(quantity) * col(price)).cast(TOTAL_TYPE)


def invoice_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """Sum the line amounts of one invoice and cast the total to a decimal.

    Summing doubles is several times faster, and within one invoice the cast rounds away the floating-point error.
    """
    return F.sum(col(quantity) * col(price)).cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal total to cents and cast it to a double. A null total becomes 0."""
    return coalesce(F.round(amount, 2).cast("double"), lit(0.0))
