"""Exploratory summaries of invoice lines, and the filter that defines a valid sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from tallywise.functions.money import invoice_amount, round_to_cents
from tallywise.operators.profile import approx_profile
from tallywise.operators.ranking import top_rows
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import INVOICE_LINES

AS_OF = "2011-12-11"


def is_complete() -> Column:
    """Return a predicate matching lines with no null columns."""
    return expr(
        " AND ".join(f"{column} IS NOT NULL" for column in INVOICE_LINES.columns)
    )


def is_cancelled() -> Column:
    """Return a predicate matching cancellations, which have an uppercase C in the invoice number."""
    return col("invoice").contains("C")


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Drop cancellations and lines with nulls. Duplicate lines are kept as separate sales."""
    return lines.filter(is_complete() & ~is_cancelled())


def aggregate_invoice_sales(lines: DataFrame) -> DataFrame:
    """Aggregate valid sales by customer and invoice into `first_purchase`, `last_purchase` and `amount`."""
    return (
        filter_valid_sales(lines)
        .groupBy("customer_id", "invoice")
        .agg(
            expr("min(invoice_date) AS first_purchase"),
            expr("max(invoice_date) AS last_purchase"),
            invoice_amount().alias("amount"),
        )
    )


def merge_customer_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per customer. Also supports streaming DataFrames."""
    return partial_totals.groupBy("customer_id").agg(
        expr("min(first_purchase) AS first_purchase"),
        expr("max(last_purchase) AS last_purchase"),
        expr("sum(frequency) AS frequency"),
        expr("sum(amount) AS amount"),
    )


def aggregate_customer_totals(lines: DataFrame) -> DataFrame:
    """Return each customer's first and last purchase, distinct invoice count and exact amount spent.

    Pre-aggregating by invoice mitigates skew by spreading a high-volume customer's lines across partitions.
    """
    return merge_customer_totals(
        aggregate_invoice_sales(lines).withColumn("frequency", lit(1))
    )


def top_products(spark: SparkSession, source: Source, *, count: int = 5) -> DataFrame:
    """Return the top products by units sold, net of cancellations."""
    products = (
        read_table(spark, source, INVOICE_LINES)
        .filter("description IS NOT NULL")
        .groupBy("description")
        .agg(
            expr("coalesce(sum(quantity), 0) AS units"), expr("count(*) AS line_count")
        )
    )
    return top_rows(products, [desc("units"), "description"], count).select(
        "place", *products.columns
    )


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and total of each invoice, including cancellations and guest orders."""
    invoices = read_table(spark, source, INVOICE_LINES).groupBy("invoice")
    return invoices.agg(
        expr("count(*) AS line_count"), round_to_cents(invoice_amount()).alias("total")
    )


def retail_profile_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls and approximate distinct counts per column, plus approximate quantiles of quantity and price."""
    return approx_profile(
        read_table(spark, source, INVOICE_LINES), ["quantity", "price"]
    )
