"""Streaming aggregations per customer and per experiment, backed by Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywise.functions.dates import TimestampLike
from tallywise.functions.money import line_amount
from tallywise.jobs.experiments.restaurants import smoker_moments, smoker_t_tests
from tallywise.jobs.retail.ledger import TOTALS_SCHEMA
from tallywise.jobs.retail.lines import AS_OF, merge_customer_totals, filter_valid_sales
from tallywise.jobs.retail.rfm import with_rfm_metrics
from tallywise.sources.keyed_table import KeyedTable
from tallywise.sources.tables import INVOICE_LINES, RESTAURANT_BILLS
from tallywise.streaming.plumbing import Feed, deduplicate_stream, get_table_path

COMPARISONS_SCHEMA = "restaurant_id long, n_yes long, n_no long, mean_yes double, mean_no double, welch_t double, p_value double"


def track_customers(spark: SparkSession, feed: Feed, store: str) -> StreamingQuery:
    """Start a query that maintains each customer's purchase dates, invoice count and spend.

    Invoices are deduplicated in separate state, keyed by invoice, so a customer's state stays a
    single small row regardless of how many invoices they have.
    """
    sales_df = filter_valid_sales(feed.read(spark, INVOICE_LINES))
    invoice_date = col("invoice_date")
    amounts_df = sales_df.select(
        "customer_id",
        invoice_date.alias("first_purchase"),
        invoice_date.alias("last_purchase"),
        line_amount().alias("amount"),
    )
    invoices_df = deduplicate_stream(
        sales_df.select("customer_id", "invoice")
    ).selectExpr("customer_id", "1L AS frequency")
    totals_df = merge_customer_totals(
        amounts_df.unionByName(invoices_df, allowMissingColumns=True)
    )
    return feed.upsert(totals_df, store, _get_customer_totals_table(spark, store))


def read_customer_metrics(
    spark: SparkSession, store: str, *, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Read the current output of `track_customers`. Recency depends on `as_of`, so it is computed at read time."""
    return with_rfm_metrics(_get_customer_totals_table(spark, store).read(), as_of)


def monitor_experiments(spark: SparkSession, feed: Feed, store: str) -> StreamingQuery:
    """Start a query that maintains a Welch's t-test of smoker vs. non-smoker bills for each restaurant."""

    def compute_t_tests(moments_df: DataFrame) -> DataFrame:
        return smoker_t_tests(moments_df).withColumnRenamed("welch_p", "p_value")

    return feed.upsert(
        smoker_moments(feed.read(spark, RESTAURANT_BILLS)),
        store,
        _get_comparisons_table(spark, store),
        compute_t_tests,
    )


def read_comparisons(spark: SparkSession, store: str) -> DataFrame:
    """Read the current output of `monitor_experiments`."""
    return _get_comparisons_table(spark, store).read()


def _get_customer_totals_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, get_table_path(store), ["customer_id"], TOTALS_SCHEMA)


def _get_comparisons_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(
        spark, get_table_path(store), ["restaurant_id"], COMPARISONS_SCHEMA
    )
