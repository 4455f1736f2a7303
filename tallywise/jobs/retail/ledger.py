"""Incremental updates of customer totals from batches of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywise.functions.dates import TimestampLike
from tallywise.functions.money import TOTAL_TYPE
from tallywise.jobs.retail.lines import (
    AS_OF,
    aggregate_invoice_sales,
    merge_customer_totals,
)
from tallywise.jobs.retail.rfm import RFM_COLUMNS, segment_customers
from tallywise.plans.staging import run_concurrently, materialise, new_scratch_path
from tallywise.sources.keyed_table import KeyedTable
from tallywise.sources.readers import Source, read_table
from tallywise.sources.tables import INVOICE_LINES

TOTALS_SCHEMA = f"customer_id long, first_purchase timestamp_ntz, last_purchase timestamp_ntz, frequency long, amount {TOTAL_TYPE}"


class CustomerTotalsStore:
    """Persists customer totals, along with invoice keys so that each invoice counts towards `frequency` only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.customers = KeyedTable(
            spark, f"{path}/customers", ["customer_id"], TOTALS_SCHEMA
        )
        self.invoices = KeyedTable(
            spark,
            f"{path}/invoices",
            ["customer_id", "invoice"],
            "customer_id long, invoice string",
        )

    def apply(self, load_id: str, lines: DataFrame) -> None:
        """Merge `lines` into the totals as load `load_id`, without reading previously loaded lines.

        Idempotent: reapplying a completed load is a no-op, and an interrupted load can be safely retried.
        """
        if load_id in self.customers.loads():
            return
        invoices = materialise(aggregate_invoice_sales(lines))
        self.invoices.upsert(
            load_id, invoices.join(self.invoices.read(), self.invoices.key, "left_anti")
        )
        new_invoice_counts = self.invoices.changes(load_id).selectExpr(
            "customer_id", "1L AS frequency"
        )
        existing_totals = self.customers.read().join(
            invoices.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        partial_totals = existing_totals.unionByName(
            invoices.drop("invoice"), True
        ).unionByName(new_invoice_counts, True)
        self.customers.upsert(load_id, merge_customer_totals(partial_totals))

    def segments(self, as_of: TimestampLike, up_to: str | None = None) -> DataFrame:
        """Return RFM segments from the latest totals, or from the snapshot after load `up_to`."""
        return segment_customers(self.customers.read(up_to), as_of)


def rfm_yearly_merge(
    spark: SparkSession,
    source: Source,
    *,
    first_sheet: str = "2009-2010",
    first_as_of: TimestampLike = "2010-12-11",
    as_of: TimestampLike = AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Load `first_sheet`, merge in the remaining sheets, and return each customer's segment before and after.

    Customer totals are persisted at `store`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    lines = read_table(spark, source, INVOICE_LINES)
    totals_store = CustomerTotalsStore(
        spark, store or new_scratch_path(spark, "ledger")
    )
    totals_store.apply(first_sheet, lines.filter(col("sheet") == first_sheet))

    def merge_remaining_sheets() -> DataFrame:
        totals_store.apply(
            f"after {first_sheet}", lines.filter(col("sheet") != first_sheet)
        )
        return totals_store.segments(as_of).select(
            "customer_id", *RFM_COLUMNS, "segment"
        )

    before_df, after_df = run_concurrently(
        spark,
        lambda: totals_store.segments(first_as_of, first_sheet),
        merge_remaining_sheets,
    )
    return before_df.selectExpr("customer_id", "segment AS earlier_segment").join(
        after_df, "customer_id", "full"
    )
