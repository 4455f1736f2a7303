"""Ingestion of the yearly invoice files, routing each line to the clean or quarantine table."""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallywise.functions.money import TOTAL_TYPE, line_amount, round_to_cents
from tallywise.jobs.retail.lines import is_cancelled, is_complete
from tallywise.sources.readers import read_csv
from tallywise.sources.tables import INVOICE_LINES

CLEAN = "clean"
QUARANTINE = "quarantined"

# The characters Spark percent-encodes in partition directory names, and its placeholder for a null partition value.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def load_invoice_files(
    spark: SparkSession, source: str, *, warehouse: str
) -> DataFrame:
    """Load the CSV files at `source` into `warehouse`, and summarise all stored lines by sheet and status."""
    write_invoice_lines(read_csv(spark, source, INVOICE_LINES), warehouse)
    return summarise_lines_by_status(
        read_stored_lines(spark, warehouse, CLEAN).union(
            read_stored_lines(spark, warehouse, QUARANTINE)
        )
    )


def with_status(lines: DataFrame) -> DataFrame:
    """Add `amount` and `status` columns, where `status` is the first matching quarantine reason or `clean`."""
    status = (
        when(~is_complete(), "incomplete")
        .when(is_cancelled(), "cancelled")
        .when(expr("quantity <= 0 OR price <= 0"), "not_positive")
        .otherwise("clean")
    )
    return lines.withColumns({"amount": line_amount(), "status": status})


def write_invoice_lines(lines: DataFrame, warehouse: str) -> None:
    """Write the clean and quarantine tables in one pass, partitioned by sheet.

    Only the sheets present in `lines` are overwritten.
    """
    routed = with_status(lines).withColumn(
        "lines", when(col("status") == "clean", CLEAN).otherwise(QUARANTINE)
    )
    observation = Observation()
    writer = routed.observe(
        observation, expr("collect_set(struct(lines, sheet)) AS folders")
    ).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        warehouse, "overwrite", ["lines", "sheet"]
    )
    # Dynamic overwrite skips partitions with no new rows, so clear those of each loaded sheet to avoid stale data.
    written_partitions = set(map(tuple, observation.get["folders"]))
    for table, sheet in {
        (table, sheet)
        for _, sheet in written_partitions
        for table in (CLEAN, QUARANTINE)
    } - written_partitions:
        partition_path = (
            f"{warehouse}/lines={table}/sheet={_escape_partition_value(sheet)}"
        )
        routed.drop("lines", "sheet").limit(0).write.parquet(
            partition_path, "overwrite"
        )


def read_stored_lines(
    spark: SparkSession, warehouse: str, table: str = CLEAN, sheet: str | None = None
) -> DataFrame:
    """Read the clean or quarantine table. With `sheet`, only that partition is scanned."""
    schema = f"{INVOICE_LINES.schema}, amount {TOTAL_TYPE}, status string"
    lines = spark.read.schema(schema).parquet(f"{warehouse}/lines={table}")
    return lines if sheet is None else lines.filter(col("sheet") == sheet)


def summarise_lines_by_status(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct invoice and description counts, and total amount per sheet and status."""
    return lines.groupBy("sheet", "status").agg(
        expr("count(*) AS line_count"),
        expr("count(DISTINCT invoice) AS invoices"),
        expr("count(DISTINCT description) AS descriptions"),
        round_to_cents(F.sum("amount")).alias("amount"),
    )


def _escape_partition_value(sheet: str | None) -> str:
    return _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", sheet or _NULL_PARTITION
    )
