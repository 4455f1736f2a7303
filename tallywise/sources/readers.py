"""Read tables with declared schemas from DataFrames, the catalog, CSV or Parquet."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallywise.errors import SchemaError
from tallywise.functions.sqltext import literal, quote
from tallywise.sources.tables import Table

Source = str | os.PathLike | DataFrame

CATALOG_PREFIX = "table:"
CSV_SUFFIXES = (".csv", ".csv.gz")
CSV_MULTILINE_KEY = "spark.tallywise.csv.multiline"


def read_table(
    spark: SparkSession, source: Source, table: Table, *, keyed: bool = False
) -> DataFrame:
    """Read the declared columns of `table`, in order and with their declared types.

    `source` is a DataFrame, `table:<catalog name>`, a file, directory or glob ending in `.csv` or
    `.parquet`, or a data directory containing `<table name>.parquet`. If `keyed` is set, the first
    column of a CSV file maps to the table's first column regardless of its header.
    """
    if isinstance(source, DataFrame):
        return conform_to_schema(source, table)
    path = os.fspath(source).rstrip("/")
    if path.startswith(CATALOG_PREFIX):
        return conform_to_schema(spark.table(path.removeprefix(CATALOG_PREFIX)), table)
    if path.endswith(CSV_SUFFIXES):
        return read_csv(spark, path, table, keyed=keyed)
    return conform_to_schema(
        spark.read.parquet(
            path if path.endswith(".parquet") else f"{path}/{table.name}.parquet"
        ),
        table,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    *,
    null_text: str = "",
    keyed: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to `table` by header name. Empty strings and `null_text` become null.

    A missing column or a value of the wrong type fails the job.
    """
    options = get_csv_read_options(spark, table.multiline)
    header = spark.read.options(**options).csv(path).columns
    if keyed:
        header = [table.columns[0], *header[1:]]
    _require_columns(header, table)
    schema = ", ".join(
        f"{quote(column)} {table.types.get(column, 'string')}" for column in header
    )
    # With enforceSchema off, Spark validates every file's header against the schema, not just the first.
    df = spark.read.options(**options).csv(
        path, schema, nullValue=null_text, enforceSchema=keyed, mode="FAILFAST"
    )
    null_sentinels = {"string": literal(""), "double": literal(float("nan"))}
    return df.selectExpr(
        *(
            (
                f"nullif({quote(column)}, {null_sentinels[dtype]}) AS {quote(column)}"
                if dtype in null_sentinels
                else quote(column)
            )
            for column, dtype in table.types.items()
        )
    )


def get_csv_read_options(spark: SparkSession, multiline: bool) -> dict:
    """Return the CSV reader options.

    Multiline files are not splittable, so each is read by a single task. Set `CSV_MULTILINE_KEY`
    to false if no field contains line breaks.
    """
    multiline = (
        multiline and spark.conf.get(CSV_MULTILINE_KEY, "true").lower() != "false"
    )
    return {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "recursiveFileLookup": True,
    }


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns, raising `SchemaError` if any are missing."""
    if df.dtypes == list(table.types.items()):
        return df
    _require_columns(df.columns, table)
    return df.selectExpr(
        *(
            f"CAST({quote(c)} AS {dtype}) AS {quote(c)}"
            for c, dtype in table.types.items()
        )
    )


def _require_columns(actual_columns: list[str], table: Table) -> None:
    missing_columns = [
        column for column in table.columns if column not in actual_columns
    ]
    if missing_columns:
        raise SchemaError(
            f"The input for {table.name} lacks: {', '.join(missing_columns)}"
        )
