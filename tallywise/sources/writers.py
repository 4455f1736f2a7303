"""Write job results. Each goes to its own named directory, so nothing else in `output` is modified."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallywise.sources.files import list_file_names

SPARK_FILE_PREFIXES = ("part-", "_", ".")
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(output: str | os.PathLike, **tables: DataFrame) -> None:
    """Write each table to the directory `<output>/<name>.csv`, overwriting any previous export."""
    for name, df in tables.items():
        path = require_safe_to_overwrite(
            df.sparkSession, f"{os.fspath(output)}/{name}.csv"
        )
        df.write.options(**CSV_WRITE_OPTIONS).csv(path, mode="overwrite")


def export_parquet(output: str | os.PathLike, **tables: DataFrame) -> None:
    """Write each table to the directory `<output>/<name>.parquet`, overwriting any previous export."""
    for name, df in tables.items():
        df.write.parquet(
            require_safe_to_overwrite(
                df.sparkSession, f"{os.fspath(output)}/{name}.parquet"
            ),
            mode="overwrite",
        )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileExistsError` if it contains anything other than Spark output files."""
    if not all(
        name.startswith(SPARK_FILE_PREFIXES) for name in list_file_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} is not an earlier export, so it will not be replaced."
        )
    return path
