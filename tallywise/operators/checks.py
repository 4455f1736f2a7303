"""Data quality checks that fail the job on a violation."""

from pyspark.sql import DataFrame

from tallywise.errors import DataCheckError


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with an example row if `violations_df` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise DataCheckError(f"{message}, for example {example.asDict()}")


def require_unique(df: DataFrame, *key_columns: str) -> None:
    """Raise `DataCheckError` if `df` has duplicate values of `key_columns`."""
    require_empty(
        df.groupBy(*key_columns).count().filter("count > 1"),
        f"{', '.join(key_columns)} is not unique",
    )
