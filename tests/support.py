"""Helpers for converting and comparing small tables across Spark, pandas and DuckDB."""

import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywise.plans.bounded import local_table
from tallywise.sources.tables import Table


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_spark(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from named columns, converting NaN to null."""
    return spark.createDataFrame(
        pa.table({name: pa.array(c, from_pandas=True) for name, c in columns.items()})
    )


def make_table(spark: SparkSession, table: Table, **columns: Sequence) -> DataFrame:
    """Create a DataFrame with the schema of `table`, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return local_table(
        spark,
        zip(*(columns.get(name, [None] * num_rows) for name in table.columns)),
        table.schema,
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples sorted by string representation, with floats rounded to nine decimals."""
    return sorted(
        (
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in df.collect()
        ),
        key=str,
    )


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_exported_csv(output_dir: Path, name: str) -> pd.DataFrame:
    """Read the part files of a job's CSV export into one pandas DataFrame."""
    return pd.concat(
        map(pd.read_csv, (output_dir / f"{name}.csv").glob("*.csv")), ignore_index=True
    )


def run_sql(data_dir: str, statement: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pandas()


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: pd.DataFrame, tolerance: float = 2e-9
) -> None:
    """Assert that columns and rows match, ignoring row order, within a relative or absolute numeric `tolerance`."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    assert list(actual.columns) == list(expected.columns)

    def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.reset_index(drop=True)
        pdf = pdf.loc[pdf.round(5).sort_values(list(pdf.columns)).index].reset_index(
            drop=True
        )
        return pdf.where(pdf.notna(), np.nan)

    pd.testing.assert_frame_equal(
        normalise(actual),
        normalise(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assign_folds(num_rows: int, num_folds: int) -> np.ndarray:
    """Assign rows to contiguous folds numbered from 1, with larger folds first."""
    return np.concatenate(
        [
            np.full(len(fold), n)
            for n, fold in enumerate(np.array_split(range(num_rows), num_folds), 1)
        ]
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a[:, None] - b[None]) ** 2).sum(axis=2)
