"""Data profiling for arbitrary CSV files: column types, missing values and outliers."""

from pyspark.sql import DataFrame, SparkSession

from tallywise.operators.profile import (
    MAX_CATEGORY_LEVELS,
    MIN_CONTINUOUS_VALUES,
    infer_column_roles,
    box_plot_stats,
)
from tallywise.plans.bounded import local_table
from tallywise.sources.undeclared import read_csv_with_inferred_schema
from tallywise.sources.writers import export_csv

ROLES = ("categorical", "high_cardinality", "numeric_categorical", "numeric")
_PROFILE_SCHEMA = """column_name string, column_no int, data_type string, total_rows long, missing long, distinct_values long,
    column_role string, q1 double, median double, q3 double, outliers long"""


def profile_csv(
    spark: SparkSession,
    source: str,
    *,
    min_continuous: int = MIN_CONTINUOUS_VALUES,
    max_levels: int = MAX_CATEGORY_LEVELS,
    output: str | None = None,
) -> DataFrame:
    """Return the type, null count, distinct count, role, quartiles and outlier count of each CSV column.

    `source` is a CSV file or a directory of CSV files, with a header row. Numeric columns with fewer than
    `min_continuous` distinct values are treated as categorical and get no quartiles. String columns with more than
    `max_levels` distinct values are classified as high-cardinality. If `output` is set, also export
    `csv_overview.csv` with the row count, column count and number of columns per role.
    """
    csv_data = read_csv_with_inferred_schema(spark, source)
    roles = {
        row.column_name: row
        for row in infer_column_roles(
            csv_data.rows, min_continuous, max_levels
        ).collect()
    }
    numeric_cols = [
        column for column, row in roles.items() if row.column_role == "numeric"
    ]
    box_plot_rows = (
        box_plot_stats(csv_data.rows, numeric_cols).collect() if numeric_cols else []
    )
    stats_by_column = {
        row.column_name: (row.q1, row.median, row.q3, row.outliers)
        for row in box_plot_rows
    }
    if output:
        role_counts = [
            sum(row.column_role == role for row in roles.values()) for role in ROLES
        ]
        schema = ", ".join(
            f"{name} long" for name in ("total_rows", "total_columns", *ROLES)
        )
        export_csv(
            output,
            csv_overview=local_table(
                spark, [(csv_data.count, len(roles), *role_counts)], schema
            ),
        )
    rows = [
        (
            name,
            position,
            dtype,
            csv_data.count,
            null_count,
            *roles[column][1:3],
            *stats_by_column.get(column, [None] * 4),
        )
        for position, ((column, dtype), name, null_count) in enumerate(
            zip(csv_data.rows.dtypes, csv_data.names, csv_data.missing), 1
        )
    ]
    return local_table(spark, rows, _PROFILE_SCHEMA)
