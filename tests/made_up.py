"""Generate dirty copies of the sample tables. All injected values are synthetic test data."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tallywise.sources import tables

TABLES = [table for table in vars(tables).values() if isinstance(table, tables.Table)]
TABLES_WITHOUT_KEY = {"invoice_lines", "game_purchases", "movie_ratings"}
NON_NULL_COLUMNS = {
    "invoice",
    "invoice_date",
    "sheet",
    "product_id",
    "reviewer_id",
    "title",
    "movie_id",
    "user_id",
    "restaurant_id",
    "course_id",
    "survived",
    "outcome",
}
EDGE_CASE_TEXTS = ["", " padded ", "Rare", "it's a \\ ${x} `q`", 'ünï, "quoted"\nline']


def write_dirty_copy(source: Path, target: Path) -> str:
    """Copy the tables, adding nulls, edge-case strings and skew (a third of rows copy one row) to all but movies."""
    rng = np.random.default_rng(5)
    for table in TABLES:
        rows = pq.read_table(source / f"{table.name}.parquet")
        if table.name != "movies":
            primary_key = None if table.name in TABLES_WITHOUT_KEY else table.columns[0]
            most_complete_index = int(
                np.argmin(sum(column.is_null().to_numpy() for column in rows.columns))
            )
            rows = pa.concat_tables(
                [
                    _inject_dirty_values(rows, primary_key, rng),
                    _make_duplicate_rows(rows, most_complete_index, primary_key),
                ]
            )
        pq.write_table(
            rows.take(rng.permutation(len(rows))), target / f"{table.name}.parquet"
        )
    return str(target)


def write_first_rows(source: Path, target: Path, num_rows: int) -> str:
    """Copy the first `num_rows` rows of every table to `target`."""
    for table in TABLES:
        pq.write_table(
            pq.read_table(source / f"{table.name}.parquet").slice(0, num_rows),
            target / f"{table.name}.parquet",
        )
    return str(target)


def _inject_dirty_values(
    rows: pa.Table, primary_key: str | None, rng: np.random.Generator
) -> pa.Table:
    columns = []
    for name, column in zip(rows.column_names, rows.columns):
        if name != primary_key and name not in NON_NULL_COLUMNS:
            if pa.types.is_string(column.type):
                column = pc.if_else(
                    rng.random(len(rows)) < 0.01,
                    rng.choice(EDGE_CASE_TEXTS, len(rows)).tolist(),
                    column,
                )
            column = pc.if_else(rng.random(len(rows)) < 0.015, None, column)
        columns.append(column)
    return pa.table(columns, schema=rows.schema)


def _make_duplicate_rows(
    rows: pa.Table, row_index: int, primary_key: str | None
) -> pa.Table:
    duplicates = rows.take([row_index] * (len(rows) // 2))
    if primary_key is None:
        return duplicates
    new_keys = pa.array(np.arange(len(duplicates)) + 9_000_000)
    return duplicates.set_column(
        0, rows.schema.field(0), new_keys.cast(rows.schema.field(0).type)
    )
