import datetime as dt

import pandas as pd
import pytest

from tallywise.errors import SchemaError
from tallywise.sources import keyed_table
from tallywise.sources.keyed_table import KeyedTable
from tallywise.sources.readers import read_csv, read_table
from tallywise.sources.tables import declare_table
from tallywise.sources.writers import export_csv
from tests.support import assert_same_rows, to_pandas, to_spark

NOTES_TABLE = declare_table(
    "notes", "id bigint, note string, at timestamp_ntz, price double", multiline=True
)
PAIRS_TABLE = declare_table("pairs", "name string, size bigint")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping and whitespace handling.
    notes = [
        " padded ",
        'say "hi", twice',
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
        "back\\slash\\",
        "ünï 🙂",
        "#1",
        '"',
        None,
    ]
    timestamps = [dt.datetime(2011, 3, 27, 1, 30, 0, 123456)] * len(notes)
    df = to_spark(
        spark,
        id=range(len(notes)),
        note=notes,
        at=[str(ts) for ts in timestamps],
        price=[0.1] * len(notes),
    )
    df = read_table(spark, df, NOTES_TABLE)
    export_csv(tmp_path, notes=df.limit(1))
    export_csv(tmp_path, notes=df)
    assert_same_rows(
        read_table(spark, tmp_path / "notes.csv", NOTES_TABLE), to_pandas(df)
    )


def test_export_does_not_overwrite_unrelated_file(spark, tmp_path):
    (tmp_path / "report.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        export_csv(tmp_path, report=spark.range(1))
    assert (tmp_path / "report.csv").read_text() == "kept"


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('size,extra,name\n1,x,NA\nNA,x,""\n3,x,c\n')
    rows = read_csv(spark, str(tmp_path), PAIRS_TABLE, null_text="NA").collect()
    assert [tuple(row) for row in rows] == [(None, 1), (None, None), ("c", 3)]


def test_unnamed_first_csv_column_can_be_read_as_key(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",size\nnorth,4\n")
    assert read_table(
        spark, tmp_path / "a.csv", PAIRS_TABLE, keyed=True
    ).first().asDict() == {"name": "north", "size": 4}


def test_csv_with_missing_column_is_rejected(spark, tmp_path):
    (tmp_path / "b.csv").write_text("name\nb\n")
    with pytest.raises(SchemaError, match="size"):
        read_csv(spark, str(tmp_path), PAIRS_TABLE)
    (tmp_path / "a.csv").write_text("name,size\na,1\n")
    with pytest.raises(Exception, match="b.csv|size"):
        read_csv(spark, str(tmp_path), PAIRS_TABLE).collect()


def test_catalog_tables_are_cast_to_declared_schema(spark):
    to_spark(spark, size=["7"], name=["a"], other=[0]).createOrReplaceTempView(
        "some_pairs"
    )
    assert read_table(spark, "table:some_pairs", PAIRS_TABLE).first().asDict() == {
        "name": "a",
        "size": 7,
    }


def test_upserts_replace_rows_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    table = KeyedTable(spark, tmp_path, ["name"], PAIRS_TABLE.schema)
    expected = {}
    assert table.read().isEmpty()
    for size, names in enumerate(["ab", "bc", "a", "d", "c"]):
        table.upsert(
            f"load/{size}", to_spark(spark, name=list(names), size=[size] * len(names))
        )
        expected |= dict.fromkeys(names, size)
        assert dict(table.read().collect()) == expected
    table.upsert("load/0", to_spark(spark, name=["a"], size=[99]))
    assert dict(table.read().collect()) == expected
    assert dict(table.read("load/2").collect()) == {"a": 2, "b": 1, "c": 1}


def test_uncommitted_upsert_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["name"], PAIRS_TABLE.schema)
    uncommitted_dir = tmp_path / "changes" / "version=1"
    uncommitted_dir.mkdir(parents=True)
    pd.DataFrame({"name": ["half-written"], "size": [0]}).to_parquet(
        uncommitted_dir / "part.parquet"
    )
    assert table.read().isEmpty()
    table.upsert("first", to_spark(spark, name=["a"], size=[1]))
    assert dict(table.read().collect()) == {"a": 1}
