"""A Parquet table with one current row per key, updated by named loads."""

import os
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from tallywise.plans.bounded import local_table
from tallywise.sources.files import create_marker, list_file_names

SNAPSHOT_EVERY = 32


class KeyedTable:
    """Single-writer upserts on plain Parquet.

    Each load writes only its changed rows to its own directory, followed by a commit marker. Readers
    see only committed loads and take the latest row per key. Partial loads are therefore invisible,
    and rerunning a committed load is a no-op. A full snapshot is written periodically, so that a
    reader never scans more than `SNAPSHOT_EVERY` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        key: Sequence[str],
        schema: str,
    ):
        self.spark = spark
        self.path = os.fspath(path)
        self.key = list(key)
        self.schema = schema

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [
            unquote(marker.partition("-")[2])
            for marker in list_file_names(self.spark, f"{self.path}/loads")
        ]

    def upsert(self, load_name: str, changes: DataFrame) -> None:
        """Upsert `changes`, which must have unique keys. Do nothing if `load_name` is already committed."""
        committed = self.loads()
        if load_name in committed:
            return
        version = len(committed) + 1
        changes.to(self._empty().schema).write.parquet(
            f"{self.path}/changes/version={version}", mode="overwrite"
        )
        if version % SNAPSHOT_EVERY == 0:
            snapshot = self._read(version - SNAPSHOT_EVERY, version)
            snapshot.write.parquet(
                f"{self.path}/snapshots/version={version}", mode="overwrite"
            )
        create_marker(
            self.spark, f"{self.path}/loads/{version:012d}-{quote(load_name, safe='')}"
        )

    def read(self, as_of_load: str | None = None) -> DataFrame:
        """Return the current rows, or the rows immediately after `as_of_load` was committed."""
        committed = self.loads()
        version = (
            len(committed) if as_of_load is None else committed.index(as_of_load) + 1
        )
        return self._read(version - version % SNAPSHOT_EVERY, version)

    def changes(self, load_name: str) -> DataFrame:
        """Return the rows written by a committed load."""
        return self._scan("changes", [self.loads().index(load_name) + 1]).drop(
            "version"
        )

    def _read(self, snapshot_version: int, version: int) -> DataFrame:
        if version == 0:
            return self._empty()
        if version in (1, snapshot_version):
            return self._scan(
                "snapshots" if snapshot_version else "changes", [version]
            ).drop("version")
        df = self._scan("changes", range(snapshot_version + 1, version + 1))
        if snapshot_version:
            df = df.union(self._scan("snapshots", [snapshot_version]))
        columns = df.drop("version").columns
        return (
            df.groupBy(*self.key)
            .agg(max_by(struct(*columns), "version").alias("row"))
            .select("row.*")
        )

    def _scan(self, kind: str, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version long").option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(
            *(f"{self.path}/{kind}/version={version}" for version in versions)
        )

    def _empty(self) -> DataFrame:
        return local_table(self.spark, [], self.schema)
