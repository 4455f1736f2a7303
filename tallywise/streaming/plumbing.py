"""Shared source, sinks and deduplication for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywise.plans.staging import setting
from tallywise.sources.keyed_table import KeyedTable
from tallywise.sources.tables import Table

# Aggregation state never expires, so store it on executor disk instead of the JVM heap.
ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER_CLASS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source over a directory of Parquet or CSV files.

    With a trigger `interval` such as '1 minute', the query keeps running; otherwise it processes
    the available files and stops.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of `table`."""
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        if self.file_format == "csv":
            reader.options(
                header=True,
                escape='"',
                multiLine=table.multiline,
                enforceSchema=False,
                mode="FAILFAST",
            )
        return reader.option("recursiveFileLookup", True).load(
            self.path, self.file_format
        )

    def append(self, df: DataFrame, store: str) -> StreamingQuery:
        """Append `df` to the store's table. The file sink's metadata log guarantees exactly-once output."""
        return self._writer(df, store).start(get_table_path(store), "parquet")

    def upsert(
        self,
        aggregated_df: DataFrame,
        store: str,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert the aggregate rows updated by each micro-batch, skipping replayed batches.

        State is stored in RocksDB unless the session configures a provider or the checkpoint already uses another.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_id = f"batch {batch_id}"
            if load_id in table.loads():
                # Spark commits state only when the batch is consumed, so write replays to the noop sink.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                table.upsert(load_id, transform(batch_df))

        spark = aggregated_df.sparkSession
        # A query copies the session config on start, so the original values can be restored immediately.
        with ExitStack() as stack:
            for key, default in ROCKSDB_STATE_STORE_CONF.items():
                stack.enter_context(setting(spark, key, spark.conf.get(key, default)))
            return (
                self._writer(aggregated_df, store)
                .outputMode("update")
                .foreachBatch(upsert_batch)
                .start()
            )

    def _writer(self, df: DataFrame, store: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", f"{store}/progress").trigger(
            **trigger
        )


def deduplicate_stream(keys_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Each Arrow batch is deduplicated locally first. Otherwise Spark would shuffle every duplicate
    to the task that holds the row's state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return keys_df.mapInArrow(deduplicate_batches, keys_df.schema).dropDuplicates()


def get_table_path(store: str) -> str:
    """Return the path of the store's output table."""
    return f"{store}/table"
