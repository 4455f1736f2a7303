"""Shuffle n-grams and suffixes in compressed batches instead of one row per key.

A corpus has about as many n-grams as words, so one row per n-gram would shuffle many times the size of the text.
Instead, the text is materialised once in *blocks* of bounded size. Each block pre-aggregates its keys and sends each
*shard* of the key space one *parcel*: a row that holds compressed arrays. Spark groups the parcels by shard, and
shards send their results back the same way. Even a hot key reaches its shard at most once per block.

Parcels shrink as the number of shards grows, in the worst case to one uncompressed row per key. For a large corpus,
increase the `PartitionSizing` limits as far as executor memory allows.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallywise.functions.arrays import argsort_keys, changes
from tallywise.llm.parcel_format import PACKED_FIELDS, Columns, pack, unpack
from tallywise.llm.words import SLICE_BYTES, slice_text_batches
from tallywise.plans.staging import materialise

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.string(), "sender": pa.int64(), "size": pa.int64()}
    | PACKED_FIELDS
)
PARCEL_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
TEXTS_KIND = "texts"

Inbox = dict[str, SimpleNamespace]


@dataclass(frozen=True)
class PartitionSizing:
    """Target bytes of input text per block and per shard. A task needs 30 times either size in memory."""

    block_bytes: int = SLICE_BYTES
    shard_bytes: int = 2 * SLICE_BYTES


@dataclass(frozen=True)
class ParcelBatch:
    """Equal-length columns, split at `bounds` into one parcel per entry of `shards`. `size` can be summed in Spark."""

    kind: str
    shards: np.ndarray
    bounds: np.ndarray
    columns: Columns
    size: int = 0


def make_parcel(
    kind: str, shard: int, size: int = 0, **columns: np.ndarray | pa.Array
) -> ParcelBatch:
    """Create a single parcel, even if its columns are empty."""
    return ParcelBatch(
        kind,
        np.array([shard]),
        np.array([0, max(map(len, columns.values()), default=0)]),
        columns,
        size,
    )


def partition_by_shard(
    kind: str, shards: np.ndarray, **columns: np.ndarray | pa.Array
) -> Iterator[ParcelBatch]:
    """Partition the columns into one parcel per distinct value of `shards`, preserving row order within each."""
    if len(shards):
        columns = _sort_columns_by(shards, columns | {"": shards})
        starts = np.flatnonzero(changes(shards := columns.pop("")))
        yield ParcelBatch(kind, shards[starts], np.append(starts, len(shards)), columns)


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that responses to sorted keys come back in key order."""
    return ((hashes >> 36) * np.uint64(num_shards) >> 28).astype(np.int64)


def build_text_blocks(
    documents: DataFrame,
    sizing: PartitionSizing,
    encode: Callable[[pa.Array], Columns] = lambda texts: {"text": texts},
) -> tuple[DataFrame, int]:
    """Return the documents as one `TEXTS_KIND` parcel per block, and the number of shards needed for their text.

    Blocks are materialised, so each row keeps its block and position across task retries. `encode` may replace the
    texts with arrays of any length.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            slice_text_batches(batches, sizing.block_bytes),
            TaskContext.get().partitionId() << 20,
        ):
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            } | encode(batch["text"])
            text_bytes = pc.sum(pc.binary_length(batch["text"])).as_py() or 0
            yield from _rows(
                block_id, [make_parcel(TEXTS_KIND, block_id, text_bytes, **columns)]
            ).to_batches()

    blocks = materialise(documents.mapInArrow(split_into_blocks, PARCEL_SCHEMA))
    return blocks, max(1, math.ceil(total_size(blocks) / sizing.shard_bytes))


def total_size(parcels: DataFrame) -> int:
    return parcels.agg(F.sum("size")).first()[0] or 0


def filter_by_kind(parcels: DataFrame, *kinds: str) -> DataFrame:
    return parcels.filter(F.col("kind").isin(*kinds))


def map_blocks(
    func: Callable[[SimpleNamespace], Iterable[ParcelBatch]], blocks: DataFrame
) -> DataFrame:
    """Apply `func` to each block's columns and return the resulting parcels, without a shuffle."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, columns in iter_blocks(batches):
            yield from _rows(block_id, func(columns)).to_batches()

    return blocks.mapInArrow(map_partition, PARCEL_SCHEMA)


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, SimpleNamespace]]:
    """Yield the ID and deserialised columns of each block."""
    for batch in batches:
        for row, block_id in enumerate(batch["shard"].to_pylist()):
            yield block_id, _unpack_parcels(pa.table(batch.slice(row, 1)))


def exchange_parcels(
    func: Callable[[int, Inbox], Iterable[ParcelBatch]], *dfs: DataFrame
) -> DataFrame:
    """Shuffle parcels to their shards and return the parcels emitted by `func(shard, inbox)`."""
    return apply_to_shards(
        lambda shard, inbox: _rows(shard, func(shard, inbox)), PARCEL_SCHEMA, *dfs
    )


def apply_to_shards(
    func: Callable[[int, Inbox], pa.Table], schema: str | StructType, *dfs: DataFrame
) -> DataFrame:
    """Group parcels by shard and return the rows produced by `func(shard, inbox)`.

    `inbox` maps each kind received to its columns, concatenated in sender order, plus a `sender` column.
    """

    def process_shard(parcels: pa.Table) -> pa.Table:
        kinds = parcels["kind"].unique().to_pylist()
        inbox = {
            kind: _unpack_parcels(
                parcels.filter(pc.equal(parcels["kind"], kind)).sort_by("sender")
            )
            for kind in kinds
        }
        pa.default_memory_pool().release_unused()
        return func(parcels["shard"][0].as_py(), inbox)

    return (
        functools.reduce(lambda a, b: a.union(b), dfs)
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def _rows(sender: int, parcel_batches: Iterable[ParcelBatch]) -> pa.Table:
    record_batches = []
    for batch in parcel_batches:
        constant_columns = (
            pa.repeat(value, len(batch.shards))
            for value in (batch.kind, sender, int(batch.size))
        )
        record_batches.append(
            pa.record_batch(
                [batch.shards, *constant_columns, *pack(batch.columns, batch.bounds)],
                _ARROW_SCHEMA,
            )
        )
    return pa.Table.from_batches(record_batches, _ARROW_SCHEMA)


def _unpack_parcels(parcels: pa.Table) -> SimpleNamespace:
    columns, sender = unpack(parcels, parcels["sender"].to_numpy())
    return SimpleNamespace(**_sort_columns_by(sender, columns | {"sender": sender}))


def _sort_columns_by(keys: np.ndarray, columns: Columns) -> Columns:
    if not np.any(keys[1:] < keys[:-1]):
        return columns
    order = argsort_keys(keys)
    return {
        name: col[order] if isinstance(col, np.ndarray) else col.take(order)
        for name, col in columns.items()
    }
