"""Matrix operations on Arrow batches, for aggregations too wide to express in SQL."""

import functools
import operator
import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

Summary = TypeVar("Summary")

FAN_IN = 64
_PARTIALS = "part long, summary binary"


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, with nulls as NaN."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def reduce_blocks(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = operator.add,
) -> Summary | None:
    """Summarise each batch of a scan or materialised table and merge the summaries. Return None if it is empty.

    A summary must have a fixed size and consist of arrays, tuples and dicts. Summaries are merged by
    tree reduction in partition order, so that no process receives more than about `FAN_IN` of them and
    the floating-point summation order is the same on every run.
    """

    def merge_and_serialise(
        partition_id: int, summaries: Iterator[Summary]
    ) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            merged = functools.reduce(merge, summaries, first)
            yield pa.record_batch(
                {"part": [partition_id], "summary": [pickle.dumps(merged)]}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialise(
            _partition_id(), (summarise(batch) for batch in batches if batch.num_rows)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row["part"], row["summary"])
            for batch in batches
            for row in batch.to_pylist()
        )
        return merge_and_serialise(
            _partition_id(), (pickle.loads(summary) for _, summary in rows)
        )

    partials_df = df.mapInArrow(summarise_partition, _PARTIALS)
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = -(-num_partitions // FAN_IN)
        partials_df = partials_df.repartition(num_partitions, "part").mapInArrow(
            merge_partition, _PARTIALS
        )
    summaries = [pickle.loads(row.summary) for row in partials_df.collect()]
    return functools.reduce(merge, summaries) if summaries else None


def _partition_id() -> int:
    return TaskContext.get().partitionId()
