"""Exact substring deduplication across a corpus, using a distributed suffix sort.

Suffixes are range-partitioned into buckets by leading token, using sampled splitters, and each bucket is sorted with
multikey quicksort. To avoid skew, suffixes whose token equals a splitter are spread over all buckets that border it,
so even a passage that occurs in a third of all documents does not overload one task. These suffixes are then compared
across bucket boundaries: each bucket forwards one representative of each distinct suffix, with a longer token, to a
further and much smaller sort. All comparisons use the raw bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from tallywise.functions.arrays import (
    argsort_keys,
    lengths_to_offsets,
    to_list_array,
    merge_spans,
)
from tallywise.llm.parcels import (
    TEXTS_KIND,
    Inbox,
    ParcelBatch,
    PartitionSizing,
    partition_by_shard,
    apply_to_shards,
    exchange_parcels,
    map_blocks,
    filter_by_kind,
    iter_blocks,
    make_parcel,
    build_text_blocks,
)
from tallywise.llm.suffix_runs import Runs, Shape, anchored_runs, find_repeats
from tallywise.llm.words import flatten, unflatten
from tallywise.plans.staging import materialise, materialise_and_free_shuffle

TOKEN_BYTES = 32
TEXT_BYTES_PER_RUN = 85
SAMPLES_PER_BUCKET = 64
MAX_SPLITTERS = 1 << 20
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

RunReader = Callable[[SimpleNamespace], Iterable[Runs]]


def remove_repeats(
    documents: DataFrame, length: int = 200, sizing: PartitionSizing = PartitionSizing()
) -> DataFrame:
    """Remove duplicated substrings of at least `length` bytes.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` (start, end) and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a window of `length` bytes that also occurs elsewhere in the
    input, including in the same text. All occurrences are removed, so a duplicate row of at least that length loses
    all its text. Matches never cross texts, null text is treated as empty, and null ids are preserved. A span may
    split a multi-byte character. Empty input returns no rows, and other columns are ignored. A text is never split,
    so its task needs about 30 times its size in memory.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    blocks, _ = build_text_blocks(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text"), sizing
    )
    sample_interval = max(
        1, sizing.shard_bytes // (TEXT_BYTES_PER_RUN * SAMPLES_PER_BUCKET)
    )
    shape = Shape(length, length - max(8, min(TOKEN_BYTES, length // 2)))
    pending = blocks
    read = partial(_read_text_runs, shape)
    spans = []
    while True:
        splitters = _sample_splitters(pending, read, shape, sample_interval)
        broadcast_splitters = documents.sparkSession.sparkContext.broadcast(splitters)
        buckets = map_blocks(
            partial(_route_to_buckets, read, shape, broadcast_splitters), pending
        )
        sort_output = materialise_and_free_shuffle(
            exchange_parcels(partial(_sort_bucket, shape), buckets)
        )
        spans.append(filter_by_kind(sort_output, "spans"))
        if not len(splitters):
            return apply_to_shards(
                lambda _, inbox: _remove_spans(inbox), _RESULT_SCHEMA, blocks, *spans
            )
        shape = shape.halved()
        pending = filter_by_kind(sort_output, "boundary")
        read = partial(_read_boundary_runs, length)


def _read_text_runs(shape: Shape, block: SimpleNamespace) -> Iterable[Runs]:
    return anchored_runs(block.text, block.sender[0], shape)


def _read_boundary_runs(length: int, columns: SimpleNamespace) -> Iterable[Runs]:
    return [Runs.received(columns, length)]


def _sample_splitters(
    pending: DataFrame, read: RunReader, shape: Shape, sample_interval: int
) -> np.ndarray:
    """Sample one run in `sample_interval` and return up to `MAX_SPLITTERS` evenly spaced tokens in sorted order."""

    def sample_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in iter_blocks(batches):
            for runs in read(columns):
                tokens = runs[runs.lots(shape.slack) % sample_interval == 0].tokens(
                    shape
                )
                yield pa.record_batch({"token": pa.array(tokens.tolist(), pa.binary())})

    tokens = materialise(pending.mapInArrow(sample_tokens, "token binary"))
    num_tokens = tokens.count()
    step = max(SAMPLES_PER_BUCKET, math.ceil(num_tokens / MAX_SPLITTERS))
    sorted_tokens = tokens.repartitionByRange(
        num_tokens // (4096 * step) + 1, "token"
    ).sortWithinPartitions("token")
    index_in_partition = monotonically_increasing_id() % (1 << 33)
    splitters = sorted_tokens.withColumn("place", index_in_partition).filter(
        col("place") % step == step - 1
    )
    return np.sort(
        np.array(
            [bytes(row.token) for row in splitters.collect()], f"S{shape.token_bytes}"
        )
    )


def _route_to_buckets(
    read: RunReader, shape: Shape, splitters: Broadcast, columns: SimpleNamespace
) -> Iterator[ParcelBatch]:
    for runs in read(columns):
        tokens = runs.tokens(shape)
        min_bucket, max_bucket = (
            np.searchsorted(splitters.value, tokens, side) for side in ("left", "right")
        )
        buckets = min_bucket + runs.lots(-1) % (max_bucket - min_bucket + 1)
        order = argsort_keys(buckets)
        columns = runs[order].columns(shape.length)
        yield from partition_by_shard(
            "runs",
            buckets[order],
            on_boundary=(max_bucket > min_bucket)[order],
            **columns,
        )


def _sort_bucket(shape: Shape, bucket: int, inbox: Inbox) -> Iterator[ParcelBatch]:
    on_boundary = inbox["runs"].on_boundary
    runs = Runs.received(inbox.pop("runs"), shape.length)
    repeats, is_first = find_repeats(runs, shape)
    starts = repeats.position - repeats.far
    yield from partition_by_shard(
        "spans",
        repeats.block,
        start=starts,
        size=repeats.far - repeats.near + shape.length,
    )
    if (should_forward := on_boundary & is_first).any():
        yield make_parcel(
            "boundary",
            bucket,
            **runs[should_forward].halved(shape).columns(shape.length),
        )


def _remove_spans(inbox: Inbox) -> pa.Table:
    data, offsets = flatten(inbox[TEXTS_KIND].text)
    num_docs = len(offsets) - 1
    starts, sizes = (
        (inbox["spans"].start, inbox["spans"].size)
        if "spans" in inbox
        else np.zeros((2, 0), np.int64)
    )
    # Leave a one-byte gap after each text so that spans from adjacent texts are not merged.
    padded_starts = starts + np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(padded_starts, padded_starts + sizes)
    doc_indices = (
        np.searchsorted(offsets + np.arange(num_docs + 1), starts, "right") - 1
    )
    starts, ends = starts - doc_indices, ends - doc_indices
    retained_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    removed_lengths = np.bincount(doc_indices, ends - starts, num_docs).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": inbox[TEXTS_KIND].doc_id,
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(spans, doc_indices, num_docs),
            "kept": unflatten(
                retained_bytes, offsets - lengths_to_offsets(removed_lengths)
            ).cast(pa.binary()),
        }
    )
