"""Pack tokenised pieces into training sequences using bounded-space online best-fit bin packing."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallywise.errors import DataCheckError
from tallywise.plans.staging import materialise


class BestFitPacker:
    """Online best-fit packer that keeps at most `open_bins` sequences open and never moves a placed piece.

    `spaces` is a bitmask in which bit f is set while some open sequence has exactly f free tokens, so the best fit is
    the lowest set bit at or above the piece's length. When a new sequence exceeds the limit, the fullest is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.vacancies = open_bins
        self.spaces = 0
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return its sequence ID and offset."""
        if not 0 <= length <= self.capacity:
            raise DataCheckError(
                f"A piece of {length} tokens cannot go into a sequence of {self.capacity}."
            )
        if fit_mask := self.spaces >> length:
            free_tokens = length + _lowest_set_bit(fit_mask)
            sequence_id = self._take(free_tokens)
        else:
            free_tokens = self.capacity
            sequence_id = self.opened
            self.opened += 1
        if remaining := free_tokens - length:
            self.by_space[remaining].append(sequence_id)
            self.spaces |= 1 << remaining
            self.vacancies -= 1
            if self.vacancies < 0:
                self._take(_lowest_set_bit(self.spaces))
        return sequence_id, self.capacity - free_tokens

    def _take(self, free_tokens: int) -> int:
        sequence_id = self.by_space[free_tokens].pop()
        if not self.by_space[free_tokens]:
            self.spaces ^= 1 << free_tokens
        self.vacancies += 1
        return sequence_id


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    open_bins: int = 1024,
    stream_pieces: int = 20_000,
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` column, replacing existing columns of those names.

    Pieces are hash-partitioned into partitions of about `stream_pieces` rows, each with its own packer, so neither long
    documents nor duplicate rows cause skew. Each partition is processed in rounds sized to roughly fill the open
    sequences, longest pieces first, so that short pieces fill the remaining space. A null length is treated as 0, and
    a piece longer than `capacity` fails the job. Empty input produces empty output.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    num_pieces = pieces.count()
    num_partitions = max(1, math.ceil(num_pieces / stream_pieces))
    num_rounds = max(1, round(num_pieces / num_partitions / (4 * open_bins)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = [
                packer.place(length or 0) for length in batch["length"].to_pylist()
            ]
            local_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            yield batch.append_column(
                "sequence_id", pa.array(base_id + local_ids)
            ).append_column("offset", offsets)

    # Row IDs of a materialised table are stable across task retries. `offset` temporarily holds the partition key.
    sorted_df = (
        pieces.withColumn("offset", xxhash64(monotonically_increasing_id()))
        .repartition(num_partitions, "offset")
        .sortWithinPartitions(pmod("offset", lit(num_rounds)), desc("length"), "offset")
        .drop("offset")
    )
    return sorted_df.mapInArrow(
        pack_partition,
        StructType(list(pieces.schema))
        .add("sequence_id", "long")
        .add("offset", "long"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per sequence, with `ids` and, for attention masks, `pieces` (offset, length, doc_id)."""
    sorted_parts = array_sort(collect_list(struct("offset", "length", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
