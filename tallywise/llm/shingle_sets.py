"""Build each document's set of word shingles, ordered by ascending document frequency."""

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tallywise.functions.arrays import (
    ascending,
    argsort_keys,
    changes,
    distinct,
    to_list_array,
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
    shard_of,
    build_text_blocks,
)
from tallywise.llm.tables import select_keyed_texts
from tallywise.llm.words import shingle_hashes, split_words
from tallywise.plans.staging import materialise_and_free_shuffle

HASH_BITS = 57
SKETCH_WORDS = 4
_SHINGLE_SETS_SCHEMA = """row long, doc_id long, text_hash long, size long, private long, digest binary, shared array<long>,
    sketch array<long>"""


def build_shingle_sets(
    documents: DataFrame, width: int, threshold_percent: int, sizing: PartitionSizing
) -> DataFrame:
    """Return a materialised table with a `row` id and the shingle set `size` for each input row.

    Shingles are counted across all documents. The `private` ones, which occur in no other document, sort first and
    are stored only as a count. The rest are listed in `shared` in ascending order: the top bits of each hold its
    frequency class, 2 * log2(document frequency), and the low `HASH_BITS` bits hold its hash. `sketch` is a parity
    bitmap over 256 hash buckets: a bit is set if its bucket holds an odd number of shared shingles.

    A set with too many private shingles to reach `threshold_percent` similarity with any other has a null `digest`
    and an empty `shared`. Among the remaining sets, equal sets have equal digests.
    """
    blocks, shards = build_text_blocks(select_keyed_texts(documents), sizing)
    # Count truncated hashes. A collision only inflates a shingle's frequency, and any ordering finds all similar pairs.
    shift = np.uint64(
        max(64 - HASH_BITS, 58 - math.ceil(math.log2(shards * sizing.shard_bytes)))
    )

    def count_block_shingles(block: SimpleNamespace) -> Iterator[ParcelBatch]:
        keys = _distinct_shingles(block.text, width)[1] >> shift
        starts = np.flatnonzero(changes(keys))
        counts = np.diff(starts, append=len(keys))
        return partition_by_shard(
            "counts",
            shard_of(keys[starts] << shift, shards),
            key=keys[starts],
            count=counts,
        )

    def assign_frequency_classes(_: int, inbox: Inbox) -> Iterator[ParcelBatch]:
        partial_counts = inbox["counts"]
        *_, key_indices = distinct(partial_counts.key)
        frequency_classes = np.minimum(
            2 * np.log2(np.bincount(key_indices, partial_counts.count)), 63
        ).astype(np.uint8)
        return partition_by_shard(
            "rarities", partial_counts.sender, rarity=frequency_classes[key_indices]
        )

    def build_block_sets(block_id: int, inbox: Inbox) -> pa.Table:
        doc_indices, hashes = _distinct_shingles(inbox[TEXTS_KIND].text, width)
        frequency_classes = (
            inbox["rarities"].rarity[np.cumsum(changes(hashes >> shift)) - 1]
            if len(doc_indices)
            else doc_indices
        )
        shingles = frequency_classes.astype(np.int64) << HASH_BITS | (
            hashes >> 64 - HASH_BITS
        ).astype(np.int64)
        return _summarise_shingle_sets(
            block_id, inbox[TEXTS_KIND], doc_indices, shingles, threshold_percent
        )

    replies = exchange_parcels(
        assign_frequency_classes, map_blocks(count_block_shingles, blocks)
    ).coalesce(shards)
    return materialise_and_free_shuffle(
        apply_to_shards(
            build_block_sets, _SHINGLE_SETS_SCHEMA, blocks, replies
        ).coalesce(2 * shards)
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each shingle, deduplicated per document and sorted by hash."""
    doc_indices, hashes = shingle_hashes(split_words(texts), width)
    hashes, order = ascending(hashes >> 64 - HASH_BITS << 64 - HASH_BITS)
    is_first = changes(hashes) | changes(
        doc_indices := doc_indices.astype(np.uint16).take(order)
    )
    return doc_indices[is_first].astype(np.intp), hashes[is_first]


def _summarise_shingle_sets(
    block_id: int,
    block: SimpleNamespace,
    doc_indices: np.ndarray,
    shingles: np.ndarray,
    threshold_percent: int,
) -> pa.Table:
    num_docs = len(block.text)
    row_ids = (block_id << 16) + np.arange(num_docs)
    is_private = shingles >> HASH_BITS == 0
    sizes = np.bincount(doc_indices, minlength=num_docs)
    private_counts = np.bincount(doc_indices[is_private], minlength=num_docs)
    is_candidate = (sizes > 0) & (
        100 * (sizes - private_counts) >= threshold_percent * sizes
    )
    selected = np.flatnonzero(is_candidate[doc_indices] & ~is_private)
    selected = selected[
        argsort_keys(doc_indices[selected] << 6 | shingles[selected] >> HASH_BITS)
    ]
    doc_indices = doc_indices[selected]
    shingles = shingles[selected]
    shared = to_list_array(shingles, doc_indices, num_docs)
    digests = [None] * num_docs
    for i in np.flatnonzero(is_candidate):
        salt = int(row_ids[i]) + 1 if private_counts[i] else 0
        digests[i] = xxhash.xxh3_128_digest(shared[i].values.to_numpy().tobytes(), salt)
    sketches = np.zeros((num_docs, SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches, (doc_indices, (shingles >> 6) % SKETCH_WORDS), 1 << (shingles & 63)
    )
    return pa.table(
        {
            "row": row_ids,
            "doc_id": block.doc_id,
            "text_hash": block.text_hash,
            "size": sizes,
            "private": private_counts,
            "digest": pa.array(digests, pa.binary()),
            "shared": shared,
            "sketch": to_list_array(
                sketches.ravel(), np.arange(num_docs).repeat(SKETCH_WORDS), num_docs
            ),
        }
    )
