"""Detect benchmark passages in a corpus using a prefix-filtered containment join.

Each window of a benchmark item is a set of shingles with their positions. A document contains the window only if
it contains every shingle, so a single-shingle prefix is sufficient, and choosing the rarest one in the corpus
minimises the number of candidates. The first pass counts benchmark shingles across all documents. The second joins
document shingles to the prefixes, applies length and positional filters, and verifies the candidates word by word.

If the benchmark's measured size is small, it is broadcast. This avoids shuffling the corpus and prevents a passage
shared by millions of documents from becoming a hot key. Larger benchmarks stay distributed, and `window_join`
performs the same two passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallywise.functions.arrays import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    batch_slices,
    concat_ranges,
    splitmix64,
)
from tallywise.llm.tables import select_keyed_texts, listed
from tallywise.llm.window_join import join_windows
from tallywise.llm.words import (
    ALPHANUMERIC,
    extend_hashes,
    split_words,
    slice_text_batches,
)
from tallywise.plans.blocks import reduce_blocks
from tallywise.plans.bounded import byte_size

SHINGLE_WORDS = 3
CANDIDATE_BATCH_SIZE = 1 << 18
_MATCH_SCHEMA = "doc_id long, text_hash long, n_words long, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class CodedTexts:
    """Texts encoded as benchmark vocabulary indices, with -1 for unknown words. Text i ends at `bounds[i + 1]`."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "CodedTexts":
        words = split_words(texts, ALPHANUMERIC)
        return cls(
            pc.index_in(words.spellings(), vocabulary).fill_null(-1).to_numpy(),
            words.bounds,
        )

    def occurrences(
        self, shingles: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match and its index in the sorted `shingles` array."""
        in_vocabulary = self.codes >= 0
        for _ in range(1, width):
            in_vocabulary = in_vocabulary[:-1] & in_vocabulary[1:]
        positions = np.flatnonzero(in_vocabulary)
        shingle_ids = (
            pc.index_in(
                _hash_shingles(self.codes, positions, width), pa.array(shingles)
            )
            .fill_null(-1)
            .to_numpy()
        )
        return positions[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the benchmark passages that occur in each document.

    Returns `doc_id`, `text_hash`, `n_words`, `hit_words` (0-based positions) and `item_ids` (sorted as strings).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is `window_size`
    consecutive words of an item, or the whole item if it is shorter. `hit_words` lists the words covered by a
    matching window, and `item_ids` lists the distinct non-null ids of the items those windows come from. Null and
    empty texts have no words in either input. Every document row produces one output row, including duplicates and
    null ids. An empty corpus returns no rows, an empty benchmark matches nothing, and other columns are ignored.
    Texts are never split, so a task needs about 30 times the size of a text in memory.

    Benchmarks larger than `broadcast_bytes` use a shuffle join, with the same result and the same two corpus scans.
    """
    texts = select_keyed_texts(documents)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    if byte_size(items) <= broadcast_bytes:
        return _broadcast_match(texts, items, window_size)
    return join_windows(
        texts.withColumn("row", monotonically_increasing_id()),
        items,
        window_size,
        SHINGLE_WORDS,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns."""
    matches = find_contamination(documents, benchmark, window_size)
    return listed(documents, matches.filter("size(hit_words) > 0"), "left_anti")


def _broadcast_match(texts: DataFrame, items: DataFrame, window_size: int) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    index = sc.broadcast(_build_window_index(items.toArrow(), window_size))

    def count_shingles(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(len(index.value.shingles), np.int64)
        for chunk in slice_text_batches([batch]):
            encoded = CodedTexts.of(chunk["text"], index.value.vocabulary)
            for width in {group.width for group in index.value.families}:
                counts += np.bincount(
                    encoded.occurrences(index.value.shingles, width)[1],
                    minlength=len(counts),
                )
        return counts

    frequencies = sc.broadcast(reduce_blocks(texts.select("text"), count_shingles))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix_indexes = None
        for chunk in slice_text_batches(batches):
            prefix_indexes = prefix_indexes or [
                _build_prefix_index(group, frequencies.value)
                for group in index.value.families
            ]
            yield _match_rows(chunk, index.value, prefix_indexes)

    return texts.mapInArrow(match_partition, _MATCH_SCHEMA)


def _build_window_index(items: pa.Table, window_size: int) -> SimpleNamespace:
    """Index the distinct benchmark windows, grouped by length, with their shingles and source items."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded_words = words.spellings().dictionary_encode()
    codes = encoded_words.indices.to_numpy()
    lengths = np.minimum(words.counts, window_size)
    groups = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        window_counts = np.where(lengths == length, words.counts - length + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        distinct_windows, first_indices, window_ids = np.unique(
            codes[starts[:, None] + np.arange(length)],
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        width = min(length, SHINGLE_WORDS)
        group = SimpleNamespace(
            codes=distinct_windows,
            width=width,
            shingles=_hash_shingles(
                codes,
                starts[first_indices, None] + np.arange(length - width + 1),
                width,
            ),
            items=segment_ids(window_counts)[np.argsort(window_ids)],
            item_bounds=lengths_to_offsets(np.bincount(window_ids)),
        )
        groups.append(group)
    shingles = np.unique(
        np.concatenate(
            [np.zeros(0, np.uint64), *(group.shingles.ravel() for group in groups)]
        )
    )
    for group in groups:
        group.shingles = np.searchsorted(shingles, group.shingles).astype(np.int32)
    item_ids = items["item_id"].combine_chunks().cast(pa.string())
    distinct_item_ids = item_ids.drop_null().unique().sort()
    item_id_codes = pc.index_in(item_ids, distinct_item_ids).fill_null(-1).to_numpy()
    return SimpleNamespace(
        vocabulary=encoded_words.dictionary,
        shingles=shingles,
        families=groups,
        names=distinct_item_ids,
        name_of=item_id_codes,
    )


def _build_prefix_index(
    group: SimpleNamespace, frequencies: np.ndarray
) -> SimpleNamespace:
    """Build an inverted index of windows keyed by their rarest shingle, with that shingle's offset in each window."""
    offsets = frequencies[group.shingles].argmin(axis=1)
    rarest_shingles = group.shingles[np.arange(len(offsets)), offsets]
    bounds = lengths_to_offsets(
        np.bincount(rarest_shingles, minlength=len(frequencies))
    )
    return SimpleNamespace(
        windows=np.argsort(rarest_shingles), bounds=bounds, offsets=offsets
    )


def _match_rows(
    batch: pa.RecordBatch, index: SimpleNamespace, prefix_indexes: list[SimpleNamespace]
) -> pa.RecordBatch:
    encoded = CodedTexts.of(batch["text"], index.vocabulary)
    occurrences = {
        width: encoded.occurrences(index.shingles, width)
        for width in {g.width for g in index.families}
    }
    hit_mask = np.zeros(len(encoded.codes), bool)
    text_item_pairs = np.zeros((0, 2), np.int64)
    for group, prefix_index in zip(index.families, prefix_indexes):
        for text_ids, starts, window_ids in _find_window_occurrences(
            encoded, group, prefix_index, *occurrences[group.width]
        ):
            hit_mask[starts[:, None] + np.arange(group.codes.shape[1])] = True
            text_ids, window_ids = np.unique(np.stack((text_ids, window_ids)), axis=1)
            item_counts = np.diff(group.item_bounds)[window_ids]
            item_id_codes = index.name_of[
                group.items[concat_ranges(group.item_bounds[window_ids], item_counts)]
            ]
            pairs = np.column_stack((np.repeat(text_ids, item_counts), item_id_codes))
            text_item_pairs = np.unique(
                np.concatenate((text_item_pairs, pairs[item_id_codes >= 0])), axis=0
            )
    positions = np.flatnonzero(hit_mask)
    text_ids = np.searchsorted(encoded.bounds, positions, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": np.diff(encoded.bounds),
            "hit_words": to_list_array(
                (positions - encoded.bounds[text_ids]).astype(np.int32),
                text_ids,
                batch.num_rows,
            ),
            "item_ids": to_list_array(
                index.names.take(text_item_pairs[:, 1]),
                text_item_pairs[:, 0],
                batch.num_rows,
            ),
        }
    )


def _find_window_occurrences(
    encoded: CodedTexts,
    group: SimpleNamespace,
    prefix_index: SimpleNamespace,
    positions: np.ndarray,
    shingle_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text indices, start positions, window indices) for all matches of the windows in `group`."""
    length = group.codes.shape[1]
    candidate_counts = np.diff(prefix_index.bounds)[shingle_ids]
    for batch_slice in batch_slices(candidate_counts, CANDIDATE_BATCH_SIZE):
        window_ids = prefix_index.windows[
            concat_ranges(
                prefix_index.bounds[shingle_ids[batch_slice]],
                candidate_counts[batch_slice],
            )
        ]
        candidate_positions = np.repeat(
            positions[batch_slice], candidate_counts[batch_slice]
        )
        text_ids = np.searchsorted(encoded.bounds, candidate_positions, "right") - 1
        text_starts = encoded.bounds[text_ids]
        text_ends = encoded.bounds[text_ids + 1]
        starts = candidate_positions - prefix_index.offsets[window_ids]
        long_enough = text_ends - text_starts >= length
        in_bounds = (starts >= text_starts) & (starts + length <= text_ends)
        matches = np.flatnonzero(long_enough & in_bounds)
        matches = matches[
            (
                encoded.codes[starts[matches, None] + np.arange(length)]
                == group.codes[window_ids[matches]]
            ).all(axis=1)
        ]
        yield text_ids[matches], starts[matches], window_ids[matches]


def _hash_shingles(codes: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    hashes = splitmix64(np.full(positions.shape, width, np.uint64))
    for offset in range(width):
        hashes = extend_hashes(hashes, codes[positions + offset].astype(np.uint64))
    return hashes
