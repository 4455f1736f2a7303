"""Containment join used by `decontamination`, for benchmarks of any size, in two scans of the corpus.

The benchmark's windows stay in a distributed table. The first scan counts their shingles in the corpus, and each
window's rarest shingle becomes its prefix. The second scan stores the context words around every occurrence of a
prefix. These prefix hits are joined to the positions their shingle has within windows, of which there is a bounded
number, then filtered by length and position, and verified by a join on the window's text. A shingle that is the
prefix of many windows therefore causes no row explosion, and the joins salt passages shared by many documents.

Only two Bloom filters of bounded size pass through the driver. They affect shuffle volume, never the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array, struct

from tallywise.functions.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from tallywise.llm.bloom import BloomFilter
from tallywise.llm.words import (
    ALPHANUMERIC,
    Words,
    extend_hashes,
    split_words,
    slice_text_batches,
)
from tallywise.plans.skew import lookup_join, tiled_join
from tallywise.plans.staging import materialise, materialise_and_free_shuffle

PASSAGES_PER_BATCH = 1 << 15
_WINDOWS_SCHEMA = "item_id string, passage string, length int, shingles array<long>"
_PREFIX_HITS_SCHEMA = """row long, doc_id long, text_hash long, n_words long,
    sightings array<struct<shingle: long, place: int, lead: int, around: string>>"""

Batches = Iterator[pa.RecordBatch]


def join_windows(
    texts: DataFrame, items: DataFrame, window: int, width: int
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `hit_words` and `item_ids` for each `row` of `texts`.

    Shingles have `width` words, or span the whole window if it is shorter.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    windows = materialise(
        items.mapInArrow(partial(_extract_windows, window, width), _WINDOWS_SCHEMA)
    )
    widths = sorted(
        {
            min(length, width)
            for (length,) in windows.select("length").distinct().collect()
        }
    )
    shingles = windows.selectExpr(
        "shingles", "length", "posexplode(shingles) AS (offset, shingle)"
    )
    count_fn = partial(
        _count_shingles, broadcast(BloomFilter.of(shingles, "shingle")), widths
    )
    prefixes = _build_prefix_index(
        shingles,
        texts.select("text").mapInArrow(count_fn, "shingle long, frequency long"),
    )
    find_hits_fn = partial(
        _find_prefix_hits,
        broadcast(BloomFilter.of(prefixes, "shingle")),
        widths,
        window,
    )
    prefix_hits = materialise(texts.mapInArrow(find_hits_fn, _PREFIX_HITS_SCHEMA))

    candidates = (
        lookup_join(
            prefix_hits.selectExpr("row", "n_words", "inline(sightings)"),
            prefixes,
            ["shingle"],
        )
        .selectExpr("*", "inline(positions)")
        .filter("n_words >= length AND place - offset BETWEEN 0 AND n_words - length")
        .withColumn(
            "passage",
            expr(
                "array_join(slice(split(around, ' '), lead - offset + 1, length), ' ')"
            ),
        )
        .selectExpr("row", "place - offset AS start", "length", "passage")
    )
    matches = materialise_and_free_shuffle(
        lookup_join(
            materialise_and_free_shuffle(candidates),
            windows.select("passage").distinct(),
            ["passage"],
        )
    )
    passage_items = (
        windows.filter("item_id IS NOT NULL").select("passage", "item_id").distinct()
    )
    combined = (
        prefix_hits.drop("sightings")
        .unionByName(
            matches.selectExpr(
                "row", "explode(sequence(start, start + length - 1)) AS word"
            ),
            True,
        )
        .unionByName(
            tiled_join(
                matches.select("row", "passage").distinct(), passage_items, ["passage"]
            ).drop("passage"),
            True,
        )
    )
    return (
        combined.groupBy("row")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "text_hash", "n_words")),
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .drop("row")
    )


def _build_prefix_index(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each shingle that is the rarest in some window, with its distinct `positions` (window length, offset)."""
    frequencies = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    return materialise_and_free_shuffle(
        lookup_join(shingles, frequencies, ["shingle"], "left")
        .groupBy("shingles", "length")
        .agg(expr("min_by(offset, coalesce(frequency, 0) * length + offset) AS offset"))
        .groupBy(expr("shingles[offset] AS shingle"))
        .agg(collect_set(struct("length", "offset")).alias("positions"))
    )


def _extract_windows(window: int, width: int, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        hashes = words.hashes()
        spellings = words.spellings()
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_counts = np.where(lengths == length, words.counts - length + 1, 0)
            shingle_width = min(length, width)
            item_idx = segment_ids(window_counts)
            starts = concat_ranges(words.bounds[:-1], window_counts)
            shingles = _hash_shingles(hashes, shingle_width).view(np.int64)
            shingle_counts = np.full(len(starts), length - shingle_width + 1)
            for chunk in _batch_slices(len(starts)):
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_idx[chunk]),
                        "passage": _build_passages(
                            spellings, starts[chunk], starts[chunk] + length
                        ),
                        "length": np.full(len(starts[chunk]), length, np.int32),
                        "shingles": _to_list_array(
                            shingles[
                                concat_ranges(starts[chunk], shingle_counts[chunk])
                            ],
                            shingle_counts[chunk],
                        ),
                    }
                )


def _count_shingles(wanted: Broadcast, widths: list[int], batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        for *_, shingles in _filter_shingles(
            split_words(batch["text"], ALPHANUMERIC), wanted.value, widths
        ):
            shingles, counts = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": shingles, "frequency": counts})


def _find_prefix_hits(
    wanted: Broadcast, widths: list[int], window: int, batches: Batches
) -> Batches:
    """Yield one row with empty `sightings` for every text, plus extra rows for texts with prefix hits.

    `around` holds the context words that a window containing the shingle can cover; `lead` of them precede the shingle.
    """
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        metadata = batch.select(["row", "doc_id", "text_hash"]).append_column(
            "n_words", pa.array(words.counts)
        )
        build_hits = partial(_build_hit_structs, words, words.spellings(), window)
        empty = np.zeros(0, np.int64)
        yield metadata.append_column(
            "sightings",
            _to_list_array(build_hits(1, empty, empty, empty), 0 * words.counts),
        )
        for width, text_idx, positions, shingles in _filter_shingles(
            words, wanted.value, widths
        ):
            for chunk in _batch_slices(len(text_idx)):
                hit_text_idx, counts = np.unique(text_idx[chunk], return_counts=True)
                hits = build_hits(
                    width, text_idx[chunk], positions[chunk], shingles[chunk]
                )
                yield metadata.take(hit_text_idx).append_column(
                    "sightings", _to_list_array(hits, counts)
                )


def _build_hit_structs(
    words: Words,
    spellings: pa.Array,
    window: int,
    width: int,
    text: np.ndarray,
    at: np.ndarray,
    shingles: np.ndarray,
) -> pa.StructArray:
    position = (at - words.bounds[text]).astype(np.int32)
    n_preceding = np.minimum(position, window - width)
    context = _build_passages(
        spellings, at - n_preceding, np.minimum(at + window, words.bounds[text + 1])
    )
    return pa.StructArray.from_arrays(
        [shingles, position, n_preceding, context],
        ["shingle", "place", "lead", "around"],
    )


def _filter_shingles(
    words: Words, wanted: BloomFilter, widths: list[int]
) -> Iterator[tuple]:
    """Yield each width with the text indices, start positions and hashes of the shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = _hash_shingles(hashes, width)
        positions = np.flatnonzero(wanted.admits(shingles))
        text_idx = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + width <= words.bounds[text_idx + 1]
        yield width, text_idx[in_bounds], positions[in_bounds], shingles[
            positions[in_bounds]
        ].view(np.int64)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` words starting at each position, including shingles that cross a text boundary."""
    shingles = splitmix64(np.full(max(len(hashes) - width + 1, 0), width, np.uint64))
    for offset in range(width):
        shingles = extend_hashes(shingles, hashes[offset : offset + len(shingles)])
    return shingles


def _build_passages(
    spellings: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Join the words in each `[start, stop)` range with spaces."""
    words = spellings.take(concat_ranges(starts, stops - starts)).cast(
        pa.string(), safe=False
    )
    return pc.binary_join(_to_list_array(words, stops - starts), " ")


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + PASSAGES_PER_BATCH)
        for start in range(0, count, PASSAGES_PER_BATCH)
    )
