"""Array idioms for the numpy steps that run inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the ranges [start, start + length), one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def add_at(totals: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """`np.add.at` for arrays that may stem from a pickle, as the cached records of an RDD do.

    Those have a copy of their element type, which numpy takes for another type and handles thirty times slower.
    """
    np.add.at(totals.view(totals.dtype.type), places, values.view(values.dtype.type))


def ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in ascending order, and their former places. Equal keys keep their order.

    Sorting values is several times faster than sorting places, so the places ride in the low bits of the values.
    """
    place_bits = len(keys).bit_length()
    highest = keys.max(initial=0)
    lowest = keys.min(initial=highest)
    packed = (keys - lowest).astype(np.uint64, copy=False)
    packed >>= max(0, int(highest - lowest).bit_length() + place_bits - 64)
    packed <<= place_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << place_bits) - 1)
    ordered = keys.take(order := packed.view(np.int64))
    if np.any(ordered[1:] < ordered[:-1]):
        mended = np.argsort(ordered, kind="stable")
        return ordered[mended], order[mended]
    return ordered, order


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    return ascending(keys)[1]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, the first place of each, and for each place which of them it holds."""
    ordered, order = ascending(keys)
    opens = changes(ordered)
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(opens, dtype=np.int32) - 1
    starts = np.flatnonzero(opens)
    return ordered.take(starts), order.take(starts), which.astype(np.intp)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most; a larger element stands alone."""
    bounds = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans [start, end) cover, in order. Touching spans are merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit keys in which every bit affects every other."""
    keys = keys ^ (keys >> 30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def to_list_array(
    values: np.ndarray | pa.Array, groups: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of `count` groups, from values that are in the order of their groups."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(groups, minlength=count)).astype(np.int32),
        values,
    )
