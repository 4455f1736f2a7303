"""A bidirectional FM-index over word ids (Lam et al. 2009) that extends all phrases of a given length in one batch.

The text is a sequence of segments, each terminated by the sentinel 0, which never occurs in a phrase. A phrase is
represented by two intervals of equal length: one in the suffix array of the text and one in that of the reversed
text. Left extension is a backward search step in the forward Burrows-Wheeler transform (BWT), and right extension is
one in the reverse BWT. In both cases, the opposite interval is subdivided in the order of the added words.
"""

from typing import NamedTuple

import numpy as np

from tallywise.functions.arrays import ascending, lengths_to_offsets, changes

LEFT, RIGHT = 0, 1


class SuffixIntervals(NamedTuple):
    """Distinct phrases of equal length. Each extends the phrase `parent` by one `symbol` and occurs `count` times.

    `starts[side]` holds each phrase's first row in the BWT used to extend it on that side.
    """

    parent: np.ndarray
    symbol: np.ndarray
    count: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]


class FMIndex:
    """An index for phrases of up to `max_length` symbols. The text must use every symbol up to its maximum.

    Neither the text nor the suffix array is stored. Each BWT is stored as its sorted symbols and their source rows.
    This is the inverse of the last-to-first (LF) mapping, and answers all rank queries of a step in a single pass.
    """

    def __init__(self, text: np.ndarray, max_length: int):
        self._symbol_rows = lengths_to_offsets(np.bincount(text))
        self._sources = []
        for sequence in (text, np.roll(text[::-1], -1)):
            self._first_column, source_rows = ascending(
                sequence[build_suffix_array(sequence, max_length) - 1]
            )
            self._sources.append(source_rows.astype(np.int32))

    def words(self) -> SuffixIntervals:
        """Return the single-symbol phrases, ordered by symbol."""
        starts = self._symbol_rows[1:-1]
        counts = np.diff(self._symbol_rows)[1:]
        return SuffixIntervals(
            np.zeros_like(starts),
            np.arange(1, len(starts) + 1),
            counts,
            (starts, starts),
        )

    def extend(self, phrases: SuffixIntervals, side: int) -> SuffixIntervals:
        """Return all one-symbol extensions of `phrases` on `side`, ordered by parent and then by symbol."""
        phrase_ids = np.arange(1, len(phrases.count) + 1, dtype=np.int32)
        deltas = np.zeros(len(self._first_column) + 1, np.int32)
        deltas[phrases.starts[side]] = phrase_ids
        deltas[phrases.starts[side] + phrases.count] -= phrase_ids
        # Rows of an interval that share a BWT symbol map to adjacent rows, which form the new interval.
        parent_ids = deltas.cumsum(dtype=np.int32).take(self._sources[side])
        parent_ids[: self._symbol_rows[1]] = 0
        is_run_start = changes(parent_ids)
        is_run_start[self._symbol_rows[:-1]] = True
        bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        child_runs = np.flatnonzero(parent_ids[bounds[:-1]] > 0)
        parent, order = ascending(parent_ids[bounds[child_runs]].astype(np.int64) - 1)
        child_runs = child_runs[order]
        start = bounds[child_runs]
        count = bounds[child_runs + 1] - bounds[child_runs]
        # In the opposite BWT, occurrences at a segment boundary sort first, so children align to the parent's end.
        offsets = lengths_to_offsets(count)
        sibling_ends = offsets[np.bincount(parent, minlength=len(phrase_ids)).cumsum()]
        opposite_start = (phrases.starts[1 - side] + phrases.count - sibling_ends)[
            parent
        ] + offsets[:-1]
        starts = (start, opposite_start) if side == LEFT else (opposite_start, start)
        return SuffixIntervals(parent, self._first_column[start], count, starts)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first `depth` symbols, using prefix doubling on those still tied.

    Each sentinel 0 is ranked by its position, so no comparison runs past the end of a segment.
    """
    sentinels = np.flatnonzero(text == 0)
    keys = text.astype(np.int64) + len(sentinels)
    keys[sentinels] = np.arange(len(sentinels))
    suffix_array = np.empty(len(text), np.int64)
    ranks = np.empty(len(text), np.int32)
    rows = suffixes = np.arange(len(text))
    prefix_length = 1
    while True:
        keys, sort_order = ascending(keys)
        suffix_array[rows] = suffixes = suffixes.take(sort_order)
        is_group_start = changes(keys)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if prefix_length >= depth or not len(tied):
            return suffix_array
        ranks[suffixes] = group_starts = np.maximum.accumulate(rows * is_group_start)
        rows = rows.take(tied)
        suffixes = suffixes.take(tied)
        keys = group_starts.take(tied) * len(text) + ranks.take(
            suffixes + prefix_length
        )
        prefix_length *= 2
