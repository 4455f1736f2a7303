"""Group consecutive suffixes into runs, and find the suffixes in a bucket that share their first `length` bytes.

Sending every suffix with its first 200 bytes would shuffle 200 times the corpus size. Instead, each suffix gets a
content-defined *anchor* (a minimizer) among its first bytes, and the bytes from there on are its *leading token*.
Suffixes with the same prefix have the same token at the same distance. Adjacent suffixes usually share an anchor, so
they are shuffled and sorted as one *run*, which cuts the shuffle to about three times the corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallywise.functions.arrays import changes, splitmix64
from tallywise.llm.multikey import common_prefix_lengths, multikey_quicksort
from tallywise.llm.words import flatten

RUNS_PER_BATCH = 1 << 16
_POSITION_BITS = 24
_STRIDE = 1 << 16


@dataclass(frozen=True)
class Shape:
    """Suffixes are compared over `length` bytes and start at most `slack` bytes before their anchor."""

    length: int
    slack: int

    @property
    def token_bytes(self) -> int:
        return self.length - self.slack

    def halved(self) -> "Shape":
        return Shape(self.length, self.slack // 2)


@dataclass(frozen=True)
class Runs:
    """A batch of runs. Run i holds the suffixes that start from `far[i]` to `near[i]` bytes before `data[anchor[i]]`.

    In the corpus, that anchor is byte `position[i]` of block `block[i]`.
    """

    data: bytes
    anchor: np.ndarray
    near: np.ndarray
    far: np.ndarray
    block: np.ndarray
    position: np.ndarray

    @classmethod
    def received(cls, columns: SimpleNamespace, length: int) -> "Runs":
        data, offsets = flatten(columns.text)
        near = columns.far + length - np.diff(offsets)
        return cls(
            data,
            offsets[:-1] + columns.far,
            near,
            columns.far,
            columns.block,
            columns.position,
        )

    def columns(self, length: int) -> dict:
        """Serialise the runs into columns for `received`, keeping only the bytes needed to compare the suffixes."""
        byte_ranges = zip(
            (self.anchor - self.far).tolist(),
            (self.anchor - self.near + length).tolist(),
        )
        text = pa.array(
            [self.data[start:end] for start, end in byte_ranges], pa.large_binary()
        )
        return {
            "text": text,
            "far": self.far,
            "block": self.block,
            "position": self.position,
        }

    def __getitem__(self, index: np.ndarray) -> "Runs":
        fields = (self.anchor, self.near, self.far, self.block, self.position)
        return Runs(self.data, *(field[index] for field in fields))

    def tokens(self, shape: Shape) -> np.ndarray:
        windows = np.ndarray(
            len(self.data) - shape.token_bytes + 1,
            f"S{shape.token_bytes}",
            self.data,
            strides=1,
        )
        return windows[self.anchor]

    def lots(self, seed: int) -> np.ndarray:
        """Return a pseudo-random number for each run that is deterministic across task retries."""
        block_hashes = splitmix64((self.block + seed).view(np.uint64))
        return (splitmix64(block_hashes + self.position.view(np.uint64)) >> 1).view(
            np.int64
        )

    def halved(self, shape: Shape) -> "Runs":
        """Split the runs to fit `shape.halved()`, giving an earlier anchor to suffixes that exceed the new slack."""
        new_slack = shape.halved().slack
        near_indices = np.flatnonzero(self.near <= new_slack)
        far_indices = np.flatnonzero(self.far > new_slack)
        runs = self[np.concatenate((near_indices, far_indices))]
        shift = np.repeat([0, new_slack + 1], [len(near_indices), len(far_indices)])
        near = np.maximum(runs.near - shift, 0)
        far = np.minimum(runs.far - shift, new_slack)
        return replace(
            runs,
            anchor=runs.anchor - shift,
            near=near,
            far=far,
            position=runs.position - shift,
        )


def anchored_runs(texts: pa.Array, block_id: int, shape: Shape) -> Iterator[Runs]:
    """Yield runs of all suffixes with at least `length` bytes left in their text, anchored at 8-byte minimizers."""
    data, offsets = flatten(texts)
    num_windows = len(data) - shape.length + 1
    lengths = np.diff(offsets)
    valid_counts = np.maximum(lengths - shape.length + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack((valid_counts, lengths - valid_counts)).ravel(),
    )
    chunks = []
    for start in range(0, num_windows, _STRIDE):
        stop = min(start + _STRIDE, num_windows)
        anchors = np.where(
            is_valid[start:stop],
            start + _minimizer_positions(data, start, stop, shape.slack),
            -1,
        )
        run_starts = np.flatnonzero(changes(anchors))
        run_ends = np.append(run_starts[1:], stop - start) - 1
        anchor = anchors[run_starts]
        chunks.append(
            np.stack((anchor, anchor - start - run_ends, anchor - start - run_starts))[
                :, anchor >= 0
            ]
        )
        if (
            stop == num_windows
            or sum(chunk.shape[1] for chunk in chunks) >= RUNS_PER_BATCH
        ):
            anchor, near, far = np.concatenate(chunks, axis=1)
            yield Runs(data, anchor, near, far, np.full(len(anchor), block_id), anchor)
            chunks = []


def find_repeats(runs: Runs, shape: Shape) -> tuple[Runs, np.ndarray]:
    """Return the runs trimmed to their outermost duplicated suffixes, and a first-occurrence mask over the input runs.

    The mask is true for each run that holds the first occurrence of any suffix.

    Runs are sorted by the text from their anchors on, and those that share a token are also sorted by the reversed
    text before their anchors. Two suffixes at the same distance from their anchors are then equal if they lie in the
    same longest common prefix (LCP) interval in both orders.
    """
    padded = np.pad(np.frombuffer(runs.data, np.uint8), shape.slack)
    order, forward_lcp = _sort_with_lcp(
        sliding_window_view(padded, shape.length)[runs.anchor + shape.slack]
    )
    same_token = forward_lcp >= shape.token_bytes
    is_candidate = same_token | np.roll(same_token, -1)
    candidate_indices = order[is_candidate]
    forward_lcp = forward_lcp[is_candidate]
    candidates = runs[candidate_indices]
    order, backward_lcp = _sort_with_lcp(
        sliding_window_view(padded, shape.slack)[candidates.anchor, ::-1]
    )
    backward_rank = np.argsort(order)

    near, far = np.full((2, len(candidate_indices)), -1)
    is_first = np.ones(len(runs.anchor), bool)
    is_first[candidate_indices] = False
    for distance in range(shape.slack + 1):
        active = np.flatnonzero(
            (candidates.near <= distance) & (distance <= candidates.far)
        )
        if not len(active):
            continue
        forward_groups = np.cumsum(
            forward_lcp < shape.length - distance, dtype=np.int32
        )[active]
        backward_groups = np.cumsum(backward_lcp < distance, dtype=np.int32)[
            backward_rank[active]
        ]
        group_keys = forward_groups.astype(np.int64) << 32 | backward_groups
        group_order = np.argsort(group_keys, kind="stable")
        active = active[group_order]
        is_group_start = changes(group_keys[group_order])
        is_first[candidate_indices[active[is_group_start]]] = True
        duplicates = active[~(is_group_start & np.roll(is_group_start, -1))]
        near[duplicates[far[duplicates] < 0]] = distance
        far[duplicates] = distance
    return replace(candidates, near=near, far=far)[far >= 0], is_first


def _sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = multikey_quicksort(strings)
    return order, common_prefix_lengths(strings[order])


def _minimizer_positions(data: bytes, start: int, stop: int, slack: int) -> np.ndarray:
    """For each position in [start, stop), find the leftmost minimum hash at most `slack` bytes ahead.

    The returned positions are relative to `start`.
    """
    byte_windows = np.ndarray(stop - start + slack, "<u8", data, start, strides=1)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minima = byte_windows * np.uint64(0x9E3779B97F4A7C15) & ~position_mask | np.arange(
        len(byte_windows), dtype=np.uint64
    )
    window_size = 1
    while window_size <= slack:
        step = min(window_size, slack + 1 - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & position_mask).view(np.int64)
