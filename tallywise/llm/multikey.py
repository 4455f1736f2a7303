"""Multikey quicksort (Bentley and Sedgewick 1997) for fixed-length byte strings, using 8-byte keys."""

import numpy as np

from tallywise.functions.arrays import lengths_to_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix.

    Each range is partitioned three ways around a pivot key at its current depth. Only the equal partition advances to
    the next key, so a common prefix is never compared twice. All unsorted ranges are partitioned in the same pass.
    """
    padded = np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
    keys = np.ascontiguousarray(padded).view(">u8").T.astype(np.uint64, order="C")
    order = np.arange(len(strings))
    starts, sizes, depths = np.array([[0], [len(strings)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < len(keys))).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        offsets = lengths_to_offsets(sizes)[:-1]
        row_ids = order[concat_ranges(starts, sizes)]
        values = keys.take((depths * len(strings)).repeat(sizes) + row_ids)
        pivots = values[offsets + rng.integers(sizes)].repeat(sizes)
        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets)
            order[concat_ranges(starts, counts)] = row_ids.compress(mask)
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = np.concatenate(partitions, axis=1)
    return order


def common_prefix_lengths(sorted_strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each byte-matrix row and the previous row; -1 for the first."""
    mismatches = np.ones((len(sorted_strings), sorted_strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=mismatches[1:, :-1])
    lcp = mismatches.argmax(axis=1)
    lcp[:1] = -1
    return lcp
