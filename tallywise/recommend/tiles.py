"""Per-task Arrow and NumPy kernels that compare a tile of target users with a tile of candidates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywise.functions.arrays import ascending, argsort_keys, distinct, batch_slices
from tallywise.operators.correlation import DECIMALS, NOISE_FLOOR

# Targets are batched to keep the dense matrices small. These are the approximate batch sizes:
# ratings per correlation batch, and target-movie cells per scoring batch.
RATINGS_PER_STEP = 2048
CELLS_PER_STEP = 1 << 18
# Approximate number of comparisons per batch of a bundle, which limits the neighbour pairs held in memory.
COMPARISONS_PER_STEP = 1 << 22


class _Lists(NamedTuple):
    """A flattened list column: the values, each value's row index, and each row's start offset and length."""

    values: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "_Lists":
        lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
        return cls(
            _flatten_to_numpy(column),
            np.repeat(np.arange(len(lengths)), lengths),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def places_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated indices into `values` of the lists in `rows`."""
        lengths = self.lengths[rows]
        return np.arange(lengths.sum()) + np.repeat(
            self.starts[rows] - (np.cumsum(lengths) - lengths), lengths
        )


class _NeighbourPairs(NamedTuple):
    """Neighbour pairs sorted by target: both row indices in the tile, the shared title count and Pearson's r."""

    target: np.ndarray
    candidate: np.ndarray
    shared: np.ndarray
    r: np.ndarray


def neighbour_rows(
    targets: pa.Table, candidates: pa.Table, min_correlation: float
) -> pa.Table:
    """Return one row per neighbour pair in the tile."""
    pairs = _find_neighbour_pairs(targets, candidates, min_correlation)
    return pa.table(
        {
            "user_id": targets["user_id"].take(pairs.target),
            "neighbour_id": candidates["user_id"].take(pairs.candidate),
            "shared_titles": pairs.shared.astype(np.int32),
            "correlation": pairs.r.round(DECIMALS),
        }
    )


def iter_bundle_neighbours(
    targets: pa.Table, candidates: pa.Table, min_correlation: float
) -> Iterator[tuple[pa.Table, pa.Table, _NeighbourPairs]]:
    """Yield `(targets, neighbours, pairs)` for each batch of targets, matching on any title in the bundle."""
    (target_row, position, target_title), (candidate_row, _, candidate_title) = (
        _explode_bundle_titles(targets),
        _explode_bundle_titles(candidates),
    )
    title_order = candidate_title.argsort(kind="stable")
    profiles = candidates.select(["user_id", "titles", "ratings"])
    starts, stops = (
        candidate_title.searchsorted(target_title, side, title_order)
        for side in ("left", "right")
    )
    for batch in batch_slices(
        np.bincount(target_row, stops - starts, len(targets)), COMPARISONS_PER_STEP
    ):
        entries = np.arange(*target_row.searchsorted([batch.start, batch.stop]))
        entries = entries[starts[entries] < stops[entries]]
        entries, results = entries[argsort_keys(starts[entries])], []
        for block in np.split(entries, _group_start_indices(starts[entries]))[1:]:
            block_targets = target_row[block]
            block_candidates = candidate_row[
                title_order[starts[block[0]] : stops[block[0]]]
            ]
            tile = targets.take(block_targets).append_column(
                "position", [position[block]]
            )
            pairs = _find_neighbour_pairs(
                tile, profiles.take(block_candidates), min_correlation
            )
            results.append(
                pairs._replace(
                    target=block_targets[pairs.target] - batch.start,
                    candidate=block_candidates[pairs.candidate],
                )
            )
        if any(len(pairs.r) for pairs in results):
            pairs = _NeighbourPairs(*map(np.concatenate, zip(*results)))
            (matched_rows, _, candidate), order = distinct(
                pairs.candidate
            ), argsort_keys(pairs.target)
            pairs = _NeighbourPairs(
                *(column.take(order) for column in pairs._replace(candidate=candidate))
            )
            yield targets[batch], candidates.take(matched_rows), pairs


def score_parts(
    targets: pa.Table, candidates: pa.Table, min_correlation: float
) -> pa.Table:
    """Find the tile's neighbour pairs and aggregate their ratings with `summed_parts`."""
    return summed_parts(
        targets, candidates, _find_neighbour_pairs(targets, candidates, min_correlation)
    )


def summed_parts(
    targets: pa.Table,
    candidates: pa.Table,
    pairs: _NeighbourPairs,
    pieces: int = 1,
    least_score: float | None = None,
) -> pa.Table:
    """Return partial sums per target in `pairs`: its neighbours' movies, rating counts and sums of r times rating.

    There is one row per target and shard (`piece`, the movie id modulo `pieces`). A target flagged `is_complete` has
    no partial sums elsewhere, so its movies scoring below `least_score` are dropped here.
    """
    history = _Lists.of(candidates["movies"])
    movie_ids, movie_idx = np.unique(history.values, return_inverse=True)
    movie_shards, shard_order = ascending(movie_ids % pieces)
    movie_ids = movie_ids[shard_order]
    movie_idx = shard_order.argsort()[movie_idx]
    totals = _flatten_to_numpy(candidates["totals"])
    counts = _flatten_to_numpy(candidates["counts"]).astype(float)

    batch_splits = _group_start_indices(
        pairs.target // max(CELLS_PER_STEP // len(movie_ids), 1)
    )[1:]
    sums = []
    for target, candidate, _, r in zip(
        *(np.split(column, batch_splits) for column in pairs)
    ):
        first_cell = target.min(initial=len(targets)) * len(movie_ids)
        history_idx = history.places_of(candidate)
        cell = np.repeat(
            target * len(movie_ids) - first_cell, history.lengths[candidate]
        ) + movie_idx.take(history_idx)
        rating_counts = np.bincount(cell, counts.take(history_idx))
        weighted = np.bincount(
            cell, np.repeat(r, history.lengths[candidate]) * totals.take(history_idx)
        )
        nonzero = np.flatnonzero(rating_counts > 0)
        sums.append(
            (first_cell + nonzero, rating_counts.take(nonzero), weighted.take(nonzero))
        )

    cell, rating_counts, weighted = map(np.concatenate, zip(*sums))
    if least_score is not None:
        is_pruned = targets["is_complete"].to_numpy()[cell // len(movie_ids)] & (
            weighted / rating_counts < least_score
        )
        cell, rating_counts, weighted = (
            column[~is_pruned] for column in (cell, rating_counts, weighted)
        )
    target, movie = np.divmod(cell, len(movie_ids))
    offsets = np.append(
        _group_start_indices(target * pieces + movie_shards[movie]), len(target)
    )
    signs = _target_signs(targets)[target]
    lists = {
        "movies": movie_ids[movie],
        "counts": (signs * rating_counts).astype(np.int64),
        "weighted": signs * weighted,
    }
    return pa.table(
        {
            "user_id": targets["user_id"].take(target[offsets[:-1]]),
            "piece": movie_shards[movie[offsets[:-1]]],
        }
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in lists.items()
        }
    )


def wanted_sums(
    targets: pa.Table, candidates: pa.Table, pairs: _NeighbourPairs
) -> pa.Table:
    """Return the neighbours' rating count and sum of r times rating for each target's `wanted` movie."""
    history = _Lists.of(candidates["movies"])
    movies, movie_idx = np.unique(
        np.concatenate((targets["wanted"], history.values)), return_inverse=True
    )
    history_keys, order = ascending(
        history.row * len(movies) + movie_idx[len(targets) :]
    )
    lookup_keys = pairs.candidate * len(movies) + movie_idx[pairs.target]
    match_idx = history_keys[:-1].searchsorted(lookup_keys)
    signs = _target_signs(targets)[pairs.target] * (
        history_keys[match_idx] == lookup_keys
    )
    history_idx = order[match_idx]
    counts = np.bincount(
        pairs.target,
        signs * _flatten_to_numpy(candidates["counts"])[history_idx],
        len(targets),
    )
    weighted = np.bincount(
        pairs.target,
        signs * pairs.r * _flatten_to_numpy(candidates["totals"])[history_idx],
        len(targets),
    )
    sums = {
        "user_id": targets["user_id"],
        "count": counts.astype(np.int64),
        "weighted": weighted.astype(float),
    }
    return pa.table(sums).filter(counts != 0)


def _target_signs(targets: pa.Table) -> np.ndarray:
    """Return -1 for correction rows (`skipped` > 0), which cancel their class's contribution, and 1 otherwise."""
    return np.where(targets["skipped"].to_numpy() > 0, -1.0, 1.0)


def _explode_bundle_titles(
    users: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the user's row index, the profile position and the title id for each title in the row's `bundle`."""
    bundles = _Lists.of(users["bundles"])
    titles = _Lists.of(users["titles"])
    indices = np.flatnonzero(bundles.values == users["bundle"].to_numpy()[bundles.row])
    row = bundles.row[indices]
    position = indices - bundles.starts[row]
    return row, position, titles.values[titles.starts[row] + position]


def _find_neighbour_pairs(
    targets: pa.Table, candidates: pa.Table, min_correlation: float
) -> _NeighbourPairs:
    target_titles = _Lists.of(targets["titles"])
    candidate_titles = _Lists.of(candidates["titles"])
    candidate_ratings = _shift_ratings(candidates)
    min_overlap = targets["needed"].to_numpy()
    # Deduplicate across tiles: a pair that shares a rarer title belongs to that title's tile. Rarer titles
    # get a negative weight that outweighs any overlap, so such pairs are filtered out here.
    position = (
        np.arange(len(target_titles.row)) - target_titles.starts[target_titles.row]
    )
    is_compared = position >= targets["skipped"].to_numpy()[target_titles.row]
    weights = np.where(
        position < targets["position"].to_numpy()[target_titles.row],
        -float(len(target_titles.row)),
        is_compared,
    )
    target_ratings = _shift_ratings(targets) * is_compared

    results = []
    for rows in np.split(
        np.arange(len(targets)),
        _group_start_indices(target_titles.starts // RATINGS_PER_STEP)[1:],
    ):
        # Build dense matrices for both sides, restricted to the titles rated by this batch's targets.
        indices = target_titles.places_of(rows)
        titles, column = np.unique(target_titles.values[indices], return_inverse=True)
        left = np.zeros((2, len(rows), len(titles)))
        left[:, target_titles.row[indices] - rows[0], column] = (
            weights[indices],
            target_ratings[indices],
        )
        column = np.searchsorted(titles[:-1], candidate_titles.values)
        is_match = titles[column] == candidate_titles.values
        right = np.zeros((2, len(titles), len(candidates)))
        right[:, column[is_match], candidate_titles.row[is_match]] = (
            np.ones(is_match.sum()),
            candidate_ratings[is_match],
        )
        pairs = _find_correlated_pairs(left, right, min_overlap[rows], min_correlation)
        results.append(pairs._replace(target=rows[pairs.target]))

    pairs = _NeighbourPairs(*map(np.concatenate, zip(*results)))
    is_other_user = (
        targets["user_id"].to_numpy()[pairs.target]
        != candidates["user_id"].to_numpy()[pairs.candidate]
    )
    is_valid = is_other_user | targets["is_class"].to_numpy()[pairs.target]
    return _NeighbourPairs(*(column[is_valid] for column in pairs))


def _find_correlated_pairs(
    left: np.ndarray, right: np.ndarray, min_overlap: np.ndarray, min_correlation: float
) -> _NeighbourPairs:
    """Return pairs that meet the overlap and r thresholds. Each side stacks a presence matrix and a rating matrix."""
    has_x, x = left
    has_y, y = right
    overlap = has_x @ has_y
    cells = np.flatnonzero(overlap >= min_overlap[:, None])
    n = overlap.take(cells)
    products = ((x, has_y), (has_x, y), (x * x, has_y), (has_x, y * y), (x, y))
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = ((a @ b).take(cells) for a, b in products)
    scaled_var_x = n * sum_xx - sum_x**2
    scaled_var_y = n * sum_yy - sum_y**2
    with np.errstate(all="ignore"):
        r = (n * sum_xy - sum_x * sum_y) / np.sqrt(scaled_var_x * scaled_var_y)
    valid_idx = np.flatnonzero(r.round(DECIMALS) >= min_correlation)
    for scaled_var, total in ((scaled_var_x, sum_x), (scaled_var_y, sum_y)):
        valid_idx = valid_idx[
            scaled_var[valid_idx] > NOISE_FLOOR * total[valid_idx] ** 2
        ]
    return _NeighbourPairs(
        *np.divmod(cells[valid_idx], overlap.shape[1]), n[valid_idx], r[valid_idx]
    )


def _shift_ratings(users: pa.Table) -> np.ndarray:
    """Subtract each user's first rating from their ratings, which keeps the sums small without changing r."""
    ratings = _Lists.of(users["ratings"])
    return ratings.values - ratings.values[ratings.starts[ratings.row]]


def _group_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
