"""M-tree index over one block of integer vectors, with best-first maximum inner product search (MIPS).

Vectors are augmented with one extra coordinate so that they all lie on a sphere. With the query scaled to that sphere,
a larger inner product means a smaller Euclidean distance (Bachrach et al. 2014), so the triangle inequality can prune
whole pages (Ciaccia, Patella and Zezula 1997). Distances are used only for pruning, with a margin for rounding error;
scores are exact integers.
"""

import heapq
import itertools
import math
from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
PRUNING_MARGIN = 1e-6
RUN_ENTRIES = 16


@dataclass(frozen=True)
class Page:
    """A tree node whose entries store their distance to its routing object. Leaves have zero radii and no children."""

    objects: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class TopKResults:
    """Running top `k` rows per query, by descending score and then ascending row. Empty slots have row `HIGHEST`."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), LOWEST)
        self.rows = np.full((num_queries, k), HIGHEST)

    def offer(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        mask = mask & (scores >= self.scores[query_ids, -1:])
        has_candidates = mask.any(axis=1)
        query_ids = query_ids[has_candidates]
        mask = mask[has_candidates]
        scores = np.hstack(
            (self.scores[query_ids], np.where(mask, scores[has_candidates], LOWEST))
        )
        rows = np.hstack((self.rows[query_ids], np.where(mask, rows, HIGHEST)))
        best = np.lexsort((rows, ~scores))[:, : self.rows.shape[1]]
        self.scores[query_ids], self.rows[query_ids] = (
            np.take_along_axis(m, best, 1) for m in (scores, rows)
        )


class MTree:
    """Bulk-loaded M-tree with at most `page_size` entries per page.

    `computations` counts distance and score evaluations.
    """

    def __init__(self, vectors: np.ndarray, page_size: int = 128):
        self.vectors = vectors
        self.page_size = page_size
        self.computations = 0
        sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.scale = math.sqrt(max(sq_norms.max(), 1.0))
        self.points = (
            np.column_stack((vectors, np.sqrt(np.maximum(self.scale**2 - sq_norms, 0))))
            / self.scale
        )
        rows = np.arange(len(vectors))
        self.centre = self._central(rows)
        self.root = self._load(rows, self.centre)

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> TopKResults:
        """Return the top `k` rows for a batch of queries, skipping each query's own row in `excluded_rows`.

        Pages are held in a priority queue ordered by lower bound. Each item carries the queries whose results the page
        could still improve, with their distances to its routing object. Every query descends to its nearest leaf before
        any query backtracks, so it has a tight pruning bound by the time other queries' pages are popped.
        """
        norms = np.maximum(np.linalg.norm(queries.astype(np.float64), axis=1), 1.0)
        query_points = np.column_stack(
            (queries / norms[:, None], np.zeros(len(queries)))
        )
        top_k = TopKResults(len(queries), k)
        tiebreaker = itertools.count()
        centre_dists = _distances(query_points, self.points[[self.centre]])[:, 0]
        heap = [
            (
                False,
                0.0,
                next(tiebreaker),
                self.root,
                np.arange(len(queries)),
                centre_dists,
            )
        ]
        while heap:
            is_backtrack, *_, page, active, parent_dists = heapq.heappop(heap)
            cosines = top_k.scores[active, -1] / (norms[active] * self.scale)
            search_radius = np.where(
                top_k.scores[active, -1] == LOWEST,
                np.inf,
                _chord_distance(cosines) + PRUNING_MARGIN,
            )[:, None]
            # Prune with the stored parent distances first, which needs no new distance computations.
            is_candidate = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
                <= search_radius
            )
            query_mask = is_candidate.any(axis=1)
            entries = np.flatnonzero(is_candidate.any(axis=0))
            active = active[query_mask]
            objects = page.objects[entries]
            if not len(active):
                continue
            if not page.children:
                pair_mask = is_candidate[query_mask][:, entries] & (
                    excluded_rows[active, None] != objects
                )
                top_k.offer(
                    active,
                    objects,
                    self._scores(queries[active], objects, pair_mask),
                    pair_mask,
                )
                continue
            self.computations += len(active) * len(objects)
            distances = _distances(query_points[active], self.points[objects])
            lower_bounds = distances - page.radii[entries]
            is_greedy = (
                distances.argmin(axis=1)[:, None] == np.arange(len(entries))
            ) & (not is_backtrack)
            for backtrack, selected in ((False, is_greedy), (True, ~is_greedy)):
                for column, in_range in enumerate(
                    (selected & (lower_bounds <= search_radius[query_mask])).T
                ):
                    if in_range.any():
                        child = (
                            page.children[entries[column]],
                            active[in_range],
                            distances[in_range, column],
                        )
                        heapq.heappush(
                            heap,
                            (
                                backtrack,
                                lower_bounds[in_range, column].min(),
                                next(tiebreaker),
                                *child,
                            ),
                        )
        return top_k

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Score the (query, row) pairs of a leaf selected by `pair_mask`.

        Leaf entries are sorted by distance, so each query needs only a few contiguous runs of them.
        """
        scores = np.zeros(pair_mask.shape, np.int64)
        for run in (
            slice(start, start + RUN_ENTRIES)
            for start in range(0, len(rows), RUN_ENTRIES)
        ):
            query_ids = np.flatnonzero(pair_mask[:, run].any(axis=1))
            scores[query_ids, run] = inner_products(
                queries[query_ids], self.vectors[rows[run]]
            )
            self.computations += len(query_ids) * len(rows[run])
        return scores

    def _load(self, rows: np.ndarray, parent: int) -> Page:
        if len(rows) <= self.page_size:
            rows = rows[self._from(parent, rows).argsort()]
            return Page(rows, self._from(parent, rows), np.zeros(len(rows)), [])
        groups = self._split(
            rows, min(self.page_size, math.ceil(len(rows) / self.page_size))
        )
        pivots = np.array([self._central(group) for group in groups])
        radii = np.array(
            [self._from(pivot, group).max() for pivot, group in zip(pivots, groups)]
        )
        return Page(
            pivots,
            self._from(parent, pivots),
            radii,
            list(map(self._load, groups, pivots)),
        )

    def _split(self, rows: np.ndarray, num_groups: int) -> list[np.ndarray]:
        """Split rows into equal-sized groups between two distant pivots, so duplicates also fill pages evenly."""
        if num_groups == 1:
            return [rows]
        pivot_dists = self._from(rows[self._from(rows[0], rows).argmax()], rows)
        rows = rows[
            np.argsort(
                pivot_dists - self._from(rows[pivot_dists.argmax()], rows),
                kind="stable",
            )
        ]
        mid = len(rows) * (num_groups // 2) // num_groups
        return self._split(rows[:mid], num_groups // 2) + self._split(
            rows[mid:], num_groups - num_groups // 2
        )

    def _central(self, rows: np.ndarray) -> int:
        points = self.points[rows]
        return rows[(points @ points.sum(axis=0)).argmax()]

    def _from(self, row: int, rows: np.ndarray) -> np.ndarray:
        return _chord_distance(self.points[rows] @ self.points[row])


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer rows. Raises `OverflowError` if one does not fit in int64."""
    a = left.astype(np.float64)
    b = right.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return (left.astype(object) @ right.astype(object).T).astype(np.int64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _chord_distance(a @ b.T)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
