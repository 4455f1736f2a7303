"""Store a shard of the cosine similarity index as a Spark row and search it with a batch of queries."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallywise.functions.arrays import lengths_to_offsets, concat_ranges
from tallywise.llm.vantage_tree import VantageTree, chord_distances

SHARD_COLUMNS = """ids array<long>, vectors array<double>, earlier_copies array<long>, leaf_bounds array<long>,
    vantages array<double>, shells array<double>"""
LEAF_VECTORS = 32
# Matmul rounding depends on position, so it only selects candidates. Pairs this close to the k-th best are rescored.
COSINE_TOLERANCE = 1e-12
VALUES_PER_BATCH = 1 << 20


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines exactly and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def directions(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise cosine similarities. Identical pairs give identical results regardless of row position."""
    left = rescale_vectors(left)
    right = rescale_vectors(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )


class Matches(NamedTuple):
    """The query index, matched id and cosine similarity of each match, plus the total number of pairs compared."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    compared: int


@dataclass(frozen=True)
class Shard:
    """Vectors ordered by tree leaf. `earlier_copies` counts each vector's duplicates that have a smaller id."""

    ids: np.ndarray
    vectors: np.ndarray
    earlier_copies: np.ndarray
    leaf_bounds: np.ndarray
    tree: VantageTree

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "Shard":
        """Build a shard from rows that are already sorted by ascending id."""
        _, group_ids, group_sizes = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        dup_ranks = np.empty(len(ids), np.int64)
        dup_ranks[group_ids.argsort(kind="stable")] = concat_ranges(0, group_sizes)
        tree, leaves = VantageTree.build(directions(vectors), LEAF_VECTORS)
        order = np.concatenate(leaves)
        return cls(
            ids[order],
            vectors[order],
            dup_ranks[order],
            lengths_to_offsets([len(leaf) for leaf in leaves]),
            tree,
        )

    @classmethod
    def read(cls, table: pa.Table, row_idx: int) -> "Shard":
        def get_array(name: str) -> np.ndarray:
            return table[name][row_idx].values.to_numpy()

        vectors = get_array("vectors").reshape(len(get_array("ids")), -1)
        tree = VantageTree(
            get_array("vantages").reshape(-1, vectors.shape[1]),
            get_array("shells").reshape(-1, 2),
        )
        return cls(
            get_array("ids"),
            vectors,
            get_array("earlier_copies"),
            get_array("leaf_bounds"),
            tree,
        )

    def as_row(self) -> dict[str, pa.Array]:
        """Serialise the shard as a single row with the `SHARD_COLUMNS` schema."""
        arrays = {
            name: array
            for name, array in (vars(self) | vars(self.tree)).items()
            if name != "tree"
        }
        return {
            name: pa.ListArray.from_arrays([0, array.size], array.ravel())
            for name, array in arrays.items()
        }

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        factors: np.ndarray,
        k: int,
    ) -> Matches:
        """Return each query's top `k` vectors with cosine similarity of at least `min_scores`, excluding its own id.

        Each query first scans the leaf it is routed to. It then prunes every subtree whose distance lower bound,
        multiplied by the query's approximation factor in `factors`, exceeds its current k-th best distance.
        """
        unit_vectors = directions(self.vectors)
        unit_queries = directions(queries)
        top_scores = min_scores[:, None].repeat(k, axis=1)
        radii = chord_distances(min_scores) / factors
        candidates = []

        def scan_leaf(leaf: int, active: np.ndarray) -> int:
            rows = np.arange(*self.leaf_bounds[leaf : leaf + 2])
            # Only the first k + 1 duplicates can match: ties go to smaller ids, and at most one is the query itself.
            rows = rows[self.earlier_copies[rows] <= k]
            approx = unit_queries[active] @ unit_vectors[rows].T
            hits = (approx >= top_scores[active, :1] - COSINE_TOLERANCE) & (
                ids[active, None] != self.ids[rows]
            )
            query_idx, col_idx = np.nonzero(hits)
            candidates.append(
                (active[query_idx], rows[col_idx], approx[query_idx, col_idx])
            )
            improved = np.unique(query_idx)
            merged = np.hstack(
                (
                    top_scores[active[improved]],
                    np.where(hits[improved], approx[improved], -np.inf),
                )
            )
            improved = active[improved]
            top_scores[improved] = np.sort(merged, axis=1)[:, -k:]
            radii[improved] = (
                chord_distances(top_scores[improved, 0]) / factors[improved]
            )
            return approx.size

        query_leaves = self.tree.home_leaves(unit_queries)
        num_compared = sum(
            scan_leaf(leaf, np.flatnonzero(query_leaves == leaf))
            for leaf in np.unique(query_leaves)
        )
        for leaf, active in self.tree.leaves_in_reach(unit_queries, radii):
            num_compared += scan_leaf(leaf, active[query_leaves[active] != leaf])

        query_idx, row_idx, approx = map(np.concatenate, zip(*candidates))
        should_rescore = approx >= top_scores[query_idx, 0] - COSINE_TOLERANCE
        query_idx, row_idx = query_idx[should_rescore], row_idx[should_rescore]
        batches = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * queries.shape[1] // VALUES_PER_BATCH + 1,
        )
        scores = np.concatenate(
            [
                cosine_similarities(
                    queries[query_idx[batch]], self.vectors[row_idx[batch]]
                )
                for batch in batches
            ]
        )
        top_k = np.lexsort((self.ids[row_idx], -scores, query_idx))[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        return Matches(
            query_idx[top_k], self.ids[row_idx[top_k]], scores[top_k], num_compared
        )
