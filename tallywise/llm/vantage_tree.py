"""A vantage-point tree over unit vectors (Yianilos 1993) with batched query traversal.

The metric is chord distance, which decreases as cosine similarity increases and satisfies the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

VANTAGE_CANDIDATES = 8
# A chord distance near zero is the square root of a rounded difference, so it is only accurate to about 1e-7.
CHORD_TOLERANCE = 1e-6


def chord_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree in which node n (1-based) has children 2n and 2n + 1.

    The left child holds the half of a node's points closest to `vantages[n]`. `shells[n]` holds the minimum and
    maximum distance from the node's points to its parent's vantage point.
    """

    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int
    ) -> tuple["VantageTree", list[np.ndarray]]:
        """Return the tree and each leaf's row indices. Nodes are split by rank, so duplicates cannot unbalance it."""
        num_leaves = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        tree = cls(
            np.zeros((num_leaves, points.shape[1])), np.zeros((2 * num_leaves, 2))
        )
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            rows = rows_by_node.pop(node)
            candidates = points[rows[:: -(-len(rows) // VANTAGE_CANDIDATES)]]
            distances = chord_distances(candidates @ points[rows].T)
            best_idx = distances.var(axis=1).argmax()
            tree.vantages[node] = candidates[best_idx]
            for child, half in enumerate(
                np.array_split(distances[best_idx].argsort(kind="stable"), 2), 2 * node
            ):
                rows_by_node[child] = rows[half]
                tree.shells[child] = distances[best_idx, half[[0, -1]]]
        return tree, list(rows_by_node.values())

    @property
    def leaves(self) -> int:
        return len(self.vantages)

    @property
    def medians(self) -> np.ndarray:
        return (self.shells[::2, 1] + self.shells[1::2, 0]) / 2

    def covering_all_space(self) -> "VantageTree":
        """Return a tree whose shells cover any point routed by `home_leaves`, not just the points it was built on."""
        inf = np.full(self.leaves, np.inf)
        return VantageTree(
            self.vantages,
            np.column_stack((-inf, self.medians, self.medians, inf)).reshape(-1, 2),
        )

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the 0-based index of the leaf that each point is routed to."""
        nodes = np.ones(len(points), np.int64)
        medians = self.medians
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                chord_distances(np.einsum("ij,ij->i", points, self.vantages[nodes]))
                > medians[nodes]
            )
        return nodes - self.leaves

    def leaves_in_reach(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose search radius may include one of its points.

        Subtrees are pruned using the triangle inequality. The caller may shrink `radii` in place between leaves.
        """
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, active, lower_bounds = stack.pop()
            in_range = lower_bounds <= radii[active] + CHORD_TOLERANCE
            active = active[in_range]
            lower_bounds = lower_bounds[in_range]
            if not len(active):
                continue
            if node >= self.leaves:
                yield node - self.leaves, active
                continue
            distances = chord_distances(queries[active] @ self.vantages[node])
            for child in (2 * node + 1, 2 * node):
                inner, outer = self.shells[child]
                stack.append(
                    (
                        child,
                        active,
                        np.maximum(
                            lower_bounds,
                            np.maximum(inner - distances, distances - outer),
                        ),
                    )
                )
