"""Average-linkage hierarchical clustering that scales to any number of rows by merging micro-clusters.

Spark reduces the rows to a fixed number of micro-clusters, the leaves of the dendrogram, and assigns
every row to a leaf. Only merges within a leaf are skipped; these are the lowest in the tree and
do not affect a coarse cut. The result is exact when each distinct point has its own leaf.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get

from tallywise.functions.sqltext import literals
from tallywise.models.microclusters import MicroClusters, fit_microclusters
from tallywise.plans.bounded import local_table

MAX_LEAVES = 2048


@dataclass(frozen=True)
class Hierarchy:
    """A dendrogram stored as `(left, right, height, size)` merges in ascending order of height.

    Leaves are numbered from 0, and merge i creates node `leaf_count + i`.
    """

    leaves: MicroClusters
    merges: list[tuple[int, int, float, int]]

    def merge_table(self, spark: SparkSession) -> DataFrame:
        """Return the dendrogram as a DataFrame, with the `node` that each merge creates."""
        rows = [
            (len(self.leaves.sizes) + step, *merge)
            for step, merge in enumerate(self.merges)
        ]
        return local_table(
            spark, rows, "node int, `left` int, `right` int, height double, size long"
        )

    def with_clusters(
        self, df: DataFrame, clusters: int | None = None, height: float | None = None
    ) -> DataFrame:
        """Add a 1-based `cluster_no` to the fitted rows by cutting the dendrogram at a cluster count or a height."""
        if (clusters is None) == (height is None):
            raise ValueError("Give either a number of clusters or a height.")
        leaf_count = len(self.leaves.sizes)
        merge_count = (
            max(leaf_count - clusters, 0)
            if height is None
            else sum(merge[2] <= height for merge in self.merges)
        )
        roots = np.arange(leaf_count + merge_count)
        for step in reversed(range(merge_count)):
            roots[list(self.merges[step][:2])] = roots[leaf_count + step]
        labels = np.unique(roots[:leaf_count], return_inverse=True)[1] + 1
        return df.withColumn(
            "cluster_no", get(expr(literals(labels)), self.leaves.number()).cast("int")
        )


def fit_hierarchy(
    df: DataFrame, coordinates: Sequence[str], max_leaves: int = MAX_LEAVES
) -> Hierarchy:
    """Build the dendrogram of the points defined by the SQL expressions in `coordinates`."""
    leaves = fit_microclusters(df, coordinates, max_leaves)
    raw_merges = (
        _nearest_neighbour_chain(_mean_distances(leaves), leaves.sizes.copy())
        if len(leaves.sizes)
        else []
    )
    node_ids = list(range(len(leaves.sizes)))
    merges = []
    for height, size, target, source in sorted(raw_merges):
        merges.append((*sorted((node_ids[target], node_ids[source])), height, size))
        node_ids[target] = len(node_ids) + len(merges) - 1
    return Hierarchy(leaves, merges)


def _mean_distances(leaves: MicroClusters) -> np.ndarray:
    """Estimate the mean distance between the rows of each pair of leaves.

    Only variance orthogonal to the line between the two centres adds to the distance.
    """
    orthogonal_var = leaves.spreads * (1 - 1 / leaves.centres.shape[1])
    centres_t = np.ascontiguousarray(leaves.centres.T)
    distances = np.empty((len(orthogonal_var), len(orthogonal_var)))
    for i, centre in enumerate(leaves.centres):
        distances[i] = np.sqrt(
            ((centres_t - centre[:, None]) ** 2).sum(axis=0)
            + (orthogonal_var + orthogonal_var[i])
        )
    np.fill_diagonal(distances, np.inf)
    return distances


def _nearest_neighbour_chain(
    distances: np.ndarray, sizes: np.ndarray
) -> list[tuple[float, int, int, int]]:
    """Repeatedly follow the nearest-neighbour chain to a pair of mutual neighbours and merge them (Murtagh 1983)."""
    merges = []
    chain = []
    inactive_penalty = np.zeros(len(sizes))
    while len(merges) < len(sizes) - 1:
        chain = chain or [int(inactive_penalty.argmin())]
        row = distances[chain[-1]] + inactive_penalty
        nearest = int(row.argmin())
        if len(chain) < 2 or row[nearest] < row[chain[-2]]:
            chain.append(nearest)
            continue
        target = chain.pop()
        source = chain.pop()
        size = int(sizes[target] + sizes[source])
        merges.append((float(f"{row[source]:.12g}"), size, target, source))
        merged_distances = (
            sizes[target] * distances[target] + sizes[source] * distances[source]
        ) / size
        distances[target] = distances[:, target] = merged_distances
        sizes[target] = size
        inactive_penalty[source] = np.inf
    return merges
