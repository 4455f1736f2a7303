"""Summarise any number of points as a bounded set of weighted micro-clusters, using k-means|| (Bahmani et al. 2012).

Each of a few passes samples more seeds from all rows, favouring rows far from the existing seeds, and a final pass
assigns every row to its nearest seed. The summary adapts to the data: an outlier uses only one seed, leaving the rest
for dense regions. If there are no more distinct points than seeds, each point is its own micro-cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tallywise.functions.sqltext import array_sql
from tallywise.plans.blocks import as_matrix, reduce_blocks
from tallywise.plans.staging import cached

# Cumulative fraction of the seeds sampled after each pass.
SEED_ROUND_FRACTIONS = (1 / 16, 1 / 4, 1 / 2, 1)
_DISTANCES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MicroClusters:
    """Each micro-cluster's seed, centroid, row count and mean squared distance from the centroid."""

    point: str
    seeds: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray

    def number(self) -> Column:
        """Return the 0-based micro-cluster index of each row."""
        seeds = self.seeds

        @arrow_udf("int")
        def nearest_seed(points: pa.Array) -> pa.Array:
            return pa.array(nearest(as_matrix(points), seeds)[0], pa.int32())

        return nearest_seed(expr(self.point))


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Subtracting coordinates directly avoids precision loss for tight clusters far from the origin.
    """
    chunk_labels, centres_t = [], centres.T.copy()
    for chunk in np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_BATCH + 1
    ):
        chunk_labels.append(
            sum(
                np.subtract.outer(x, c) ** 2 for x, c in zip(chunk.T, centres_t)
            ).argmin(axis=1)
        )
    labels = np.concatenate(chunk_labels)
    return labels, ((points - centres[labels]) ** 2).sum(axis=1)


def fit_microclusters(
    df: DataFrame, coordinates: Sequence[str], max_clusters: int
) -> MicroClusters:
    """Group the points given by the SQL `coordinates` into `max_clusters` micro-clusters, or one per distinct point."""
    point_sql = array_sql(f"double({coordinate})" for coordinate in coordinates)
    n_dims = len(coordinates)
    seeds = np.zeros((0, n_dims))

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        labels, sq_distances = nearest(points := as_matrix(batch["point"]), seeds)
        bincount_weights = (None, sq_distances, *(points - seeds[labels]).T)
        return np.column_stack(
            [np.bincount(labels, weights, len(seeds)) for weights in bincount_weights]
        )

    with cached(df.selectExpr(f"{point_sql} AS point")) as points_df:
        for target_count in sorted(
            {max(1, int(fraction * max_clusters)) for fraction in SEED_ROUND_FRACTIONS}
        ):
            seeds = np.vstack(
                (seeds, _sample_seeds(points_df, seeds, target_count - len(seeds)))
            )
            if len(seeds) < target_count:
                break
        totals = (
            reduce_blocks(points_df, aggregate_batch)
            if len(seeds)
            else np.zeros((0, n_dims + 2))
        )
    mean_offsets = totals[:, 2:] / totals[:, :1]
    variances = np.maximum(
        totals[:, 1] / totals[:, 0] - (mean_offsets**2).sum(axis=1), 0
    )
    return MicroClusters(
        point_sql, seeds, seeds + mean_offsets, totals[:, 0].astype(np.int64), variances
    )


def _sample_seeds(points_df: DataFrame, seeds: np.ndarray, count: int) -> np.ndarray:
    """Sample up to `count` new distinct points, weighted by squared distance to the nearest seed.

    Uses weighted reservoir sampling: each point's key is an exponential variate divided by its weight, and the
    points with the smallest keys are selected.
    """

    def keep_smallest_keys(*candidates: np.ndarray) -> np.ndarray:
        return np.unique(np.vstack(candidates), axis=0)[:count]

    def sample_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["point"])
        weights = nearest(points, seeds)[1] if len(seeds) else np.ones(len(points))
        is_new = weights > 0
        return keep_smallest_keys(
            np.column_stack(
                (batch["course"].to_numpy()[is_new] / weights[is_new], points[is_new])
            )
        )

    exp_variate_sql = f"-ln((pmod(xxhash64({len(seeds)}, point), {1 << 52}) + 0.5D) / {1 << 52}) AS course"
    sampled = reduce_blocks(
        points_df.selectExpr("point", exp_variate_sql), sample_batch, keep_smallest_keys
    )
    return seeds[:0] if sampled is None else sampled[:, 1:]
