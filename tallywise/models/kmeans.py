"""K-means for multiple values of k at once.

MLlib fits one k from one initialisation per run. Here the best of several initialisations is chosen
on the weighted k-means|| seeds, and each pass over the rows then runs one Lloyd iteration for all
values of k, so a full elbow curve costs about as many scans as a single fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallywise.errors import ConvergenceError
from tallywise.functions.sqltext import array_sql, literal
from tallywise.models.microclusters import nearest, fit_microclusters
from tallywise.plans.blocks import as_matrix, reduce_blocks
from tallywise.plans.staging import cached

SUMMARY_POINTS = 1024
MAX_PASSES = 1000
FRESH_STARTS = 3
START_TOLERANCE = 1e-4


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres, the row count of each cluster, and the inertia (within-cluster sum of squared distances)."""

    centres: np.ndarray
    members: np.ndarray
    inertia: float

    def cluster_no(self, coordinates: Sequence[str]) -> Column:
        """Return the 1-based index of the centre nearest to the point defined by the SQL `coordinates`."""
        sq_distances = (
            " + ".join(
                f"pow({x} - {literal(c)}, 2)" for x, c in zip(coordinates, centre)
            )
            for centre in self.centres
        )
        distances = array_sql(
            f"struct({sq_distance} AS distance, {i} AS number)"
            for i, sq_distance in enumerate(sq_distances, 1)
        )
        return expr(f"array_min({distances}).number")


def fit_kmeans(
    df: DataFrame,
    coordinates: Sequence[str],
    ks: Sequence[int],
    *,
    starts: int = 30,
    tolerance: float = 1e-5,
    seed: int = 17,
) -> dict[int, KMeansModel]:
    """Fit a model for each k, capping k at the number of distinct points."""
    microclusters = fit_microclusters(df, coordinates, max([SUMMARY_POINTS, *ks]))
    capped_ks = sorted({min(k, len(microclusters.sizes)) for k in ks} - {0})
    rng = np.random.default_rng(seed)
    centres = {
        k: _fit_best_of_starts(
            microclusters.centres, microclusters.sizes.astype(float), k, starts, rng
        )
        for k in capped_ks
    }
    return refine_kmeans(df, coordinates, centres, tolerance)


def refine_kmeans(
    df: DataFrame,
    coordinates: Sequence[str],
    centres: Mapping[int, np.ndarray],
    tolerance: float = 1e-5,
) -> dict[int, KMeansModel]:
    """Run Lloyd iterations over all rows until the relative decrease in inertia would fall below `tolerance`."""
    models = {}
    active_centres = dict(centres)
    with cached(df.selectExpr(f"{array_sql(coordinates)} AS point")) as points:
        for _ in range(MAX_PASSES):
            if not active_centres:
                return models
            for k, totals in _aggregate_clusters(points, active_centres).items():
                models[k] = KMeansModel(
                    active_centres[k],
                    totals[:, -2].astype(np.int64),
                    float(totals[:, -1].sum()),
                )
                active_centres[k], improvement = _step(active_centres[k], totals)
                if improvement <= tolerance * models[k].inertia + 1e-24:
                    del active_centres[k]
    raise ConvergenceError(
        f"K-means had not settled after {MAX_PASSES} passes for k in {sorted(active_centres)}."
    )


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k whose inertia is farthest below the chord from the first k to the last. Ties go to the smallest k."""
    ks = sorted(inertias)
    chord = np.interp(ks, [ks[0], ks[-1]], [inertias[ks[0]], inertias[ks[-1]]])
    return ks[int(np.argmax(chord - [inertias[k] for k in ks]))]


def _aggregate_clusters(
    points: DataFrame, centres: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch["point"])
        return np.vstack(
            [
                _cluster_totals(block, np.ones(len(block)), centres_for_k)
                for centres_for_k in centres.values()
            ]
        )

    return dict(
        zip(
            centres,
            np.split(
                reduce_blocks(points, aggregate_batch), np.cumsum(list(centres))[:-1]
            ),
        )
    )


def _cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Assign points to their nearest centre and sum each cluster's weighted coordinates, count and squared distance."""
    labels, sq_distances = nearest(points, centres)
    return np.column_stack(
        [
            np.bincount(labels, weights * values, len(centres))
            for values in (*points.T, 1.0, sq_distances)
        ]
    )


def _step(centres: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the cluster means and the decrease in inertia from moving the centres to them."""
    weights = totals[:, -2:-1]
    means = np.divide(totals[:, :-2], weights, out=centres.copy(), where=weights > 0)
    return means, float((weights * (means - centres) ** 2).sum())


def _fit_best_of_starts(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    starts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit the weighted points from several initialisations and return the sorted centres of the best fit."""
    fits = []
    for start in range(starts):
        # Greedy k-means++ initialisations are good but similar, so later starts try a random swap on the best fit.
        if start < FRESH_STARTS:
            centres = _init_kmeans_plus_plus(points, weights, k, rng)
        else:
            centres = _swap_centre(
                points, weights, min(fits, key=itemgetter(0))[1], rng
            )
        for _ in range(MAX_PASSES):
            totals = _cluster_totals(points, weights, centres)
            centres, improvement = _step(centres, totals)
            if improvement <= START_TOLERANCE * totals[:, -1].sum() + 1e-24:
                break
        fits.append((totals[:, -1].sum(), centres))
    best_centres = min(fits, key=itemgetter(0))[1]
    return best_centres[np.lexsort(best_centres.T[::-1])]


def _swap_centre(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Replace a random centre with a point sampled by weighted squared distance to its nearest centre (Fränti 2018)."""
    cum_weights = np.cumsum(
        weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
    )
    swapped = centres.copy()
    swapped[rng.integers(len(centres))] = points[
        np.searchsorted(cum_weights, rng.random() * cum_weights[-1])
    ]
    return swapped


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    centre_idx = [rng.choice(len(points), p=weights / weights.sum())]
    sq_distances = ((points - points[centre_idx[0]]) ** 2).sum(axis=1)
    while len(centre_idx) < k:
        cum_weights = np.cumsum(weights * sq_distances)
        candidates = np.searchsorted(
            cum_weights, rng.random(2 + int(np.log(k))) * cum_weights[-1]
        )
        candidate_sq_distances = np.minimum(
            sq_distances,
            sum((coords - coords[candidates, None]) ** 2 for coords in points.T),
        )
        best = int((candidate_sq_distances @ weights).argmin())
        centre_idx.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return points[centre_idx]
