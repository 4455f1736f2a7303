"""Test clustering against reference implementations run on the full dataset with multiple random restarts."""

import numpy as np
import pandas as pd
import pytest

from tallywise.errors import ConvergenceError
from tallywise.jobs import retail
from tallywise.models import kmeans
from tests.support import load, squared_distances, to_pandas, to_spark


def min_max_scale(pdf):
    return ((pdf - pdf.min()) / (pdf.max() - pdf.min())).to_numpy()


def min_inertia(x, k, num_restarts=30):
    rng = np.random.default_rng(k)
    unique_points = np.unique(x, axis=0)
    best_inertia = np.inf
    for _ in range(num_restarts):
        centroids = unique_points[rng.choice(len(unique_points), k, replace=False)]
        for _ in range(25):
            labels = squared_distances(x, centroids).argmin(axis=1)
            centroids = np.array(
                [x[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(
            best_inertia, squared_distances(x, centroids).min(axis=1).sum()
        )
    return best_inertia


def assert_good_clusters(x, labels):
    centroids = pd.DataFrame(x).groupby(labels).mean().to_numpy()
    distances = squared_distances(x, centroids)
    assert set(labels) == set(range(1, len(centroids) + 1))
    assert (distances.argmin(axis=1) + 1 == labels).mean() >= 0.99
    assert distances[np.arange(len(x)), labels - 1].sum() <= 1.02 * min_inertia(
        x, len(centroids)
    )


def average_linkage(x, num_clusters):
    """Return the labels from cutting the dendrogram at `num_clusters`, and the merge heights up to that cut."""
    distance_sums = np.sqrt(squared_distances(x, x))
    sizes = np.ones(len(x))
    labels = np.arange(len(x))
    heights = []
    np.fill_diagonal(distance_sums, np.inf)
    for _ in range(len(x) - num_clusters):
        mean_distances = distance_sums / np.outer(sizes, sizes)
        a, b = np.unravel_index(mean_distances.argmin(), mean_distances.shape)
        heights.append(mean_distances[a, b])
        distance_sums[a] = distance_sums[:, a] = distance_sums[a] + distance_sums[b]
        distance_sums[b] = distance_sums[:, b] = np.inf
        sizes[a], labels[labels == b] = sizes[a] + sizes[b], a
    return labels, heights


def rand_index(labels_a, labels_b):
    return ((labels_a[:, None] == labels_a) == (labels_b[:, None] == labels_b)).mean()


def test_customer_clusters(spark, rough):
    actual = to_pandas(retail.customer_clusters(spark, rough))
    features = actual[["recency", "frequency", "monetary"]].astype(float)
    capped = features.clip(
        upper=2.5 * features.quantile(0.99) - 1.5 * features.quantile(0.01), axis=1
    )
    assert actual.cluster_no.max() == 4
    assert_good_clusters(min_max_scale(capped), actual.cluster_no.to_numpy())


def linkage_by_mutual_neighbours(x, num_clusters):
    """Compute exact average linkage for thousands of points by merging all mutual nearest neighbours in each pass."""
    distances = np.sqrt(
        sum(np.subtract.outer(axis, axis) ** 2 for axis in x.T.astype(np.float32))
    )
    sizes = np.ones(len(x), np.float32)
    cluster_ids = np.arange(len(x))
    merges = []
    while len(cluster_ids) > 1:
        np.fill_diagonal(distances, np.inf)
        nearest = distances.argmin(axis=1)
        indices = np.arange(len(cluster_ids))
        a = indices[(nearest[nearest] == indices) & (indices < nearest)]
        b = nearest[a]
        merges += zip(distances[a, b], cluster_ids[a], cluster_ids[b])
        weights = sizes[a] / (sizes[a] + sizes[b])
        distances[a] = (
            weights[:, None] * distances[a] + (1 - weights[:, None]) * distances[b]
        )
        distances[:, a] = weights * distances[:, a] + (1 - weights) * distances[:, b]
        sizes[a] += sizes[b]
        remaining = np.delete(indices, b)
        distances = distances[remaining][:, remaining]
        sizes = sizes[remaining]
        cluster_ids = cluster_ids[remaining]
    labels = np.arange(len(x))
    for _, a, b in sorted(merges)[: len(x) - num_clusters]:
        labels[labels == labels[b]] = labels[a]
    return labels


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 2)
    with pytest.raises(ConvergenceError):
        kmeans.refine_kmeans(
            to_spark(spark, x=np.arange(100.0)), ["x"], {2: np.array([[0.0], [1.0]])}
        )
