"""Brute-force clustering metrics for vectors in NumPy arrays and pandas DataFrames."""

import numpy as np


def squared_distances(points, other_points) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of ``points`` and ``other_points``."""
    points = np.asarray(points, float)
    other_points = np.asarray(other_points, float)
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ other_points.T
        + (other_points**2).sum(axis=1),
        0,
    )


def pairwise_silhouettes(points, labels) -> np.ndarray:
    """Compute each point's silhouette coefficient directly from the full pairwise squared distance matrix."""
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    distance_sums = squared_distances(points, points) @ membership
    cluster_sizes = membership.sum(axis=0)
    n_other_members = membership @ cluster_sizes - 1
    a = distance_sums[membership] / np.maximum(n_other_members, 1)
    b = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.divide(
        b - a,
        np.maximum(a, b),
        out=np.zeros(len(a)),
        where=(n_other_members > 0) & (a != b),
    )


def nearest_centroid_accuracy(vectors, labels):
    """Return the fraction of ``vectors`` that are assigned to their nearest centroid, allowing ties."""
    centroids = vectors.groupby(labels).mean()
    distances = squared_distances(vectors, centroids)
    assigned_distances = distances[
        np.arange(len(vectors)), centroids.index.get_indexer(labels)
    ]
    return (assigned_distances <= distances.min(axis=1) + 1e-9).mean()


def within_cluster_error_ratio(vectors, labels):
    """Return the within-cluster sum of squares divided by the total sum of squares."""
    residuals = vectors - vectors.groupby(labels).transform("mean")
    return (residuals**2).to_numpy().sum() / (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


def align_to_vectors(result, key_column, vectors):
    """Reorder ``result`` to match ``vectors``, asserting that identical vectors are in the same cluster."""
    assert sorted(result[key_column]) == sorted(vectors.index)
    aligned = result.set_index(key_column).loc[vectors.index]
    assert (aligned.cluster.groupby(vectors.apply(tuple, axis=1)).nunique() == 1).all()
    return aligned
