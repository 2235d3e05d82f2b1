"""Exact nearest-centroid search, pruned with Ptolemy's inequality (Hetland et al., 2013).

For a point x, a centroid c and any two pivots p and q in Euclidean space::

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

The pivots are fixed, so point-to-pivot distances are computed once and reused across centroid updates.
Points are integer arrays, and all squared distances are exact.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

# 32 times the rounding error of one float64 operation; computing a bound takes fewer than ten operations.
_ROUNDING_TOLERANCE = 2.0**-48
_BOUNDS_PER_BATCH = 2**17


class NearestCentroids(NamedTuple):
    """Per-point nearest centroid index, squared distance to it, and number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    exact_checks: np.ndarray


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from each point to a single target, or row-wise to an array of targets."""
    differences = points - targets
    return np.einsum("ij,ij->i", differences, differences)


class Pivots:
    """Fixed reference points. Each pair of distinct pivots gives a lower bound on distance."""

    def __init__(self, points: np.ndarray):
        self._points = points
        pairwise = self.distances(points)
        self._pairs = [
            (p, q, pairwise[p, q])
            for p, q in combinations(range(len(points)), 2)
            if pairwise[p, q]
        ]

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return a distance matrix with one row per point and one column per pivot."""
        return np.sqrt(
            np.column_stack(
                [squared_distances(points, pivot) for pivot in self._points]
            )
        )

    def lower_bounds(
        self, point_dists: np.ndarray, centroid_dists: np.ndarray
    ) -> np.ndarray:
        """Return integer lower bounds on squared point-to-centroid distances, using only pivot ``distances``.

        Each step subtracts more than its worst-case rounding error, so a bound never overestimates.
        """
        bounds = np.zeros((len(point_dists), len(centroid_dists)))
        for p, q, pivot_dist in self._pairs:
            left = np.outer(point_dists[:, p], centroid_dists[:, q])
            right = np.outer(point_dists[:, q], centroid_dists[:, p])
            np.maximum(
                bounds,
                (np.abs(left - right) - _ROUNDING_TOLERANCE * (left + right))
                / pivot_dist,
                out=bounds,
            )
        return (bounds**2 * (1 - _ROUNDING_TOLERANCE)).astype(np.int64)

    def nearest(
        self, points: np.ndarray, point_dists: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each point's nearest centroid using its precomputed pivot ``distances``. Ties go to the lowest index."""
        centroid_dists = self.distances(centroids)
        batch_size = _BOUNDS_PER_BATCH // len(centroids) + 1
        batches = (
            slice(start, start + batch_size)
            for start in range(0, max(len(points), 1), batch_size)
        )
        results = (
            _find_nearest_with_pruning(
                points[rows],
                centroids,
                self.lower_bounds(point_dists[rows], centroid_dists),
            )
            for rows in batches
        )
        return NearestCentroids(*map(np.concatenate, zip(*results)))


def _find_nearest_with_pruning(
    points: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> NearestCentroids:
    """Search from the centroid with the lowest bound, skipping any whose bound exceeds the best distance so far."""
    initial_cluster = bounds.argmin(axis=1)
    cluster = initial_cluster.astype(np.int32)
    distance = squared_distances(points, centroids[initial_cluster])
    exact_checks = np.ones(len(points), np.int32)
    for index, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (bounds[:, index] <= distance) & (initial_cluster != index)
        )
        exact_dist = squared_distances(points[candidates], centroid)
        best_dist = distance[candidates]
        is_better = (exact_dist < best_dist) | (exact_dist == best_dist) & (
            index < cluster[candidates]
        )
        cluster[candidates[is_better]], distance[candidates[is_better]] = (
            index,
            exact_dist[is_better],
        )
        exact_checks[candidates] += 1
    return NearestCentroids(cluster, distance, exact_checks)
