"""Partitioning of unit vectors into cells (Babenko and Lempitsky, "The Inverted Multi-Index", CVPR 2012).

Rotated vectors are split into two subspaces, each with its own centroids. A cell is a pair of centroids, so a small
sample can define millions of cells. Cells only co-locate similar vectors; a poor fit affects runtime, not recall.
"""

import math
from dataclasses import dataclass

import numpy as np

from coopwatch.llm.binary_codes import rotate

_ROWS_PER_CENTROID = 8
_LLOYD_STEPS = 8
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Cells:
    centroids: tuple[np.ndarray, ...]
    seed: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: float, seed: int) -> "Cells":
        """Fit centroids on ``sample`` to define about ``n_cells`` cells."""
        n_centroids = min(round(math.sqrt(n_cells)), len(sample) // _ROWS_PER_CENTROID)
        if n_centroids <= 1 or sample.shape[1] < 2:
            return cls((), seed)
        return cls(
            tuple(
                _k_means(subvectors, n_centroids)
                for subvectors in _split_subspaces(sample, seed)
            ),
            seed,
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        cell_ids = np.zeros(len(vectors), np.int64)
        for subvectors, centroids in zip(
            _split_subspaces(vectors, self.seed), self.centroids
        ):
            cell_ids = cell_ids * len(centroids) + _centroid_distances(
                subvectors, centroids
            ).argmin(axis=1)
        return cell_ids


def _split_subspaces(vectors: np.ndarray, seed: int) -> list[np.ndarray]:
    return np.array_split(
        rotate(vectors, vectors.shape[1], seed).astype(np.float32), 2, axis=1
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_centroids)
        np.add.at(sums, assignments, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
