"""Inverted lists with product-quantized residuals (IVF-PQ) for unit vectors.

Based on Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011).
"""

from typing import NamedTuple

import numpy as np

_CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE_SIZE = 32 * _CODEBOOK_SIZE
_K_MEANS_ITERATIONS = 6


class Quantizer(NamedTuple):
    """An IVF-PQ quantizer. ``centroids`` define the lists, and ``codebooks[subspace, code]`` is a residual codeword.

    ``spread`` is the effective dimensionality of the data.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    spread: float

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, its code in every subspace, and its reconstruction error."""
        list_ids = _squared_distances(vectors, self.centroids).argmin(axis=1)
        subvectors = self._residual_parts(vectors, list_ids)
        codes = np.stack(
            [
                _squared_distances(*pair).argmin(axis=1)
                for pair in zip(subvectors, self.codebooks, strict=True)
            ]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return (
            list_ids,
            np.ascontiguousarray(codes.T, np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a mask of lists to probe per vector: those whose boundary with its own list is within ``margin``."""
        distances = _squared_distances(vectors, self.centroids)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * margin * centroid_distances
        )

    def coded_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from raw queries to one list's encoded vectors, with one lookup per subspace."""
        squared_distances = np.zeros((len(codes), len(queries)))
        for subvectors, codebook, subspace_codes in zip(
            self._residual_parts(queries, list_id), self.codebooks, codes.T, strict=True
        ):
            squared_distances += _squared_distances(codebook, subvectors)[
                subspace_codes
            ]
        return np.sqrt(squared_distances.T)

    def _residual_parts(
        self, vectors: np.ndarray, list_ids: np.ndarray | int
    ) -> np.ndarray:
        return np.stack(
            np.split(vectors - self.centroids[list_ids], len(self.codebooks), axis=1)
        )


def fit_quantizer(sample: np.ndarray, lists: int, subspaces: int) -> Quantizer:
    """Fit the list centroids and codebooks with k-means.

    ``sample`` must be in random order, and its dimension must be a multiple of ``subspaces``.
    """
    centroids = _k_means(sample, lists)
    codebook_sample = sample[:_CODEBOOK_SAMPLE_SIZE]
    residuals = (
        codebook_sample - centroids[_nearest_centroids(codebook_sample, centroids)]
    )
    codebooks = np.stack(
        [
            _k_means(subvectors, _CODEBOOK_SIZE)
            for subvectors in np.split(residuals, subspaces, axis=1)
        ]
    )
    variances = (
        np.linalg.svd(codebook_sample - codebook_sample.mean(axis=0), compute_uv=False)
        ** 2
    )
    return Quantizer(
        centroids,
        codebooks,
        variances.sum() ** 2 / (variances**2).sum() if variances.any() else 1.0,
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = points @ (-2 * centroids.T)
    squared_distances += (points**2).sum(axis=1)[:, None]
    squared_distances += (centroids**2).sum(axis=1)
    return np.maximum(squared_distances, 0, out=squared_distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, 1 + len(points) * len(centroids) // 2**18)
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
