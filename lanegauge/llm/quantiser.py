"""Inverted lists with product-quantised residuals (IVF-PQ) for unit vectors.

Based on Jegou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 4
_NUM_CODEWORDS = 64
_ROWS_PER_CODEBOOK = 64 * _NUM_CODEWORDS
_K_MEANS_ITERATIONS = 10
_NUM_CALIBRATION_PAIRS = 4096
_DISTANCES_PER_CHUNK = 2**22


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ model: list ``centroids``, one codebook per subspace, and the probe count."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float
    ) -> Quantiser:
        """Fit to unit vectors, with enough probes to reach ``recall`` at similarity ``cosine``."""
        rng = np.random.default_rng(0)
        points = resize_vectors(
            sample, -(-sample.shape[1] // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        )
        centroids = _k_means(points, lists, rng)
        subsample = points[:_ROWS_PER_CODEBOOK]
        residuals = (
            subsample
            - centroids[_find_nearest_centroids(subsample, centroids, 1)[:, 0]]
        )
        codebooks = [
            _k_means(subvecs, _NUM_CODEWORDS, rng)
            for subvecs in _split_subspaces(residuals)
        ]
        return cls(
            centroids,
            codebooks,
            _estimate_probe_count(points, centroids, cosine, recall, rng),
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its own first), PQ codes and quantisation error."""
        points = resize_vectors(unit_vectors, self.centroids.shape[1])
        probe_lists = _find_nearest_centroids(points, self.centroids, self.probes)
        subspaces = _split_subspaces(points - self.centroids[probe_lists[:, 0]])
        codes = [
            _find_nearest_centroids(subvecs, codebook, 1)[:, 0]
            for subvecs, codebook in zip(subspaces, self.codebooks)
        ]
        deltas = [
            subvecs - codebook[code]
            for subvecs, codebook, code in zip(subspaces, self.codebooks, codes)
        ]
        errors = np.linalg.norm(np.hstack(deltas), axis=1)
        return probe_lists, np.column_stack(codes).astype(np.uint8), errors

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return distances from queries to a list's encoded vectors, by one lookup per subspace."""
        residuals = (
            resize_vectors(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        squared = np.zeros((len(codes), len(queries)), np.float32)
        for subvecs, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            squared += _squared_distances(codebook, subvecs)[code]
        return np.sqrt(np.maximum(squared, 0)).T


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, scaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def scalar_quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's direction quantised to int8, and its quantisation error."""
    quantised = np.rint(
        127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return quantised, np.linalg.norm(vectors - normalise_vectors(quantised), axis=1)


def resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` dimensions, which never increases a distance."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(points, points.shape[1] // _SUBSPACE_WIDTH)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    def find_top_k(chunk: np.ndarray) -> np.ndarray:
        distances = _squared_distances(chunk, centroids)
        if k == 1:
            return distances.argmin(axis=1, keepdims=True)
        return distances.argsort(axis=1)[:, :k].copy()

    chunks = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_CHUNK + 1
    )
    return np.vstack([find_top_k(chunk) for chunk in chunks])


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, min(k, len(points)), replace=False)
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids


def _estimate_probe_count(
    points: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probe count needed to reach ``recall`` on worst-case pairs.

    Each pair is built by rotating a sampled vector towards another until its similarity to the
    original drops to ``cosine``. A pair is found if either vector probes the other's list.
    """
    anchors, targets = rng.choice(points, (2, _NUM_CALIBRATION_PAIRS))
    orthogonal = targets - anchors * (anchors * targets).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    rotated = cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal

    def count_required_probes(pair: np.ndarray) -> int:
        dist_a, dist_b = _squared_distances(pair, centroids)
        return min(
            (dist_a <= dist_a[dist_b.argmin()]).sum(),
            (dist_b <= dist_b[dist_a.argmin()]).sum(),
        )

    probe_counts = [
        count_required_probes(pair) for pair in np.stack([anchors, rotated], axis=1)
    ]
    return int(np.quantile(probe_counts, recall, method="higher"))
