"""Vector operations for Arrow list arrays: normalization, double-precision cosine similarity and clustering."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtally.llm.vector_graph import paired_dot_products

PROJECTED_SIZE = 64


def k_means(points: np.ndarray, n_clusters: int, iterations: int = 10) -> np.ndarray:
    """Compute k-means centroids. ``points`` must be in random order, as the first rows seed the centroids."""
    centroids = points[:n_clusters].copy()
    for _ in range(iterations if len(centroids) else 0):
        batches = np.split(points, range(1024, len(points), 1024))
        assignments = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, omitting each point's constant squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def nearest_clusters(
    points: np.ndarray, codebooks: list[np.ndarray], k: int
) -> np.ndarray:
    """Return each point's ``k`` nearest cluster ids. A cluster pairs one centroid from each subvector's codebook."""
    ids = np.zeros((len(points), 1), np.int64)
    distances = np.zeros((len(points), 1))
    for subvectors, codebook in zip(np.hsplit(points, 2), codebooks):
        distances = (
            distances[:, :, None] + _distances(subvectors, codebook)[:, None, :]
        ).reshape(len(points), -1)
        top_k = np.argpartition(distances, min(k, distances.shape[1]) - 1)[:, :k]
        ids = np.take_along_axis(ids, top_k // len(codebook), axis=1) * len(
            codebook
        ) + top_k % len(codebook)
        distances = np.take_along_axis(distances, top_k, axis=1)
    return ids


def project_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of any dimension and apply a fixed random projection to ``PROJECTED_SIZE`` dimensions."""
    points = np.empty((len(vectors), PROJECTED_SIZE))
    for length, (indices, matrix) in group_by_length(vectors).items():
        points[indices] = l2_normalize(matrix) @ _projection_matrix(length)
    return points


@lru_cache(maxsize=8)
def _projection_matrix(length: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(0).normal(
            size=(max(length, PROJECTED_SIZE), PROJECTED_SIZE)
        )
    )[0][:length]


def group_by_length(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, returning the row indices and stacked matrix of each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows_by_length = {
        length: np.flatnonzero(lengths == length)
        for length in np.unique(lengths).tolist()
    }
    return {
        length: (rows, to_matrix(vectors.take(rows)))
        for length, rows in rows_by_length.items()
    }


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves precision and prevents overflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1],
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(
    vectors: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    vectors = _rescale(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    return paired_dot_products(vectors, vectors, left_rows, right_rows) / (
        norms[left_rows] * norms[right_rows]
    )
