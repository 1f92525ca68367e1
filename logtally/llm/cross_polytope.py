"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

import numpy as np

_ROUNDS = 3


class CrossPolytopeHash:
    """Hashes a vector to ``tables`` independent keys, each of ``depth`` nearest signed axes."""

    def __init__(self, dimensions: int, tables: int, depth: int, seed: int = 0) -> None:
        self.tables, self.depth = tables, depth
        # Vectors are padded to a power of two, and to enough axes for the rotations to differ.
        self._width = max(16, 1 << (dimensions - 1).bit_length())
        self.buckets = (2 * self._width) ** depth
        shape = (tables, depth, _ROUNDS, self._width)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket of each unit vector in the given hash table."""
        buckets = np.zeros(len(vectors), np.int64)
        for signs in self._signs[table]:
            buckets = buckets * 2 * self._width + self._nearness(vectors, signs).argmax(
                axis=1
            )
        return buckets

    def probes(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        """Return each unit vector's top ``n_probes`` buckets by total axis cosine, best first."""
        if n_probes == 1:
            return self.bucket(vectors, table)[:, None]
        buckets, scores = np.zeros((len(vectors), 1), np.int64), np.zeros(
            (len(vectors), 1)
        )
        for signs in self._signs[table]:
            similarities = self._nearness(vectors, signs)
            axes = np.argsort(-similarities, axis=1, kind="stable")
            similarities = np.take_along_axis(similarities, axes, axis=1)
            # Prune candidates: the i-th best prefix with the j-th best axis ranks i * j at best.
            min_rank = np.outer(
                np.arange(1, scores.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            prefix, axis = np.nonzero(min_rank <= n_probes)
            scores = scores[:, prefix] + similarities[:, axis]
            buckets = buckets[:, prefix] * 2 * self._width + axes[:, axis]
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            buckets, scores = (
                np.take_along_axis(x, top_k, axis=1) for x in (buckets, scores)
            )
        return buckets

    def _nearness(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Apply a pseudo-random rotation and return the cosine similarity to each signed axis."""
        rotated = np.zeros((self._width, len(vectors)))
        rotated[: vectors.shape[1]] = vectors.T
        for sign_flips in signs:
            rotated = hadamard(rotated * sign_flips[:, None])
        return np.concatenate([rotated, -rotated]).T


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(n log n)."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> level + 1, 2, n_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns) / np.sqrt(width)
