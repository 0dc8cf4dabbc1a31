"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed
to the nearest signed axis. A bucket id combines several such hashes. The next most likely buckets
for a neighbor are found by replacing an axis with one that is almost as close.
"""

from dataclasses import dataclass

import numpy as np

# Number of axes per hash. Shorter vectors are padded and longer ones are truncated after the
# rotation, so that the collision probability depends only on the angle.
_AXES = 64
_MAX_HASHES = 4
_CHUNK = 512


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``tables`` independent tables, each using ``hashes`` hashes and ``probes`` probes."""

    tables: int = 10
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.hashes <= _MAX_HASHES and 1 <= self.probes <= _AXES):
            raise ValueError(f"need 1 to {_MAX_HASHES} hashes and 1 to {_AXES} probes")

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, by likelihood, primary bucket first."""
        padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        shape = (self.tables, self.hashes, 3, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        columns = np.zeros((padded_dim, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = (
            vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).T
        buckets = np.empty((len(vectors), self.tables, self.probes), np.int32)
        for start in range(0, len(vectors), _CHUNK):
            chunk = slice(start, start + _CHUNK)
            for table in range(self.tables):
                buckets[chunk, table] = self._likeliest(columns[:, chunk], signs[table])
        return buckets

    def _likeliest(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        """Find the lowest-cost buckets by beam search, adding one hash at a time.

        The cost of an axis is the squared gap between its magnitude and the largest magnitude.
        """
        num_vectors = columns.shape[1]
        codes, costs = np.zeros((num_vectors, 1), np.int64), np.zeros((num_vectors, 1))
        for hash_signs in table_signs:
            rotated = columns
            for signs in hash_signs:
                rotated = hadamard(rotated * signs)
            rotated = np.ascontiguousarray(rotated[:_AXES].T)
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            values = np.take_along_axis(rotated, axes, axis=1)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            vertices = 2 * axes + (values < 0)
            codes = (codes[:, :, None] * 2 * _AXES + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(x, best_idx, axis=1) for x in (codes, costs)
            )
        return codes


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform to each column (of power-of-two length)."""
    for _ in range(len(columns).bit_length() - 1):
        even, odd = columns[0::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns
