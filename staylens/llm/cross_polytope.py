"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and the fast Hadamard transform approximate a random rotation in
O(d log d). The hash of a unit vector is its nearest signed axis after this rotation.
"""

from dataclasses import dataclass

import numpy as np

_ROUNDS = 3
_VALUES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors to buckets of one signed axis per polytope. ``axes`` holds the polytope sizes.

    ``signs`` is indexed by round, coordinate, table and polytope. A cell is a (table, bucket) pair.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def drawn(
        cls, dimensions: int, tables: int, buckets: int, seed: int
    ) -> "CrossPolytopeHash":
        """Sample a hash with one full polytope per table, plus enough axes to reach ``buckets``."""
        padded_dim = _next_power_of_two(dimensions)
        axes = [padded_dim]
        while (buckets := -(-buckets // (2 * axes[-1]))) > 1:
            axes.append(min(padded_dim, _next_power_of_two(buckets) // 2))
        shape = (_ROUNDS, padded_dim, tables, len(axes))
        return cls(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), tuple(axes)
        )

    @property
    def tables(self) -> int:
        return self.signs.shape[2]

    @property
    def buckets(self) -> int:
        return int(np.prod([2 * n_axes for n_axes in self.axes]))

    def cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the cells to probe per vector and table: its own, then the next best by score."""
        batch_size = max(
            1,
            _VALUES_PER_BATCH
            // (self.signs[0].size * (probes if self.axes[1:] else 1)),
        )
        starts = range(0, len(vectors), batch_size)
        return np.concatenate(
            [self._cells(vectors[i : i + batch_size], probes) for i in starts]
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate vectors, indexed by polytope, vector, table and coordinate."""
        padded_dim = self.signs.shape[1]
        scaled = vectors / np.abs(vectors).max(1, keepdims=True)
        unit_vectors = np.zeros((padded_dim, 1, 1, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1], 0, 0] = scaled.T / np.linalg.norm(
            scaled, axis=1
        )
        for signs in self.signs:
            unit_vectors = _hadamard_transform(
                unit_vectors * signs[..., None]
            ) / np.float32(padded_dim**0.5)
        return unit_vectors.transpose(2, 3, 1, 0)

    def _cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        scores = np.zeros((len(vectors), self.tables, 1), np.float32)
        buckets = np.zeros(scores.shape, np.int64)
        for n_axes, rotated in zip(self.axes, self.rotated(vectors)):
            axis_scores = np.concatenate(
                [rotated[..., :n_axes], -rotated[..., :n_axes]], axis=-1
            )
            sums = (scores[..., None] + axis_scores[..., None, :]).reshape(
                *scores.shape[:2], -1
            )
            top_indices = (
                np.argsort(-sums)[..., :probes]
                if probes > 1
                else sums.argmax(-1)[..., None]
            )
            scores = np.take_along_axis(sums, top_indices, -1)
            parent_indices, axis = np.divmod(top_indices, 2 * n_axes)
            buckets = (
                np.take_along_axis(buckets, parent_indices, -1) * 2 * n_axes + axis
            )
        return buckets * self.tables + np.arange(self.tables)[:, None]


def _hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized transform along axis 0, whose length must be a power of two."""
    values = np.ascontiguousarray(values)
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return values


def _next_power_of_two(n: int) -> int:
    return 1 << (n - 1).bit_length()
