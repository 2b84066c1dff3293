"""Executor-side cross-polytope locality-sensitive hashing (LSH) for unit vectors.

A vector is rotated pseudo-randomly and hashed to the nearest signed coordinate axis. Three rounds
of random sign flips and a fast Hadamard transform approximate a dense rotation. A neighbour with a
different hash usually maps to one of the next-closest axes, so those buckets are probed too (Andoni
et al., "Practical and optimal LSH for angular distance", NIPS 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from logcellar.llm.arrays import splitmix64

_N_TRANSFORMS = 3
_MIN_DIMENSIONS = 64
_BUCKETS_PER_VECTOR = 50


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Multiply each column, whose length is a power of two, by the orthogonal Hadamard matrix."""
    n_axes = len(columns)
    result = np.ascontiguousarray(columns * n_axes**-0.5)
    for n_pairs in (1 << step for step in range(n_axes.bit_length() - 1)):
        upper, lower = result.reshape(n_pairs, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


@dataclass(frozen=True)
class CrossPolytope:
    """Multiprobe LSH with `n_tables` hash tables, each with `n_hashes` hashes and `n_probes` probes.

    The defaults give each table at least 2 million buckets. For up to 512 dimensions, they miss
    fewer than one pair in 10,000 at a cosine similarity of 0.98, and far fewer above it.
    """

    n_tables: int = 8
    n_hashes: int = 3
    n_probes: int = 4
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> CrossPolytope:
        """Choose enough hashes to make random collisions rare, adding tables to preserve recall."""
        lsh = cls()
        while (2 * _MIN_DIMENSIONS) ** lsh.n_hashes < _BUCKETS_PER_VECTOR * n_vectors:
            lsh = cls(math.ceil(1.5 * lsh.n_tables), lsh.n_hashes + 1)
        return lsh

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the primary bucket, then the most likely alternatives, per vector and table."""
        n_vectors, n_dimensions = unit_vectors.shape
        n_axes = max(_MIN_DIMENSIONS, 1 << (n_dimensions - 1).bit_length())
        columns = np.zeros((n_axes, n_vectors), np.float32)
        columns[:n_dimensions] = unit_vectors.T
        tables = [
            self._probes(columns, table_idx) for table_idx in range(self.n_tables)
        ]
        return np.stack(tables, axis=1).view(np.int64)

    def _probes(self, columns: np.ndarray, table_idx: int) -> np.ndarray:
        """Return one table's bucket ids. Each sums its hash codes; extra probes swap one code."""
        primary, deltas, costs = np.uint64(0), [], []
        for hash_idx in range(
            table_idx * self.n_hashes, (table_idx + 1) * self.n_hashes
        ):
            rotated = self._rotate(columns, hash_idx).T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[
                :, : self.n_probes
            ]
            projections = np.take_along_axis(rotated, axes, axis=1)
            codes = splitmix64((hash_idx * len(columns) + axes) * 2 + (projections < 0))
            primary = primary + codes[:, :1]
            deltas.append(codes[:, 1:] - codes[:, :1])
            costs.append(np.abs(projections[:, :1]) - np.abs(projections[:, 1:]))
        best_probes = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : self.n_probes - 1
        ]
        return np.hstack(
            [
                primary,
                primary + np.take_along_axis(np.hstack(deltas), best_probes, axis=1),
            ]
        )

    def _rotate(self, columns: np.ndarray, hash_idx: int) -> np.ndarray:
        samples = np.random.default_rng([self.seed, hash_idx]).random(
            (_N_TRANSFORMS, len(columns), 1)
        )
        for signs in np.where(samples < 0.5, np.float32(-1), np.float32(1)):
            columns = hadamard_transform(columns * signs)
        return columns
