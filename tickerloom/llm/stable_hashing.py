"""Euclidean LSH using 2-stable projections (Datar et al.), with query-directed multi-probe search (Lv et al.)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Hashing:
    """LSH index parameters: the number of ``tables``, ``projections`` per table, and mean ``probes`` per table.

    The slot width is ``slot_radii`` times the search radius. With the defaults, recall is about 95% at that radius
    and higher for closer vectors. More projections make the buckets smaller and require more probes for the same
    recall.
    """

    tables: int = 3
    projections: int = 12
    probes: int = 400
    slot_radii: float = 3.0
    seed: int = 0


class HashTables:
    """Random hash functions of an LSH index. A 64-bit bucket id identifies a table and one slot per projection."""

    def __init__(self, hashing: Hashing, dimensions: int, radius: float) -> None:
        rng = np.random.default_rng(hashing.seed)
        shape = (hashing.tables, hashing.projections)
        self._probes = hashing.tables * hashing.probes
        self._lines = rng.standard_normal((dimensions, *shape)) / (
            hashing.slot_radii * radius
        )
        self._shifts = rng.random(shape)
        # The bucket id is linear in the slot indices, so moving by one slot changes it by one of these steps.
        self._steps = rng.integers(1 << 63, size=shape, dtype=np.int64) | 1
        self._table_marks = rng.integers(1 << 63, size=hashing.tables, dtype=np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table."""
        return self._bucket_at(self._positions(vectors))

    def probe_sequence(self, vector: np.ndarray) -> np.ndarray:
        """Return the buckets across all tables most likely to contain neighbours of ``vector``, most likely first.

        A neighbour's projection is normally distributed around the vector's own, so the probability of a perturbed
        bucket decreases with the sum of squared distances to the slot boundaries crossed. Costs never decrease, so
        pruning to the lowest-cost candidates after each projection yields exactly the lowest-cost perturbations overall.
        """
        positions = self._positions(vector[None])[0]
        buckets = self._bucket_at(positions)
        slot_offsets = positions % 1
        table_indices = np.arange(len(buckets))
        costs = np.zeros(len(buckets))
        for steps, distances in zip(self._steps.T, slot_offsets.T):
            step = steps[table_indices]
            lower_distance = distances[table_indices]
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2]
            )
            best = np.argsort(costs, kind="stable")[: self._probes]
            buckets = np.concatenate([buckets, buckets - step, buckets + step])[best]
            table_indices = np.tile(table_indices, 3)[best]
            costs = costs[best]
        return buckets

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip(
            np.tensordot(vectors, self._lines, 1) + self._shifts, -(2.0**62), 2.0**62
        )

    def _bucket_at(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._steps).sum(
            axis=-1
        ) + self._table_marks
