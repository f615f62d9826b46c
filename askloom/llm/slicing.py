"""Exact nearest-neighbour search in a codebook by slicing along each axis (Nene and Nayar, 1997).

Each dimension stores the entries' sorted coordinates and a bitmask of the entries in each sorted prefix.
The distance to a likely match sets the search radius. In each dimension, the entries within that radius are
the difference of two prefix masks. ANDing all dimensions leaves the entries in a hypercube around the query
point. The hypercube encloses the search ball, so it contains the nearest entry and any ties.
"""

from __future__ import annotations

import numpy as np

from askloom.llm.arrays import runs

_WORD_BITS = 64


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances between integer points, using Python integers if int64 could overflow."""
    diffs = points - other_points
    if diffs.shape[1] * int(np.abs(diffs).max(initial=0)) ** 2 >= 2**63:
        diffs = diffs.astype(object)
    return (diffs * diffs).sum(axis=1)


class SlicedCodebook:
    """A nearest-neighbour index over one or more integer vectors of equal length."""

    def __init__(self, entries: np.ndarray) -> None:
        n_entries, self.entries = len(entries), entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, self.order, axis=1).astype(
            np.float64
        )
        one_hot = np.eye(
            n_entries, -(-n_entries // _WORD_BITS) * _WORD_BITS, dtype=np.uint8
        )
        entry_masks = np.packbits(one_hot, axis=1, bitorder="little").view(np.uint64)
        # Indexed by (dimension, prefix length, mask word).
        self.prefix_masks = np.pad(
            np.bitwise_or.accumulate(entry_masks[self.order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )
        self.widest = int(self.coordinates.var(axis=1).argmax())

    def _radius(self, points: np.ndarray) -> np.ndarray:
        """Upper-bound each point's distance to the nearer of its two neighbours on the highest-variance axis."""
        positions = np.searchsorted(
            self.coordinates[self.widest], points[:, self.widest]
        )
        neighbours = (
            self.entries[self.order[self.widest].take(indices, mode="clip")]
            for indices in (positions - 1, positions)
        )
        min_distances = np.minimum(
            *(squared_distances(points, entry) for entry in neighbours)
        )
        return (
            np.sqrt(min_distances.astype(np.float64)) * (1 + 1e-9)
            + np.abs(points).max(axis=1) * 1e-15
        )

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a bitmask per point of the entries within its search radius in every dimension."""
        radius = self._radius(points)
        masks = np.tile(self.prefix_masks[0, -1], (len(points), 1))
        for axis_values, coordinates, prefixes in zip(
            points.T, self.coordinates, self.prefix_masks
        ):
            starts = coordinates.searchsorted(axis_values - radius)
            stops = coordinates.searchsorted(axis_values + radius, "right")
            masks &= prefixes[stops] & ~prefixes[starts]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each point's nearest entry. Ties go to the lowest index."""
        point_ids, entry_ids = np.nonzero(
            np.unpackbits(
                self.candidates(points).view(np.uint8), axis=1, bitorder="little"
            )
        )
        distances, (run_starts, counts) = squared_distances(
            points[point_ids], self.entries[entry_ids]
        ), runs(point_ids)
        min_distances = np.minimum.reduceat(distances, run_starts)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_distances.repeat(counts),
                    entry_ids,
                    len(self.entries),
                ),
                run_starts,
            ),
            min_distances,
        )
