"""Exact nearest-neighbor search in a small codebook by slicing (Nene and Nayar 1997).

Sets of entries are stored as bitmasks of one to four 64-bit words. Entries are sorted along each
axis, and each position stores a prefix mask of the preceding entries. A range query on one axis
takes two lookups and an XOR, and a hypercube query is the AND of those results across all axes.
Distances are computed only for the entries inside the hypercube.
"""

import numpy as np

MAX_ENTRIES = 256
WORD_BITS = 64

_ONE = np.uint64(1)


class SliceIndex:
    """A nearest-neighbor index of up to 256 integer points, given as an (entries, axes) array."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        order = np.argsort(entries.T, axis=1)
        self._sorted = np.take_along_axis(entries.T, order, axis=1)
        word_idx, bit_idx = np.divmod(order[..., None], WORD_BITS)
        entry_masks = (word_idx == np.arange(word_idx.max() + 1)) * (
            _ONE << bit_idx.astype(np.uint64)
        )
        self._before = np.pad(
            np.bitwise_or.accumulate(entry_masks, axis=1), [(0, 0), (1, 0), (0, 0)]
        )
        # The spacing between entries approximates the distance from a point to its nearest entry.
        distances = np.sort(np.abs(entries[:, None] - entries).max(axis=2), axis=1)
        self._initial_radius = max(int(np.median(distances[:, :2].max(axis=1))), 1)

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return (points, words) bitmasks of entries within each point's radius on every axis."""
        masks = np.tile(self._before[0, -1], (len(points), 1))
        for sorted_coords, prefix_masks, centers in zip(
            self._sorted, self._before, points.T, strict=True
        ):
            start = sorted_coords.searchsorted(centers - radii, "left")
            end = sorted_coords.searchsorted(centers + radii, "right")
            masks &= prefix_masks.take(end, axis=0) ^ prefix_masks.take(start, axis=0)
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index (the lowest on ties) and its squared distance.

        Any entry outside a hypercube is farther away than its radius, so a point's search ends once
        its best candidate is within that radius. Otherwise the radius grows to that candidate's
        distance, or doubles if the hypercube was empty, and only new candidates are evaluated.
        """
        best_idx = np.full(len(points), MAX_ENTRIES)
        best_sq_dists = np.full(len(points), np.iinfo(np.int64).max)
        active_idx = np.arange(len(points))
        radii = np.full(len(points), self._initial_radius)
        visited = np.uint64(0)
        while len(active_idx):
            masks = self.within(points[active_idx], radii)
            for word_idx, unvisited in enumerate((masks ^ visited).T):
                self._measure(
                    points,
                    active_idx,
                    unvisited,
                    word_idx * WORD_BITS,
                    best_idx,
                    best_sq_dists,
                )
            best_dists = np.sqrt(best_sq_dists[active_idx]).astype(np.int64)
            next_radii = np.where(masks.any(axis=1), best_dists, 2 * radii)
            is_active = next_radii > radii
            active_idx = active_idx[is_active]
            radii = next_radii[is_active]
            visited = masks[is_active]
        return best_idx, best_sq_dists

    def _measure(
        self,
        points: np.ndarray,
        point_idx: np.ndarray,
        masks: np.ndarray,
        entry_offset: int,
        best_idx: np.ndarray,
        best_sq_dists: np.ndarray,
    ) -> None:
        """Scan the set bits of one mask word, updating `best_idx` and `best_sq_dists` in place."""
        while len(remaining := np.flatnonzero(masks)):
            point_idx = point_idx[remaining]
            masks = masks[remaining]
            entry_idx = np.bitwise_count(masks ^ (masks - _ONE)) - 1 + entry_offset
            diffs = points[point_idx] - self._entries[entry_idx]
            sq_dists = np.einsum("ij,ij->i", diffs, diffs)
            current_min = best_sq_dists[point_idx]
            is_better = (sq_dists < current_min) | (
                (sq_dists == current_min) & (entry_idx < best_idx[point_idx])
            )
            best_idx[point_idx[is_better]], best_sq_dists[point_idx[is_better]] = (
                entry_idx[is_better],
                sq_dists[is_better],
            )
            masks = masks & (masks - _ONE)
