"""Binned representation of a cohort's rows, optimised for tree building; runs inside Spark tasks.

Row sets are stored as bitsets, so a split handles 64 rows per operation. Features are binned in
pairs, so one pass over the rows of a whole tree level builds the histograms of two features.
"""

import numpy as np

MAX_BINS = 64


class BinnedRows:
    """Feature rows binned at the edges in ``cuts``. Row sets are bitsets, one per array row."""

    def __init__(self, features: np.ndarray):
        self.n_rows = len(features)
        self.cuts = [_compute_bin_edges(column) for column in features.T]
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self.cuts, features.T)], np.uint8
        )
        thresholds = np.arange(MAX_BINS, dtype=np.uint8)[:, None]
        self._at_most = np.array([self.set_of(column <= thresholds) for column in bins])
        self._pairs = [(i, min(i + 1, len(bins) - 1)) for i in range(0, len(bins), 2)]
        self._cells = [
            bins[high] * np.uint16(MAX_BINS) + bins[low] for high, low in self._pairs
        ]

    def set_of(self, mask: np.ndarray) -> np.ndarray:
        """Pack a boolean row mask into a bitset along the last axis."""
        bits = np.zeros((*mask.shape[:-1], -(-self.n_rows // 64) * 8), np.uint8)
        bits[..., : -(-self.n_rows // 8)] = np.packbits(mask, axis=-1)
        return bits.view(np.uint64)

    def parted(
        self, bitsets: np.ndarray, features: np.ndarray, split_bins: np.ndarray
    ) -> np.ndarray:
        """Split each bitset into the rows at or below its feature's split bin and the rest."""
        left = bitsets & self._at_most[features, split_bins]
        return np.stack([left, bitsets ^ left], axis=1)

    def numbers(self, bitsets: np.ndarray) -> np.ndarray:
        """Return the index of the bitset containing each row. Bitsets must be disjoint."""
        set_idx = np.zeros(self.n_rows, np.min_scalar_type(len(bitsets)))
        for bit in reversed(range((len(bitsets) - 1).bit_length())):
            set_idx += set_idx
            set_idx += self._in_any(bitsets[np.arange(len(bitsets)) >> bit & 1 == 1])
        return set_idx

    def histograms(
        self, weights: np.ndarray, bitsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum weights by disjoint row set, feature and bin. Defaults to one set of all rows."""
        n_sets, cells, set_idx = 1, self._cells, 0
        if bitsets is not None:
            rows = np.flatnonzero(self._in_any(bitsets).view(bool))
            n_sets = len(bitsets)
            weights = weights.take(rows, mode="clip")
            cells = [pair_cells.take(rows, mode="clip") for pair_cells in cells]
            set_idx = self.numbers(bitsets).take(rows, mode="clip")
        totals = np.zeros((n_sets, len(self.cuts), MAX_BINS))
        ones = np.ones(MAX_BINS)
        index_type = np.min_scalar_type(n_sets * MAX_BINS**2).type
        for (high, low), pair_cells in zip(self._pairs, cells):
            n_bins = len(self.cuts[high]) + 1
            flat_idx = (
                pair_cells + set_idx * index_type(n_bins * MAX_BINS)
                if n_sets > 1
                else pair_cells
            )
            joint_hist = np.bincount(flat_idx, weights, n_sets * n_bins * MAX_BINS)
            joint_hist = joint_hist.reshape(n_sets, n_bins, MAX_BINS)
            totals[:, high, :n_bins], totals[:, low] = (
                joint_hist @ ones,
                ones[:n_bins] @ joint_hist,
            )
        return totals

    def _in_any(self, bitsets: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(bitsets).view(np.uint8), count=self.n_rows
        )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values, reduced to quantile edges if too many."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= MAX_BINS:
        return midpoints
    edge_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, MAX_BINS) * len(column) / MAX_BINS
    )
    return np.unique(midpoints.take(edge_idx, mode="clip"))
