"""Grid-based leaf lookup for deep trees with few features; runs inside Spark tasks.

A tree's split thresholds divide the feature space into a grid in which each cell maps to one leaf.
Once the grid is built, a row costs one lookup per feature plus one more, regardless of tree depth.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd

from peakwatch.models.trees import TreeEnsemble

# Grids are rebuilt for each block, so that only one is in memory at a time.
_BLOCK_ROWS = 500_000

# Lookup batch size; small enough for the cell indices to fit in CPU cache.
_ROWS_PER_LOOKUP = 8192

# Trees with larger grids fall back to level-by-level traversal.
_MAX_CELLS = 1 << 23


def iter_row_blocks(batches: Iterable[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Concatenate batches, in order, into matrices large enough to amortize building the grids."""
    buffer = []
    for batch in batches:
        buffer.append(batch.to_numpy(float))
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


class LeafGrids:
    """Maps the rows of a feature matrix to an ensemble's leaves using lookup grids."""

    def __init__(self, ensemble: TreeEnsemble):
        self._nodes = ensemble.nodes

    def leaf_counts(self, rows: np.ndarray) -> np.ndarray:
        """Return the number of rows assigned to each node (zero for internal nodes)."""
        return np.concatenate(
            [
                sum(np.bincount(leaves, minlength=len(tree)) for leaves in leaf_batches)
                for tree, leaf_batches in self._leaves(rows)
            ]
        )

    def sum_of_leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the ensemble's prediction for each row."""
        total = np.zeros(len(rows))
        for tree, leaf_batches in self._leaves(rows):
            values, start = tree["value"].to_numpy(), 0
            for leaves in leaf_batches:
                total[start : start + len(leaves)] += values.take(leaves)
                start += len(leaves)
        return total

    def _leaves(
        self, rows: np.ndarray
    ) -> Iterator[tuple[pd.DataFrame, Iterator[np.ndarray]]]:
        """Yield each tree's nodes with batches of the rows' leaf indices within that tree."""
        all_thresholds = _get_split_thresholds(self._nodes, rows.shape[1])
        # Treat NaN as -inf so that missing values always go left.
        ranks = np.array(
            list(map(np.searchsorted, all_thresholds, np.fmax(rows.T, -np.inf)))
        )
        rank_batches = np.array_split(ranks, len(rows) // _ROWS_PER_LOOKUP + 1, axis=1)
        for _, tree in self._nodes.groupby("tree"):
            thresholds = _get_split_thresholds(tree, rows.shape[1])
            if math.prod(len(edges) + 1 for edges in thresholds) > _MAX_CELLS:
                yield tree, map(np.ravel, TreeEnsemble(tree).leaf_finder()(rows))
                continue
            grid = _build_leaf_grid(tree, thresholds)
            offsets = [
                np.searchsorted(edges, np.append(all_edges, np.inf))
                * (stride // grid.itemsize)
                for edges, all_edges, stride in zip(
                    thresholds, all_thresholds, grid.strides
                )
            ]
            yield tree, map(partial(_look_up_leaves, grid, offsets), rank_batches)


def _look_up_leaves(
    grid: np.ndarray, offsets: list[np.ndarray], ranks: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index, given its feature ranks among the ensemble's thresholds."""
    cell_indices = offsets[0].take(ranks[0], mode="clip")
    for feature_offsets, feature_ranks in zip(offsets[1:], ranks[1:]):
        cell_indices += feature_offsets.take(feature_ranks, mode="clip")
    return grid.take(cell_indices, mode="clip")


def _get_split_thresholds(nodes: pd.DataFrame, n_features: int) -> list[np.ndarray]:
    """Return each feature's distinct split thresholds in ascending order."""
    feature, threshold, left = (
        nodes[name].to_numpy() for name in ("feature", "threshold", "left")
    )
    return [
        np.unique(threshold[(left >= 0) & (feature == index)])
        for index in range(n_features)
    ]


def _build_leaf_grid(tree: pd.DataFrame, thresholds: list[np.ndarray]) -> np.ndarray:
    """Build a grid that maps each cell between the split thresholds to its leaf index."""
    grid = np.empty(
        [len(edges) + 1 for edges in thresholds], np.min_scalar_type(len(tree))
    )
    nodes = list(
        zip(
            *(tree[name].tolist() for name in ("feature", "threshold", "left", "right"))
        )
    )
    ends = [
        {edge: end for end, edge in enumerate(edges.tolist(), start=1)}
        for edges in thresholds
    ]
    queue = [(0, tuple(slice(0, size) for size in grid.shape))]
    for node, region in queue:
        feature, threshold, left, right = nodes[node]
        if left < 0:
            grid[region] = node
            continue
        span, end = region[feature], ends[feature][threshold]
        subspans = slice(span.start, min(end, span.stop)), slice(
            max(end, span.start), span.stop
        )
        for child, subspan in zip((left, right), subspans):
            queue.append((child, (*region[:feature], subspan, *region[feature + 1 :])))
    return grid
