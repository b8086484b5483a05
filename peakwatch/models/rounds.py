"""Histogram-based gradient boosting for a single cohort; runs inside Spark tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from peakwatch.models.binned import MAX_BINS, BinnedRows
from peakwatch.models.trees import MIN_ROWS_PER_LEAF

# Fraction of rows sampled per tree, and fraction of features sampled per split.
ROW_SAMPLE_FRACTION = 0.8
FEATURE_SAMPLE_FRACTION = 0.9


@dataclass(frozen=True)
class GradientBooster:
    """Fits gradient-boosted trees with squared loss, or pinball loss if ``quantile`` is set."""

    n_trees: int
    learning_rate: float
    max_depth: int
    seed: int
    row_share: float = ROW_SAMPLE_FRACTION
    quantile: float | None = None

    def run(
        self, features: np.ndarray, residual: np.ndarray, first_tree: int = 0
    ) -> list[tuple]:
        """Fit trees to the residuals and return their nodes as ``NODE_SCHEMA`` rows."""
        rows = BinnedRows(features)
        buffers = np.empty((3, len(residual)))
        rng = np.random.default_rng(abs(self.seed))
        residual = residual.copy()
        nodes = []
        for tree_id in range(first_tree, first_tree + self.n_trees):
            tree_nodes = self._grow(rows, residual, rng, buffers)
            nodes += [
                (tree_id, node_id, *node) for node_id, node in enumerate(tree_nodes)
            ]
        return nodes

    def _grow(
        self,
        rows: BinnedRows,
        residual: np.ndarray,
        rng: np.random.Generator,
        buffers: np.ndarray,
    ) -> list[tuple]:
        """Fit one tree, update ``residual`` in place, and return the nodes in level order."""
        neg_gradient = (
            residual if self.quantile is None else self.quantile - (residual < 0)
        )
        # Reuse the per-row buffers; allocating new arrays costs more than filling them.
        is_sampled, sampled_neg_gradient, weights = buffers
        sampled = rows.set_of(sample_mask := rng.random(out=weights) < self.row_share)
        is_sampled[:] = sample_mask
        np.multiply(neg_gradient, is_sampled, out=sampled_neg_gradient)
        # Pack each sampled row's weight as one count unit plus its negative gradient, quantized to
        # a much smaller integer. One exact sum per bin then encodes both count and gradient total.
        count_unit = 2.0 ** (52 - len(neg_gradient).bit_length())
        np.divide(
            sampled_neg_gradient,
            np.abs(neg_gradient, out=weights).sum() or 1,
            out=weights,
        )
        np.rint(np.multiply(weights, count_unit / 8, out=weights), out=weights)
        weights += np.multiply(is_sampled, count_unit, out=is_sampled)

        level = rows.set_of(np.ones((1, len(neg_gradient)), bool))
        hists = rows.histograms(weights)
        splits, leaves = [], []
        for depth in range(1, self.max_depth + 1):
            is_split, features, bins = _find_best_splits(hists, count_unit, rng)
            splits += [
                split if valid else None
                for valid, *split in zip(is_split, features, bins)
            ]
            leaves.append(level[~is_split])
            children = rows.parted(level[is_split], features[is_split], bins[is_split])
            level = children.reshape(-1, len(sampled))
            if depth == self.max_depth or not len(level):
                break
            # Histogram subtraction: scan the smaller child and derive its sibling from the parent.
            children, parent_idx = children & sampled, np.arange(len(children))
            smaller_child = _count_set_bits(children).argmin(axis=1)
            smaller_hists = rows.histograms(
                weights, children[parent_idx, smaller_child]
            )
            hists = np.repeat(hists[is_split] - smaller_hists, 2, axis=0)
            hists[2 * parent_idx + smaller_child] = smaller_hists

        leaves = np.concatenate([*leaves, level])
        leaf_idx = rows.numbers(leaves).astype(np.intp)
        sums = np.bincount(leaf_idx, sampled_neg_gradient, len(leaves))
        values = (
            self.learning_rate * sums / np.maximum(_count_set_bits(leaves & sampled), 1)
        )
        residual -= values.take(leaf_idx, out=weights, mode="clip")
        return list(
            _nodes([*splits, *[None] * len(level)], rows.cuts, iter(values.tolist()))
        )


def _count_set_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=-1, dtype=np.uint32)


def _nodes(
    splits: list, bin_edges: list[np.ndarray], values: Iterator[float]
) -> Iterator[tuple]:
    """Yield node tuples for level-ordered splits, assigning child IDs and leaf values."""
    n_nodes = 1
    for split in splits:
        if split is None:
            yield -1, 0.0, -1, -1, next(values)
        else:
            feature, split_bin = split
            yield int(feature), bin_edges[feature][split_bin], n_nodes, n_nodes + 1, 0.0
            n_nodes += 2


def _find_best_splits(
    hists: np.ndarray, count_unit: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the split that most reduces gradient variance at each node.

    Returns whether the gain is positive, the feature index, and the last bin of the left child.
    """
    cumulative = hists.cumsum(axis=2)
    n_left = np.rint(cumulative / count_unit)
    left_sum = cumulative - n_left * count_unit
    n_rows = n_left[:, :1, -1:]
    total = left_sum[:, :1, -1:]
    n_right = n_rows - n_left
    gain = (left_sum * n_rows - total * n_left) ** 2 / np.maximum(n_left * n_right, 1)
    gain *= np.minimum(n_left, n_right) >= MIN_ROWS_PER_LEAF
    gain[
        rng.random(gain.shape[:2]).argsort(axis=1)
        >= FEATURE_SAMPLE_FRACTION * gain.shape[1]
    ] = 0
    gain = gain.reshape(len(gain), -1)
    return gain.max(axis=1) > 0, *np.divmod(gain.argmax(axis=1), MAX_BINS)
