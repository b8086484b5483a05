"""Tests for the per-cohort gradient booster against an exhaustive split search."""

import numpy as np
import pandas as pd
import pytest

from peakwatch.models import cohorts
from peakwatch.models.rounds import GradientBooster
from peakwatch.models.trees import MIN_ROWS_PER_LEAF, TreeEnsemble
from peakwatch.operators.features import model_features


def reference_tree_leaf_means(features, y, depth):
    """Fit a greedy tree by exhaustive split search and return each row's leaf mean."""
    splits = [column <= value for column in features.T for value in np.unique(column)]
    splits = [
        left for left in splits if min(left.sum(), (~left).sum()) >= MIN_ROWS_PER_LEAF
    ]
    fitted = np.full(len(y), y.mean())
    if depth and splits:
        left = min(
            splits, key=lambda s: sum(y[mask].var() * mask.sum() for mask in (s, ~s))
        )
        for mask in (left, ~left):
            fitted[mask] = reference_tree_leaf_means(features[mask], y[mask], depth - 1)
    return fitted


def test_boosting_matches_exhaustive_split_search():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 30, (600, 3)).astype(float)
    y = np.sin(features[:, 0] / 4) * features[:, 1] + rng.normal(size=600)
    expected = np.zeros(600)
    for _ in range(4):
        expected += 0.3 * reference_tree_leaf_means(features, y - expected, depth=4)
    nodes = GradientBooster(4, 0.3, max_depth=4, seed=1, row_share=1.0).run(features, y)
    trees = TreeEnsemble(
        pd.DataFrame(nodes, columns=TreeEnsemble.constant(0).nodes.columns)
    )
    np.testing.assert_allclose(trees.predictor()(features), expected, atol=1e-9)
