"""Tests for BinnedRows against a boolean-mask reference, and for the data passes per tree."""

import numpy as np
import pytest

from peakwatch.models.binned import MAX_BINS, BinnedRows
from peakwatch.models.rounds import GradientBooster


@pytest.mark.parametrize("n_sets", [1, 3, 300])
@pytest.mark.parametrize("n_features", [1, 4, 5])
def test_histograms_and_splits_match_boolean_masks(n_sets, n_features):
    rng = np.random.default_rng(0)
    features = rng.integers(0, [500, 3, 1, 64, 200][:n_features], (1001, n_features))
    rows = BinnedRows(features.astype(float))
    weights = rng.integers(-9, 9, 1001).astype(float)
    bins = np.array(list(map(np.searchsorted, rows.cuts, features.T)))
    masks = rng.integers(0, n_sets + 1, 1001) == np.arange(n_sets)[:, None]
    expected = [
        [np.bincount(col[mask], weights[mask], MAX_BINS) for col in bins]
        for mask in masks
    ]
    np.testing.assert_array_equal(
        rows.histograms(weights, rows.set_of(masks)), expected
    )

    feature, split_bin = rng.integers(0, [[n_features], [MAX_BINS]], (2, n_sets))
    is_left = bins[feature] <= split_bin[:, None]
    child_masks = np.stack([masks & is_left, masks & ~is_left], axis=1)
    child_sets = rows.parted(rows.set_of(masks), feature, split_bin)
    np.testing.assert_array_equal(child_sets, rows.set_of(child_masks))


def test_each_tree_level_takes_one_pass_per_feature_pair(monkeypatch):
    rng = np.random.default_rng(0)
    passes = []
    bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: passes.append(1) or bincount(*args)
    )
    features = rng.normal(size=(5000, 12))
    nodes = GradientBooster(1, 0.05, max_depth=5, seed=1).run(
        features, features.sum(axis=1)
    )
    assert len(nodes) > 50
    assert len(passes) <= 5 * 6 + 1
