"""Tests that split-by-split scoring of large batches matches per-row tree traversal."""

import numpy as np
import pandas as pd
import pytest

from peakwatch.models.rounds import GradientBooster
from peakwatch.models.trees import TreeEnsemble


@pytest.mark.parametrize("depth", [1, 5, 10])
def test_large_batch_predictions_match_traversal_without_using_leaf_finder(
    monkeypatch, depth
):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40_000, 4))
    base_nodes = TreeEnsemble.constant(0.5).nodes
    boosted_nodes = GradientBooster(6, 0.3, depth, seed=1).run(
        features, np.sin(3 * features).sum(axis=1), first_tree=1
    )
    nodes = pd.concat(
        [base_nodes, pd.DataFrame(boosted_nodes, columns=base_nodes.columns)],
        ignore_index=True,
    )
    features[:50, 0], features[50:100] = np.nan, nodes["threshold"][1]
    ensemble = TreeEnsemble(nodes)
    expected = (
        nodes["value"]
        .to_numpy()[np.concatenate([*ensemble.leaf_finder()(features)])]
        .sum(axis=1)
    )

    monkeypatch.setattr(TreeEnsemble, "leaf_finder", lambda _: None)
    np.testing.assert_allclose(ensemble.predictor()(features), expected, atol=1e-12)
    assert not TreeEnsemble(nodes[:0]).predictor()(features).any()
