"""Tests that quantile boosting learns directly from the input rows, without weighted duplicates."""

import numpy as np
import pandas as pd
import pytest

from peakwatch.models.rounds import GradientBooster
from peakwatch.models.trees import TreeEnsemble


@pytest.mark.parametrize("quantile", [0.1, 0.5, 0.9])
def test_boosting_converges_to_group_quantiles(quantile):
    group_ids = np.arange(4000) % 2
    y = np.random.default_rng(0).normal(group_ids, 0.5 + group_ids / 2)
    booster = GradientBooster(
        80, 0.8, max_depth=1, seed=1, row_share=1.0, quantile=quantile
    )
    nodes = booster.run(group_ids[:, None].astype(float), y)
    ensemble = TreeEnsemble(
        pd.DataFrame(nodes, columns=TreeEnsemble.constant(0).nodes.columns)
    )
    expected = [np.quantile(y[group_ids == group_id], quantile) for group_id in (0, 1)]
    assert ensemble.predictor()(np.array([[0.0], [1.0]])) == pytest.approx(
        expected, abs=0.02
    )
