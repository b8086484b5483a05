"""Tests that grid-based leaf lookup matches tree traversal."""

import numpy as np
import pandas as pd
import pytest

from peakwatch.models import grids
from peakwatch.models.rounds import GradientBooster
from peakwatch.models.trees import TreeEnsemble


@pytest.mark.parametrize("max_cells", [1, 1 << 23])
def test_grid_lookup_matches_tree_traversal(monkeypatch, max_cells):
    monkeypatch.setattr(grids, "_MAX_CELLS", max_cells)
    rows = np.random.default_rng(0).normal(size=(3000, 3))
    nodes = GradientBooster(5, 0.3, max_depth=7, seed=1).run(
        rows, np.sin(3 * rows).prod(axis=1)
    )
    trees = TreeEnsemble(
        pd.DataFrame(nodes, columns=TreeEnsemble.constant(0).nodes.columns)
    )
    edge_cases = np.append(trees.nodes["threshold"], [np.nan, np.inf, -np.inf])
    rows = np.vstack([rows, np.column_stack([edge_cases] * 3)])
    leaf_ids = np.concatenate(list(trees.leaf_finder()(rows))).ravel()
    leaf_grids = grids.LeafGrids(trees)
    assert list(leaf_grids.leaf_counts(rows)) == list(
        np.bincount(leaf_ids, minlength=len(nodes))
    )
    np.testing.assert_allclose(
        leaf_grids.sum_of_leaves(rows), trees.predictor()(rows), atol=1e-12
    )


def test_row_blocks_preserve_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(grids, "_BLOCK_ROWS", 3)
    batches = [pd.DataFrame({"x": [start, start + 1]}) for start in (0, 2, 4)]
    assert [list(block.ravel()) for block in grids.iter_row_blocks(batches)] == [
        [0, 1, 2, 3],
        [4, 5],
    ]
