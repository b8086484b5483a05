"""Unsupervised anomaly scoring with an isolation forest (Liu, Ting and Zhou, 2008).

Outliers are isolated after only a few random splits. They score near 1, while inliers score about
0.5 or less.

The paper fits each tree on a small subsample to prevent clustered anomalies from masking each
other. This implementation does not subsample: splits are drawn from the full feature ranges, Spark
counts the rows in every cell, and path lengths are the expected values for the given sample size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_between, require_positive
from peakwatch.functions import utc
from peakwatch.functions.numeric import FLOAT_TOLERANCE, is_finite
from peakwatch.models.grids import LeafGrids, iter_row_blocks
from peakwatch.models.trees import TreeEnsemble
from peakwatch.operators.ordering import unbounded_window
from peakwatch.operators.series import series_window
from peakwatch.sources.workspace import materialize_to_parquet

HOUR_FEATURES = ("deviation", "jump", "persistence")
_PERSISTENCE_HOURS = 3

# Each pass over the data deepens the leaves holding more than _DENSE_LEAF_FRACTION of the rows.
_N_PASSES = 4
_LEVELS_PER_PASS = 5
_DENSE_LEAF_FRACTION = 1 / 16


def build_hourly_features(series: DataFrame) -> DataFrame:
    """Build hourly features, normalized to be comparable across sites.

    ``deviation`` is the residual from the site's median for that hour of day and day type (weekday
    or weekend), divided by the site's mean absolute residual. ``jump`` is its change from the
    previous hour and ``persistence`` is its three-hour rolling mean.
    """
    seasonal_keys = [utc.is_weekend("timestamp"), utc.hour_of_day("timestamp")]
    seasonal_window = Window.partitionBy("pop", *seasonal_keys)
    site_window = series_window()
    rolling_window = site_window.rowsBetween(1 - _PERSISTENCE_HOURS, 0)
    residual = F.col("distance")
    scale = F.col("usual")
    deviation = F.col("deviation")
    has_valid_scale = is_finite(scale) & (scale > FLOAT_TOLERANCE)
    return (
        series.withColumn(
            "distance", F.col("y") - F.percentile("y", 0.5).over(seasonal_window)
        )
        .withColumn("usual", F.avg(F.abs(residual)).over(unbounded_window(site_window)))
        .withColumn(
            "deviation", F.when(has_valid_scale, residual / scale).otherwise(0.0)
        )
        .select(
            "pop",
            "timestamp",
            F.col("y").alias("observed"),
            deviation,
            F.zeroifnull(deviation - F.lag(deviation).over(site_window)).alias("jump"),
            F.avg(deviation).over(rolling_window).alias("persistence"),
        )
    )


@dataclass
class _Cell:
    """A tree node with its bounding box in feature space, row count and optional split."""

    low: np.ndarray
    high: np.ndarray
    n_rows: int = 0
    feature: int = -1
    threshold: float = 0.0
    halves: tuple["_Cell", ...] = ()

    def cut(self, n_levels: int, rng: np.random.Generator) -> None:
        splittable_features = np.flatnonzero(self.high - self.low > FLOAT_TOLERANCE)
        if not n_levels or not len(splittable_features):
            return
        self.feature = splittable_features[rng.integers(len(splittable_features))]
        self.threshold = rng.uniform(self.low[self.feature], self.high[self.feature])
        left_high = self.high.copy()
        right_low = self.low.copy()
        left_high[self.feature] = right_low[self.feature] = self.threshold
        self.halves = (_Cell(self.low, left_high), _Cell(right_low, self.high))
        for child in self.halves:
            child.cut(n_levels - 1, rng)

    def add_up(self) -> int:
        """Propagate leaf counts up the tree and prune the children of empty nodes."""
        if self.halves:
            self.n_rows = sum(child.add_up() for child in self.halves)
        if not self.n_rows:
            self.halves = ()
        return self.n_rows


def _expected_path_length(n_others: float) -> float:
    """Approximate the mean path length to isolate a point from ``n_others`` points, within 0.04."""
    return 2 * math.log1p(n_others / 1.5)


def _as_ensemble(
    roots: Sequence[_Cell], sample_size: int
) -> tuple[TreeEnsemble, list[_Cell]]:
    """Return the tree ensemble and each node's cell. Node values are normalized path lengths."""
    nodes = []
    cells = []
    expected_length = _expected_path_length(sample_size - 1)
    for tree_id, root in enumerate(roots):
        sample_fraction = (sample_size - 1) / max(root.n_rows, 1)
        queue = [(root, 0.0)]
        for node_id, (cell, path_length) in enumerate(queue):
            child_ids = (len(queue), len(queue) + 1) if cell.halves else (-1, -1)
            value = (
                path_length + _expected_path_length(sample_fraction * cell.n_rows)
            ) / expected_length
            nodes.append(
                (
                    tree_id,
                    node_id,
                    cell.feature,
                    cell.threshold,
                    *child_ids,
                    value,
                    cell.n_rows,
                )
            )
            cells.append(cell)
            # A split adds to the path length only if the sibling contains a sampled point.
            for child, sibling in zip(cell.halves, cell.halves[::-1]):
                queue.append(
                    (child, path_length - math.expm1(-sample_fraction * sibling.n_rows))
                )
    columns = [
        "tree",
        "node",
        "feature",
        "threshold",
        "left",
        "right",
        "value",
        "n_rows",
    ]
    return TreeEnsemble(pd.DataFrame(nodes, columns=columns)), cells


def _leaf_counts(features_df: DataFrame, forest: TreeEnsemble) -> pd.DataFrame:
    grids = LeafGrids(forest)
    n_nodes = len(forest.nodes)

    def count_rows_per_leaf(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_nodes, np.int64)
        for block in iter_row_blocks(batches):
            counts += grids.leaf_counts(block)
        yield pd.DataFrame(
            {"leaf": np.flatnonzero(counts), "n_rows": counts[counts > 0]}
        )

    partition_counts = features_df.mapInPandas(
        count_rows_per_leaf, "leaf long, n_rows long"
    )
    return partition_counts.groupBy("leaf").agg(F.sum("n_rows")).toArrow().to_pandas()


def fit_isolation_forest(
    features_df: DataFrame, n_trees: int, sample_size: int, seed: int
) -> TreeEnsemble:
    """Fit a forest on all columns of ``features_df``, recording ``n_rows`` for each node."""
    require_positive(n_trees=n_trees)
    require_between(2, math.inf, sample_size=sample_size)
    bounds = (
        F.array(*map(F.zeroifnull, map(agg_fn, features_df.columns)))
        for agg_fn in (F.min, F.max)
    )
    low, high, n_rows = features_df.agg(*bounds, F.count("*")).first()
    rng = np.random.default_rng(abs(seed))
    cells = roots = [
        _Cell(np.array(low), np.array(high), n_rows) for _ in range(n_trees)
    ]
    for _ in range(_N_PASSES):
        for cell in cells:
            if not cell.halves and cell.n_rows > _DENSE_LEAF_FRACTION * n_rows:
                cell.cut(_LEVELS_PER_PASS, rng)
        forest, cells = _as_ensemble(roots, sample_size)
        for leaf, count in _leaf_counts(features_df, forest).itertuples(index=False):
            cells[leaf].n_rows = count
        for root in roots:
            root.add_up()
    return _as_ensemble(roots, sample_size)[0]


def with_isolation_score(
    df: DataFrame,
    feature_columns: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Add ``isolation_score``, an anomaly score between 0 and 1."""
    df = materialize_to_parquet(df)
    grids = LeafGrids(
        fit_isolation_forest(df.select(*feature_columns), n_trees, sample_size, seed)
    )

    @F.pandas_udf("double")
    def path_lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for block in iter_row_blocks(batches):
            yield pd.Series(grids.sum_of_leaves(block))

    mean_path_length = path_lengths(F.struct(*feature_columns)) / n_trees
    return df.withColumn("isolation_score", F.pow(2.0, -mean_path_length))
