"""MLlib boosted tree training, and a compact tree ensemble representation for use in tasks.

A recursive forecast calls its model once per step. Using ``model.transform`` would take one Spark
plan per step, so the trees are exported and all steps for a batch of series run in one task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions.numeric import ColumnOrName
from peakwatch.sources.workspace import (
    materialize,
    new_folder_path,
    materialize_to_parquet,
)

# A node sends a row left when its feature is at most the threshold. Leaves have no children (-1).
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value double"

MIN_ROWS_PER_LEAF = 20

# Batch size for traversing all trees at once; small enough for node indices to fit in CPU cache.
_ROWS_PER_TRAVERSAL = 256

# At or above this row count, evaluating splits column-wise is faster than row-wise traversal.
_MIN_ROWS_PER_SWEEP = 1 << 14

# Boosting scans the data once per tree level, so each task should amortize its launch overhead yet
# fit its binned rows in memory. Between these bounds, task count and size grow at the same rate.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000

# Overrides the default task sizing on clusters where it would leave cores idle.
ROWS_PER_TASK_SETTING = "spark.peakwatch.boostingRowsPerTask"


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of binary trees. Its size is bounded by tree count and depth alone."""

    nodes: pd.DataFrame

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "TreeEnsemble":
        """Collect a ``NODE_SCHEMA`` DataFrame in which each tree's node IDs start at root 0."""
        return cls(
            nodes.toArrow().to_pandas().sort_values(["tree", "node"], ignore_index=True)
        )

    @classmethod
    def constant(cls, value: float) -> "TreeEnsemble":
        """Create a single-leaf ensemble that always predicts ``value``."""
        names = [column.split()[0] for column in NODE_SCHEMA.split(",")]
        return cls(pd.DataFrame([(0, 0, -1, 0.0, -1, -1, value)], columns=names))

    @classmethod
    def from_mllib(
        cls, spark: SparkSession, model: GBTRegressionModel
    ) -> "TreeEnsemble":
        """Convert a fitted MLlib model by saving it and reading back its Parquet files."""
        model_path = new_folder_path(spark, "trees")
        model.save(model_path)
        weight = F.get(F.lit(list(model.treeWeights)), F.col("treeID"))
        return cls.from_table(
            spark.read.parquet(f"{model_path}/data").select(
                F.col("treeID").alias("tree"),
                F.col("nodeData.id").alias("node"),
                F.col("nodeData.split.featureIndex").alias("feature"),
                F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
                F.col("nodeData.leftChild").alias("left"),
                F.col("nodeData.rightChild").alias("right"),
                (F.col("nodeData.prediction") * weight).alias("value"),
            )
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return self.nodes["tree"].nunique()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame with ``NODE_SCHEMA``."""
        return spark.createDataFrame(self.nodes, NODE_SCHEMA)

    def sum_of_leaves(self, features: Sequence[ColumnOrName]) -> Column:
        """Return the ensemble's prediction for the given feature columns."""
        predict = self.predictor()

        @F.pandas_udf("double")
        def evaluate(pdf: pd.DataFrame) -> pd.Series:
            return pd.Series(predict(pdf.to_numpy(float)))

        return evaluate(F.struct(*features))

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to each row's sum of leaf values."""
        find_leaves = self.leaf_finder()
        values = self.nodes["value"].to_numpy(float)

        def predict(rows: np.ndarray) -> np.ndarray:
            if n_batches := len(rows) // _MIN_ROWS_PER_SWEEP:
                return np.concatenate(
                    [self._sweep(x) for x in np.array_split(rows, n_batches)]
                )
            return np.concatenate(
                [values.take(leaves).sum(axis=1) for leaves in find_leaves(rows)]
            )

        return predict

    def _sweep(self, rows: np.ndarray) -> np.ndarray:
        """Predict column-wise, evaluating splits shared by several trees only once."""
        columns = np.ascontiguousarray(rows.T)
        total = np.zeros(len(rows))
        splits = self.nodes[["feature", "threshold", "left", "right"]]
        nodes = list(splits.itertuples(index=False, name=None))
        values = self.nodes["value"].to_numpy(float)
        node_ids = self.nodes["node"].to_numpy(int)
        node_id_type = np.min_scalar_type(-1 - node_ids.max(initial=0)).type

        @cache
        def goes_right(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).view(np.int8)

        def find_leaf_ids(root: int, node: int) -> np.ndarray:
            feature, threshold, left, right = nodes[root + node]
            if left < 0:
                return node_id_type(node)
            left_ids = find_leaf_ids(root, left)
            right_ids = find_leaf_ids(root, right)
            return left_ids + goes_right(feature, threshold) * (right_ids - left_ids)

        for root in np.flatnonzero(node_ids == 0).tolist():
            total += values[root:].take(find_leaf_ids(root, 0))
        goes_right.cache_clear()
        return total

    def leaf_finder(self) -> Callable[[np.ndarray], Iterator[np.ndarray]]:
        """Return a function that yields each row's leaf indices into ``nodes``, in batches."""
        indices = np.arange(len(self.nodes))
        root = indices - self.nodes["node"].to_numpy(int)
        is_leaf = self.nodes["left"].to_numpy(int) < 0
        children = root[:, None] + self.nodes[["left", "right"]].to_numpy(int)
        # Leaves point to themselves, so all trees can be traversed for the same number of steps.
        children = np.ascontiguousarray(
            np.where(is_leaf[:, None], indices[:, None], children)
        )
        feature = np.where(is_leaf, 0, self.nodes["feature"].to_numpy(int))
        threshold = self.nodes["threshold"].to_numpy(float)
        roots = np.unique(root)
        depth, level = 0, roots
        while not is_leaf[level].all():
            depth, level = depth + 1, children[level[~is_leaf[level]]].ravel()

        def traverse(rows: np.ndarray) -> np.ndarray:
            values = rows.ravel()
            offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            current = np.tile(roots, (len(rows), 1))
            for _ in range(depth):
                goes_right = values.take(
                    offsets + feature.take(current)
                ) > threshold.take(current)
                current = children.take(2 * current + goes_right)
            return current

        return lambda rows: map(
            traverse, np.array_split(rows, len(rows) // _ROWS_PER_TRAVERSAL + 1)
        )


def get_boosting_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for ``n_rows`` training rows."""
    if rows_per_task := spark.conf.get(ROWS_PER_TASK_SETTING, None):
        require_positive(**{ROWS_PER_TASK_SETTING: int(rows_per_task)})
        return math.ceil(n_rows / int(rows_per_task))
    return math.ceil(
        max(math.sqrt(n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )


def train_distributed(
    booster: GBTRegressor,
    df: DataFrame,
    features: Sequence[str],
    is_prepartitioned: bool = False,
) -> TreeEnsemble:
    """Train across the cluster on the unmodified features and label ``y`` of every row.

    Set ``is_prepartitioned`` to skip repartitioning when ``df`` is a checkpoint whose partitioning
    and row order depend only on the data. Empty input returns an ensemble with no trees.
    """
    spark = df.sparkSession
    columns = [
        "y",
        *features,
        *([booster.getWeightCol()] if booster.isSet("weightCol") else []),
    ]
    df = (
        df.select(columns)
        if is_prepartitioned
        else _partition_training_rows(df.select(columns))
    )
    if df.isEmpty():
        return TreeEnsemble.from_table(spark.createDataFrame([], NODE_SCHEMA))
    # MLlib rebuilds the vectors on every pass, and VectorAssembler is much slower at this.
    vector = array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    )
    assembled = df.withColumn(booster.getFeaturesCol(), vector).drop(*features)
    booster = booster.copy().setParams(
        labelCol="y", minInstancesPerNode=MIN_ROWS_PER_LEAF
    )
    return TreeEnsemble.from_mllib(spark, booster.fit(assembled))


def _partition_training_rows(df: DataFrame) -> DataFrame:
    df = materialize_to_parquet(df)
    n_tasks = max(get_boosting_task_count(df.sparkSession, df.count()), 1)
    # MLlib samples by position, so partitioning and row order must be deterministic for a
    # recomputed partition, or a run on another cluster, to sample the same rows.
    sorted_df = df.repartition(n_tasks, *df.columns).sortWithinPartitions(*df.columns)
    # Truncate the lineage, which each of the many downstream jobs would otherwise carry.
    return materialize(sorted_df)
