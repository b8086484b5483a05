"""Tests for gradient-boosted trees: parity with MLlib and independence from partitioning."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from peakwatch.models.trees import TreeEnsemble, train_distributed
from peakwatch.operators.features import model_features
from tests.support import (
    at,
    generate_seasonal_traffic,
    make_series_df,
    to_sorted_pandas,
)

TRAFFIC = {
    "small": generate_seasonal_traffic(720, 2, seed=1),
    "large": generate_seasonal_traffic(720, 900, seed=2),
}
TRAINING_HOURS = 672


@pytest.fixture(scope="module")
def history(spark):
    training_traffic = {pop: values[:TRAINING_HOURS] for pop, values in TRAFFIC.items()}
    return make_series_df(spark, **training_traffic, stuck=[7] * 169, short=range(168))


def test_exported_trees_match_mllib_predictions(spark):
    df = spark.range(500).select(F.rand(1).alias("a"), (F.col("id") % 3).alias("b"))
    labelled = df.withColumn("label", F.sin(6 * F.col("a")) * F.col("b"))
    assembled = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        labelled
    )
    model = GBTRegressor(maxIter=3, maxDepth=4).fit(assembled)
    exported = TreeEnsemble.from_mllib(spark, model).sum_of_leaves(["a", "b"])
    predictions = to_sorted_pandas(
        model.transform(assembled).select("prediction", exported.alias("own")), "own"
    )
    np.testing.assert_allclose(
        predictions["own"], predictions["prediction"], atol=1e-12
    )


def test_training_is_independent_of_input_partitioning(spark):
    df = spark.range(30_000).selectExpr("sin(id) AS a", "id % 7 AS b", "a * b AS y")
    booster = GBTRegressor(maxIter=2, subsamplingRate=0.5, seed=1)
    expected, actual = (
        train_distributed(booster, df.repartition(n), ["a", "b"]) for n in (1, 7)
    )
    np.testing.assert_allclose(expected.nodes, actual.nodes)
