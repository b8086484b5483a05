"""Tests for minimum-trace (MinT) reconciliation against the dense closed-form solution."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwatch.operators import min_trace
from tests.support import at, collect_sorted_rows, make_series_df, to_sorted_pandas

SITE_TO_REGION = {
    "s1": "east",
    "s2": "east",
    "s3": "east",
    "s4": "north",
    "s5": "west",
    "s6": "west",
}
NODES = [
    ("national", "all"),
    *[("region", region) for region in sorted(set(SITE_TO_REGION.values()))],
    *[("site", site) for site in SITE_TO_REGION],
]
SUMMING_MATRIX = np.array(
    [
        [node in ("all", site, region) for site, region in SITE_TO_REGION.items()]
        for _, node in NODES
    ],
    dtype=float,
)


def shrunk_covariance(errors):
    n_errors = errors.shape[1]
    covariance = errors @ errors.T / n_errors
    standardised = errors / np.sqrt(np.diag(covariance))[:, None]
    products = np.array([a * b for a, b in itertools.permutations(standardised, 2)])
    correlation_variance = np.sum(products.var(axis=1, ddof=1) / n_errors)
    shrinkage = min(correlation_variance / np.sum(products.mean(axis=1) ** 2), 1)
    return shrinkage * np.diag(np.diag(covariance)) + (1 - shrinkage) * covariance


@pytest.mark.parametrize("common_error", [0, 3])
def test_distributed_reconciliation_matches_dense_solution(spark, common_error):
    rng = np.random.default_rng(0)
    site_errors = rng.normal(size=(6, 30)) + common_error * rng.normal(size=30)
    errors = SUMMING_MATRIX @ site_errors + rng.normal(size=(len(NODES), 30))
    base = SUMMING_MATRIX @ rng.uniform(50, 100, (6, 5)) + rng.normal(
        0, 5, (len(NODES), 5)
    )
    forecasts = spark.createDataFrame(
        [
            (
                level,
                node,
                SITE_TO_REGION.get(node),
                errors[i].tolist(),
                base[i].tolist(),
                at(0),
            )
            for i, (level, node) in enumerate(NODES)
        ],
        "level string, node string, region_name string, errors array<double>, "
        "base array<double>, first_ts timestamp",
    )
    weighted = SUMMING_MATRIX.T @ np.linalg.inv(shrunk_covariance(errors))
    expected = SUMMING_MATRIX @ np.linalg.solve(
        weighted @ SUMMING_MATRIX, weighted @ base
    )
    result = to_sorted_pandas(
        min_trace.reconcile(forecasts), "level", "node", "timestamp"
    )
    np.testing.assert_allclose(result["forecast"], expected.ravel(), rtol=1e-9)
    np.testing.assert_allclose(result["base_forecast"], base.ravel())


def test_new_site_does_not_truncate_aggregate_history(spark):
    sites = make_series_df(spark, old=[10] * 1000, young=[3] * 1000).where(
        "pop = 'old' OR pos >= 736"
    )
    nodes = min_trace.node_series(sites.withColumn("region_name", F.lit("north")))
    for aggregate_node in ("national:all", "region:north"):
        hourly_totals = collect_sorted_rows(
            nodes.where(F.col("pop") == aggregate_node), "pos", "y"
        )
        assert hourly_totals == list(enumerate([10] * 736 + [13] * 264))
