"""Tests that features computed within cohort partitions match the window-function features."""

import numpy as np
import pytest

from peakwatch.models import cohorts
from peakwatch.operators.features import model_features
from tests.support import generate_seasonal_traffic, make_series_df


@pytest.mark.parametrize(
    "lags, windows", [((1, 24, 168), (24, 168)), ((2, 200), (2, 7, 50))]
)
def test_cohort_partition_features_match_window_features(
    spark, configure, lags, windows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    traffic = {f"s{n}": generate_seasonal_traffic(300, 10**n, seed=n) for n in range(4)}
    edge_cases = {"stuck": [0.1] * 260, "short": range(20), "far": np.arange(250) + 1e9}
    series = make_series_df(spark, **traffic, **edge_cases)
    partitioned = cohorts.Cohorts(["pop"], 2).deal(series)
    actual, expected = (
        df.orderBy("pop", "pos").collect()
        for df in (
            model_features(partitioned, lags, windows, is_dealt=True),
            model_features(series, lags, windows),
        )
    )
    assert len(actual) > 500
    assert actual == expected
