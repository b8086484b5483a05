"""Accuracy tests for the ML jobs at their full settings, on a network of about 80 sites."""

import numpy as np
import pytest

from peakwatch.catalog import JOBS


def slow_param(name):
    return pytest.param(name, marks=pytest.mark.slow)


@pytest.fixture(scope="module")
def run(spark, samples):
    def run_job(name, **options):
        return (
            JOBS[name](spark, str(samples / "sf0.01"), **options).toArrow().to_pandas()
        )

    return run_job


@pytest.fixture(scope="module")
def history(run):
    hourly = run("hourly_series").sort_values("timestamp")
    return {
        pop: values.to_numpy() for pop, values in hourly.groupby("pop")["traffic_gbps"]
    }


def win_rate_vs_mean_baseline(result, column, history, target_slice, holdout, factor):
    wins = []
    for pop, rows in result.sort_values("timestamp").groupby("pop"):
        values = history[pop]
        mean = values[: len(values) - holdout].mean()
        actual = values[target_slice]
        wins.append(
            np.abs(rows[column] - actual).mean() < factor * np.abs(mean - actual).mean()
        )
    return np.mean(wins)


@pytest.mark.slow
def test_gbt_baseline_beats_mean_baseline_for_most_sites(run, history):
    result = run("anomaly_gbt_baseline")
    assert (
        win_rate_vs_mean_baseline(
            result, "expected", history, slice(-336, None), 336, 1
        )
        > 0.5
    )
