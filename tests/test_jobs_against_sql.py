"""Tests that every job with a reference SQL query returns the same rows as that query."""

import importlib

import pytest

from peakwatch.catalog import JOBS
from peakwatch.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support import assert_same_rows, run_sql, run_concurrently

SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_concurrently(
        request, lambda name: JOBS[name](spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_edge_cases(request, spark, awkward_dir):
    large_data_spark = spark.newSession()
    large_data_spark.conf.set(MAX_GROUP_ROWS_SETTING, 1000)
    large_data_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return run_concurrently(
        request, lambda name: JOBS[name](large_data_spark, awkward_dir).toArrow()
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_network(on_sample, sample_dir, name):
    assert_same_rows(
        on_sample[name].result(), run_sql(sample_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    on_edge_cases, awkward_dir, name
):
    expected = run_sql(awkward_dir, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(on_edge_cases[name].result(), expected)
