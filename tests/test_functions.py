"""Known-answer tests for calendar functions, error metrics, load factors and the Gram matrix."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwatch.functions import load_factors, utc, vectors
from peakwatch.functions.metrics import interval_coverage, error_metric_columns
from tests.support import INF, NAN, at, collect_sorted_rows


def evaluate(spark, *columns):
    aliased = [column.alias(f"c{index}") for index, column in enumerate(columns)]
    return collect_sorted_rows(spark.range(1).select(aliased))[0]


def compute_error_metrics(spark, actual, forecast):
    df = spark.createDataFrame(
        list(zip(actual, forecast)), "actual double, forecast double"
    )
    return df.agg(*error_metric_columns()).first()


def test_calendar_features_use_utc_regardless_of_session_timezone(spark):
    sunday_night = utc.timestamp_literal(datetime(2023, 1, 1, 23, 30))
    features = utc.calendar_features(sunday_night)
    assert evaluate(spark, *features.values()) == (23, 6, 1, 1, 1)
    assert evaluate(
        spark, utc.week_start(sunday_night), utc.hour_of_week(sunday_night)
    ) == (
        datetime(2022, 12, 26, tzinfo=UTC),
        167,
    )


def test_pre_epoch_timestamps_are_floored_not_truncated(spark):
    timestamp = utc.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59))
    assert evaluate(
        spark, utc.floor_to(timestamp, utc.HOUR), utc.month_start(timestamp)
    ) == (
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        date(1969, 12, 1),
    )


def test_timestamp_shift_is_unaffected_by_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/London"})
    before_dst = utc.timestamp_literal(datetime(2024, 3, 30, 1, 30))
    next_day = utc.shift(before_dst, 1, utc.DAY)
    assert evaluate(spark, next_day, utc.to_timestamp_ntz(next_day)) == (
        datetime(2024, 3, 31, 1, 30, tzinfo=UTC),
        datetime(2024, 3, 31, 1, 30),
    )


def test_perfect_forecast_has_zero_error(spark):
    assert tuple(compute_error_metrics(spark, [0.0, 5.0], [0.0, 5.0])) == (0, 0, 0, 0)


def test_rmse_penalises_large_errors_more_than_mae(spark):
    uniform = compute_error_metrics(spark, [0.0, 0.0], [1.0, 1.0])
    skewed = compute_error_metrics(spark, [0.0, 0.0], [0.0, 2.0])
    assert uniform.mae == skewed.mae == uniform.rmse == 1
    assert skewed.rmse == pytest.approx(math.sqrt(2))
    assert compute_error_metrics(
        spark, [1.0, 2.0, 3.0], [2.0] * 3
    ).mae == pytest.approx(2 / 3)


def test_percentage_errors_handle_zero_values(spark):
    assert compute_error_metrics(
        spark, [0.0, 100.0], [1.0, 110.0]
    ).mape == pytest.approx(5e9)
    assert compute_error_metrics(spark, [0.0, 1e9], [1e9, 0.0]).smape == 200
    assert compute_error_metrics(
        spark, [0.0, 100.0], [0.0, 50.0]
    ).smape == pytest.approx(100 / 3)


@pytest.mark.parametrize("missing", [None, NAN, INF])
def test_metrics_are_null_if_any_forecast_is_null_or_non_finite(spark, missing):
    assert (
        tuple(compute_error_metrics(spark, [1.0, 2.0], [1.0, missing])) == (None,) * 4
    )


def test_interval_coverage_is_inclusive_and_ignores_null_bounds(spark):
    rows = [(1.0, 1.0, 2.0), (3.0, 1.0, 2.0), (3.0, None, None)]
    intervals = spark.createDataFrame(
        rows, "actual double, lower_80 double, upper_80 double"
    )
    assert intervals.agg(interval_coverage()).first()[0] == 0.5


def test_diurnal_factor_peaks_in_evening(spark):
    factors = evaluate(
        spark, *(load_factors.diurnal_factor(F.lit(at(h))) for h in range(24))
    )
    assert min(factors) >= 1
    assert np.argmax(factors) == 21
    assert (factors[9], factors[21]) == pytest.approx((1.18, 1.42))


def test_weekend_uplift_applies_only_on_weekends(spark):
    factors = [
        load_factors.weekend_factor(F.lit(at(24 * day)), F.lit(0.2)) for day in range(7)
    ]
    default = load_factors.weekend_factor(F.lit(at(24 * 5)), F.lit(None))
    assert evaluate(spark, *factors, default) == pytest.approx(
        [1, 1, 1, 1, 1, 1.2, 1.2, 1.15]
    )


def test_growth_compounds_yearly(spark):
    after_two_years = load_factors.growth_factor(F.lit(0.1), days=730.5)
    assert evaluate(spark, after_two_years) == pytest.approx([1.21])


def test_gram_matrix_matches_dense_product(spark):
    matrix = np.random.default_rng(0).normal(size=(50, 4))
    df = spark.createDataFrame([(row,) for row in matrix.tolist()], "v array<double>")
    np.testing.assert_allclose(
        vectors.gram_matrix(df, F.col("v"), 4), matrix.T @ matrix
    )
