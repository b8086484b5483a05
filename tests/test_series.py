"""Tests for data quality checks, resampling, summaries, features and SQL templates."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwatch.operators import features, quality, readings, series, summaries
from peakwatch.operators.templates import run_template
from peakwatch.operators.spine import event_totals
from peakwatch.plans.traffic import select_series, sql_template
from peakwatch.sources.tables import read_traffic
from tests.support import (
    NAN,
    at,
    make_hourly_readings,
    collect_sorted_rows,
    make_series_df,
    to_sorted_pandas,
    telemetry,
)


def test_gaps_are_forward_filled(spark):
    raw_df = telemetry(
        spark, [("a", 0.1, 1.0), ("a", 0.9, 3.0), ("a", 1, NAN), ("a", 3, -4.0)]
    )
    assert collect_sorted_rows(
        series.regular_series(raw_df), "timestamp", "y", "n_readings", "pos", "n_obs"
    ) == [
        (at(0), 2.0, 2, 0, 4),
        (at(1), 2.0, 0, 1, 4),
        (at(2), 2.0, 0, 2, 4),
        (at(3), -4.0, 1, 3, 4),
    ]


def test_regular_series_supports_custom_frequency(spark):
    raw_df = telemetry(spark, [("a", 0, 1.0), ("a", 0.6, 2.0)])
    resampled_df = series.regular_series(raw_df, timedelta(minutes=15))
    assert collect_sorted_rows(resampled_df, "timestamp", "y") == [
        (at(0), 1),
        (at(0.25), 1),
        (at(0.5), 2),
    ]


def test_event_log_is_resampled_onto_shared_time_spine(spark):
    rows = [(7, at(0.5), 2), (7, at(0.6), 3), (8, at(2), None)]
    events = spark.createDataFrame(rows, "user int, time timestamp, bytes int")
    totals = event_totals(events, "user", "time", "bytes")
    user_series = series.regular_series(
        readings.as_readings(totals, "total", key="user")
    )
    assert to_sorted_pandas(user_series, "pop", "pos")["y"].tolist() == [
        5,
        0,
        0,
        0,
        0,
        0,
    ]


def test_extents_from_raw_readings_match_resampled_series(spark, awkward_dir):
    raw_df = read_traffic(spark, awkward_dir)
    series_by_site = series.regular_series(raw_df).groupBy("pop")
    expected = series_by_site.agg(
        F.min("timestamp").alias("first_ts"), F.count("*").alias("n_obs")
    )
    extents = series.series_extents(raw_df)
    assert collect_sorted_rows(
        extents.where("n_obs > 0"), *expected.columns
    ) == collect_sorted_rows(expected)
    assert collect_sorted_rows(extents.where("n_obs = 0"), "pop") == [
        ("blank",),
        ("timeless",),
    ]


def test_regular_series_matches_pandas_resample_for_varying_gaps(spark):
    rng = np.random.default_rng(0)
    hours = np.cumsum(rng.choice([0.1, 1, 1, 2, 11, 12, 13, 60], 400)) - 474_000
    raw_df = telemetry(spark, [("a", float(hour), rng.normal()) for hour in hours])
    hourly_resampler = to_sorted_pandas(raw_df, "timestamp").resample(
        "h", on="timestamp"
    )["traffic_gbps"]
    result = to_sorted_pandas(series.regular_series(raw_df), "pos")
    assert result["timestamp"].tolist() == hourly_resampler.count().index.tolist()
    assert result["n_readings"].tolist() == hourly_resampler.count().tolist()
    np.testing.assert_allclose(result["y"], hourly_resampler.mean().ffill())


def test_validation_reports_first_failed_check_per_series(spark):
    rows = [
        *[
            (pop, hour, 1.0)
            for pop in ("clean", "twice", "blank")
            for hour in range(168)
        ],
        ("twice", 0, 1.0),
        ("blank", 0, NAN),
        ("short", 0, 1.0),
        ("undated", None, None),
    ]
    assert dict(
        collect_sorted_rows(
            quality.validate_series(telemetry(spark, rows)), "pop", "status"
        )
    ) == {
        "clean": "ok",
        "twice": "duplicate_times",
        "blank": "missing_values",
        "short": "too_short",
        "undated": "bad_time",
    }


def test_strict_validation_raises_on_any_invalid_series(spark):
    quality.validate_series(make_hourly_readings(spark, {"a": range(168)}), strict=True)
    with pytest.raises(quality.InvalidSeriesError, match="'b' is unfit: too_short"):
        quality.validate_series(
            make_hourly_readings(spark, {"a": range(168), "b": [1]}), strict=True
        )


def test_validation_requires_timestamp_type(spark):
    invalid_df = telemetry(spark, [("a", 0, 1.0)]).withColumn(
        "timestamp", F.col("reading_id")
    )
    with pytest.raises(TypeError, match="must be a timestamp"):
        quality.validate_series(invalid_df)


def test_reading_is_out_of_order_only_if_older_than_previous_arrival(spark):
    raw_df = telemetry(spark, [("a", hour, None) for hour in (0, 5, 5, 3, 4, 3.5)])
    assert collect_sorted_rows(quality.check_time_order(raw_df)) == [
        ("a", 6, 2, 7200.0, False)
    ]


def test_future_timestamps_infer_frequency_or_default_to_hourly(spark):
    hours_by_site = {
        "even": (0, 0.25, 0.25, 0.5),
        "two": (0, 0.25),
        "uneven": (0, 0.25, 1.25),
    }
    raw_df = telemetry(
        spark,
        [(pop, hour, None) for pop in hours_by_site for hour in hours_by_site[pop]],
    )
    next_timestamps = dict(
        collect_sorted_rows(quality.future_timestamps(raw_df, 1), "pop", "timestamp")
    )
    assert next_timestamps == {"even": at(0.75), "two": at(1.25), "uneven": at(2.25)}


def test_daily_statistics(spark):
    rows = [*[("a", hour, hour + 1.0) for hour in range(24)], ("a", 3, NAN)]
    raw_df = telemetry(spark, [*rows, ("a", 24, 7.0), ("a", 48, None)])
    full_day, single_reading_day, null_day = (
        row[2:] for row in collect_sorted_rows(summaries.daily_aggregates(raw_df))
    )
    assert full_day == pytest.approx((12.5, 24, 22.85, math.sqrt(50), 25))
    assert single_reading_day == (7, 7, 7, None, 1)
    assert null_day == (None, None, None, None, 1)


def test_busy_hours_breaks_ties_by_earliest_hour(spark):
    raw_df = telemetry(
        spark, [("a", 2, 0.3), ("a", 9, 0.1 + 0.2), ("b", 2, -2.0), ("b", 9, -1.0)]
    )
    assert collect_sorted_rows(summaries.busy_hours(raw_df)) == [
        ("a", at(0), 2, 0.3),
        ("b", at(0), 9, -1.0),
    ]


@pytest.fixture
def many_readings(spark):
    return spark.range(120_000, numPartitions=6).select(
        F.col("id").alias("reading_id"),
        F.lit(at(0)).alias("timestamp"),
        F.lit("").alias("pop"),
        (F.col("id") * 7919 % 120_000).cast("double").alias("traffic_gbps"),
    )


def test_approx_percentiles_are_within_rank_tolerance(many_readings):
    row = summaries.approx_monthly_percentiles(many_readings).first()
    assert (row.n_readings, row.peak_gbps) == (120_000, 119_999)
    ranks = np.array([row.p50_gbps, row.p95_gbps, row.p99_gbps]) / 120_000
    np.testing.assert_allclose(ranks, [0.5, 0.95, 0.99], atol=0.001)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    many_readings,
):
    coverage = quality.approx_daily_coverage(many_readings).first()
    coverage_with_duplicates = quality.approx_daily_coverage(
        many_readings.union(many_readings).coalesce(1)
    ).first()
    assert (coverage.n_rows, coverage.n_pops, coverage_with_duplicates.n_rows) == (
        120_000,
        1,
        240_000,
    )
    assert (
        coverage_with_duplicates.n_readings
        == coverage.n_readings
        == pytest.approx(120_000, rel=0.03)
    )


def test_partial_windows_allow_incomplete_history_unlike_full_windows(spark):
    series_df = make_series_df(spark, a=[1, 2, 3], b=[9])
    window = series.series_window()
    partial_stats = to_sorted_pandas(
        features.with_partial_means(series_df, window, [2]), "pop", "pos"
    )
    full_stats = to_sorted_pandas(
        features.with_full_window_stats(series_df, window, [2]), "pop", "pos"
    )
    np.testing.assert_equal(partial_stats["rmean_2"].tolist(), [NAN, 1, 1.5, NAN])
    np.testing.assert_equal(full_stats["rmean_2"].tolist(), [NAN, NAN, 1.5, NAN])


def test_spike_outside_window_does_not_affect_rolling_stats(spark):
    features_df = features.model_features(make_series_df(spark, a=[1e12, *[0.1] * 169]))
    last_row = features_df.where("pos = 169").first()
    assert (last_row.rstd_24, last_row.rstd_168) == (0, 0)
    assert last_row.rmean_168 == pytest.approx(0.1, rel=1e-14)


def test_lag_and_model_features_use_different_weekday_numbering(spark):
    sunday_df = telemetry(spark, [("a", -2, 1.0), ("a", -1, 1.0)])
    assert features.lag_features(sunday_df).first().day_of_week == 0
    assert (
        features.model_features(series.regular_series(sunday_df), [1], []).first().dow
        == 6
    )


def test_select_series_returns_requested_or_all_sites(spark, awkward_dir):
    def get_selected_sites(**options):
        return {
            pop
            for (pop,) in collect_sorted_rows(
                select_series(spark, awkward_dir, **options), "pop"
            )
        }

    assert get_selected_sites(pops=["alpha ", "alpha ", "nowhere"]) == {"alpha "}
    all_sites = (
        readings.normalize_readings(read_traffic(spark, awkward_dir))
        .select("pop")
        .distinct()
    )
    assert len(get_selected_sites(tier=None)) == all_sites.count()


def test_template_prevents_sql_injection_and_preserves_literal_braces(spark):
    # Simulate a SQL injection attempt.
    injection_payload = "a' OR '1' = '1"
    df = telemetry(spark, [("a", 0, 1.0), (injection_payload, 0, 2.0)])
    template = "SELECT traffic_gbps, '{x}' AS note FROM {data} WHERE pop = :site"
    assert collect_sorted_rows(
        run_template(template, df, {"site": injection_payload})
    ) == [(2.0, "{x}")]


def test_template_error_names_missing_parameter(spark, sample_dir):
    with pytest.raises(ValueError, match=":floor was given no value"):
        sql_template(
            spark, sample_dir, sql="SELECT * FROM {data} WHERE traffic_gbps > :floor"
        )
