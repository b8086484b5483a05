"""Tests for calibration, anomaly scoring, recall, fault injection, drift and isolation forests."""

import math
import statistics

import numpy as np
import pytest

from peakwatch.models import NotFittedError
from peakwatch.operators import calibration, detection, isolation, scenarios
from peakwatch.operators.detection import ResidualDetector
from peakwatch.operators.drift import residual_drift
from peakwatch.operators.recall import AlertReview
from peakwatch.operators.series import series_extents
from tests.support import (
    NAN,
    at,
    generate_seasonal_traffic,
    collect_sorted_rows,
    make_series_df,
    to_sorted_pandas,
    telemetry,
)

NORMAL_SAMPLES = np.random.default_rng(0).normal(size=1000)


def make_residuals_df(spark, **residuals_by_pop):
    rows = [
        (pop, float(value))
        for pop, values in residuals_by_pop.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "pop string, residual double")


def make_observations_df(spark, observed, expected=100.0):
    rows = [("a", at(hour), value, expected) for hour, value in enumerate(observed)]
    schema = "pop string, timestamp timestamp, observed double, expected double"
    return spark.createDataFrame(rows, schema)


def make_alert_review(spark, **flagged_hours):
    rows = [
        (pop, at(hour), 9.0 if hour in hours else 0.0, hour in hours)
        for pop, hours in flagged_hours.items()
        for hour in range(48)
    ]
    schema = "pop string, timestamp timestamp, z_score double, is_anomaly boolean"
    return AlertReview(spark.createDataFrame(rows, schema))


def make_labels_df(spark, labels):
    rows = [(pop, incident_type, at(hour)) for pop, incident_type, hour in labels]
    return spark.createDataFrame(rows, "pop string, type string, start_ts timestamp")


def test_scale_falls_back_from_mad_to_stddev_to_one(spark):
    residuals = make_residuals_df(
        spark,
        noisy=NORMAL_SAMPLES,
        spike=[0] * 23 + [24],
        flat=[5] * 24,
        few=[1] * 23 + [NAN],
    )
    flat, noisy, spike = collect_sorted_rows(calibration.calibrate(residuals))
    assert flat == ("flat", 24, 5, 1, "unit")
    assert noisy == (
        "noisy",
        1000,
        pytest.approx(0, abs=0.2),
        pytest.approx(1, abs=0.2),
        "mad",
    )
    assert spike == ("spike", 24, 0, pytest.approx(math.sqrt(23)), "std")


def test_flags_injected_faults_with_low_false_positive_rate(spark):
    observed = (100 + np.random.default_rng(1).normal(size=200)).tolist()
    observed[10], observed[25] = 200.0, 10.0
    detector = ResidualDetector().fit(
        make_residuals_df(spark, a=NORMAL_SAMPLES, b=NORMAL_SAMPLES * 1000)
    )
    scored = to_sorted_pandas(
        detector.detect(make_observations_df(spark, observed)), "timestamp"
    )
    assert scored["anomaly_type"][[10, 25]].tolist() == ["surge", "outage"]
    assert scored["is_anomaly"].drop([10, 25]).mean() < 0.02


def test_threshold_is_exclusive_and_missing_values_are_not_flagged(spark):
    detector = ResidualDetector(3.5).fit(make_residuals_df(spark, a=[0] * 24))
    scored = detector.detect(
        make_observations_df(spark, [103.5, 96.5, NAN, None, 103.6])
    )
    flags = [
        row[1:]
        for row in collect_sorted_rows(
            scored, "timestamp", "is_anomaly", "anomaly_type"
        )
    ]
    assert flags == [(False, "")] * 4 + [(True, "surge")]


@pytest.mark.parametrize("count", [100, 101])
def test_self_calibrated_scores_match_numpy(spark, count):
    centred = NORMAL_SAMPLES[:count] - np.median(NORMAL_SAMPLES[:count])
    scored = ResidualDetector().fit_detect(
        make_observations_df(spark, NORMAL_SAMPLES[:count].tolist(), 0.0)
    )
    expected = centred / (1.4826 * np.median(np.abs(centred)))
    np.testing.assert_allclose(
        to_sorted_pandas(scored, "timestamp")["z_score"], expected
    )


@pytest.mark.parametrize("threshold", [0, -1, NAN])
def test_threshold_must_be_positive(threshold):
    with pytest.raises(ValueError):
        ResidualDetector(threshold)


def test_detect_before_fit_raises_not_fitted_error(spark):
    with pytest.raises(NotFittedError):
        ResidualDetector().detect(make_observations_df(spark, [1.0]))


def test_long_outage_does_not_leak_into_baseline(spark):
    values = generate_seasonal_traffic(700)
    values[-336:] = 0
    scored = detection.score_holdout(make_series_df(spark, a=values), holdout=336)
    assert (
        to_sorted_pandas(scored, "timestamp")["expected"].tolist()
        == [*values[196:364]] * 2
    )
    assert collect_sorted_rows(
        detection.merge_anomaly_episodes(scored), "start_ts", "anomaly_type", "n_hours"
    ) == [(at(364), "outage", 336)]
    assert detection.flagged(scored, "surge").isEmpty()


def reference_trimmed_stats(values):
    inliers, n_passes = list(values), 0
    while True:
        median = statistics.median(inliers)
        mad = statistics.median(abs(value - median) for value in inliers)
        scale = 1.4826 * mad or statistics.pstdev(inliers) or 1
        outliers = {value for value in inliers if abs(value - median) / scale > 3.5}
        remaining = [value for value in inliers if value not in outliers]
        if not outliers or len(remaining) < 24:
            return n_passes, len(inliers), len(values) - len(inliers), median, scale
        inliers, n_passes = remaining, n_passes + 1


def test_iterative_calibration_matches_reference_trimming(spark):
    samples = {
        "heavy tails": (NORMAL_SAMPLES**3).tolist(),
        "sparse": [0.0] * 200 + [3.0**power for power in range(12)],
        "barely enough": [*NORMAL_SAMPLES[:23].tolist(), 50.0],
        "flat": [2.0] * 30,
    }
    residuals = make_residuals_df(spark, **samples, few=NORMAL_SAMPLES[:23])
    actual = {
        pop: stats
        for pop, *stats in collect_sorted_rows(
            calibration.calibrate_iteratively(residuals)
        )
    }
    assert actual == {
        pop: pytest.approx(reference_trimmed_stats(values))
        for pop, values in samples.items()
    }
    assert actual["sparse"][0] > 3 and actual["barely enough"][0] == 0


def test_approx_calibration_has_small_rank_error(spark):
    values = np.random.default_rng(3).lognormal(size=20_000)
    rows = [
        *[("dense", 0.5, value) for value in (1.0, 3.0, NAN)],
        *[("dense", 168 + i / 20_001, float(value)) for i, value in enumerate(values)],
        ("dense", 170, 5.0),
        *[("flat", hours, 4.0) for hours in [0, *[168] * 24]],
        *[("few", hours, 4.0) for hours in [0, *[168] * 23]],
    ]
    dense, flat = collect_sorted_rows(
        calibration.approx_calibrate(telemetry(spark, rows))
    )
    _, n_residuals, median, mad, scale = dense
    assert (n_residuals, scale) == (20_000, pytest.approx(1.4826 * mad))
    assert np.mean(values - 2 <= median) == pytest.approx(0.5, abs=0.005)
    assert np.mean(np.abs(values - 2 - median) <= mad) == pytest.approx(0.5, abs=0.005)
    assert flat == ("flat", 24, 0, 0, 1)


def test_match_window_spans_two_hours_before_to_twelve_after_incident_start(spark):
    flags = {"a": [17], "b": [18], "c": [32], "d": [33]}
    labels = make_labels_df(spark, [(pop, "outage", 20) for pop in flags])
    matches = collect_sorted_rows(
        make_alert_review(spark, **flags).match(labels), "pop", "caught"
    )
    assert matches == [("a", False), ("b", True), ("c", True), ("d", False)]


def test_recall_counts_duplicate_labels_and_is_null_without_labels(spark):
    rows = [
        *[("a", "outage", 5)] * 2,
        ("a", "outage", 900),
        ("a", "upkeep", 5),
        ("a", "surge", -1),
    ]
    assert collect_sorted_rows(
        make_alert_review(spark, a=[5], b=[]).recall(make_labels_df(spark, rows))
    ) == [
        ("a", 4, 1, 2 / 3, None, 2 / 3),
        ("b", 0, 0, None, None, None),
    ]


def make_extents_df(spark, **lengths):
    rows = [
        (pop, hours, 1.0)
        for pop, length in lengths.items()
        for hours in (0, length - 1)
    ]
    return series_extents(telemetry(spark, rows))


def test_planned_incidents_are_sampled_uniformly_within_bounds(spark):
    extents = make_extents_df(spark, short=72, **{f"s{i}": 80 for i in range(400)})
    plan = to_sorted_pandas(
        scenarios.plan_incidents(extents, seed=42), "pop", "incident_no"
    )
    assert plan["type"].tolist() == (["outage"] * 4 + ["surge"] * 3) * 400
    assert plan["start_ts"].tolist() == [at(start) for start in plan["start_idx"]]
    start_frequencies = plan["start_idx"].value_counts(normalize=True).to_dict()
    assert start_frequencies == pytest.approx(
        dict.fromkeys(range(48, 56), 1 / 8), abs=0.03
    )
    outages, surges = (
        rows for _, rows in plan.eval("hours = end_idx - start_idx").groupby("type")
    )
    assert set(outages["hours"]) == set(range(1, 6)) and set(surges["hours"]) == set(
        range(2, 8)
    )
    assert (
        outages["severity"].between(0.1, 0.3, "left").all()
        and outages["magnitude"].isna().all()
    )
    assert (
        surges["magnitude"].between(1.5, 2, "left").all()
        and surges["severity"].isna().all()
    )
    assert abs(outages["severity"].corr(outages["start_idx"])) < 0.1


def test_incident_plan_depends_on_seed_but_not_on_other_sites(spark):
    single_site_plan = collect_sorted_rows(
        scenarios.plan_incidents(make_extents_df(spark, a=500), seed=1)
    )
    extents = make_extents_df(spark, z=73, a=500).repartition(3)
    assert (
        collect_sorted_rows(
            scenarios.plan_incidents(extents, seed=1).where("pop = 'a'")
        )
        == single_site_plan
    )
    assert (
        collect_sorted_rows(
            scenarios.plan_incidents(extents, seed=2).where("pop = 'a'")
        )
        != single_site_plan
    )


def test_drift_is_flagged_only_in_week_of_level_shift(spark):
    values = generate_seasonal_traffic(1500)
    values[-168:] += 20
    weeks = collect_sorted_rows(
        residual_drift(make_series_df(spark, a=values), 4, 0.2), "window_no", "is_drift"
    )
    assert weeks == [(1, False), (2, False), (3, False), (4, True)]


def isolation_scores(series):
    features = isolation.build_hourly_features(series)
    scored = isolation.with_isolation_score(features, isolation.HOUR_FEATURES)
    return to_sorted_pandas(scored, "pop", "timestamp")["isolation_score"].to_numpy()


def test_faults_have_top_isolation_scores_regardless_of_site_size(spark):
    large = generate_seasonal_traffic(900, 800, seed=1)
    small = generate_seasonal_traffic(900, 3, seed=2)
    large[400] *= 1.8
    small[700] *= 0.2
    series = make_series_df(spark, large=large, small=small, stuck=[1] * 50, tiny=[4])
    scores = isolation_scores(series)
    assert len(scores) == 1851 and 0 < scores.min() and scores.max() < 1
    assert min(scores[400], scores[900 + 700]) > np.quantile(scores, 0.99)
    assert np.median(scores) < 0.5
    np.testing.assert_allclose(isolation_scores(series.repartition(7)), scores)


def test_constant_series_has_neutral_isolation_scores(spark):
    np.testing.assert_allclose(
        isolation_scores(make_series_df(spark, stuck=[1] * 50)), 0.5
    )


def test_leaf_counts_sum_to_row_count_for_each_tree(spark):
    points = spark.range(5000).selectExpr("sin(id) AS a", "exp(id % 7) AS b")
    nodes = isolation.fit_isolation_forest(
        points, n_trees=5, sample_size=16, seed=0
    ).nodes
    assert (
        nodes.query("left < 0").groupby("tree")["n_rows"].sum().tolist() == [5000] * 5
    )


def test_exact_recall_requires_matching_type_within_incident_window(spark):
    flags = {
        "early": (9, -9.0),
        "inside": (12, -9.0),
        "late": (13, -9.0),
        "opposite": (11, 9.0),
    }
    scored = spark.createDataFrame(
        [(pop, at(hour), z_score, True) for pop, (hour, z_score) in flags.items()],
        "pop string, timestamp timestamp, z_score double, is_anomaly boolean",
    )
    injected = spark.createDataFrame(
        [(pop, "outage", 10, 13, at(10)) for pop in flags],
        "pop string, type string, start_idx long, end_idx long, start_ts timestamp",
    )
    recalls = collect_sorted_rows(
        AlertReview(scored).exact_recall(injected), "pop", "outage_recall"
    )
    assert recalls == [("early", 0), ("inside", 1), ("late", 0), ("opposite", 0)]
