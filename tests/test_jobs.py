"""Tests for job outputs, reports, options and the CLI."""

import inspect

import numpy as np
import pytest

from peakwatch import cli
from peakwatch.catalog import JOBS
from peakwatch.plans import anomalies, incidents
from peakwatch.plans.inputs_sql import READINGS
from tests.awkward_network import hours_before_end
from tests.support import (
    assert_same_rows,
    read_report,
    collect_sorted_rows,
    run_sql,
    run_concurrently,
    to_sorted_pandas,
)


@pytest.mark.parametrize(
    ("name", "report", "kept"),
    [
        ("detect_anomalies", "detection_summary", "true"),
        ("flagged_events", "flagged_events", "true"),
        ("plan_incidents", "planned_incidents", "true"),
        ("residual_drift", "drift_alerts", "is_drift"),
    ],
)
def test_written_reports_match_returned_rows(
    spark, sample_dir, tmp_path, name, report, kept
):
    result = JOBS[name](spark, sample_dir, output_dir=str(tmp_path / "new")).where(kept)
    written = read_report(tmp_path / "new" / report)
    assert list(written) == result.columns
    assert (
        sorted(written["pop"])
        == [pop for (pop,) in collect_sorted_rows(result, "pop")]
        != []
    )


@pytest.mark.parametrize(
    ("model", "options"), [("sarima", {}), ("gbt", {"n_trees": 2})]
)
def test_saved_model_forecasts_without_telemetry(
    spark, awkward_dir, tmp_path, model, options
):
    fitted = JOBS[f"{model}_fit"](
        spark, awkward_dir, output_dir=str(tmp_path), **options
    )
    model_dir = str(tmp_path / f"{model}_model")
    forecast = to_sorted_pandas(
        JOBS[f"forecast_{model}"](spark, "nowhere", model_dir=model_dir), "pop"
    )
    assert len(forecast) == 48 * fitted.count() > 0
    assert np.isfinite(forecast["forecast"]).all()


@pytest.fixture(scope="module")
def with_two_trees(request, spark, awkward_dir):
    def run_job(name):
        tree_options = [
            option for option in JOBS[name].__kwdefaults__ if option.endswith("_trees")
        ]
        return to_sorted_pandas(
            JOBS[name](spark, awkward_dir, **dict.fromkeys(tree_options, 2)), "pop"
        )

    return run_concurrently(request, run_job)


@pytest.mark.parametrize(
    ("name", "hours", "shortest"),
    [
        ("anomaly_gbt_baseline", 336, "length 505"),
    ],
)
def test_gbt_jobs_cover_all_series_with_enough_history(
    with_two_trees, name, hours, shortest
):
    rows = with_two_trees[name].result()
    assert set(rows.groupby("pop").size()) == {hours}
    assert min(pop for pop in rows["pop"] if pop.startswith("length")) == shortest
    assert np.isfinite(rows.select_dtypes("number")).all(axis=None)


def test_every_site_hour_gets_an_isolation_score(spark, awkward_dir):
    scores = anomalies.anomaly_isolation_scores(spark, awkward_dir)
    scored_hours = scores.where("isolation_score > 0 AND isolation_score < 1")
    all_hours = JOBS["hourly_series"](spark, awkward_dir)
    assert collect_sorted_rows(scored_hours, "pop", "timestamp") == collect_sorted_rows(
        all_hours, "pop", "timestamp"
    )
    assert (hours_before_end(100),) in collect_sorted_rows(
        scores.where("pop = 'alpha' AND is_anomaly"), "timestamp"
    )


def test_approx_aggregates_match_exact_results_on_edge_cases(spark, awkward_dir):
    exact_counts_sql = """
        SELECT timezone('UTC', timestamp)::DATE AS date, count(*) AS n_rows,
               count(DISTINCT pop) AS n_pops, count(DISTINCT reading_id) AS n_readings
        FROM telemetry WHERE timestamp IS NOT NULL GROUP BY 1"""
    exact_percentiles_sql = f"""
        WITH {READINGS}
        SELECT pop, date_trunc('month', timestamp)::DATE AS month, count(*) AS n_readings,
               quantile_disc(traffic_gbps, 0.5) AS p50_gbps,
               quantile_disc(traffic_gbps, 0.95) AS p95_gbps,
               quantile_disc(traffic_gbps, 0.99) AS p99_gbps, max(traffic_gbps) AS peak_gbps
        FROM usable GROUP BY 1, 2"""
    for job, statement in (
        (JOBS["approx_daily_overview"], exact_counts_sql),
        (JOBS["approx_traffic_percentiles"], exact_percentiles_sql),
    ):
        assert_same_rows(
            job(spark, awkward_dir).toArrow(), run_sql(awkward_dir, statement)
        )


def test_detector_has_high_recall_on_injected_faults(spark, sample_dir):
    report = to_sorted_pandas(incidents.detector_rehearsal(spark, sample_dir), "pop")
    assert set(report["n_truth"]) == {7}
    assert report["overall_recall"].median() == 1


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (anomalies.anomaly_scores, {"threshold": 0}),
        (anomalies.anomaly_self_calibrated, {"threshold": 5.1}),
        (anomalies.flagged_events, {"anomaly_type": "dip"}),
        (incidents.match_incidents, {"tolerance_hours": -1}),
        (incidents.plan_incidents, {"n_surges": -1}),
    ],
)
def test_invalid_options_raise_value_error(spark, sample_dir, job, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        job(spark, sample_dir, **options)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_concurrently(
        request, lambda name: JOBS[name](spark, empty_dir).toArrow()
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_handle_empty_input_tables(on_empty_tables, name):
    fixed_row_counts = {"overview_kpis": 1, "detector_threshold_sweep": 31}
    assert on_empty_tables[name].result().num_rows == fixed_row_counts.get(name, 0)


def test_cli_exposes_every_job_with_its_defaults():
    parser = cli.build_parser()
    assert "detect_anomalies" in parser.format_help()
    for name, job in JOBS.items():
        options = vars(parser.parse_args([name, "data"]))
        assert (
            inspect.getfullargspec(job).kwonlydefaults or {}
        ).items() <= options.items()


def test_cli_parses_options_by_type():
    parse = cli.build_parser().parse_args
    options = parse(
        "compare_models data --pops a b --horizon 12 --include-sarima".split()
    )
    assert (options.pops, options.horizon, options.include_sarima) == (
        ["a", "b"],
        12,
        True,
    )
    assert parse("demand_projection data --start 2030-01-02".split()).start.day == 2
    assert (
        parse("custom_forecaster data --factory numpy:zeros".split()).factory
        is np.zeros
    )


def test_cli_runs_job_and_writes_result(spark, awkward_dir, tmp_path):
    query = (
        "SELECT count(*) AS n FROM {data} WHERE pop = :site AND traffic_gbps > :floor"
    )
    options = [
        "--sql",
        query,
        "--parameters",
        "site=quarterly",
        "floor=6.5",
        "--format",
        "csv",
    ]
    cli.main(
        ["sql_template", awkward_dir, *options, "--result", str(tmp_path / "result")]
    )
    expected = run_sql(
        awkward_dir, "FROM telemetry WHERE pop = 'quarterly' AND traffic_gbps > 6.5"
    )
    assert read_report(tmp_path / "result")["n"].tolist() == [expected.num_rows] != [0]
