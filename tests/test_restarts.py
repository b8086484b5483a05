"""Tests for late data, batch replay and crash recovery in materialized views and the full run."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from peakwatch.catalog import JOBS
from peakwatch.models import NotFittedError
from peakwatch.operators import detection
from peakwatch.plans import analysis, analysis_sql
from peakwatch.plans.loading import telemetry_upsert
from peakwatch.sources import store
from peakwatch.sources.batches import split_by_arrival
from peakwatch.sources.folders import Folder, ScratchFolder
from peakwatch.streaming.alerts import AnomalyAlerts, SilentPeriods
from peakwatch.streaming.forecasts import BaselineForecast, ForecastErrors
from peakwatch.streaming.ingest import (
    CurrentForecasts,
    CurrentReadings,
    IngestedReadings,
)
from peakwatch.streaming.rollups import DailyAggregates, HourlyRollup
from peakwatch.streaming.runner import (
    start_view_updates,
    backfill_view,
    read_telemetry_stream,
)
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    telemetry,
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_batch_replay_is_idempotent(spark, tmp_path):
    view = HourlyRollup(spark, tmp_path)
    batch = telemetry(spark, [("a", 0, 2.0)])
    view.update(batch, 0)
    view.update(telemetry(spark, [("a", 0.5, 4.0)]), 1)
    view.update(batch, 0)
    assert collect_sorted_rows(view.read()) == [("a", at(0), 2, 3.0, 4.0)]


@pytest.mark.parametrize(
    "moment", ["while replacing", "before the marker", "before cleaning up"]
)
def test_interrupted_merge_recovers_on_restart(spark, tmp_path, monkeypatch, moment):
    first_batch = telemetry(spark, [("a", 0, 2.0), ("b", 0, 1.0)])
    second_batch = telemetry(spark, [("a", 0.5, 4.0)])
    HourlyRollup(spark, tmp_path).update(first_batch, 0)
    replace_partitions = store._replace_partitions

    def fail_after_partial_write(df, *args):
        replace_partitions(df.filter("pop = 'a'"), *args)
        stop()

    faults = {
        "while replacing": (store, "_replace_partitions", fail_after_partial_write),
        "before the marker": (Folder, "touch", stop),
        "before cleaning up": (ScratchFolder, "remove", stop),
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(*faults[moment])
        HourlyRollup(spark, tmp_path).update(second_batch, 1)

    restarted_view = HourlyRollup(spark, tmp_path)
    restarted_view.update(second_batch, 1)
    assert collect_sorted_rows(restarted_view.read()) == [
        ("a", at(0), 2, 3.0, 4.0),
        ("b", at(0), 1, 1.0, 1.0),
    ]


def test_stream_resumes_after_failure_between_write_and_commit(spark, tmp_path):
    class FailingRollup(HourlyRollup):
        def update(self, batch, batch_id):
            super().update(batch, batch_id)
            if batch_id == 1:
                stop()

    archive = telemetry(spark, [("a", 0, float(value)) for value in range(9)])
    with pytest.raises(StreamingQueryException):
        backfill_view(FailingRollup(spark, tmp_path), archive, tmp_path, n_batches=3)
    assert HourlyRollup(spark, tmp_path).read().first().n_readings == 6
    resumed_df = backfill_view(
        HourlyRollup(spark, tmp_path), archive, tmp_path, n_batches=3
    )
    assert collect_sorted_rows(resumed_df) == [("a", at(0), 9, 4.0, 8.0)]


def test_backfill_rewrites_incomplete_batch_before_streaming(spark, tmp_path):
    archive = telemetry(spark, [("a", 0, float(value)) for value in range(9)])
    for name, batch in split_by_arrival(archive, "received_at", 2).items():
        batch.write.parquet(str(tmp_path / "landing" / name))
    (tmp_path / "landing" / name / "_SUCCESS").unlink()
    view = HourlyRollup(spark, tmp_path)
    assert collect_sorted_rows(
        backfill_view(view, archive, tmp_path, n_batches=2), "n_readings"
    ) == [(9,)]
    with pytest.raises(ValueError, match="other batches"):
        backfill_view(view, archive, tmp_path, n_batches=3)


def test_upsert_merges_new_batches_and_skips_processed_batches(spark, tmp_path):
    readings = telemetry(spark, [("a", 0, 1.0), ("b", 0, 1.0), ("a", 0, 2.0)])
    readings.filter("reading_id < 2").write.parquet(str(tmp_path / "monday"))
    readings.filter("reading_id = 2").write.parquet(str(tmp_path / "tuesday"))

    def upsert(day):
        return telemetry_upsert(
            spark, tmp_path / day, output_dir=tmp_path / "store", n_batches=1
        )

    upsert("monday")
    upsert("tuesday")
    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    assert collect_sorted_rows(upsert("monday"), "pop", "traffic_gbps") == [
        ("a", 2.0),
        ("b", 1.0),
    ]
    assert get_data_file_mtimes(tmp_path / "store") == mtimes_before


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("telemetry_upsert", "telemetry", "traffic_gbps"),
        ("daily_aggregates_incremental", "telemetry", "peak_traffic_gbps"),
        ("forecast_store_merge", "issued_forecasts", "forecast"),
    ],
)
def test_merges_distinct_batches_with_same_size_and_timestamp(
    spark, tmp_path, job, table, column
):
    def ingest_batch(record_id, pop, value):
        reading = (record_id, at(0), pop, value, at(1))
        forecast_row = (record_id, pop, "planners", at(1), 1, at(2), value, None, None)
        data_dir = tmp_path / f"delivery-{record_id}"
        duplicates_df = make_input_df(
            spark, table, [reading if table == "telemetry" else forecast_row] * 2
        )
        duplicates_df.write.parquet(str(data_dir / f"{table}.parquet"), mode="ignore")
        return JOBS[job](spark, data_dir, output_dir=tmp_path / "store", n_batches=1)

    for batch_args in [(1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0)]:
        ingest_batch(*batch_args)
    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    assert collect_sorted_rows(ingest_batch(1, "a", 1.0), "pop", column) == [
        ("a", 2.0),
        ("b", 3.0),
    ]
    assert get_data_file_mtimes(tmp_path / "store") == mtimes_before


def test_merge_cleans_up_after_staging_failure(spark, tmp_path):
    batch = telemetry(spark, [("a", 0, 1.0)]).repartition(2)
    failing_batch = batch.withColumn(
        "reading_id", F.raise_error("stopped").cast("long")
    )
    with pytest.raises(Exception, match="stopped"):
        CurrentReadings(spark, tmp_path).update(failing_batch, 0)
    assert not list(tmp_path.glob("*/_staged/*"))


@pytest.mark.parametrize("name", ["hourly", "daily", "silences", "baseline", "errors"])
def test_incremental_update_does_not_rewrite_earlier_partitions(spark, tmp_path, name):
    hours = [hour for hour in range(505) if hour % 50 != 20]
    forecast_rows = [
        (1, "a", "planners", at(0), 1, at(hour), 2.0, None, None) for hour in range(510)
    ]
    issued_forecasts = make_input_df(spark, "issued_forecasts", forecast_rows)
    view_factories = {
        "hourly": lambda: HourlyRollup(spark, tmp_path),
        "daily": lambda: DailyAggregates(spark, tmp_path),
        "silences": lambda: SilentPeriods(spark, tmp_path, timedelta(minutes=90)),
        "baseline": lambda: BaselineForecast(spark, tmp_path),
        "errors": lambda: ForecastErrors(spark, tmp_path, issued_forecasts),
    }
    view = view_factories[name]()
    view.update(telemetry(spark, [("a", hour, 1.0) for hour in hours]), 0)
    mtimes_before = get_data_file_mtimes(tmp_path)
    rows_before = collect_sorted_rows(view.read())
    view.update(telemetry(spark, [("a", 508, 5.0)]), 1)
    changed_dirs = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_data_file_mtimes(tmp_path).items()
    }
    changed_dates = {
        dir_name.removeprefix("partition_date=")
        for dir_name in changed_dirs
        if "date" in dir_name
    }
    assert len(mtimes_before) > 10 and changed_dates - {"9999-12-31"} == {"2024-01-22"}
    assert collect_sorted_rows(view.read()) != rows_before


def test_ingest_deduplicates_readings_across_files(spark, tmp_path):
    batch = telemetry(
        spark, [("a", 0, 1.0), ("a", 0, 1.0), ("a", 0, 1.0), ("a", 0, NAN)]
    )
    for _ in range(2):
        batch.coalesce(1).write.parquet(str(tmp_path / "landing"), mode="append")
    view = IngestedReadings(spark, tmp_path)
    stream = read_telemetry_stream(spark, tmp_path / "landing", max_files_per_batch=1)
    query = start_view_updates(view, stream, tmp_path / "checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1
    view.update(batch, 0)
    assert collect_sorted_rows(view.read(), "reading_id", "is_late") == [
        (0, False),
        (1, False),
        (2, True),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "batch_id", "reason") == [
        (0, "no_value"),
        (1, "no_value"),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_keeps_latest_valid_reading_regardless_of_batch_order(spark, tmp_path, order):
    readings = telemetry(spark, [("a", 0, 9.0), ("a", 0, 2.0), ("a", 0, None)])
    view = CurrentReadings(spark, tmp_path)
    for batch_id, reading_id in enumerate(order):
        view.update(readings.filter(f"reading_id = {reading_id}"), batch_id)
    assert collect_sorted_rows(view.read(), "reading_id", "traffic_gbps") == [(1, 2.0)]


def test_stale_or_nan_forecast_does_not_overwrite_current_forecast(spark, tmp_path):
    view = CurrentForecasts(spark, tmp_path)
    for run_id, (issued_hour, value, bound) in enumerate(
        [(2, 5.0, None), (1, 6.0, 1.0), (3, NAN, 1.0)]
    ):
        forecast_row = (
            run_id,
            "a",
            "planners",
            at(issued_hour),
            1,
            at(9),
            value,
            bound,
            bound,
        )
        view.update(make_input_df(spark, "issued_forecasts", [forecast_row]), run_id)
    assert collect_sorted_rows(view.read(), "run_id", "forecast", "lower_80") == [
        (0, 5.0, None)
    ]


def test_correction_recomputes_only_affected_partition(spark, tmp_path):
    readings = telemetry(
        spark, [("a", 0, 1.0), ("b", 200, 5.0), ("a", 200, 99.0), ("a", 200, 3.0)]
    )
    view = DailyAggregates(spark, tmp_path)
    view.update(readings.filter("reading_id < 3"), 0)
    first_day_partition = tmp_path / "daily" / "partition_date=2024-01-01"
    mtimes_before = get_data_file_mtimes(first_day_partition)
    view.update(readings.filter("reading_id = 3"), 1)
    assert collect_sorted_rows(view.read(), "pop", "peak_traffic_gbps") == [
        ("a", 1),
        ("a", 3),
        ("b", 5),
    ]
    assert mtimes_before and get_data_file_mtimes(first_day_partition) == mtimes_before


def test_late_readings_split_shorten_and_close_gaps(spark, tmp_path):
    view = SilentPeriods(spark, tmp_path, max_gap=timedelta(minutes=90))
    steps = [((0, 9), [(0, 9)]), ((3,), [(0, 3), (3, 9)]), ((1.5, 4), [(4, 9)])]
    steps += [((5, 6, 7, 8), []), ((-30, 60), [(-30, 0), (9, 60)])]
    for batch_id, (reading_hours, expected_gaps) in enumerate(steps):
        view.update(
            telemetry(spark, [("a", hour, 1.0) for hour in reading_hours]), batch_id
        )
        actual_gaps = collect_sorted_rows(view.read(), "last_seen_ts", "resumed_ts")
        assert actual_gaps == [(at(start), at(end)) for start, end in expected_gaps]


def test_late_reading_updates_forward_filled_baseline_forecast(spark, tmp_path):
    view = BaselineForecast(spark, tmp_path, horizon=1)
    steps = [
        ([(0, 1.0), (10, 2.0), (300, 9.0)], (at(301), 2.0)),
        ([(5, 50.0), (10, 4.0)], (at(301), 3.0)),
        ([(100, 7.0), (310, 9.0)], (at(311), 7.0)),
    ]
    for batch_id, (readings, expected_forecast) in enumerate(steps):
        view.update(
            telemetry(spark, [("a", *reading) for reading in readings]), batch_id
        )
        assert collect_sorted_rows(view.read(), "timestamp", "forecast") == [
            expected_forecast
        ]
    assert spark.read.parquet(str(tmp_path / "last_week")).count() == 2


def test_alerts_require_calibration_and_fire_once_per_reading(spark, tmp_path):
    readings = telemetry(
        spark, [*[("a", hour, 10.0) for hour in range(192)], ("a", 500, 0.0)]
    )
    view = AnomalyAlerts(spark, tmp_path)
    with pytest.raises(NotFittedError):
        view.update(readings, 0)
    view.calibrate(readings, live_from=at(192))
    for batch_id in (0, 0, 1):
        view.update(readings, batch_id)
    assert collect_sorted_rows(view.read()) == [
        (192, "a", at(500), 0.0, 10.0, -10.0, "outage")
    ]


def test_full_run_resumes_without_recomputing_completed_stages(
    spark, sample_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(detection, "flagged", stop)
        analysis.full_analysis_run(spark, sample_dir, output_dir=str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    (tmp_path / "flagged_hours").mkdir()
    # Simulate a partially written Parquet file.
    (tmp_path / "flagged_hours" / "part-00000.parquet").write_bytes(b"PAR1")

    summary = analysis.full_analysis_run(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(
        summary.toArrow(), run_sql(sample_dir, analysis_sql.FULL_ANALYSIS_RUN)
    )
    assert (
        mtimes_before
        and mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    )
