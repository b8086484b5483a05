"""Tests that jobs avoid unnecessary scans of the raw readings."""

import re

from pyspark.sql import functions as F

from peakwatch.operators.series import HourlyTraffic, regular_series, series_extents
from peakwatch.plans import inputs
from peakwatch.plans.incidents import detect_anomalies
from peakwatch.plans.loading import telemetry_store_load
from peakwatch.plans.traffic import recent_traffic
from peakwatch.sources.tables import read_traffic
from tests.support import assert_same_rows, collect_sorted_rows, telemetry


def test_recent_traffic_uses_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, tmp_path, capsys
):
    telemetry_store_load(spark, sample_dir, output_dir=str(tmp_path), by_date=True)
    recent_traffic(spark, str(tmp_path)).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan)
    assert re.search(r"PartitionFilters: .*date#\d+ >= 2025-12", plan)


def test_detection_reads_each_raw_row_once(spark, sample_dir, monkeypatch):
    traffic = read_traffic(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = traffic.mapInArrow(count_rows, traffic.schema)
    monkeypatch.setattr(inputs, "read_traffic", lambda *_: instrumented_df)
    assert detect_anomalies(spark, sample_dir).collect()
    assert rows_read.value == traffic.count()


def test_materialized_hourly_means_produce_same_series_and_extents(spark, awkward_dir):
    readings = read_traffic(spark, awkward_dir)
    hourly_traffic = HourlyTraffic(readings)
    assert_same_rows(
        hourly_traffic.series().toArrow(), regular_series(readings).toArrow()
    )
    assert_same_rows(
        hourly_traffic.extents().toArrow(), series_extents(readings).toArrow()
    )


def test_multi_decade_gap_is_forward_filled_hourly(spark):
    series = regular_series(telemetry(spark, [("a", -300_000, 1.0), ("a", 0, 2.0)]))
    totals = series.agg(
        F.count("*").alias("n"), F.count_distinct("pos").alias("hours"), F.sum("y")
    )
    assert collect_sorted_rows(totals) == [(300_001, 300_001, 300_002.0)]
