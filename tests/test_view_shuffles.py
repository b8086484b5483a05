"""Tests that materialized views minimize shuffles when processing a batch of readings."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from peakwatch.streaming.forecasts import BaselineForecast
from peakwatch.streaming.ingest import IngestedReadings
from peakwatch.streaming.rollups import DailyAggregates, HourlyRollup
from tests.support import at, collect_sorted_rows, telemetry


@pytest.fixture
def shuffled(configure, monkeypatch, capsys):
    """Record each shuffle's input columns by output table, with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffles_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, path, **options):
        writer._df.explain("formatted")
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffles_by_table.setdefault(
            path.partition("/_staged")[0].rpartition("/")[2], []
        ).extend(shuffle_inputs)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles_and_write)
    return shuffles_by_table


def test_hourly_totals_are_shuffled_once(spark, tmp_path, shuffled):
    view = HourlyRollup(spark, tmp_path)
    view.update(telemetry(spark, [("a", 0, 2.0), ("a", 0.5, 4.0)]), 0)
    assert len(shuffled["hourly"]) == 1
    assert collect_sorted_rows(view.read()) == [("a", at(0), 2, 3.0, 4.0)]


def test_forecast_hourly_history_is_shuffled_once(spark, tmp_path, shuffled):
    view = BaselineForecast(spark, tmp_path, horizon=2)
    view.update(telemetry(spark, [("a", 0, 1.0), ("a", 1, 2.0), ("a", 167, 3.0)]), 0)
    assert len(shuffled["hours"]) == 1
    assert collect_sorted_rows(view.read(), "step", "forecast") == [(1, 1.0), (2, 2.0)]


def test_readings_for_new_day_are_ingested_with_one_shuffle(spark, tmp_path, shuffled):
    view = IngestedReadings(spark, tmp_path)
    batch_df = telemetry(spark, [("a", 0, 1.0), ("a", 1, 2.0)])
    view.update(batch_df.union(batch_df), 0)
    assert len(shuffled["readings"]) == 1
    view.update(batch_df, 1)
    assert collect_sorted_rows(view.read(), "traffic_gbps") == [(1.0,), (2.0,)]


def test_affected_days_are_filtered_after_aggregation_when_not_broadcast(
    spark, tmp_path, shuffled
):
    view = DailyAggregates(spark, tmp_path)
    view.update(telemetry(spark, [("a", 0, 1.0), ("b", 0, 5.0)]), 0)
    shuffled.clear()
    view.update(telemetry(spark, [("a", 1, 3.0)]), 1)
    assert (
        sum(
            bool(re.search(r"\btraffic_gbps#", columns))
            for columns in shuffled["daily"]
        )
        == 1
    )
    assert len(shuffled["current_readings"]) == 1
    assert collect_sorted_rows(view.read(), "pop", "mean_traffic_gbps") == [
        ("a", 2.0),
        ("b", 5.0),
    ]
