"""Tests that series partition sizes stay bounded as the number of sites grows."""

import pytest
from pyspark.sql import functions as F

from peakwatch.operators import series
from peakwatch.operators.min_trace import node_series
from peakwatch.plans.inputs import load_all_series, load_series
from tests.support import assert_same_rows, make_hourly_readings, make_series_df


@pytest.mark.parametrize("is_validated", [False, True])
def test_partition_count_scales_with_site_count(
    spark, tmp_path, monkeypatch, is_validated
):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    readings = make_hourly_readings(spark, {f"s{i}": range(20) for i in range(100)})
    readings.write.parquet(data_dir := str(tmp_path / "data"))
    series_df = (
        load_series(spark, data_dir, 1, None)
        if is_validated
        else load_all_series(spark, data_dir)
    )
    arrow_table = series_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert arrow_table.to_pandas().groupby("task").size().max() <= 240
    assert_same_rows(
        arrow_table.drop_columns("task"), series.regular_series(readings).toArrow()
    )


def test_hierarchy_partition_count_scales_with_site_count(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    site_series_df = make_series_df(spark, **{f"s{i}": range(20) for i in range(100)})
    node_series_df = node_series(
        site_series_df.withColumn("region_name", F.lit("north"))
    )
    rows_by_partition = (
        node_series_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .groupby("task")
    )
    assert rows_by_partition.size().sum() == 102 * 20
    assert rows_by_partition.size().max() <= 240
