"""Tests that block aggregation buffers and shuffles only one sum and one count per hour."""

import re

import numpy as np
from pyspark.sql import functions as F

from peakwatch.operators.series import period_means, regular_series
from tests.support import make_hourly_readings


def test_hourly_means_are_exact_without_redundant_count_buffers(spark, capsys):
    readings = make_hourly_readings(spark, {"a": np.arange(40) / 7}).coalesce(1)
    replicated = readings.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3))))
    scaled = replicated.withColumn(
        "traffic_gbps", F.col("traffic_gbps") / F.col("copy")
    )
    series = regular_series(scaled)
    means = series.select("pop", "timestamp", "y", "n_readings").collect()
    assert sorted(means) == sorted(period_means(scaled).collect())

    series.explain("formatted")
    buffer_counts = re.findall(
        r"Aggregate Attributes \[(\d+)\]", capsys.readouterr().out
    )
    assert max(map(int, buffer_counts)) <= 2 * 12 + 2
