"""Tests that approximate calibration shuffles once without skew and gives equal limits with it."""

import re

import numpy as np

from peakwatch.operators.calibration import approx_calibrate
from tests.support import generate_seasonal_traffic, collect_sorted_rows, telemetry


def test_default_calibration_shuffles_once_and_matches_skew_handling(
    spark, configure, capsys
):
    traffic = generate_seasonal_traffic(300).tolist()
    rows = [("dense", step / 2, traffic[step // 2] + step % 2) for step in range(600)]
    rows += [("gappy", hour, value) for hour, value in enumerate(traffic) if hour % 11]
    readings = telemetry(spark, rows)
    limits_df = approx_calibrate(readings)
    limits_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Join", plan)
    default_limits = collect_sorted_rows(limits_df)
    assert [row[:2] for row in default_limits] == [("dense", 264), ("gappy", 108)]
    for max_group_rows in (400, 100):
        configure({"spark.peakwatch.maxGroupRows": max_group_rows})
        skew_path_limits = collect_sorted_rows(approx_calibrate(readings))
        np.testing.assert_allclose(
            [row[1:] for row in skew_path_limits], [row[1:] for row in default_limits]
        )
