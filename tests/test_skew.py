"""Tests that skewed groups are split across partitions without changing the results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peakwatch.catalog import JOBS
from peakwatch.operators import features, ordering, readings
from peakwatch.operators.skew import MAX_GROUP_ROWS_SETTING, fits_broadcast, lookup_join
from tests.support import collect_sorted_rows, to_sorted_pandas, telemetry

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
HOT_SITES = {
    "dense sampling": [(hour / 60, float(hour % 17)) for hour in range(3000)],
    "one instant": [(1, float(value % 17)) for value in range(3000)],
    "identical rows": [(0, 1.0), *[(1, 5.0)] * 2998, (2, 9.0)],
}


@pytest.fixture(params=HOT_SITES)
def skewed(request, spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 300,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    hot_rows = [("hot", hour, value) for hour, value in HOT_SITES[request.param]]
    cold_rows = [(pop, hour, float(hour)) for pop in "ab" for hour in range(40)]
    return telemetry(spark, hot_rows + cold_rows).drop("reading_id", "received_at")


def max_partition_size(df):
    return df.rdd.glom().map(len).max()


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_are_contiguous_and_ordered_by_timestamp(skewed):
    numbered_df = ordering.with_position(skewed, ["pop"], ["timestamp"])
    for _, site_rows in to_sorted_pandas(numbered_df, "pop", "pos").groupby("pop"):
        assert site_rows["pos"].tolist() == list(range(len(site_rows)))
        assert (site_rows["n_rows"] == len(site_rows)).all()
        assert site_rows["timestamp"].is_monotonic_increasing
    assert max_partition_size(numbered_df) < 500


def test_rolling_windows_span_block_boundaries(skewed):
    stats = features.rolling_stats(skewed, sizes=(3, 48))
    traffic_by_site = to_sorted_pandas(
        skewed, "pop", "timestamp", "traffic_gbps"
    ).groupby("pop")["traffic_gbps"]
    result = to_sorted_pandas(stats, "pop", "pos")
    for size in (3, 48):
        for name, statistic in (
            ("rmean", np.mean),
            ("rstd", lambda window: window.std(ddof=1)),
        ):
            expected = [
                traffic.shift().rolling(size).apply(statistic, raw=True)
                for _, traffic in traffic_by_site
            ]
            np.testing.assert_allclose(
                result[f"{name}_{size}"], pd.concat(expected), atol=1e-12
            )
    assert max_partition_size(stats) < 1000


def test_quantiles_are_exact(skewed):
    levels = [0, 0.5, 0.95, 1]
    ranked_by_site = ordering.with_position(skewed, ["pop"], ["traffic_gbps"]).groupBy(
        "pop"
    )
    quantiles_expr = F.array(
        *(ordering.interpolated_quantile("traffic_gbps", level) for level in levels)
    )
    traffic_by_site = to_sorted_pandas(skewed, "pop").groupby("pop")["traffic_gbps"]
    for pop, quantiles in collect_sorted_rows(
        ranked_by_site.agg(quantiles_expr.alias("quantiles"))
    ):
        assert quantiles == pytest.approx(
            np.quantile(traffic_by_site.get_group(pop), levels)
        )


def test_latest_readings_match_with_and_without_window_group_limit(skewed, configure):
    group_limit_rows = collect_sorted_rows(readings.latest_readings(skewed, 50))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": 10})
    assert collect_sorted_rows(readings.latest_readings(skewed, 50)) == group_limit_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_uses_salting_above_broadcast_threshold(spark, configure, how):
    fact_df = spark.range(0, 4000, numPartitions=16).withColumn(
        "pop",
        F.when(F.col("id") % 100 > 40, "hot").when(F.col("id") % 100 == 1, "unlisted"),
    )
    lookup_df = spark.createDataFrame([("hot", 1), ("idle", 2)], "pop string, tier int")
    assert fits_broadcast(lookup_df)
    configure({"spark.sql.adaptive.enabled": False})
    configure({BROADCAST_THRESHOLD_KEY: "50b", MAX_GROUP_ROWS_SETTING: 100})
    assert not fits_broadcast(lookup_df)
    joined_df = lookup_join(fact_df, lookup_df, ["pop"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "pop", how)
    )
    assert max_partition_size(joined_df) < 1500


def test_series_tail_applies_limit_before_shuffle(spark, sample_dir):
    assert "168, Partial" in get_executed_plan(JOBS["series_tail"](spark, sample_dir))


@pytest.mark.parametrize("name", ["anomaly_scores", "model_features"])
def test_series_jobs_shuffle_twice_and_avoid_python_udfs(
    spark, configure, sample_dir, name
):
    configure({"spark.sql.adaptive.enabled": False, BROADCAST_THRESHOLD_KEY: -1})
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert plan.count("- Exchange ") == 2
    assert not any(
        token in plan for token in ("Python", "Arrow", "Pandas", "reading_id")
    )
