"""Tests for shared time spines: endpoints, chunk boundaries and distribution across partitions."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwatch.operators import spine
from tests.support import NAN, at, make_input_df, collect_sorted_rows


def compute_event_totals(spark, events, **options):
    events_df = make_input_df(
        spark, "events", [(at(hour), key, value) for hour, key, value in events]
    )
    return spine.event_totals(events_df, "event_type", "ts", "value", **options)


def test_outlier_timestamp_yields_complete_spine_across_partitions(spark):
    # The outlier is sixty years earlier, so the spine also crosses the Unix epoch.
    totals_df = compute_event_totals(
        spark, [(-526_000, "view", 2.0), (0.5, "view", 3.0), (0.7, "view", NAN)]
    )
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 526_001 * 0.7
    summary_df = totals_df.agg(
        F.count("*"), F.count_distinct("timestamp"), F.sum("n_events")
    )
    assert tuple(summary_df.first()) == (526_001, 526_001, 3)
    expected_nonzero_rows = [("view", at(-526_000), 2, 1), ("view", at(0), 3, 2)]
    assert collect_sorted_rows(totals_df.filter("total != 0")) == expected_nonzero_rows


def test_event_totals_are_correct_at_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(spine, "RUN_PERIODS", 4)
    buckets = np.random.default_rng(0).integers(-20, 60, 70).tolist()
    events = [(bucket / 4 + 0.1, "abc"[n % 3], 1.5) for n, bucket in enumerate(buckets)]
    counts = Counter(("abc"[n % 3], bucket) for n, bucket in enumerate(buckets))
    assert collect_sorted_rows(
        compute_event_totals(spark, events, period=timedelta(minutes=15))
    ) == [
        (key, at(bucket / 4), 1.5 * counts[key, bucket], counts[key, bucket])
        for key in "abc"
        for bucket in range(min(buckets), max(buckets) + 1)
    ]


@pytest.mark.parametrize("n_steps", [1, 4, 16, 17, 38])
def test_time_spine_includes_both_endpoints(spark, monkeypatch, n_steps):
    monkeypatch.setattr(spine, "RUN_PERIODS", 4)
    spine_df = spine.time_spine(spark.range(2), ["id"], at(0.25), at(n_steps - 0.75))
    assert collect_sorted_rows(spine_df) == [
        (key, n, at(n + 0.25)) for key in range(2) for n in range(n_steps)
    ]


def test_time_spine_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before it starts"):
        spine.time_spine(spark.range(1), ["id"], at(1), at(0))
