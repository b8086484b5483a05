"""Tests for merge-by-key results and shuffle counts under different key distributions."""

from pyspark.sql import functions as F

from peakwatch.sources import slices
from peakwatch.streaming.ingest import CurrentReadings
from tests.support import at, collect_sorted_rows, telemetry


def add_up(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_large_partition_is_split_in_single_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 50)
    df = spark.range(2000).select(
        (F.col("id") % 1000).alias("key"), F.lit(1).alias("n")
    )
    totals = slices.reduce_in_slices(df, F.lit("one day"), ["key"], add_up)
    assert count_shuffles(totals, capsys) == 1
    assert collect_sorted_rows(totals) == [(key, 2) for key in range(1000)]
    assert (
        totals.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200
    )


def test_hot_key_is_preaggregated_before_slicing(spark, configure, capsys):
    configure({"spark.peakwatch.maxGroupRows": 100})
    df = spark.range(2000).select(
        F.least("id", F.lit(3)).alias("key"), F.lit(1).alias("n")
    )
    totals = slices.reduce_in_slices(df, F.lit("one day"), ["key"], add_up)
    assert count_shuffles(totals, capsys) == 2
    assert collect_sorted_rows(totals) == [(0, 1), (1, 1), (2, 1), (3, 1997)]


def test_staged_rows_are_published_without_another_shuffle(
    spark, tmp_path, monkeypatch
):
    recorded_hints = []
    original_hint = type(spark.range(0)).hint
    monkeypatch.setattr(
        type(spark.range(0)),
        "hint",
        lambda *args: recorded_hints.append(args[1]) or original_hint(*args),
    )
    view = CurrentReadings(spark, tmp_path)
    view.update(telemetry(spark, [("a", 0, 1.0), ("a", 30, 2.0), ("a", 0, 3.0)]), 0)
    assert "rebalance" not in recorded_hints
    assert collect_sorted_rows(view.read(), "timestamp", "traffic_gbps") == [
        (at(0), 3.0),
        (at(30), 2.0),
    ]
    assert len(list(tmp_path.glob("current_readings/partition_date=*/part-*"))) == 2
