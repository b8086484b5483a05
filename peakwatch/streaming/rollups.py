"""Hourly and daily traffic rollups that incorporate late-arriving readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators.readings import filter_valid_readings
from peakwatch.operators.skew import fits_broadcast
from peakwatch.operators.summaries import daily_aggregates
from peakwatch.sources.store import BatchId, MergeTable
from peakwatch.sources.workspace import materialize
from peakwatch.streaming.ingest import CurrentReadings
from peakwatch.streaming.layout import partition_by_day

HOURLY_TOTALS_SCHEMA = "pop string, hour_start timestamp, n_readings long, total_gbps double, peak_gbps double"
SITE_HOUR = ("pop", "hour_start")


def to_hourly_totals(readings: DataFrame) -> DataFrame:
    """Map each valid reading to a partial hourly aggregate with a count of one."""
    return filter_valid_readings(readings).select(
        "pop",
        utc.floor_to("timestamp", utc.HOUR).alias("hour_start"),
        F.lit(1).alias("n_readings"),
        F.col("traffic_gbps").alias("total_gbps"),
        F.col("traffic_gbps").alias("peak_gbps"),
    )


def add_hourly_totals(totals: DataFrame, keys: Sequence[str] = SITE_HOUR) -> DataFrame:
    """Combine partial hourly aggregates into one row per site and hour."""
    return totals.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("total_gbps").alias("total_gbps"),
        F.max("peak_gbps").alias("peak_gbps"),
    )


class HourlyRollup:
    """Count, mean and peak of the readings per site and UTC hour."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{HOURLY_TOTALS_SCHEMA}, mean_gbps double"
        self._table = MergeTable(
            spark, f"{folder}/hourly", schema, partition_by_day("hour_start")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        mean = F.col("total_gbps") / F.col("n_readings")

        def aggregate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
            return add_hourly_totals(totals, keys).withColumn("mean_gbps", mean)

        totals = to_hourly_totals(batch).withColumn("mean_gbps", mean)
        self._table.merge_by_key(batch_id, totals, SITE_HOUR, aggregate_totals)

    def read(self) -> DataFrame:
        totals = self._table.read()
        return totals.select(
            "pop", "hour_start", "n_readings", "mean_gbps", "peak_gbps"
        )


class DailyAggregates:
    """Daily capacity aggregates computed from current readings.

    Percentiles cannot be updated incrementally, and corrections must fully replace old values, so
    the site-days affected by a batch are recomputed from their current readings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "pop string, day timestamp, mean_traffic_gbps double, peak_traffic_gbps double, "
            "p95_traffic_gbps double, std_traffic_gbps double, n_observations long"
        )
        self._readings = CurrentReadings(spark, folder)
        self._table = MergeTable(
            spark, f"{folder}/daily", schema, partition_by_day("day")
        )

    def update(self, batch: DataFrame, batch_id: BatchId) -> None:
        day = utc.floor_to("timestamp", utc.DAY)
        join_keys = ["pop", "day"]

        def recompute_aggregates(
            existing: DataFrame, affected_days: DataFrame
        ) -> DataFrame:
            readings = self._readings.read(
                on_days_of=filter_valid_readings(batch)
            ).withColumn("day", day)
            if fits_broadcast(affected_days):
                readings = readings.join(
                    F.broadcast(affected_days), join_keys, "left_semi"
                )
                recomputed = daily_aggregates(readings)
            else:
                # Semi-join after aggregating to avoid shuffling the readings twice.
                recomputed = daily_aggregates(readings).join(
                    affected_days, join_keys, "left_semi"
                )
            return existing.join(affected_days, join_keys, "left_anti").unionByName(
                recomputed
            )

        self._readings.update(batch, batch_id)
        site_days = materialize(
            filter_valid_readings(batch).select("pop", day.alias("day")).distinct()
        )
        self._table.merge(batch_id, site_days, recompute_aggregates)

    def read(self) -> DataFrame:
        return self._table.read()
