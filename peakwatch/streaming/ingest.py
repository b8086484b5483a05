"""Materialized views that ingest readings and issued forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators.issued import CURRENT_FORECAST_COLUMNS, current_forecasts
from peakwatch.operators.readings import (
    READING_KEYS,
    current_readings,
    filter_invalid_readings,
    filter_valid_readings,
)
from peakwatch.sources.outputs import write_parquet
from peakwatch.sources.store import AppendTable, BatchId, MergeTable
from peakwatch.sources.tables import declared_schema
from peakwatch.streaming.layout import partition_by_day

LATE_AFTER = utc.HOUR


class IngestedReadings:
    """Deduplicated valid readings, flagged ``is_late`` if received over an hour after event time.

    Invalid rows are quarantined with their rejection reason.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{declared_schema('telemetry')}, is_late boolean"
        self._table = AppendTable(
            spark,
            f"{folder}/readings",
            schema,
            partition_by_day("received_at"),
            key="reading_id",
        )
        self._quarantine = f"{folder}/quarantine"

    def update(self, batch: DataFrame, batch_id: int) -> None:
        write_parquet(
            filter_invalid_readings(batch), f"{self._quarantine}/batch_id={batch_id}"
        )
        is_late = F.col("received_at") > utc.shift("timestamp", 1, LATE_AFTER)
        self._table.append(
            batch_id, filter_valid_readings(batch).withColumn("is_late", is_late)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CurrentReadings:
    """The latest value per site and timestamp. Upserts corrections and ignores null resends."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = declared_schema("telemetry")
        self._table = MergeTable(
            spark, f"{folder}/current_readings", schema, partition_by_day("timestamp")
        )

    def update(self, batch: DataFrame, batch_id: BatchId) -> None:
        self._table.merge_by_key(
            batch_id, filter_valid_readings(batch), READING_KEYS, current_readings
        )

    def read(self, on_days_of: DataFrame | None = None) -> DataFrame:
        """Return all current readings, or only those for the dates present in ``on_days_of``."""
        return self._table.read(touched_by=on_days_of)


class CurrentForecasts:
    """The latest finite forecast per site, forecaster and hour, regardless of run arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = declared_schema("issued_forecasts", *CURRENT_FORECAST_COLUMNS)
        self._table = MergeTable(
            spark, f"{folder}/current_forecasts", schema, partition_by_day("timestamp")
        )

    def update(self, batch: DataFrame, batch_id: BatchId) -> None:
        forecasts = batch.select(*CURRENT_FORECAST_COLUMNS)
        self._table.merge(
            batch_id,
            forecasts,
            lambda existing, changes: current_forecasts(existing.unionByName(changes)),
        )

    def read(self) -> DataFrame:
        return self._table.read()
