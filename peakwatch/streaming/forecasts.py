"""Streaming day-ahead baseline forecasts and accuracy metrics for issued forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.arguments import require_positive
from peakwatch.functions import utc
from peakwatch.models import SeasonalNaive
from peakwatch.operators.issued import (
    FORECAST_KEYS,
    current_forecasts,
    is_in_forecast_range,
)
from peakwatch.operators.readings import as_readings, filter_valid_readings
from peakwatch.operators.series import regular_series
from peakwatch.operators.skew import salted_join
from peakwatch.sources import workspace
from peakwatch.sources.store import MergeTable, collect_partition_values
from peakwatch.streaming.layout import (
    DEFAULT_SITE_BUCKETS,
    partition_by_day,
    partition_by_site,
)
from peakwatch.streaming.rollups import (
    HOURLY_TOTALS_SCHEMA,
    SITE_HOUR,
    add_hourly_totals,
    to_hourly_totals,
)


def _week_start() -> Column:
    latest_hour = F.max("last_hour").over(Window.partitionBy("pop"))
    return utc.shift(latest_hour, 1 - utc.HOURS_PER_WEEK)


def _days_of_last_week(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return each site's reporting days in its trailing week, plus one to forward-fill its start.

    The window only moves forward, so a dropped day is never needed again.
    """
    site_days = (
        stored.unionByName(new)
        .groupBy("pop", "day")
        .agg(F.max("last_hour").alias("last_hour"))
    )
    is_superseded = (
        F.lead("last_hour").over(Window.partitionBy("pop").orderBy("day"))
        <= _week_start()
    )
    flagged = site_days.withColumn("superseded", is_superseded)
    return flagged.filter(~F.col("superseded").eqNullSafe(True)).drop("superseded")


class BaselineForecast:
    """A seasonal naive forecast per site, with the site's latest hour as the forecast origin.

    Hourly totals are partitioned by day, with a small per-site index of the days still needed. A
    batch rewrites the affected days and reads back only those required for its sites' forecasts.
    ``n_buckets`` is the bucket count of the per-site tables and must not change for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon: int = utc.HOURS_PER_DAY,
        n_buckets: int = DEFAULT_SITE_BUCKETS,
    ):
        require_positive(horizon=horizon, n_buckets=n_buckets)
        days_schema = "pop string, day timestamp, last_hour timestamp"
        schema = "pop string, step int, timestamp timestamp, forecast double"
        self._horizon = horizon
        day_partitioning = partition_by_day("hour_start")
        self._hours = MergeTable(
            spark, f"{folder}/hours", HOURLY_TOTALS_SCHEMA, day_partitioning
        )
        self._days = MergeTable(
            spark, f"{folder}/last_week", days_schema, partition_by_site(n_buckets)
        )
        self._table = MergeTable(
            spark, f"{folder}/forecasts", schema, partition_by_site(n_buckets)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        totals = to_hourly_totals(batch)
        day = utc.floor_to("hour_start", utc.DAY).alias("day")
        site_days = totals.groupBy("pop", day).agg(
            F.max("hour_start").alias("last_hour")
        )
        site_days = workspace.materialize(site_days)
        self._hours.merge_by_key(batch_id, totals, SITE_HOUR, add_hourly_totals)
        self._days.merge(batch_id, site_days, _days_of_last_week)
        self._table.merge(batch_id, site_days, self._refresh)

    def read(self) -> DataFrame:
        return self._table.read()

    def _refresh(self, stored: DataFrame, affected_days: DataFrame) -> DataFrame:
        is_source_day = F.col("day") < utc.shift(_week_start(), self._horizon)
        is_latest_day = F.col("last_hour") == utc.shift(
            _week_start(), utc.HOURS_PER_WEEK - 1
        )
        required_days = workspace.materialize(
            self._days.read(touched_by=affected_days)
            .join(affected_days, "pop", "left_semi")
            .withColumn("is_needed", is_source_day | is_latest_day)
            .filter("is_needed")
        )
        totals = (
            self._hours.read(
                touched_by=required_days.withColumnRenamed("day", "hour_start")
            )
            .withColumn("day", utc.floor_to("hour_start", utc.DAY))
            .join(required_days, ["pop", "day"], "left_semi")
        )
        hourly_means = as_readings(
            totals, F.col("total_gbps") / F.col("n_readings"), time="hour_start"
        )
        forecast = (
            SeasonalNaive().fit(regular_series(hourly_means)).predict(self._horizon)
        )
        return stored.join(affected_days, "pop", "left_anti").union(
            forecast.select(*stored.columns)
        )


class ForecastErrors:
    """MAE, RMSE and bias per site, forecaster and UTC date, computed over individual readings."""

    def __init__(self, spark: SparkSession, folder: str, issued_forecasts: DataFrame):
        schema = (
            "pop string, forecaster_name string, day timestamp, n_pairs long, error double, "
            "absolute_error double, squared_error double"
        )
        latest_forecasts = current_forecasts(issued_forecasts).select(
            *FORECAST_KEYS, "forecast"
        )
        # Sort by timestamp so that each batch reads only the row groups for its own days.
        with_date = latest_forecasts.withColumn("date", utc.date_of("timestamp"))
        self._forecasts = workspace.materialize_to_parquet(
            with_date.orderBy("timestamp", "pop")
        )
        self._is_forecast = is_in_forecast_range(self._forecasts)
        self._table = MergeTable(
            spark, f"{folder}/errors", schema, partition_by_day("day")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        readings = filter_valid_readings(batch).withColumn(
            "day", utc.floor_to("timestamp", utc.DAY)
        )
        self._table.merge(batch_id, readings.filter(self._is_forecast), self._add)

    def read(self) -> DataFrame:
        n_pairs = F.col("n_pairs")
        return self._table.read().select(
            "pop",
            "forecaster_name",
            utc.date_of("day").alias("date"),
            n_pairs,
            (F.col("absolute_error") / n_pairs).alias("mae"),
            F.sqrt(F.col("squared_error") / n_pairs).alias("rmse"),
            (F.col("error") / n_pairs).alias("bias"),
        )

    def _add(self, stored: DataFrame, readings: DataFrame) -> DataFrame:
        error = F.col("traffic_gbps") - F.col("forecast")
        error_terms = {
            "n_pairs": F.lit(1),
            "error": error,
            "absolute_error": F.abs(error),
            "squared_error": error**2,
        }
        hour_aligned = readings.withColumn(
            "timestamp", utc.floor_to("timestamp", utc.HOUR)
        )
        dates = collect_partition_values(readings, utc.date_of("timestamp"))
        forecasts = self._forecasts.filter(F.col("date").isin(dates))
        return (
            salted_join(hour_aligned, forecasts, ["pop", "timestamp"])
            .withColumns(error_terms)
            .select(*stored.columns)
            .unionByName(stored)
            .groupBy("pop", "forecaster_name", "day")
            .agg(*(F.sum(name).alias(name) for name in error_terms))
        )
