"""Jobs that prepare series and feature tables for modelling."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators import enrichment, features, readings, series, spine
from peakwatch.operators.features import DEFAULT_LAGS, DEFAULT_WINDOWS
from peakwatch.plans.inputs import load_all_series, load_exogenous
from peakwatch.sources.tables import read_table, read_traffic


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular raw readings into a gap-filled hourly series per site."""
    return load_all_series(spark, data_dir).select(
        "pop",
        "timestamp",
        F.col("y").alias("traffic_gbps"),
        "n_readings",
        (F.col("n_readings") == 0).alias("is_filled"),
    )


def events_to_series(
    spark: SparkSession, data_dir: str, *, period_minutes: int = 60
) -> DataFrame:
    """Sum event values by type and period (hourly by default) in the log's wall-clock time."""
    events = read_table(spark, data_dir, "events")
    period = timedelta(minutes=period_minutes)
    totals = spine.event_totals(events, "event_type", "ts", "value", period)
    return totals.withColumn("timestamp", utc.to_timestamp_ntz("timestamp"))


def seasonal_residuals(
    spark: SparkSession, data_dir: str, *, season_length: int = 168
) -> DataFrame:
    """Compute each site-hour's difference from the same hour one season earlier."""
    residuals = series.seasonal_residuals(
        load_all_series(spark, data_dir), season_length
    )
    return residuals.select("pop", "timestamp", "y", "residual")


def holdout_split(
    spark: SparkSession, data_dir: str, *, n_test: int = 336
) -> DataFrame:
    """Split each site's readings into train and test sets, holding out the last ``n_test``."""
    split = readings.holdout_split(read_traffic(spark, data_dir), n_test)
    return split.select("pop", "pos", "timestamp", "traffic_gbps", "split")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling means and calendar features for every raw reading."""
    return features.lag_features(read_traffic(spark, data_dir))


def rolling_stats_full(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the trailing mean and standard deviation per raw reading, over full windows only."""
    return features.rolling_stats(read_traffic(spark, data_dir), windows)


def model_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build the boosted-tree training matrix: calendar, lag and rolling features per hour."""
    feature_cols = [
        *utc.calendar_features("timestamp"),
        *features.history_feature_names(lags, windows),
    ]
    matrix = features.model_features(load_all_series(spark, data_dir), lags, windows)
    return matrix.select("pop", "timestamp", "y", *feature_cols)


def calendar_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's diurnal, weekend and holiday factors and calendar-adjusted traffic."""
    adjusted = enrichment.remove_calendar_effects(
        read_traffic(spark, data_dir),
        read_table(spark, data_dir, "sites", "pop", "weekend_uplift"),
        read_table(spark, data_dir, "holidays"),
    )
    factor_cols = ["diurnal_factor", "weekend_factor", "holiday_factor"]
    return adjusted.select(
        "pop", "timestamp", "traffic_gbps", *factor_cols, "adjusted_gbps"
    )


def exogenous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each site-hour with point-in-time subscriber counts, holidays and scheduled events."""
    traffic = readings.filter_valid_readings(read_traffic(spark, data_dir))
    hourly_traffic = series.regular_series(traffic).select("pop", "timestamp", "y")
    enriched = load_exogenous(spark, data_dir).attach(
        hourly_traffic, spanned_by=traffic
    )
    return enriched.select(
        *hourly_traffic.columns, "subscribers", "is_holiday", "n_events"
    )
