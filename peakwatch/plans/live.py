"""Jobs that backfill the live views by streaming archived telemetry through them.

Each job resumes from its checkpoint when rerun with the same ``output_dir``. To stream from a
collector's landing folder instead, pass the same view to
``peakwatch.streaming.runner.start_view_updates``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators.detection import DEFAULT_THRESHOLD
from peakwatch.sources.tables import read_table
from peakwatch.sources.workspace import resolve_output_folder
from peakwatch.streaming.alerts import AnomalyAlerts, SilentPeriods
from peakwatch.streaming.forecasts import BaselineForecast, ForecastErrors
from peakwatch.streaming.ingest import IngestedReadings
from peakwatch.streaming.layout import DEFAULT_SITE_BUCKETS
from peakwatch.streaming.rollups import HourlyRollup
from peakwatch.streaming.runner import backfill_view


def stream_telemetry_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Ingest each valid reading into the store exactly once, flagging late arrivals."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    return backfill_view(IngestedReadings(spark, folder), telemetry, folder, n_batches)


def stream_hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Maintain hourly mean and peak traffic per site."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    return backfill_view(HourlyRollup(spark, folder), telemetry, folder, n_batches)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
    live_from: datetime = datetime(2025, 12, 30),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Calibrate on readings before ``live_from`` (UTC) and alert on anomalies from then on."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    view = AnomalyAlerts(spark, folder, threshold)
    view.calibrate(telemetry, live_from)
    return backfill_view(view, telemetry, folder, n_batches)


def stream_silent_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
    max_gap_minutes: int = 90,
) -> DataFrame:
    """Track gaps between valid readings, which the residual-based detector cannot detect."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    view = SilentPeriods(spark, folder, timedelta(minutes=max_gap_minutes))
    return backfill_view(view, telemetry, folder, n_batches)


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
    horizon: int = 24,
    n_buckets: int = DEFAULT_SITE_BUCKETS,
) -> DataFrame:
    """Refresh each site's baseline forecast as new and late readings arrive."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    return backfill_view(
        BaselineForecast(spark, folder, horizon, n_buckets),
        telemetry,
        folder,
        n_batches,
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Monitor the daily accuracy of issued forecasts as readings arrive."""
    folder = resolve_output_folder(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    view = ForecastErrors(
        spark, folder, read_table(spark, data_dir, "issued_forecasts")
    )
    return backfill_view(view, telemetry, folder, n_batches)
