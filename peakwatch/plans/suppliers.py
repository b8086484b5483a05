"""Jobs that evaluate and blend forecasts issued by planners and external suppliers."""

from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators import blending, evaluation, issued
from peakwatch.sources.tables import read_table, read_traffic


def _load_aligned_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    issued_forecasts = read_table(spark, data_dir, "issued_forecasts")
    return issued.align_with_actuals(issued_forecasts, read_traffic(spark, data_dir))


def align_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join issued forecasts to actual traffic, retaining rows that cannot be scored."""
    forecast_columns = [
        "run_id",
        "timestamp",
        "pop",
        "forecaster_name",
        "step",
        "forecast",
    ]
    return _load_aligned_forecasts(spark, data_dir).select(
        *forecast_columns, "observed", "residual", "status"
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and symmetric MAPE for each forecast run."""
    return issued.compute_run_metrics(_load_aligned_forecasts(spark, data_dir))


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's error and prediction interval coverage by lead time."""
    return issued.accuracy_by_lead_time(_load_aligned_forecasts(spark, data_dir))


def champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecaster with the lowest average MAE across runs for each site."""
    run_metrics = issued.compute_run_metrics(
        issued.matched(_load_aligned_forecasts(spark, data_dir))
    )
    return evaluation.champions(evaluation.mean_errors(run_metrics))


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend forecasts per site and hour, weighting sources by their past accuracy at that site."""
    issued_forecasts = read_table(spark, data_dir, "issued_forecasts")
    return blending.blend(issued_forecasts, read_traffic(spark, data_dir))
