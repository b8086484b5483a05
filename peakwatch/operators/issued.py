"""Evaluation of forecasts issued by planners and suppliers against observed traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.functions.metrics import interval_coverage, error_metric_columns, mae
from peakwatch.functions.numeric import finite_or_null, is_finite
from peakwatch.operators.readings import get_latest_per_key
from peakwatch.operators.series import period_means
from peakwatch.operators.skew import salted_join

FORECAST_KEYS = ("pop", "forecaster_name", "timestamp")
CURRENT_FORECAST_COLUMNS = (
    *FORECAST_KEYS,
    "run_id",
    "issued_at",
    "forecast",
    "lower_80",
    "upper_80",
)


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued finite forecast for each site, forecaster and hour."""
    finite_forecasts = forecasts.filter(is_finite("forecast")).select(
        *CURRENT_FORECAST_COLUMNS
    )
    return get_latest_per_key(finite_forecasts, FORECAST_KEYS, ["issued_at", "run_id"])


def filter_to_forecast_range(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Filter readings to the time range from the first forecast hour to the last."""
    return readings.filter(is_in_forecast_range(forecasts))


def is_in_forecast_range(forecasts: DataFrame) -> Column:
    """Build a ``timestamp`` predicate for the forecast range that can be pushed down to the scan."""
    epoch_us = F.unix_micros("timestamp")
    bounds = forecasts.agg(F.min(epoch_us), F.max(epoch_us)).first()
    first_ts, last_ts = (
        F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds
    )
    return F.col("timestamp").between(first_ts, utc.shift(last_ts, 1))


def with_observed(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``observed``, the mean traffic of each forecast's hour, and the ``residual``."""
    observed = period_means(readings).select(
        "pop", "timestamp", F.col("y").alias("observed")
    )
    joined = salted_join(forecasts, observed, ["pop", "timestamp"], "left")
    return joined.withColumn("residual", F.col("observed") - F.col("forecast"))


def align_with_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join forecasts to actuals and deduplicate, adding the residual and a match ``status``."""
    cleaned = forecasts.withColumn("forecast", finite_or_null("forecast"))
    status = (
        F.when(F.isnull("forecast"), "no_forecast")
        .when(F.isnull("observed"), "no_actual")
        .otherwise("matched")
    )
    joined = with_observed(cleaned, filter_to_forecast_range(readings, forecasts))
    return joined.distinct().withColumn("status", status)


def matched(aligned: DataFrame) -> DataFrame:
    """Keep aligned rows that have both a forecast and an observed value."""
    return aligned.filter(F.isnotnull("forecast") & F.isnotnull("observed"))


def compute_run_metrics(aligned: DataFrame) -> DataFrame:
    """Compute error metrics per forecast run; they are null if any hour cannot be scored."""
    return aligned.groupBy("run_id", "pop", "forecaster_name").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.isnull("residual")).alias("n_missing"),
        *error_metric_columns("observed"),
    )


def accuracy_by_lead_time(aligned: DataFrame) -> DataFrame:
    """Compute MAE, bias and prediction interval metrics per forecaster and step, across all sites.

    Intervals with missing, non-finite or inverted bounds are excluded from the interval metrics.
    """
    lower = F.col("lower_80")
    upper = F.col("upper_80")
    is_valid_interval = is_finite(lower) & is_finite(upper) & (lower <= upper)
    valid_bounds = {
        "lower_80": F.when(is_valid_interval, lower),
        "upper_80": F.when(is_valid_interval, upper),
    }
    return (
        matched(aligned)
        .withColumns(valid_bounds)
        .groupBy("forecaster_name", "step")
        .agg(
            F.count("*").alias("n_pairs"),
            mae("observed").alias("mae"),
            F.avg("residual").alias("bias"),
            F.count(lower).alias("n_intervals"),
            interval_coverage("observed").alias("coverage_80"),
            F.avg(upper - lower).alias("mean_width"),
        )
    )
