"""Blend forecasts from multiple sources, weighted by their historical accuracy at each site.

Weights are the inverses of past mean squared errors (Bates and Granger, 1969). Each day's weights
use only earlier days, so the traffic used to evaluate a blend never leaks into it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import utc
from peakwatch.operators.issued import (
    FORECAST_KEYS,
    current_forecasts,
    filter_to_forecast_range,
)
from peakwatch.operators.series import period_means
from peakwatch.sources.workspace import materialize_to_parquet

# Keeps the weight finite when a source's MSE is zero.
_MIN_ERROR = 1e-8

_SOURCE_DAY_KEYS = ["pop", "forecaster_name", "date"]


def blend(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the mean of the sources' latest forecasts and the ``observed`` value per site and hour.

    ``is_weighted`` is true only if all of the hour's ``n_sources`` have a historical MSE at the
    site. Otherwise weights are equal, since a new source has no weight but should not be dropped.
    """
    observed = period_means(
        filter_to_forecast_range(readings, forecasts)
    ).withColumnRenamed("y", "observed")
    joined_df = materialize_to_parquet(
        current_forecasts(forecasts)
        .join(observed, ["pop", "timestamp"], "left")
        .select(
            *FORECAST_KEYS,
            utc.date_of("timestamp").alias("date"),
            "forecast",
            "observed"
        )
    )
    weight = 1 / (F.col("mse") + _MIN_ERROR)
    is_weighted = F.count("mse") == F.count("*")
    weighted_mean = F.try_divide(F.sum(weight * F.col("forecast")), F.sum(weight))
    return (
        joined_df.join(compute_historical_mse(joined_df), _SOURCE_DAY_KEYS)
        .groupBy("pop", "timestamp")
        .agg(
            F.count("*").alias("n_sources"),
            is_weighted.alias("is_weighted"),
            F.coalesce(F.when(is_weighted, weighted_mean), F.avg("forecast")).alias(
                "forecast"
            ),
            F.max("observed").alias("observed"),
        )
    )


def compute_historical_mse(df: DataFrame) -> DataFrame:
    """Return the ``mse`` of all prior days per site, source and ``date``; null if none was observed.

    Errors are pre-aggregated by day, so the window scans one row per day however dense a site is.
    """
    squared_error = F.pow(F.col("observed") - F.col("forecast"), 2)
    daily_df = df.groupBy(_SOURCE_DAY_KEYS).agg(
        F.sum(squared_error).alias("sum"), F.count(squared_error).alias("n")
    )
    source_window = Window.partitionBy("pop", "forecaster_name").orderBy("date")
    prior_days = source_window.rowsBetween(Window.unboundedPreceding, -1)
    mse = F.try_divide(F.sum("sum").over(prior_days), F.sum("n").over(prior_days))
    return daily_df.select(*_SOURCE_DAY_KEYS, mse.alias("mse"))
